"""Data quality checks that trace rows and revenue across layers. Each returns a DataFrame to store or alert on."""
