"""Statistical models that evaluate sellers more fairly than raw rates do. All model fitting is distributed."""
