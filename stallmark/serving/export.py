"""CSV export of the scorecard."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col

from stallmark.schemas import EXPORT_COLUMNS
from stallmark.sources.csv_files import write_csv


def export_scorecard(
    scorecard: DataFrame, folder: str, single_file: bool = False
) -> None:
    """Overwrite the folder with the scorecard as CSV with a header row.

    The loader accepts any number of files, so by default each task writes its own. Use `single_file` for a
    consumer that needs exactly one: the scorecard is still computed in parallel, but a single task writes it.
    """
    # Large doubles would be written in scientific notation, which some consumers reject for monetary values.
    revenue_text = coalesce(
        col("revenue").try_cast("decimal(38,2)").cast("string"),
        col("revenue").cast("string"),
    )
    rows = scorecard.withColumn("revenue", revenue_text).select(*EXPORT_COLUMNS)
    write_csv(rows.repartition(1) if single_file else rows, folder)
