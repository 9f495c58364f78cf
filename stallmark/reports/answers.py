"""The four business questions, answered on demand from a stored summary."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from stallmark.operators.rows import union_by_name
from stallmark.reports import lateness, rankings, trends
from stallmark.sources.catalog import read_by_name

QUESTIONS = {
    "top_sellers": rankings.top_sellers,
    "late_share_by_seller": lateness.late_share_by_seller,
    "late_share_by_state": lateness.late_share_by_state,
    "deteriorating_sellers": trends.deteriorating_sellers,
}


def business_answers(spark: SparkSession, summary_name: str) -> dict[str, DataFrame]:
    """Return a sorted report for each question, using the current contents of the named catalog table or view."""
    summary = read_by_name(spark, summary_name)
    return {
        question: build_report(summary) for question, build_report in QUESTIONS.items()
    }


def union_answers(answers: Mapping[str, DataFrame]) -> DataFrame:
    """Union all answers, tagging each row with its `question`. Missing columns are filled with nulls."""
    combined = union_by_name(
        df.withColumn("question", lit(question)) for question, df in answers.items()
    )
    key_columns = ["question", "seller_state", "seller_id", "month"]
    return combined.select(*key_columns, *combined.drop(*key_columns).columns)
