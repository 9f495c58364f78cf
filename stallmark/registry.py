"""Registry of queries by name. Each query takes a SparkSession and an archive folder and returns a DataFrame."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from stallmark.generator import queries as generator
from stallmark.models import queries as models
from stallmark.plans import queries as plans
from stallmark.quality import queries as quality
from stallmark.reports import queries as reports
from stallmark.serving import queries as serving
from stallmark.streaming import queries as streaming

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: query
    for module in (plans, serving, streaming, reports, quality, models, generator)
    for name, query in vars(module).items()
    if inspect.isfunction(query)
    and query.__module__ == module.__name__
    and not name.startswith("_")
}
