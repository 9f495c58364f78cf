"""Scorecard job for catalog tables: build it from silver, write it, and validate the written table."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from stallmark.plans.gold import GOLD_TABLE, SilverNames, build_gold
from stallmark.quality.revenue import monthly_reconciliation, reconcile_revenue
from stallmark.sources.catalog import Namespace

log = logging.getLogger(__name__)


def build_and_check_gold(
    namespace: Namespace, silver_tables: SilverNames = SilverNames()
) -> DataFrame:
    """Overwrite the scorecard, write and log its revenue reconciliation against silver, and return monthly checks.

    The silver tables can have any location and format. Both output tables use the namespace's `table_format`.
    """
    scorecard = build_gold(namespace, silver_tables)
    items = namespace.read(silver_tables.items)
    totals = namespace.table("check_revenue").overwrite(
        reconcile_revenue(scorecard, items)
    )
    log.info("%s: %s", GOLD_TABLE, totals.first().asDict())
    monthly_checks = monthly_reconciliation(
        scorecard, items, namespace.read(silver_tables.orders)
    )
    table_format = lit(namespace.table(GOLD_TABLE).registered_format()).alias(
        "table_format"
    )
    return monthly_checks.select(
        "month", table_format, *monthly_checks.drop("month").columns
    )
