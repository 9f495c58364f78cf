"""Roll back faulty loads, as if they had never run, while preserving all earlier and later loads.

1. Record the period in the rollback log, so that no refresh reapplies its rows, whichever change feed it reads.
2. Recompute the seller-months affected by those loads, and update the reports that depend on them.
3. Delete the rows from the serving table. This comes last because a restart needs them to find the affected keys.
"""

import hashlib
from datetime import datetime

from stallmark.schemas import SELLER_MONTH
from stallmark.serving.load import serving_table
from stallmark.serving.summary import (
    HAS_KEY,
    is_loaded_in_period,
    recompute_keys,
    rollback_log_location,
)
from stallmark.sources.catalog import BATCH, Namespace, partition_values
from stallmark.sources.scratch import Scratch
from stallmark.streaming.summary import update_reports


def roll_back_loads(
    namespace: Namespace, since: str | datetime, until: str | datetime
) -> int:
    """Roll back the rows loaded from `since` (inclusive) to `until` (exclusive), and return their count.

    Safe to rerun, even after an interruption. The files stay marked as loaded, so stage corrections under new names.
    """
    period = f"{since}/{until}"
    serving = serving_table(namespace).recover()
    rows_to_delete = serving.read().filter(is_loaded_in_period(period))
    if not (rows_per_batch := dict(rows_to_delete.groupBy(BATCH).count().collect())):
        return 0
    (
        rollback_log_location(namespace) / hashlib.sha1(period.encode()).hexdigest()
    ).write_text(period)
    with Scratch(namespace.spark) as scratch:
        affected_keys = scratch.store(
            rows_to_delete.filter(HAS_KEY).select(SELLER_MONTH).distinct()
        )
        months = partition_values(affected_keys, "month")
        recompute_keys(namespace, affected_keys, months)
        update_reports(namespace, affected_keys, months)
    serving.rewrite(
        list(rows_per_batch), lambda target: target.filter(~is_loaded_in_period(period))
    )
    return sum(rows_per_batch.values())
