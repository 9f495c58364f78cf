"""Check every query against hand-computed results on a small synthetic marketplace dataset of boundary cases."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from stallmark.registry import QUERIES
from tests.compare import assert_same_rows
from tests.odd_tables import GOOD_LINES, HEADER
from tests.parallel import precompute_in_parallel
from tests.tables import write_archive

JAN, FEB, MAR, APR, MAY = (date(2025, month, 1) for month in range(1, 6))


def parse_timestamp(partial_ts: str) -> datetime:
    return datetime.fromisoformat(f"2025-{partial_ts}")


def sent(arrival_day: str, *values: str | None) -> tuple:
    return (*values, arrival_day, parse_timestamp(arrival_day))


def make_loaded_row(
    day: str,
    row_id: int,
    seller,
    state,
    month,
    orders: int,
    revenue: int,
    late: int,
    score,
) -> tuple:
    measures = (orders, Decimal(revenue), late, late / orders, score)
    return row_id, seller, state, month, *measures, day, datetime.fromisoformat(day)


def make_staged_rows(day: str, file_name: str, *records: str) -> list[tuple]:
    return [
        (file_name, line_no, line, parse_timestamp(day))
        for line_no, line in enumerate([HEADER, *records], 1)
    ]


ARCHIVE = {
    "feed_sellers": [
        sent("01-01", "A", "KA", "Hub"),
        sent("04-01", "A", "MH", "Hub"),
        sent("03-20", "B", "KA", "Hub"),
    ],
    "feed_orders": [
        # Delivered exactly at the estimated time; the delivered record arrives twice.
        sent("01-11", "O1", "C1", "shipped", "2025-01-10", "2025-01-15", None, "A"),
        sent(
            "01-16",
            "O1",
            "C1",
            "delivered",
            "2025-01-10",
            "2025-01-15",
            "2025-01-15",
            "A",
        ),
        sent(
            "01-20",
            "O1",
            "C1",
            "delivered",
            "2025-01-10",
            "2025-01-15",
            "2025-01-15",
            "A",
        ),
        # Repeat purchase by the same customer exactly 90 days later.
        sent(
            "04-17",
            "O2",
            "C1",
            "delivered",
            "2025-04-10",
            "2025-04-15",
            "2025-04-16 12:00:00",
            "A",
        ),
        # A correction arriving long after month close moves the order to February.
        sent(
            "02-02",
            "O3",
            "C2",
            "delivered",
            "2025-01-20",
            "2025-01-30",
            "2025-02-01",
            "B",
        ),
        sent(
            "04-20",
            "O3",
            "C2",
            "delivered",
            "2025-02-01",
            "2025-02-11",
            "2025-02-13",
            "B",
        ),
        # Purchased exactly when the seller's state changes and the second period begins.
        sent("04-02", "O4", "C3", "shipped", "2025-04-01", "2025-04-19", None, "A"),
        sent("04-02", "O5", "C3", "shipped", "NA", None, None, None),
    ],
    "feed_order_items": [
        # The half-cent price tests rounding; the duplicate arrives exactly at January's month close.
        sent("01-10", "O1", "1", "A", "P1", "1", "10.005", "1"),
        sent("02-15", "O1", "1", "A", "P1", "1", "10.005", "1"),
        sent("01-10", "O1", "2", None, "P3", "1", "1", "0"),
        sent("04-10", "O2", "1", "A", "P1", "2", "NA", "0.5"),
        sent("04-10", "O2", "2", "B", "P1", "1", "300", "0"),
        sent("01-20", "O3", "1", "B", "P2", "3", "5", "2"),
        sent("04-01", "O4", "1", " a", "P3", "1", "7", "0"),
        sent("04-01", "O5", "1", "A", "P3", "1", "6", "0"),
        sent("04-01", "O9", "1", "A", "P3", "-1", "4", "0"),
    ],
    "feed_order_reviews": [
        sent("01-17", "R1", "O1", "5", "2025-01-16"),
        # One review exactly 14 days after delivery, and another one second later.
        sent("05-01", "R2", "O2", "2", "2025-04-30 12:00:00"),
        sent("05-01", "R3", "O2", "1", "2025-04-30 12:00:01"),
        sent("02-15", "R3", "O3", "five", "2025-02-14"),
        sent("02-15", "R5", "O8", "0", "2025-02-14"),
    ],
    "serving_rows": [
        make_loaded_row("2023-02-01", 5, "A", "KA", JAN, 10, 50, 0, 5.0),
        make_loaded_row("2023-02-01", 7, None, "KA", JAN, 1, 1, 0, 1.0),
        make_loaded_row("2023-03-01", 2, "A", "KA", FEB, 10, 200, 2, 4.0),
        # The next three loads are rolled back. The first gives seller A exactly 80% of January's revenue.
        make_loaded_row("2023-12-01", 1, "A", "MH", JAN, 10, 100, 1, 5.0),
        make_loaded_row("2024-01-01", 3, "A", "TN", FEB, 10, 200, 2, 4.0),
        make_loaded_row("2024-01-31", 6, "B", None, JAN, 5, 25, 5, None),
        make_loaded_row("2024-02-01", 4, "A", "MH", APR, 10, 400, 3, 3.0),
    ],
    "stage_lines": [
        *make_staged_rows("01-01", "a.txt", GOOD_LINES[0]),
        *make_staged_rows("01-02", "a.csv", GOOD_LINES[0]),
        *make_staged_rows("01-02", "b.csv", GOOD_LINES[0]),
        *make_staged_rows("01-03", "c.csv", GOOD_LINES[1], ""),
        *make_staged_rows("01-03", "d.csv", GOOD_LINES[2]),
    ],
}

SCORECARD = [
    ("A", "MH", JAN, 1, 20.01, 0, 0.0, 5.0),
    ("A", "MH", APR, 2, None, 1, 0.5, 1.5),
    ("B", "KA", FEB, 1, 15.0, 1, 1.0, None),
    ("S006", None, None, 1, None, 0, 0.0, None),
]
SUMMARY = [
    ("A", "KA", JAN, 10, 100.0, 1, 0.1, 5.0),
    ("A", "KA", FEB, 10, 200.0, 2, 0.2, 4.0),
    ("A", "MH", APR, 10, 400.0, 3, 0.3, 3.0),
    ("B", None, JAN, 5, 25.0, 5, 1.0, None),
]

# Expected rows per query, with decimals as floats. Column names after the query name limit the columns compared.
EXPECTED = {
    "silver_orders order_id seller_id late _source_file": [
        ("O1", "A", False, "01-20"),
        ("O2", "A", True, "04-17"),
        ("O3", "B", True, "04-20"),
        ("O4", "A", False, "04-02"),
        ("O5", "S006", False, "04-02"),
    ],
    "silver_items unit_price": list(zip([10.005, 10.005, None, 300.0, 5.0, 6.0, 4.0])),
    "silver_rejects order_id seller_id": [("O1", None), ("O4", " a")],
    "silver_reviews review_id review_score": [
        ("R1", 5),
        ("R2", 2),
        ("R3", 1),
        ("R3", None),
        ("R5", 0),
    ],
    "gold_seller_month": SCORECARD,
    "gold_incremental_update": SCORECARD,
    "gold_export_csv": SCORECARD,
    "stream_gold_seller_month": SCORECARD,
    "quarantine_replay seller_id status released_at": [
        ("B", "released", parse_timestamp("03-20")),
        (" a", "held", None),
        (None, "held", None),
    ],
    "publish_scorecard seller_id seller_state month revenue": [
        ("A", "KA", JAN, 20.01),
        ("A", "MH", APR, None),
        ("B", "KA", JAN, 15.0),
        ("B", "KA", FEB, 15.0),
    ],
    "stage_validate_files": [
        ("a.txt", "skipped", 0, 0, None),
        *((file_name, "good", 1, 0, None) for file_name in ("a.csv", "b.csv", "d.csv")),
        ("c.csv", "bad", 2, 1, 3),
    ],
    "stage_bad_records": [("c.csv", 3, "not 8 well-formed fields", "")],
    "stage_repeated_files": [("b.csv", "a.csv", parse_timestamp("01-02"), 2)],
    "serving_load_once file_name line_no revenue": [
        ("a.csv", 2, 10.5),
        ("b.csv", 2, 10.5),
    ],
    "summary_upsert row_id seller_state action": [
        (1, "KA", "updated"),
        (3, "KA", "updated"),
        (4, "MH", "inserted"),
        (6, None, "inserted"),
        (7, "KA", "kept"),
    ],
    "summary_version_history seller_id month version valid_to revenue": [
        ("A", JAN, 1, datetime(2023, 12, 1), 50.0),
        ("A", JAN, 2, None, 100.0),
        ("A", FEB, 1, None, 200.0),
        ("A", APR, 1, None, 400.0),
        ("B", JAN, 1, None, 25.0),
    ],
    "summary_refresh_stream": SUMMARY,
    "serving_change_feed row_id run_no": [(row_id, 1) for row_id in range(1, 8)],
    "serving_load_rollback": [
        ("A", "KA", JAN, 10, 50.0, 0, 0.0, 5.0, "changed"),
        (*SUMMARY[1], "kept"),
        (*SUMMARY[2], "kept"),
        ("B", None, JAN, None, None, None, None, None, "removed"),
    ],
    "summary_business_answers question seller_state seller_id month rank_now late_share late_rate": [
        *(
            ("top_sellers", None, "A", month, 1, None, None)
            for month in (JAN, FEB, APR)
        ),
        ("top_sellers", None, "B", JAN, 2, None, None),
        ("late_share_by_seller", "KA", "A", None, None, 0.15, None),
        ("late_share_by_seller", "MH", "A", None, None, 0.3, None),
        ("late_share_by_seller", None, "B", None, None, 1.0, None),
        ("late_share_by_state", "KA", None, None, None, 0.15, None),
        ("late_share_by_state", "MH", None, None, None, 0.3, None),
        ("late_share_by_state", None, None, None, None, 1.0, None),
        ("deteriorating_sellers", None, "A", FEB, None, None, 0.2),
        ("deteriorating_sellers", None, "A", APR, None, None, 0.3),
    ],
    "stream_top_sellers": [
        (JAN, "A", 100.0, 1, None, None),
        (JAN, "B", 25.0, 2, None, None),
        (FEB, "A", 200.0, 1, 1, 0),
        (APR, "A", 400.0, 1, 1, 0),
    ],
    "stream_deterioration_alerts": [
        ("A", FEB, 0.1, 0.2, 5.0, 4.0),
        ("A", APR, 0.2, 0.3, 4.0, 3.0),
    ],
    "stream_silver_orders order_id _source_file": list(
        zip(
            ["O1", "O2", "O3", "O4", "O5"],
            ["01-20", "04-17", "04-20", "04-02", "04-02"],
        )
    ),
    "stream_item_quarantine": [
        ("A", "kept", 5, 1, 22.01),
        ("B", "kept", 2, 0, 315.0),
        (" a", "rejected", 1, 0, 7.0),
        (None, "rejected", 1, 0, 1.0),
    ],
    "stream_month_close": [("A", JAN, 1, 0, 0.0), ("B", JAN, 1, 1, 1.0)],
    "stream_late_delivery_complaints": [
        (
            "O2",
            parse_timestamp("04-16 12:00"),
            "R2",
            parse_timestamp("04-30 12:00"),
            2,
            14 * 86_400,
        )
    ],
    "stream_review_windows": [
        ("A", week_start - timedelta(weeks=offset), *metrics)
        for week_start, *metrics in (
            (date(2025, 1, 13), 1, 5.0),
            (date(2025, 4, 28), 2, 1.5),
        )
        for offset in range(4)
    ],
    "top_sellers": [
        (JAN, "A", 20.01, 1, None, None),
        (FEB, "B", 15.0, 1, None, None),
        (APR, "A", None, 1, 1, 0),
    ],
    "seller_reliability_ranking": [
        ("A", 26.01, 20.01, 2, 1, -1),
        ("B", 315.0, 0.0, 1, 2, 1),
    ],
    "revenue_concentration": [
        (JAN, 2, 125.0, 1, 0.1, 1.0),
        (FEB, 1, 200.0, 1, 0.2, None),
        (APR, 1, 400.0, 1, 0.3, None),
    ],
    "late_share_by_seller": [
        ("MH", "A", 3, 1, 1 / 3),
        ("KA", "B", 1, 1, 1.0),
        (None, "S006", 1, 0, 0.0),
    ],
    "late_share_by_state": [("MH", 3, 1, 1 / 3), ("KA", 1, 1, 1.0), (None, 1, 0, 0.0)],
    "late_share_by_state_at_purchase": [
        ("KA", JAN, 1, 0, 0.0),
        ("MH", APR, 2, 1, 0.5),
        (None, FEB, 1, 1, 1.0),
    ],
    "late_share_at_usual_promise": [
        ("A", 2, 5.0, 5.75, 0.5, 0.5),
        ("B", 1, 10.0, 12.0, 1.0, 1.0),
    ],
    "overdue_open_orders": [
        ("A", JAN, 1, 0, 0, 0, 0.0),
        ("A", APR, 2, 1, 1, 1, 1.0),
        ("B", FEB, 1, 1, 0, 0, 1.0),
    ],
    "late_products_per_seller": [
        ("A", 1, "P1", 2, 1, 0.5),
        ("B", 1, "P1", 1, 1, 1.0),
        ("B", 2, "P2", 1, 1, 1.0),
    ],
    "scorecard_rollup": [
        *(
            ("state_month", state, month, 1, *metrics)
            for _, state, month, *metrics, _ in SUMMARY
        ),
        ("state", "KA", None, 1, 20, 300.0, 3, 0.15),
        ("state", "MH", None, 1, 10, 400.0, 3, 0.3),
        ("state", None, None, 1, 5, 25.0, 5, 1.0),
        ("month", None, JAN, 2, 15, 125.0, 6, 0.4),
        ("month", None, FEB, 1, 10, 200.0, 2, 0.2),
        ("month", None, APR, 1, 10, 400.0, 3, 0.3),
        ("total", None, None, 2, 35, 725.0, 11, 11 / 35),
    ],
    "deteriorating_sellers": [("A", APR, 0.0, 0.5, 5.0, 1.5)],
    "escalating_sellers": [("A", 1, 2, 0.0, 0.5, 5.0, 1.5, True)],
    "deterioration_streaks": [("A", FEB, APR, 2, 0.1, 0.3, 5.0, 3.0)],
    "rolling_late_rate": [
        ("A", JAN, True, 10, 1, 0.1),
        ("A", FEB, True, 20, 3, 0.15),
        ("A", MAR, False, 20, 3, 0.15),
        ("A", APR, True, 20, 5, 0.25),
        ("B", JAN, True, 5, 5, 1.0),
    ],
    "late_rate_change_point": [("A", FEB, 10, 20, 0.1, 0.25)],
    "order_facts": [
        ("O1", "A", JAN, False, 2, 0, 1, 20.01, 1, 5.0),
        ("O2", "A", APR, True, 2, 1, 0, 300.0, 2, 1.5),
        ("O3", "B", FEB, True, 1, 0, 0, 15.0, 1, None),
        ("O4", "A", APR, False, 0, 0, 1, None, 0, None),
        ("O5", "S006", None, False, 1, 1, 0, 6.0, 0, None),
    ],
    "seller_monthly_statement": [
        ("A", JAN, 1, 2, 0, 20.01, 2.0),
        ("A", APR, 1, 1, 1, None, 0.5),
        ("B", APR, 1, 1, 0, 300.0, 0.0),
        ("B", FEB, 1, 1, 0, 15.0, 2.0),
    ],
    "seller_payment_adjustments": [
        ("A", JAN, JAN, "regular", 10.01, True),
        ("A", FEB, JAN, "adjustment", 10.0, True),
        ("B", MAR, JAN, "adjustment", 15.0, True),
        ("B", APR, JAN, "adjustment", -15.0, False),
        ("B", APR, FEB, "adjustment", 15.0, False),
        ("B", APR, APR, "regular", 300.0, False),
    ],
    "gold_restatements": [
        ("B", JAN, "removed", 1, None, 15.0, None, 1, None, None, None),
        ("B", FEB, "added", None, 1, None, 15.0, None, 1, None, None),
    ],
    "order_change_log order_id version valid_from valid_to changed_columns": [
        ("O1", 1, parse_timestamp("01-11"), parse_timestamp("01-16"), None),
        ("O1", 2, parse_timestamp("01-16"), None, "order_status,delivered_at"),
        ("O2", 1, parse_timestamp("04-17"), None, None),
        ("O3", 1, parse_timestamp("02-02"), parse_timestamp("04-20"), None),
        (
            "O3",
            2,
            parse_timestamp("04-20"),
            None,
            "order_purchase_ts,estimated_delivery_at,delivered_at",
        ),
        ("O4", 1, parse_timestamp("04-02"), None, None),
        ("O5", 1, parse_timestamp("04-02"), None, None),
    ],
    "seller_state_history": [
        ("A", 1, parse_timestamp("01-01"), parse_timestamp("04-01"), "KA"),
        ("A", 2, parse_timestamp("04-01"), None, "MH"),
        ("B", 1, parse_timestamp("03-20"), None, "KA"),
    ],
    "review_scores_by_delay": [
        ("on_time", 0, 1, 0, 0, 0, 0, 1, 5.0),
        ("late", 2, 2, 1, 1, 0, 0, 0, 1.5),
    ],
    "repeat_purchase_after_late": [
        (JAN, False, 1, 1, 1.0),
        (FEB, True, 1, 0, 0.0),
        (APR, False, 1, 0, 0.0),
    ],
    "layer_row_counts table_name row_count": [
        *zip(
            [
                "bronze_sellers",
                "bronze_orders",
                "bronze_order_items",
                "bronze_order_reviews",
            ],
            [3, 8, 9, 5],
        ),
        *zip(
            [
                "silver_sellers",
                "silver_orders",
                "silver_items",
                "silver_rejects",
                "silver_reviews",
            ],
            [3, 5, 7, 2, 5],
        ),
        ("gold_seller_month", 4),
    ],
    "null_audit": [
        ("typed_items", "unit_price", 9, 1),
        ("typed_orders", "delivered_at", 8, 3),
        ("silver_items", "unit_price", 7, 1),
        ("gold_seller_month", "revenue", 4, 2),
    ],
    "dedupe_audit": [(8, 5, 3, 1, 2)],
    "quarantine_audit": [(9, 7, 2, 1, True)],
    "volume_profile": [(None, 1, 1, 1), (JAN, 1, 1, 1), (FEB, 1, 1, 1), (APR, 1, 2, 2)],
    "source_file_lineage feed file_name rows_in rows_kept rows_superseded rows_quarantined": [
        *(("orders", day, 1, 0, 1, 0) for day in ("01-11", "01-16", "02-02")),
        *(("orders", day, 1, 1, 0, 0) for day in ("01-20", "04-17", "04-20")),
        ("orders", "04-02", 2, 2, 0, 0),
        *(("order_items", day, 1, 1, 0, 0) for day in ("01-20", "02-15")),
        ("order_items", "01-10", 2, 1, 0, 1),
        ("order_items", "04-01", 3, 2, 0, 1),
        ("order_items", "04-10", 2, 2, 0, 0),
    ],
    "serving_double_count_audit": [
        (JAN, 3, 2, 1, 25, 15, 175.0, 125.0),
        (FEB, 2, 1, 1, 20, 10, 400.0, 200.0),
        (APR, 1, 1, 0, 10, 10, 400.0, 400.0),
    ],
    "revenue_reconciliation": [(35.01, 337.01, -302.0)],
    "revenue_leakage": [
        ("unknown_seller", 2, 8.0),
        ("unpriced", 1, None),
        ("no_order", 1, -4.0),
        ("no_purchase_time", 1, 6.0),
        ("no_seller_month", 1, 300.0),
        ("counted", 3, 35.01),
    ],
    "orphan_seller_exposure": [
        (" a", 1, 1, 7.0, parse_timestamp("04-01"), parse_timestamp("04-01"), "A"),
        (None, 1, 1, 1.0, parse_timestamp("01-10"), parse_timestamp("01-10"), None),
    ],
    "repeated_line_inflation": [("A", JAN, 2, 1, 10.01)],
    "unpriced_revenue_estimate": [("A", APR, 1, 1, 20.01)],
    "overpriced_line_inflation": [("B", APR, 1, 300.0, 10.01)],
    "implausible_value_report rule checked_rows broken_rows example_order_id": [
        ("delivered_before_purchase", 3, 0, None),
        ("promised_before_purchase", 4, 0, None),
        ("delivered_without_time", 3, 0, None),
        ("no_units", 7, 0, None),
        ("price_not_positive", 6, 0, None),
        ("negative_freight", 7, 0, None),
        ("score_off_scale", 4, 1, "O8"),
        ("reviewed_before_purchase", 4, 0, None),
    ],
    "cast_failure_report": [
        ("orders", "order_purchase_ts", 0, 1, 7, "NA", 1),
        ("orders", "estimated_delivery_at", 1, 0, 7, None, 0),
        ("orders", "delivered_at", 3, 0, 5, None, 0),
        *(
            ("order_items", column, 0, 0, 9, None, 0)
            for column in ("item_no", "quantity", "freight_value")
        ),
        ("order_items", "unit_price", 0, 1, 8, "NA", 1),
        ("order_reviews", "review_score", 0, 1, 4, "five", 1),
        ("order_reviews", "review_ts", 0, 0, 5, None, 0),
    ],
    "repeated_key_report": [
        ("sellers", "A", None, 2, 2, 2),
        ("orders", "O1", None, 3, 2, 3),
        ("orders", "O3", None, 2, 2, 2),
        ("order_items", "O1", "1", 2, 1, 2),
        ("order_reviews", "R3", None, 2, 2, 2),
    ],
    "broken_reference_report": [
        ("item_seller", 9, 1, 1, 1),
        ("order_seller", 5, 0, 1, 1),
        ("item_order", 9, 0, 1, 1),
        ("review_order", 5, 0, 1, 1),
        ("order_item", 5, 0, 0, 0),
    ],
    "feed_arrival_lag": [
        *zip(["orders"] * 4, [1, 5, 66, None], [5, 1, 1, 1], [5 / 7, 6 / 7, 1.0, None]),
        *zip(
            ["order_items"] * 4,
            [-12, 0, 36, None],
            [1, 5, 1, 2],
            [1 / 7, 6 / 7, 1.0, None],
        ),
        ("order_reviews", 1, 5, 1.0),
    ],
    "late_review_correlation": [("A", 3, -1.0)],
    "review_delay_regression": [("MH", 3, 5.0, -2.333333, 0.942308)],
    "seller_revenue_forecast": [("A", 3, 100.0, MAY, 500.0)],
    "smoothed_late_share": [
        ("A", 3, 1, 0.4, 999.0, 400.6 / 1002),
        ("B", 1, 1, 0.4, 999.0, 0.4006),
        ("S006", 1, 0, 0.4, 999.0, 0.3996),
    ],
    "seller_peer_groups": [("A", "A", 2, 1 / 3, 0.5), ("B", "A", 2, 1.0, 0.5)],
}


@pytest.fixture(scope="module")
def rows_of(request, spark, tmp_path_factory):
    archive = write_archive(tmp_path_factory.mktemp("worked_example"), ARCHIVE)

    def run_query(case: str) -> list[tuple]:
        query_name, *columns = case.split()
        rows = QUERIES[query_name](spark, archive).select(columns or "*").collect()
        return [
            tuple(
                float(value) if isinstance(value, Decimal) else value for value in row
            )
            for row in rows
        ]

    yield from precompute_in_parallel(request, run_query)


@pytest.mark.parametrize("case", EXPECTED, ids=lambda case: case.split()[0])
def test_query_returns_expected_rows(rows_of, case):
    assert_same_rows(rows_of(case=case), EXPECTED[case])
