"""Tests for column expressions. The unparseable strings are synthetic."""

import hashlib
import random
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql.functions import col
from pyspark.sql.types import BooleanType, DataType

from stallmark.functions.money import line_revenue
from stallmark.functions.parsing import parse
from stallmark.functions.text import padded_id, row_hash, normalize_id
from stallmark.functions.times import seconds_between, utc_literal
from tests.tables import make_df

PARSEABLE_VALUES = {
    "int": {
        "7": 7,
        "-0": 0,
        "+12": 12,
        " 007\t": 7,
        "\n5\r": 5,
        "2147483647": 2**31 - 1,
        "-2147483648": -(2**31),
    },
    "double": {
        "12.50": 12.5,
        "-.5": -0.5,
        "5.": 5.0,
        " 1E3 ": 1000.0,
        "1e-999": 0.0,
        "0" * 400 + "1": 1.0,
    },
    "decimal(12,2)": {
        "1.005": Decimal("1.01"),
        " -1.005 ": Decimal("-1.01"),
        "25e-1": Decimal("2.50"),
        "1e-999999999": Decimal(0),
        "9999999999.994": Decimal("9999999999.99"),
    },
    "date": {"2024-02-29": date(2024, 2, 29), " 2024-01-01 ": date(2024, 1, 1)},
    "timestamp_ntz": {
        "2025-03-04": datetime(2025, 3, 4),
        " 2025-03-04 17:05:09\n": datetime(2025, 3, 4, 17, 5, 9),
        "2025-03-09T02:30:00.125Z": datetime(2025, 3, 9, 2, 30, 0, 125000),
        "2025-04-01T02:00:00+05:30": datetime(2025, 3, 31, 20, 30),
        "2025-03-31 23:00:00-0200": datetime(2025, 4, 1, 1),
    },
}
UNPARSEABLE_VALUES = {
    "int": [
        "two",
        "1.0",
        "1e1",
        "2147483648",
        "-",
        ":",
        "/",
        "٣",
        "1 ",
        "\x015",
        "1 2",
    ],
    "double": [
        "NA",
        "NaN",
        "Infinity",
        "inf",
        "12,50",
        "12f",
        "0x1p3",
        "1e999",
        "9" * 400,
        ".",
        "1e",
    ],
    "decimal(12,2)": ["9999999999.995", "1e999999999", "NaN", "1,5"],
    "date": ["2023-02-29", "2024-1-1", "2024-01-01 00:00:00", "2024"],
    "timestamp_ntz": [
        "pending",
        "now",
        "17/03/2025 09:40",
        "2025-02-30",
        "2025-03-04 25:00:00",
        "2020",
        "17:05:09",
    ],
}


@pytest.mark.parametrize("kind", PARSEABLE_VALUES)
def test_parse_casts_valid_strings_and_returns_null_otherwise(spark, kind):
    expected = PARSEABLE_VALUES[kind] | dict.fromkeys(
        [*UNPARSEABLE_VALUES[kind], "", " ", None]
    )
    df = make_df(spark, "text string", [(text,) for text in expected]).repartition(2)
    assert (
        dict(df.select("text", parse("text", DataType.fromDDL(kind))).collect())
        == expected
    )


def test_parse_rejects_unsupported_type(spark):
    with pytest.raises(TypeError, match="boolean"):
        parse("text", BooleanType())


@pytest.mark.parametrize("partitions", [1, 7])
def test_revenue_matches_decimal_arithmetic(spark, partitions):
    rng = random.Random(1)
    lines = [
        (
            rng.randrange(400),
            rng.choice([1, 3, -2, 50_000]),
            Decimal(rng.randrange(10**7)) / rng.choice([100, 200]),
        )
        for _ in range(2000)
    ]
    exact = {}
    for seller, quantity, price in lines:
        exact[seller] = exact.get(seller, 0) + quantity * price
    df = make_df(
        spark,
        "seller int, quantity int, unit_price double",
        [(s, q, float(p)) for s, q, p in lines],
    )
    revenue = dict(
        df.repartition(partitions).groupBy("seller").agg(line_revenue()).collect()
    )
    assert revenue == {
        seller: float(total.quantize(Decimal("0.01"), ROUND_HALF_UP))
        for seller, total in exact.items()
    }


def test_revenue_is_null_without_priced_lines(spark):
    df = make_df(spark, "quantity int, unit_price double", [(None, 1.0), (2, None)])
    assert df.agg(line_revenue()).first()[0] is None


def test_row_hash_skips_missing_values(spark):
    df = make_df(
        spark, "a string, `b.c` string", [("x ", "é"), ("", "y"), (None, None)]
    )
    digests = [hashlib.sha256(text.encode()).hexdigest() for text in ("x |é", "y", "")]
    assert [row[0] for row in df.select(row_hash(df.columns)).collect()] == digests


def test_ids_are_padded_but_never_truncated(spark):
    df = make_df(spark, "n long", [(0,), (999,), (1000,)])
    assert [row[0] for row in df.select(padded_id("S", col("n"), 3)).collect()] == [
        "S000",
        "S999",
        "S1000",
    ]


def test_normalize_id_only_trims_spaces_and_uppercases_ascii(spark):
    assert (
        make_df(spark, "id string", [("  s0é1\t ",)])
        .select(normalize_id("id"))
        .first()[0]
        == "S0é1\t"
    )


def test_seconds_between_ignores_session_dst_transition(spark):
    timestamps = {
        "start": utc_literal("2025-03-08 12:00"),
        "end": utc_literal("2025-03-09T14:00+02:00"),
    }
    assert (
        spark.range(1)
        .withColumns(timestamps)
        .select(seconds_between("start", "end"))
        .first()[0]
        == 86_400
    )
