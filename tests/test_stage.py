"""Test the strict CSV parser on synthetic lines built from known valid and invalid field values."""

import random
from datetime import date
from decimal import Decimal

from stallmark.schemas import EXPORT_COLUMNS
from stallmark.serving.stage import records_from_files, records_from_lines
from stallmark.sources.scratch import Scratch
from tests.odd_tables import HEADER
from tests.tables import make_df

BAD = object()
NULLS = {"": None, "NULL": None}
TEXTS = {
    text: text
    for text in [
        "KA",
        " a ",
        "a,b",
        '"',
        'a"b',
        '","',
        "null",
        " NULL",
        "\\",
        "é\U0001f600",
    ]
} | NULLS
INTEGER_CASES = {"7": 7, " -12 ": -12, "+0": 0, "1.0": BAD, "9" * 19: BAD} | NULLS
DOUBLE_CASES = {
    "0.5": 0.5,
    " 1e-3": 0.001,
    "4.": 4.0,
    "-.25": -0.25,
    "NaN": BAD,
    "1,5": BAD,
} | NULLS
DATE_CASES = {
    "2024-02-29": date(2024, 2, 29),
    " 2024-01-01 ": date(2024, 1, 1),
    "2023-02-29": BAD,
} | NULLS
DECIMAL_CASES = {
    "0.125": Decimal("0.13"),
    "-0.125": Decimal("-0.13"),
    "1E2": Decimal(100),
    "1e10": BAD,
} | NULLS
FIELD_CASES = [
    TEXTS,
    TEXTS,
    DATE_CASES,
    INTEGER_CASES,
    DECIMAL_CASES,
    INTEGER_CASES,
    DOUBLE_CASES,
    DOUBLE_CASES,
]


def quote_csv_field(text: str) -> str:
    return '"' + text.replace('"', '""') + '"'


def generate_random_records(count: int = 3000) -> dict[int, tuple[str, list | None]]:
    """Map each line number to a random CSV line and its expected values (None if the line is invalid)."""
    rng, records = random.Random(2), {}
    for line_no in range(2, count):
        field_cases = (FIELD_CASES * 2)[: rng.choice([7, 9, *[8] * 18])]
        fields = [
            rng.choices(
                list(cases), [1 if value is BAD else 3 for value in cases.values()]
            )[0]
            for cases in field_cases
        ]
        values = [cases[text] for cases, text in zip(field_cases, fields)]
        line = ",".join(
            (
                quote_csv_field(text)
                if set(text) & set(',"') or rng.random() < 0.1
                else text
            )
            for text in fields
        )
        records[line_no] = (
            line,
            values if len(values) == len(FIELD_CASES) and BAD not in values else None,
        )
    return records


def parse_records(records_df) -> list:
    rows = records_df.orderBy("line_no").collect()
    return [
        None if row.problem else [row[name] for name in EXPORT_COLUMNS] for row in rows
    ]


def test_line_and_file_readers_both_return_expected_records(spark, tmp_path):
    records = generate_random_records()
    expected = [values for _, values in records.values()]
    assert 0.2 < expected.count(None) / len(expected) < 0.8

    lines = [("a.csv", line_no, line) for line_no, (line, _) in records.items()]
    lines_df = make_df(
        spark, "file_name string, line_no long, line_text string", lines
    ).repartition(3)
    assert parse_records(records_from_lines(lines_df)) == expected

    (tmp_path / "a.csv").write_text("\n".join([HEADER, *(line for *_, line in lines)]))
    assert (
        parse_records(records_from_files(spark, str(tmp_path), Scratch(spark)))
        == expected
    )


def test_long_line_with_many_quotes_is_parsed_without_truncation(spark):
    state = 'a"",' * 200_000
    lines = [
        ("a.csv", 2, f'S1,"{state}",,,,,,'),
        ("a.csv", 3, f'S1,"{state},,,,,,'),
        ("a.csv", 4, '"",' * 200_000),
    ]
    actual = parse_records(
        records_from_lines(
            make_df(spark, "file_name string, line_no long, line_text string", lines)
        )
    )
    assert actual == [["S1", 'a",' * 200_000, *[None] * 6], None, None]


def test_file_with_multiline_fields_is_read_in_parallel(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "2k")
    states = ["KA", "K\nA", "\n", 'K"\r\n"A', '\0"', "K\rA", "long\n" * 100] * 20
    lines = [
        'a "header',
        *(
            f"{quote_csv_field(state)},{quote_csv_field(state)},,,,,,1"
            for state in states
        ),
    ]
    (tmp_path / "a.csv").write_bytes("\r\n".join(lines).encode())
    records_df = records_from_files(session, str(tmp_path), Scratch(session))
    assert parse_records(records_df) == [
        [state, state, *[None] * 5, 1.0] for state in states
    ]
    assert len(records_df.inputFiles()) > 5
