"""Test sketches against the full shingle sets they sample."""

import pytest
from pyspark.sql.functions import lit

from stallmark.llm import fingerprints as fp
from tests.compare import get_physical_plan
from tests.llm.samples import (
    replace_random_words,
    make_messy_documents,
    assign_doc_ids,
    prose,
    split_words,
)
from tests.tables import make_df


def shingles(text: str | None) -> set[tuple]:
    words = split_words((text or "").lower())
    return (
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def measure_pairs(spark, pairs: list[tuple], sketch_fn) -> list:
    sketched = make_df(spark, "a string, b string", pairs).withColumns(
        {name: fp.sketch(name) for name in "ab"}
    )
    return [row[0] for row in sketched.select(sketch_fn("a", "b")).collect()]


def test_sketch_contains_all_hashes_below_threshold(spark):
    docs = make_messy_documents(
        spark, assign_doc_ids([prose(1, 300), "la " * 50, prose("long", 50_000)])
    )
    sketched = fp.with_sketch(fp.with_sketch(docs), name="everything", scale=1)
    rows = sketched.withColumn(
        "reread", fp.deserialize_sketch(fp.serialize_sketch("sketch"))
    ).collect()
    assert len(rows) == docs.count() and "Python" not in get_physical_plan(sketched)
    for row in rows:
        assert len(row.everything) == len(
            shingles(row.text)
        ) and row.everything == sorted(row.everything)
        assert (
            row.sketch
            == row.reread
            == (
                [value for value in row.everything if value < 2**60]
                or row.everything[:1]
            )
        )


def test_resemblance_approximates_jaccard_similarity(spark):
    text = prose(1, 4000)
    pairs = [
        (text, replace_random_words(text, 0, num_edits))
        for num_edits in (0, 50, 300, 2000)
    ]
    expected = [
        len(shingles(a) & shingles(b)) / len(shingles(a) | shingles(b))
        for a, b in pairs
    ]
    assert measure_pairs(spark, pairs, fp.resemblance) == pytest.approx(
        expected, abs=0.06
    )


def test_short_and_empty_texts_match_only_if_equal_after_normalization(spark):
    pairs = [
        (None, " "),
        ("Two  words", "two\nwords"),
        ("two words", "other words"),
        ("", "one"),
    ]
    assert measure_pairs(spark, pairs, fp.resemblance) == [1, 1, 0, 0]


def test_containment_detects_paragraph_in_long_document(spark):
    paragraph = prose("paragraph", 800)
    unrelated = prose("other", 800)
    book = f"{prose(1, 30_000)} {paragraph} {prose(2, 30_000)}"
    pairs = [
        (paragraph, book),
        (unrelated, book),
        (f"{paragraph} {unrelated}", book),
        (book, paragraph),
        ("", book),
    ]
    assert measure_pairs(spark, pairs, fp.containment) == pytest.approx(
        [1, 0, 0.5, 0.013, None], abs=0.08
    )


def test_merged_sketches_equal_sketch_of_full_text(spark):
    words = split_words(prose(1, 2000))
    halves = (" ".join(words[:1004]), " ".join(words[1000:]))
    full_text = " ".join(words)
    sketch = fp.sketch(lit(full_text))
    expected, estimated_count = (
        spark.range(1).select(sketch, fp.estimate_shingle_count(sketch)).first()
    )
    grouped = fp.merge_sketches_by_key(
        fp.with_sketch(make_df(spark, "source int, text string", zip((1, 1), halves))),
        ["source"],
    )
    assert (
        measure_pairs(spark, [halves], fp.merge)
        == [expected]
        == [sorted(row.hash for row in grouped.collect())]
    )
    assert estimated_count == pytest.approx(2000, rel=0.2)
