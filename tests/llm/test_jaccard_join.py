"""Test the Jaccard similarity join against a brute-force comparison of all pairs."""

from itertools import combinations

import pytest

from stallmark.llm.jaccard_join import drop_near_duplicates, find_near_duplicates
from tests.compare import assert_same_rows
from tests.llm.samples import (
    replace_random_words,
    make_messy_documents,
    assign_doc_ids,
    prose,
    split_words,
)


def shingles(text: str | None) -> set[tuple]:
    words = [word.encode().lower() for word in split_words(text)]
    return (
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def brute_force_jaccard_join(
    texts: dict[int, str | None], percent: int = 75
) -> list[tuple]:
    shingle_sets = {doc_id: shingles(text) for doc_id, text in texts.items()}
    components = {doc_id: {doc_id} for doc_id in texts}
    degrees = dict.fromkeys(texts, 0)
    for (left_id, left_shingles), (right_id, right_shingles) in combinations(
        shingle_sets.items(), 2
    ):
        overlap = len(left_shingles & right_shingles)
        if overlap and 100 * overlap >= percent * (
            len(left_shingles) + len(right_shingles) - overlap
        ):
            degrees[left_id] += 1
            degrees[right_id] += 1
            components.update(
                dict.fromkeys(
                    merged := components[left_id] | components[right_id], merged
                )
            )
    return [
        (doc_id, len(shingle_sets[doc_id]), min(components[doc_id]), degrees[doc_id])
        for doc_id in texts
    ]


def make_shingle_text(prefix: str, start: int, shingle_count: int) -> str:
    return " ".join(f"{prefix}{i}" for i in range(start, start + shingle_count + 4))


@pytest.mark.parametrize("percent, tokens_per_group", [(75, 300), (40, 65_536)])
def test_find_near_duplicates_matches_brute_force(cluster, percent, tokens_per_group):
    original = prose("original", 120)
    passage = prose("passage", 70)
    book = prose("book", 20_000)
    variants = [
        replace_random_words(original, seed, seed % 5) for seed in range(120)
    ] + [original.upper()]
    chain = [make_shingle_text("chain", 10 * step, 100) for step in range(12)]
    boundary = [
        make_shingle_text("tie", 0, 75),
        make_shingle_text("tie", 0, 100),
        make_shingle_text("miss", 0, 74),
        make_shingle_text("miss", 0, 100),
    ]
    shared_prefix = [f"{passage} {prose(seed, seed)}" for seed in range(40)]
    pages = [
        f"{prose('page', 60)} {make_shingle_text(f'{suffix_size}-{page}-', 0, suffix_size)}"
        for suffix_size in (-4, 1, 12)
        for page in range(4)
    ]
    near_misses = [
        f"{prose('apart', 60)} {make_shingle_text(f'{page}+', 0, 12)}"
        for page in range(3)
    ]
    texts = assign_doc_ids(
        [
            *variants,
            *chain,
            *boundary,
            *shared_prefix,
            *pages,
            *near_misses,
            book,
            replace_random_words(book, 0, 100),
            "",
            None,
        ]
    )
    actual = find_near_duplicates(
        make_messy_documents(cluster, texts), percent, tokens_per_group=tokens_per_group
    )
    assert_same_rows(actual, brute_force_jaccard_join(texts, percent))


def test_drop_near_duplicates_keeps_one_document_per_group_and_preserves_columns(spark):
    texts = {
        5: prose(1, 99),
        3: replace_random_words(prose(1, 99), 0, 1),
        4: prose(2, 99),
        6: "",
        7: "",
        8: None,
    }
    docs = make_messy_documents(spark, texts)
    deduped = drop_near_duplicates(docs)
    assert deduped.columns == docs.columns and sorted(
        row.doc_id for row in deduped.collect()
    ) == [3, 4, 6, 7, 8]
