"""Test operators against brute-force results on skewed data, where one key has a third of the rows."""

import random
import statistics
from collections import defaultdict
from datetime import datetime, timedelta
from itertools import groupby

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from stallmark.operators.components import connected_components
from stallmark.operators.id_ranges import build_id_range_filter
from stallmark.operators.joins import asof_join, lookup_join, tiled_join
from stallmark.operators.ranking import medians, running_totals, with_rank
from stallmark.operators.sizes import fits_broadcast, materialize_if_large
from stallmark.operators.skew import find_hot_keys
from stallmark.operators.upsert import upsert
from stallmark.operators.versions import build_scd2_history
from tests.compare import assert_same_rows
from tests.tables import make_df


@pytest.fixture
def dice() -> random.Random:
    return random.Random(3)


def random_skewed_key(dice: random.Random) -> int | None:
    return dice.choice([0, 0, 0, None, None, *(dice.randrange(60) for _ in range(4))])


def random_timestamp(dice: random.Random) -> datetime:
    return datetime(2025, 1, 1) + timedelta(
        hours=dice.randrange(12), seconds=20 * dice.randrange(6)
    )


def largest_task_share(df: DataFrame) -> float:
    counts = [
        row["count"]
        for row in df.select(spark_partition_id().alias("id"))
        .groupBy("id")
        .count()
        .collect()
    ]
    return max(counts) / sum(counts)


@pytest.mark.parametrize("nulls_match", [False, True])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_standard_join(cluster, dice, how, nulls_match):
    facts = [(random_skewed_key(dice), dice.randrange(3)) for _ in range(300)]
    names = {key: f"name {key}" for key in [None, *range(0, 60, 2)]}
    matched = [
        fact
        for fact in facts
        if fact[0] in names and (nulls_match or fact[0] is not None)
    ]
    unmatched = [fact for fact in facts if fact not in matched]
    enriched = [(*fact, names[fact[0]]) for fact in matched]
    expected = {
        "inner": enriched,
        "left": enriched + [(*f, None) for f in unmatched],
        "left_semi": matched,
        "left_anti": unmatched,
    }
    dimension = make_df(
        cluster, "key int, name string", [*names.items()] * (2 if "_" in how else 1)
    )
    joined = lookup_join(
        make_df(cluster, "key int, value int", facts),
        dimension,
        ["key"],
        how,
        nulls_match=nulls_match,
    )
    assert_same_rows(joined, expected[how])


def test_lookup_join_distributes_duplicate_rows_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    facts = session.range(0, 300_000, 1, 8).selectExpr("if(id % 3 = 0, 0, id) AS id")
    assert largest_task_share(facts.join(session.range(300_000), "id")) > 1 / 3
    assert (
        largest_task_share(lookup_join(facts, session.range(300_000), ["id"])) < 1 / 8
    )


def test_lookup_join_rejects_mismatched_key_types(cluster):
    with pytest.raises(TypeError):
        lookup_join(make_df(cluster, "id int", [(1,)] * 9), cluster.range(3), ["id"])


def test_find_hot_keys_returns_only_skewed_keys(cluster):
    assert (
        find_hot_keys(cluster.range(10_000).selectExpr("id % 100 AS key"), ["key"])
        == []
    )
    assert (
        len(
            find_hot_keys(
                cluster.range(10_000).selectExpr(
                    "if(id % 3 = 0, NULL, id % 100) AS key"
                ),
                ["key"],
            )
        )
        == 1
    )


def test_size_threshold_controls_broadcast_and_materialization(spark, cluster):
    assert fits_broadcast(spark.range(10))
    assert not fits_broadcast(spark.range(10**10))
    assert not fits_broadcast(cluster.range(10))
    assert not materialize_if_large(spark.range(10)).inputFiles()
    assert materialize_if_large(cluster.range(10)).inputFiles()


def test_tiled_join_finds_each_match_once(cluster, dice):
    left, right = (
        [(random_skewed_key(dice), row_id) for row_id in range(size)]
        for size in (120, 60)
    )
    joined = tiled_join(
        make_df(cluster, "key int, a int", left),
        make_df(cluster, "key int, b int", right),
        ["key"],
        2,
    )
    assert_same_rows(
        joined,
        [
            (key, a, b)
            for key, a in left
            for right_key, b in right
            if key is not None and key == right_key
        ],
    )


def test_tiled_join_distributes_hot_key_across_partitions(spark):
    left, right = (
        spark.range(400).selectExpr("0 AS key", f"id AS {name}") for name in "ab"
    )
    assert largest_task_share(tiled_join(left, right, ["key"], tile_rows=50)) < 1 / 4


def test_asof_join_returns_latest_value_even_if_null(cluster, dice):
    history = {
        (random_skewed_key(dice), random_timestamp(dice)): dice.choice(["a", "b", None])
        for _ in range(40)
    }
    events = [(random_skewed_key(dice), random_timestamp(dice)) for _ in range(300)]

    def get_state_as_of(key, event_time):
        change_times = [
            ts
            for history_key, ts in history
            if key is not None and history_key == key and ts <= event_time
        ]
        return history[key, max(change_times)] if change_times else None

    changes = make_df(
        cluster,
        "key int, at timestamp_ntz, state string",
        [(*k, v) for k, v in history.items()],
    )
    joined = asof_join(
        make_df(cluster, "key int, at timestamp_ntz", events),
        changes,
        "key",
        "at",
        "state",
    )
    assert_same_rows(joined, [(*event, get_state_as_of(*event)) for event in events])


@pytest.fixture
def amounts(dice) -> list[tuple]:
    values = [None, 0.0, -0.0, 7.5, 7.5, 7.51, -3.0, 1e15]
    return [
        (dice.choice("aaabc"), n, dice.choice([*values, dice.uniform(-50, 50)]))
        for n in range(301)
    ]


def test_with_rank_leaves_gaps_after_ties_and_ranks_nulls_last(cluster, amounts):
    def compute_rank(group, amount):
        group_amounts = [
            other
            for row_group, _, other in amounts
            if row_group == group and other is not None
        ]
        return 1 + sum(amount is None or other > amount for other in group_amounts)

    ranked = with_rank(
        make_df(cluster, "g string, n int, amount double", amounts),
        ["g"],
        "amount",
        "rank",
    )
    assert_same_rows(
        ranked.select("n", "rank"),
        [(n, compute_rank(group, amount)) for group, n, amount in amounts],
    )


def test_medians_are_exact(cluster, amounts):
    amounts += [
        ("even", 0, 1.0),
        ("even", 0, 2.0),
        ("single", 0, 4.0),
        ("none", 0, None),
    ]
    amounts_by_group = defaultdict(list)
    for group, _, amount in (row for row in amounts if row[2] is not None):
        amounts_by_group[group].append(amount)
    actual = medians(
        make_df(cluster, "g string, n int, amount double", amounts),
        ["g"],
        "amount",
        "median",
    )
    assert_same_rows(
        actual,
        [
            (group, statistics.median(values))
            for group, values in amounts_by_group.items()
        ],
    )


def test_running_totals_accumulate_across_partitions(cluster, dice):
    rows = [(dice.choice("aaabc"), n, dice.randrange(9)) for n in range(200)]
    expected = [
        (
            n,
            sum(w for g, m, w in rows if g == group and m < n),
            sum(w for g, _, w in rows if g == group),
        )
        for group, n, _ in rows
    ]
    totals = running_totals(
        make_df(cluster, "g string, n int, w long", rows), ["g"], ["n"], "w"
    )
    assert_same_rows(totals.select("n", "weight_before", "weight_total"), expected)


def test_scd2_history_collapses_only_consecutive_duplicates(cluster, dice):
    rows = [
        (
            random_skewed_key(dice) or 0,
            random_timestamp(dice),
            n,
            dice.choice(["a", "a", "b", None]),
        )
        for n in range(300)
    ]
    first_states = {(key, ts): state for key, ts, _, state in reversed(rows)}
    expected = []
    for key, key_times in groupby(sorted(first_states), lambda key_time: key_time[0]):
        runs = [
            (next(run)[1], state) for state, run in groupby(key_times, first_states.get)
        ]
        end_times = [start for start, _ in runs[1:]] + [None]
        expected += [
            (key, version, *run, end)
            for version, (run, end) in enumerate(zip(runs, end_times), start=1)
        ]
    events_df = make_df(cluster, "key int, at timestamp_ntz, n int, state string", rows)
    history = build_scd2_history(events_df, ["key"], "at", ["state"], ["n"])
    assert_same_rows(
        history.select("key", "version", "valid_from", "current.state", "valid_to"),
        expected,
    )


def test_upsert_overwrites_with_null_and_never_matches_null_keys(spark):
    schema = "key string, state string, value int"
    target = make_df(
        spark,
        schema,
        [("a", "old", 1), ("b", None, 2), ("c", "old", 3), (None, "old", 4)],
    )
    source = make_df(
        spark,
        schema,
        [("a", "new", None), ("b", "new", 5), ("d", None, None), (None, "new", 6)],
    )
    assert_same_rows(
        upsert(target, source, ["key"], ["value"]),
        [
            ("a", "old", None, "updated"),
            ("b", None, 5, "updated"),
            ("c", "old", 3, "kept"),
            ("d", None, None, "inserted"),
            (None, "old", 4, "kept"),
            (None, "new", 6, "inserted"),
        ],
    )


def test_connected_components_handles_long_chains_and_star_graphs(cluster, dice):
    chain = dice.sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((300, leaf) for leaf in range(200, 260)),
        (500, 500),
        (401, 400),
        (400, 401),
    ]
    components = [range(100), [*range(200, 260), 300], [400, 401]]
    actual = connected_components(make_df(cluster, "a int, b int", edges), "a", "b")
    assert_same_rows(
        actual,
        [(node, component[0]) for component in components for node in component[1:]],
    )


def test_id_range_filter_matches_all_targets_with_few_false_positives(spark):
    def format_ids(numbers) -> list[str]:
        return [f"O{number:06d}" for number in numbers]

    edge_case_ids = [
        None,
        "",
        "o7",
        "O000002 ",
        "O" + "9" * 60,
        "Sé",
        "S\U0001f600",
        "S￮",
    ]
    df = make_df(spark, "id string", zip([*format_ids(range(100_000)), *edge_case_ids]))
    daily_ids = [*format_ids([5, 40_000, *range(99_000, 100_000)]), *edge_case_ids]
    for target_ids, max_matches in (
        ([], 0),
        (daily_ids, 1020),
        (format_ids(range(0, 100_000, 7)), 10**6),
    ):
        matched_ids = {
            row.id
            for row in df.filter(
                build_id_range_filter(
                    make_df(spark, "id string", zip(target_ids)), "id"
                )
            ).collect()
        }
        assert matched_ids >= set(target_ids) and len(matched_ids) <= max_matches
