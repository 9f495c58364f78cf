"""An exact Jaccard self-join on word shingles, using a token-group matrix (Li et al., "LES3", 2021).

Similar documents are grouped, and each group stores the union of its tokens. A query's overlap with that union is an
upper bound on its overlap with any member, so a group is scanned only for queries whose bound reaches the threshold.

1. Deduplicate identical sets. Prune sets whose tokens are mostly unique in the corpus, as they cannot match another.
2. Collapse sets that differ only in a few unique tokens, such as pages from one template, into equivalence classes.
   Sort the remaining sets by MinHash and split them into groups of bounded size.
3. Build a matrix with one bit per token and group. Matching sets share one of their rarest few tokens (prefix
   filtering), so only those rows are looked up, and a common passage does not make every group a candidate.
4. For each candidate group, filter the queries by the union bound and verify the rest against the group's members.

Links (matching pairs) are counted in the task that finds them, and only a spanning forest is kept. A large cluster of
distinct near duplicates is therefore spread over many tasks and yields few rows, although counting its links takes
quadratic time. Shingles are identified by 64-bit hashes.
"""

from collections.abc import Iterator
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bit_or,
    ceil,
    collect_list,
    count,
    explode,
    expr,
    flatten,
    size,
    sort_array,
    struct,
)

from stallmark.llm.arrays import (
    change_mask,
    expand_runs,
    search_sorted,
    lists,
    lengths_to_offsets,
    run_sums,
    rebatch_by_text_size,
)
from stallmark.llm.corpus import (
    deduplicate_by_key,
    compute_partition_count,
    prepare_texts,
)
from stallmark.llm.id_filter import split_by_ids, exclude_ids
from stallmark.llm.places import NgramBatch, find_duplicate_candidates, runs_by_document
from stallmark.llm.words import (
    Words,
    hash_ngrams,
    hash_to_partition,
    rehash,
    stable_argsort,
    ngram_positions,
)
from stallmark.operators.components import connected_components
from stallmark.operators.joins import NO_HOT_KEYS, lookup_join
from stallmark.operators.ranking import running_totals
from stallmark.operators.sizes import get_shuffle_partitions
from stallmark.sources.scratch import Scratch, materialize, scratch_scope

SHINGLE_WORDS = 5
THRESHOLD_PERCENT = 75

TOKENS_PER_PARTITION = 1_000_000
TOKENS_PER_GROUP = 65_536

# A set's weight is its token count plus this overhead, which also bounds the number of members per group.
SET_OVERHEAD = 128

# A group's queries are split into buckets of this many times the group's own weight.
QUERY_LOAD = 8

DIGEST_COLUMNS = ["n_shingles", "digest_a", "digest_b"]


def _build_shingle_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes in one flat array, and the count per text."""
    words = Words.split(pc.ascii_lower(texts))
    padding = np.where(
        words.lengths > 0, np.maximum(shingle_words - words.lengths, 0), 0
    )
    padded = np.insert(words.hashes(), np.repeat(np.cumsum(words.lengths), padding), 0)
    positions, rows, _ = ngram_positions(words.lengths + padding, shingle_words)
    shingles = hash_ngrams(padded, shingle_words)[positions]
    order = stable_argsort(shingles)
    is_distinct = np.ones(len(shingles), bool)
    repeats = np.flatnonzero(~change_mask(shingles[order]))
    is_distinct[order[repeats]] = rows[order[repeats]] != rows[order[repeats - 1]]
    return shingles[is_distinct], np.bincount(rows[is_distinct], minlength=len(texts))


def _compute_set_digests(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Compute the size and a 128-bit digest of each document's shingle set."""

    def digest_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            tokens, sizes = _build_shingle_sets(batch["text"], shingle_words)
            sums = [
                run_sums(hashes.view(np.int64), sizes)
                for hashes in (tokens, rehash(tokens))
            ]
            yield pa.record_batch(
                [batch["doc_id"], sizes, *sums], ["doc_id", *DIGEST_COLUMNS]
            )

    return texts.mapInArrow(
        digest_batches, "doc_id long, n_shingles long, digest_a long, digest_b long"
    )


def _count_shared_tokens(
    texts: DataFrame, shingle_words: int, num_partitions: int
) -> DataFrame:
    """Return an upper bound on each document's number of tokens `shared` with others, omitting documents with none."""

    def extract_ngrams(batch: pa.RecordBatch) -> NgramBatch:
        tokens, sizes = _build_shingle_sets(batch["text"], shingle_words)
        rows, positions = expand_runs(sizes)
        return NgramBatch(
            batch["doc_id"].to_numpy()[rows],
            positions,
            tokens,
            hash_to_partition(tokens, num_partitions),
        )

    runs = runs_by_document(
        find_duplicate_candidates(texts, extract_ngrams, num_partitions)
    )
    return runs.selectExpr(
        "doc_id",
        "reduce(runs, 0L, (sum, run) -> sum + run.last - run.first + 1) AS shared",
    )


def _with_tokens(sets: DataFrame, texts: DataFrame, shingle_words: int) -> DataFrame:
    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            tokens, sizes = _build_shingle_sets(batch["text"], shingle_words)
            yield batch.drop_columns("text").append_column(
                "tokens", lists(tokens.view(np.int64), sizes)
            )

    candidate_texts, _ = split_by_ids(texts, sets)
    matched_texts = candidate_texts.join(sets, "doc_id").select(
        "doc_id", "n_shingles", "copies", "text"
    )
    return matched_texts.mapInArrow(
        shingle_batches, "doc_id long, n_shingles long, copies long, tokens array<long>"
    )


def _rank_tokens_by_frequency(sets: DataFrame, percent: int) -> DataFrame:
    """Return the candidate sets, with their shared `tokens` sorted rarest first and the prefix length in `probes`.

    `kind` identifies an equivalence class: its sets match each other and exactly the same other sets, so one can
    represent them all.
    """
    postings = sets.select(
        "doc_id", "n_shingles", "copies", explode("tokens").alias("token")
    )
    frequencies = materialize(postings.groupBy("token").count().filter("count > 1"))
    shared = lookup_join(postings, frequencies, ["token"]).repartition(
        get_shuffle_partitions(sets), "doc_id"
    )
    rarest_first = sort_array(collect_list(struct("count", "token")))["token"]
    ranked = shared.groupBy("doc_id", "n_shingles", "copies").agg(
        rarest_first.alias("tokens")
    )
    ranked = ranked.selectExpr(
        "*", f"int(size(tokens) - ({percent} * n_shingles + 99) div 100 + 1) AS probes"
    )
    matches_within_class = (
        f"{100 + percent}L * size(tokens) >= {2 * percent} * n_shingles"
    )
    class_key = f"if({matches_within_class}, array(n_shingles, xxhash64(tokens), xxhash64(1, tokens)), array(doc_id))"
    return ranked.filter("probes > 0").withColumn("kind", expr(class_key))


def _summarize_equivalence_classes(ranked: DataFrame) -> DataFrame:
    """Return the minimum `doc_id`, total `copies`, `weight` and MinHash `signature` of each equivalence class."""
    return ranked.groupBy("kind").agg(
        F.min("doc_id").alias("doc_id"),
        F.sum("copies").alias("copies"),
        F.min(size("tokens") + SET_OVERHEAD).alias("weight"),
        # Exclude the rare tokens from the MinHash, as they come from edits specific to one copy.
        expr("min(array_min(slice(tokens, probes, size(tokens)))) AS signature"),
    )


def _assign_groups(
    ranked: DataFrame, classes: DataFrame, tokens_per_group: int
) -> DataFrame:
    """Return each equivalence class's representative set, with the class's total `copies` and its `group`."""
    cumulative = running_totals(
        classes.drop("kind"), [], ["signature", "doc_id"], "weight"
    )
    # Assign by midpoint, so that a set far larger than the group size gets a group of its own.
    group_expr = f"(weight_before + weight div 2) div {tokens_per_group} AS group"
    return ranked.drop("kind", "copies").join(
        cumulative.selectExpr("doc_id", "copies", "weight", group_expr), "doc_id"
    )


def _find_candidate_groups(members: DataFrame) -> DataFrame:
    """Find each set's candidate groups: its own and later ones that share a probe token. A cell is a 64-group bitmask."""
    probes = members.selectExpr(
        "doc_id", "weight", "group AS own", "explode(slice(tokens, 1, probes)) AS token"
    )
    cells = probes.selectExpr(
        "token", "own div 64 AS cell", "shiftleft(1L, int(own % 64)) AS bits"
    )
    matrix = cells.groupBy("token", "cell").agg(bit_or("bits").alias("bits"))
    matches = probes.join(matrix, "token").filter("cell >= own div 64")
    merged = matches.groupBy("doc_id", "weight", "own", "cell").agg(
        bit_or("bits").alias("bits")
    )
    groups_expr = "filter(sequence(64 * cell, 64 * cell + 63), group -> group >= own AND getbit(bits, int(group % 64)) = 1)"
    return merged.selectExpr("doc_id", "weight", f"explode({groups_expr}) AS group")


def _build_group_index(members: DataFrame) -> DataFrame:
    """Return one row per group, with the sorted `union` of its tokens and its `members`."""
    member_list = collect_list(
        struct("doc_id", "n_shingles", "copies", "tokens")
    ).alias("members")
    union = sort_array(array_distinct(flatten("members.tokens")))
    return members.groupBy("group").agg(member_list).withColumn("union", union)


class _GroupIndex:
    """A task-local index of one group. Member tokens are indexed lazily, once a query passes the bound check."""

    def __init__(self, row: pa.Table):
        self.union = row["union"][0].values.to_numpy()
        self.members = row["members"][0].values
        self.ids, self.sizes, self.copies = (
            self.members.field(name).to_numpy()
            for name in ("doc_id", "n_shingles", "copies")
        )

    @cached_property
    def holders(self) -> np.ndarray:
        """A boolean token-by-member matrix marking which members contain each token of the union."""
        tokens = self.members.field("tokens")
        incidence = np.zeros((len(self.union), len(self.ids)), bool)
        incidence[
            np.searchsorted(self.union, tokens.flatten().to_numpy()),
            tokens.value_parent_indices(),
        ] = True
        return incidence


def _compute_group_links(queries: pa.Table, stored: pa.Table, percent: int) -> pa.Table:
    """Return partial `links` counts per set, and (`doc_id`, `other`) edges that form a spanning forest of the links."""
    group = _GroupIndex(stored)
    ids, sizes, copies, is_member = (
        queries[name].to_numpy()
        for name in ("doc_id", "n_shingles", "copies", "at_home")
    )
    positions, in_union = search_sorted(
        group.union, pc.list_flatten(queries["tokens"]).to_numpy()
    )
    upper_bounds = run_sums(
        in_union, pc.list_value_length(queries["tokens"]).to_numpy()
    )
    positions = positions[in_union]
    offsets = lengths_to_offsets(upper_bounds)
    is_candidate = 100 * np.minimum(
        upper_bounds, group.sizes.max()
    ) >= percent * np.maximum(sizes, group.sizes.min())

    rows = []
    roots = group.ids.copy()
    member_links = np.zeros(len(group.ids), np.int64)
    for query in np.flatnonzero(is_candidate):
        overlaps = group.holders[positions[offsets[query] : offsets[query + 1]]].sum(
            axis=0, dtype=np.int32
        )
        is_linked = np.int64(100 + percent) * overlaps >= percent * (
            sizes[query] + group.sizes
        )
        if is_member[query]:
            is_linked &= group.ids < ids[query]
        if is_linked.any():
            member_links[is_linked] += copies[query]
            root, *other_roots = np.unique(roots[is_linked])
            rows.append((ids[query], root, group.copies[is_linked].sum()))
            for other_root in other_roots:
                rows.append((ids[query], other_root, 0))
                roots[roots == other_root] = root
    member_rows = np.column_stack([group.ids, group.ids, member_links])[
        member_links > 0
    ]
    return pa.table(
        list(np.vstack([*rows, member_rows]).T), ["doc_id", "other", "links"]
    )


def _probe_groups(members: DataFrame, percent: int, tokens_per_group: int) -> DataFrame:
    """Cogroup each group with its queries to compute links. Hot groups are replicated and their queries salted by hash."""
    candidates = materialize(_find_candidate_groups(members))
    bucket_counts = candidates.groupBy("group").agg(
        ceil(F.sum("weight") / (QUERY_LOAD * tokens_per_group)).alias("lots")
    )
    salted = candidates.join(bucket_counts, "group").selectExpr(
        "doc_id", "group", "pmod(xxhash64(doc_id), lots) AS lot"
    )
    queries = salted.join(
        members.withColumnRenamed("group", "own"), "doc_id"
    ).selectExpr(
        "group AS asked",
        "lot",
        "doc_id",
        "n_shingles",
        "copies",
        "tokens",
        "own = group AS at_home",
    )
    groups = (
        _build_group_index(members)
        .join(bucket_counts, "group")
        .selectExpr("*", "explode(sequence(0, lots - 1)) AS copy")
    )
    # An explicit partition count stops Spark from coalescing partitions that are small but expensive to process.
    num_partitions = get_shuffle_partitions(members)
    query_side = queries.repartition(num_partitions, "asked", "lot").groupBy(
        "asked", "lot"
    )
    index_side = (
        materialize(groups)
        .repartition(num_partitions, "group", "copy")
        .groupBy("group", "copy")
    )
    return query_side.cogroup(index_side).applyInArrow(
        partial(_compute_group_links, percent=percent),
        "doc_id long, other long, links long",
    )


def _cluster_similar_sets(
    sets: DataFrame, percent: int, tokens_per_group: int
) -> DataFrame:
    """Return the connected `component` and number of `links` for each `set_id` that may match another set."""
    ranked = materialize(_rank_tokens_by_frequency(sets, percent))
    classes = materialize(_summarize_equivalence_classes(ranked))
    members = materialize(_assign_groups(ranked, classes, tokens_per_group))
    links = materialize(_probe_groups(members, percent, tokens_per_group))
    components = connected_components(links, "doc_id", "other").withColumnRenamed(
        "node", "doc_id"
    )
    link_counts = links.groupBy("doc_id").agg(F.sum("links").alias("links"))
    clustered = classes.join(components, "doc_id", "left").join(
        link_counts, "doc_id", "left"
    )
    clustered = clustered.selectExpr(
        "kind",
        "nvl(component, doc_id) AS component",
        "copies - 1 + nvl(links, 0) AS links",
    )
    return lookup_join(
        ranked.selectExpr("doc_id AS set_id", "kind"),
        materialize(clustered),
        ["kind"],
        hot=NO_HOT_KEYS,
    )


def find_near_duplicates(
    docs: DataFrame,
    percent: int = THRESHOLD_PERCENT,
    shingle_words: int = SHINGLE_WORDS,
    tokens_per_group: int = TOKENS_PER_GROUP,
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least `percent` (inclusive).

    Returns one row per document: `doc_id`, `n_shingles`, `component_id` (the smallest id in its connected component,
    or its own if it has no links) and `n_links` (the number of other documents it is directly linked to).

    Text is split on ASCII whitespace, and A to Z are lowercased. A text shorter than one shingle counts as one shingle.
    Null, empty or blank texts have no shingles and no links, and long texts are not truncated. See `corpus` for how
    rows map to documents. Other columns are ignored, and empty input returns no rows. The group size does not affect
    the result.
    """
    if not 0 < percent <= 100:
        raise ValueError("the threshold must be above 0 and at most 100 percent")
    texts = prepare_texts(docs)
    result = Scratch(docs.sparkSession, "near_duplicates")
    with scratch_scope():
        digests = materialize(_compute_set_digests(texts, shingle_words))
        sets = materialize(
            digests.groupBy(DIGEST_COLUMNS).agg(
                F.min("doc_id").alias("set_id"), count("*").alias("copies")
            )
        )
        num_partitions = compute_partition_count(
            texts,
            digests.agg(F.sum("n_shingles")).first()[0] or 0,
            TOKENS_PER_PARTITION,
        )
        shared_counts = materialize(
            _count_shared_tokens(texts, shingle_words, num_partitions)
        )
        candidates = sets.withColumnRenamed("set_id", "doc_id").join(
            shared_counts, "doc_id"
        )
        candidates = candidates.filter(
            f"100 * shared >= {percent} * n_shingles"
        ).select("doc_id", "n_shingles", "copies")
        shingled = materialize(
            _with_tokens(materialize(candidates), texts, shingle_words)
        )
        clustered = _cluster_similar_sets(shingled, percent, tokens_per_group).drop(
            "kind"
        )
        set_components = sets.filter("n_shingles > 0").join(clustered, "set_id", "left")
        return result.store(
            lookup_join(
                digests, materialize(set_components), DIGEST_COLUMNS, "left"
            ).selectExpr(
                "doc_id",
                "n_shingles",
                "coalesce(component, set_id, doc_id) AS component_id",
                "coalesce(links, copies - 1, 0) AS n_links",
            )
        )


def drop_near_duplicates(
    docs: DataFrame, percent: int = THRESHOLD_PERCENT
) -> DataFrame:
    """Keep the document with the smallest id in each `find_near_duplicates` component, preserving all columns."""
    docs = deduplicate_by_key(docs)
    duplicate_ids = (
        find_near_duplicates(docs, percent)
        .filter("component_id < doc_id")
        .select("doc_id")
    )
    return exclude_ids(docs, duplicate_ids)
