"""Turning messages that quote each other, such as mail or forum posts, into chat conversations.

Only built-in functions are used.

1. The `>` marks before a line give its quote level. Lines of one level are joined and cut into sentences, so it
   does not matter how a quotation was wrapped or which sentences it picks.
2. Each such passage is normalised and hashed. The rarest passages of a quote level lead to the earlier messages
   that may be its source, and each of those is scored against the whole level.
3. A message replies to the one whose own words hold most of its nearest quote level.
4. Chains of replies become conversations, which hold each message's own words only.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_remove,
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    desc_nulls_last,
    explode,
    expr,
    flatten,
    format_string,
    get,
    greatest,
    inline,
    length,
    lit,
    lower,
    min_by,
    regexp_extract,
    regexp_replace,
    sort_array,
    struct,
    substr,
    substring_index,
    transform,
    translate,
    when,
    xxhash64,
)

from stallmark.functions.times import to_utc
from stallmark.llm.corpus import deduplicate_by_key, null_to_empty
from stallmark.operators.joins import asof_join, lookup_join, tiled_join
from stallmark.operators.rows import keep_first, union_by_name
from stallmark.operators.skew import find_hot_keys
from stallmark.sources.scratch import IterationState, Scratch, materialize

TURNS_PER_ROW = 256
TURN_TEMPLATE = "<|im_start|>%s\n%s<|im_end|>\n"
UNKNOWN_ROLE = "unknown"

# A quote is all that one message cites at one level.
QUOTE_KEYS = ["message_id", "sent_at", "level"]
BEFORE_SENT_AT_SQL = "sent_at - INTERVAL 1 MICROSECOND"

QUOTE_PREFIX_PATTERN = r"^[ \t>]*>"
SENTENCE_BREAK_PATTERN = r"(?<=[.!?])\s+"

# How mail programs end the line that introduces a quotation, in English, German, French and Spanish.
ATTRIBUTION_PATTERN = (
    r"(?iu)\b(wrote|writes|schrieb[^:]{0,200}|a écrit|escribió) ?:\s*$"
)


def _parse_lines(text: Column) -> Column:
    """Each line's quote `level`, its `body` without the marks, and whether that is `blank`."""

    def parse(line: Column) -> Column:
        marks = regexp_extract(line, QUOTE_PREFIX_PATTERN, 0)
        level = length(translate(marks, " \t", ""))
        body = substr(line, length(marks) + 1)
        return struct(
            level.alias("level"),
            body.alias("body"),
            line.rlike(r"^[\s>]*$").alias("blank"),
        )

    return transform(F.split(text, r"\r\n?|\n"), parse)


def _drop_attributions(lines: Column) -> Column:
    def introduces_quote(line: Column, place: Column) -> Column:
        following = get(lines, place + 1)
        after_that = get(lines, place + 2)
        next_level = greatest(
            following["level"], when(following["blank"], after_that["level"])
        )
        return coalesce(next_level > line["level"], lit(False)) & line["body"].rlike(
            ATTRIBUTION_PATTERN
        )

    return F.filter(lines, lambda line, place: ~introduces_quote(line, place))


def _extract_sentences(lines: Column) -> Column:
    """The `level`, `hash` and `size` of each sentence. A blank line or a change of level ends a sentence too."""

    def joined(line: Column, place: Column) -> Column:
        opens = (
            (place == 0)
            | line["blank"]
            | (line["level"] != get(lines, place - 1)["level"])
        )
        return concat(
            when(opens, format_string("\n%d ", line["level"])).otherwise(" "),
            line["body"],
        )

    def sentences(paragraph: Column) -> Column:
        level = substring_index(paragraph, " ", 1)
        split = F.split(
            lower(substr(paragraph, length(level) + 1)), SENTENCE_BREAK_PATTERN
        )
        bare = array_remove(
            transform(split, lambda part: regexp_replace(part, r"[^\p{L}\p{N}]+", "")),
            "",
        )
        fields = {
            "level": lambda _: level.cast("int"),
            "hash": xxhash64,
            "size": length,
        }
        return transform(
            bare,
            lambda passage: struct(
                *(of(passage).alias(name) for name, of in fields.items())
            ),
        )

    paragraphs = array_remove(
        F.split(array_join(transform(lines, joined), ""), "\n"), ""
    )
    return flatten(transform(paragraphs, sentences))


def parse_messages(messages: DataFrame) -> DataFrame:
    """Each message's `message_id`, `sent_at` and `role`, its own words as `content`, and its `passages`."""
    zoned = dict(messages.dtypes)["sent_at"] == "timestamp"
    typed = messages.select(
        "message_id",
        (
            to_utc(col("sent_at")) if zoned else col("sent_at").cast("timestamp_ntz")
        ).alias("sent_at"),
        coalesce("role", lit(UNKNOWN_ROLE)).alias("role"),
        null_to_empty("text").alias("text"),
    )
    lines = col("lines")
    split = deduplicate_by_key(typed, "message_id").withColumn(
        "lines", _parse_lines(col("text"))
    )
    own = array_join(F.filter(lines, lambda line: line["level"] == 0)["body"], "\n")
    content = btrim(regexp_replace(own, r"\n{3,}", "\n\n"), lit(" \t\n"))
    return split.withColumn("lines", _drop_attributions(lines)).select(
        "message_id",
        "sent_at",
        "role",
        content.alias("content"),
        _extract_sentences(lines).alias("passages"),
    )


def _index_original_sentences(parsed: DataFrame) -> DataFrame:
    """Each distinct sentence `hash` of a message's own words, with that message as `parent_id` and its time `at`."""
    own = array_distinct(
        F.filter("passages", lambda passage: passage["level"] == 0)["hash"]
    )
    return parsed.withColumn("hash", explode(own)).selectExpr(
        "hash", "sent_at AS at", "message_id AS parent_id"
    )


def _match_quoted_sentences(
    parsed: DataFrame, originals: DataFrame, shared: DataFrame
) -> DataFrame:
    """The quoted sentences that some earlier message holds, each with the `latest` such message.

    `total` is the size of the whole quote, and `favourite` the latest holder of its rarest sentence. `reach` is the
    size of this sentence and all commoner ones, so the most that a message without any rarer one can score.
    """
    passages = parsed.select("message_id", "sent_at", inline("passages"))
    hot = find_hot_keys(passages, ["hash"])
    quotes = passages.filter("level > 0 AND sent_at IS NOT NULL").withColumn(
        "at", expr(BEFORE_SENT_AT_SQL)
    )
    counted = lookup_join(quotes, shared, ["hash"], "left", hot=hot).fillna(
        1, ["holders"]
    )
    traced = asof_join(
        counted, originals, "hash", "at", "parent_id", hot=hot
    ).withColumnRenamed("parent_id", "latest")
    in_quote = Window.partitionBy(*QUOTE_KEYS)
    known = traced.withColumn("total", F.sum("size").over(in_quote)).filter(
        "latest IS NOT NULL"
    )
    favourite = min_by("latest", struct("holders", "hash")).over(in_quote)
    reach = F.sum("size").over(in_quote.orderBy(desc("holders"), desc("hash")))
    return known.select(
        *QUOTE_KEYS,
        "hash",
        "size",
        "total",
        "latest",
        favourite.alias("favourite"),
        reach.alias("reach"),
    )


def _score_parent_candidates(trials: DataFrame, originals: DataFrame) -> DataFrame:
    """From quoted sentences paired with a `parent_id`, the `score` of each: the size of those that it holds."""
    held = lookup_join(
        trials.select(*QUOTE_KEYS, "total", "parent_id", "hash", "size"),
        originals,
        ["parent_id", "hash"],
    )
    return held.groupBy(*QUOTE_KEYS, "total", "parent_id", "at").agg(
        F.sum("size").alias("score")
    )


def _find_parent_candidates(
    leads: DataFrame, originals: DataFrame, shared: DataFrame, scratch: Scratch
) -> DataFrame:
    """Each quote with every `parent_id` that holds one of its `leads` and might win.

    Holders with the same `shared` sentences are of one kind, and the latest stands for them all. Another could
    score more only by a sentence that it alone holds, and if that matters, the sentence is a lead of its own.
    """
    repeated = lookup_join(originals, shared, ["hash"], "left_semi")
    kinds = repeated.groupBy("parent_id").agg(
        xxhash64(sort_array(collect_list("hash"))).alias("kind")
    )
    holders = lookup_join(originals, leads, ["hash"], "left_semi").join(
        kinds, "parent_id", "left"
    )
    holders = scratch.store(holders.withColumn("kind", xxhash64("hash", "kind")))
    pairs = scratch.store(
        tiled_join(leads, holders.select("hash", "kind").distinct(), ["hash"])
    )
    found = asof_join(
        pairs.withColumn("at", expr(BEFORE_SENT_AT_SQL)),
        holders,
        "kind",
        "at",
        "parent_id",
    )
    return scratch.store(
        found.filter("parent_id IS NOT NULL")
        .select(*QUOTE_KEYS, "parent_id")
        .distinct()
    )


def infer_reply_links(parsed: DataFrame) -> DataFrame:
    """Each `message_id` that quotes a known message, with its `sent_at`, its `parent_id` and the quote's `level`.

    The parent is the earlier message that holds most of a quote level, whoever else repeats those sentences. It must
    hold at least half, so a stock phrase in a quotation from elsewhere links nothing. If the nearest level has no
    source, the next one counts. A tie goes to the later message, and then to the greater id.

    The links are those that comparing every pair of messages would give. Each quote's favourite is scored first, and
    rivals are sought only through the sentences whose reach lets a holder beat it. Mostly there are none.
    """
    originals = _index_original_sentences(parsed)
    with Scratch(parsed.sparkSession) as scratch:
        shared = scratch.store(
            originals.groupBy("hash")
            .agg(count("*").alias("holders"))
            .filter("holders > 1")
        )
        quoted = scratch.store(_match_quoted_sentences(parsed, originals, shared))
        scores = scratch.store(
            _score_parent_candidates(
                quoted.withColumnRenamed("favourite", "parent_id"), originals
            )
        )
        bounded = quoted.filter("2 * reach >= total").join(
            scores.select(*QUOTE_KEYS, "score"), QUOTE_KEYS
        )
        contested = bounded.filter(
            "reach > score OR (reach = score AND latest != favourite)"
        )
        leads = scratch.store(contested.select(*QUOTE_KEYS, "hash").distinct())
        if not leads.isEmpty():
            trials = quoted.join(
                _find_parent_candidates(leads, originals, shared, scratch), QUOTE_KEYS
            )
            scores = union_by_name(
                [scores, _score_parent_candidates(trials, originals)]
            )
        best_first = ["level", desc("score"), desc_nulls_last("at"), desc("parent_id")]
        links = keep_first(
            scores.filter("2 * score >= total"), ["message_id"], best_first
        )
        return materialize(links.select("message_id", "sent_at", "parent_id", "level"))


def _assign_turns(parsed: DataFrame, links: DataFrame) -> DataFrame:
    """Each message's `conversation_id` and `turn`. Pointers double at every step, so a long chain takes few."""
    first_replies = keep_first(links, ["parent_id"], ["sent_at", "message_id"]).select(
        "message_id", "parent_id"
    )
    state = IterationState()
    turns = state.advance(
        parsed.join(first_replies, "message_id", "left").selectExpr(
            "message_id",
            "coalesce(parent_id, message_id) AS conversation_id",
            "if(parent_id IS NULL, 0L, 1L) AS turn",
            "parent_id IS NULL AS settled",
        )
    )
    while not (unsettled := turns.filter("NOT settled")).isEmpty():
        onward = turns.selectExpr(
            "message_id AS via", "conversation_id", "turn AS earlier", "settled"
        )
        jumped = unsettled.selectExpr(
            "message_id", "conversation_id AS via", "turn"
        ).join(onward, "via")
        jumped = jumped.selectExpr(
            "message_id", "conversation_id", "earlier + turn AS turn", "settled"
        )
        turns = state.advance(union_by_name([turns.filter("settled"), jumped]))
    branches = links.join(turns.filter("turn = 0"), "message_id")
    openers = branches.selectExpr(
        "parent_id AS message_id", "conversation_id", "-1L AS turn"
    )
    return union_by_name([turns.drop("settled"), openers])


def build_conversations(
    messages: DataFrame,
    turn_template: str = TURN_TEMPLATE,
    turns_per_row: int = TURNS_PER_ROW,
) -> DataFrame:
    """Thread `messages` (`message_id`, `sent_at`, `role`, `text`) by their quotations.

    A conversation follows each message's earliest reply, the smaller id winning a tie. A later reply starts one of
    its own, which opens with the message that it answers. Gives `conversation_id` (the message that starts it),
    `part` (from 0, one per `turns_per_row` turns), the `turns` in reply order with `message_id`, `role` and
    `content`, and the `text` of those turns in the template.

    Every message appears, whole and however long. A null text is empty and a null role `unknown`. A message without
    a time can be quoted but is no reply, and neither is one sent at the same moment as its source. A row without an
    id is no message; of rows that share an id, that with the greatest text counts. Other columns are ignored, and no
    messages give no rows.
    """
    parsed = materialize(parse_messages(messages))
    turns = lookup_join(
        _assign_turns(parsed, infer_reply_links(parsed)),
        parsed.drop("passages"),
        ["message_id"],
    )
    part = expr(f"int(greatest(turn, 0) div {turns_per_row})").alias("part")
    in_order = sort_array(
        collect_list(
            struct("turn", struct("message_id", "role", "content").alias("said"))
        )
    )
    parts = turns.groupBy("conversation_id", part).agg(in_order["said"].alias("turns"))
    rendered = transform(
        "turns",
        lambda turn: format_string(turn_template, turn["role"], turn["content"]),
    )
    return parts.withColumn("text", array_join(rendered, ""))
