"""Small test corpora. All texts are synthetic, including the deliberately corrupted ones."""

import random
import re
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from stallmark.llm.tokenizer import resolve_tokenizer_path
from tests.tables import make_df

# Names that the operators use for their own columns.
CONFLICTING_COLUMNS = (
    "part row key value rows count position words word ids piece start length offset sequence_id item lot group runs "
    "spans tokens copies score predicted block order n_tokens n_words n_removed component_id draw label lines"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "ONE  ",
    "two words",
    "It's <|endoftext|> we'll<|startoftext|>x 1234, ΟΔΟΣ İ e\u0301 \u0301 世界 🙂.",
    "wide\u00a0 blanks\u2003 here\u3000\nand\x85 there\x1f \x0b\x0cend \n",
    "nul\x00 byte " + "x" * 5000,
]


def prose(seed: object, words: int) -> str:
    """Generate sentences of synthetic words and stop words, with occasional line breaks."""
    rng = random.Random(str(seed))
    syllables = "ka lo mi ren tu sha é bor vin ed".split()

    def generate_word() -> str:
        return (
            rng.choice(["the", "of", "and"])
            if rng.random() < 0.3
            else "".join(rng.choices(syllables, k=3))
        )

    return "".join(
        generate_word() + rng.choices([" ", ", ", ". ", ".\n"], [30, 2, 2, 1])[0]
        for _ in range(words)
    ).strip()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def replace_random_words(text: str, seed: object, num_edits: int) -> str:
    """Return the text with up to `num_edits` randomly chosen words replaced."""
    rng = random.Random(str(seed))
    words = split_words(text)
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(3)}"
    return " ".join(words)


def assign_doc_ids(texts: list[str | None]) -> dict[int, str | None]:
    """Assign shuffled IDs, including negative and extreme values, to the edge-case texts and the given texts."""
    ids = [
        -(2**63),
        2**63 - 1,
        *(7 * i - 20 for i in range(len(texts) + len(EDGE_CASE_TEXTS) - 2)),
    ]
    random.Random(0).shuffle(ids)
    return dict(zip(ids, EDGE_CASE_TEXTS + texts, strict=True))


def make_documents(spark: SparkSession, texts: dict[int, str | None]) -> DataFrame:
    return make_df(spark, "doc_id long, text string", texts.items())


def make_messy_documents(
    spark: SparkSession, texts: dict[int, str | None]
) -> DataFrame:
    """Build a documents DataFrame with duplicate rows, null-text versions, a null ID and conflicting column names."""
    sample = list(texts.items())[::5]
    rows = [
        *texts.items(),
        *sample,
        *((doc_id, None) for doc_id, _ in sample),
        (None, prose(0, 30)),
    ]
    docs = make_df(spark, "doc_id long, text string", rows).repartition(3)
    return docs.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("extra")))


@cache
def library_tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(resolve_tokenizer_path(name))


def reference_token_ids(name: str, text: str | None) -> list[int]:
    return library_tokenizer(name).encode(text or "", add_special_tokens=False).ids
