"""Small test corpora with edge-case rows. All texts, including the abusive ones, are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.snapshots import make_df

Document = tuple[int | None, str | None]

LABEL_SCHEMA = "doc_id long, label int"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r ",
    "one",
    "One",
    " one\n",
    "ÉCOLE école İ ǰ J̌ ΟΔΟΣ",
    "no break    em\x1cfile\x85next",
    "𠮷 霧沢 🙂🙂 a\x00b",
    "it's we'RE 1234 a1b2 (x) ... !!! <|endoftext|> <|ENDOFTEXT|> a|b",
    "x" * 5_000 + "y",
    "x" * 5_000 + "z",
]
# Column names that collide with the operators' internal columns or that need quoting.
CONFLICTING_COLUMN_NAMES = [
    "id",
    "shard",
    "size",
    "digest",
    "keep_id",
    "label",
    "tokens",
    "_work0",
    "a.b",
    "left right",
]


def documents(
    spark: SparkSession, rows: Sequence[Document], num_partitions: int = 3
) -> DataFrame:
    return make_df(spark, "doc_id long, text string", rows).repartition(num_partitions)


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.select(
        "*", *[lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES]
    )


def random_words(
    rng: random.Random, num_words: int, vocab_size: int = 5_000
) -> list[str]:
    return [f"w{rng.randrange(vocab_size)}" for _ in range(num_words)]


def random_gibberish(rng: random.Random, alphabet: str, num_words: int) -> str:
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(num_words)
    )


def apply_random_edits(
    rng: random.Random, words: Sequence[str], num_edits: int
) -> list[str]:
    edited = list(words)
    for _ in range(num_edits):
        index = rng.randrange(len(edited))
        edited[index : index + rng.randint(0, 1)] = random_words(
            rng, rng.randint(0, 1), 10**9
        )
    return edited


def join_with_random_whitespace(rng: random.Random, words: Sequence[str]) -> str:
    return "".join(
        word + rng.choice([" ", " ", " ", "\n", "  ", "\t\r\n"]) for word in words
    )


def assign_random_ids(
    rng: random.Random, texts: Sequence[str | None]
) -> list[Document]:
    """Pair each text with a unique random id. Ids are unordered and may be negative."""
    return list(zip(rng.sample(range(-50, 10 * len(texts)), len(texts)), texts))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()
