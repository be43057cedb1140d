"""Small synthetic corpora and DataFrame helpers for tests."""

import random
from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "  two  words\r\n",
    "İstanbul ΟΔΟΣ é ́x ﬁne 漢字かな 한글 🙂  \x00\x1c end",
    "<s> <|endoftext|> don't 's 12345 ▁marked",
]
CONFLICTING_COLUMN_NAMES = """row row_key kept count score text_sha256 recipe canopy tile digest shard start
    token_ids n_tokens spans features trusted item_id path slice header n_chars a.b""".split()


def words(count: int, seed: int, vocab_size: int = 5000) -> list[str]:
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocab_size)}" for _ in range(count)]


def random_text(n_words: int, seed: int) -> str:
    return " ".join(words(n_words, seed))


def apply_random_edits(text: str, n_edits: int, seed: int) -> str:
    """Return ``text`` with random word substitutions, deletions and insertions."""
    rng, tokens = random.Random(seed), text.split()
    for edit_index in range(n_edits):
        position = rng.randrange(max(len(tokens), 1))
        tokens[position : position + rng.randint(0, 1)] = [f"x{seed}n{edit_index}"][
            : rng.randint(0, 3)
        ]
    return " ".join(tokens)


def create_df(spark, rows, schema: str = "doc_id long, text string") -> DataFrame:
    return spark.createDataFrame(list(rows), schema).coalesce(2)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def collect_row_counts(rows) -> Counter:
    """Collect rows into a multiset of tuples for order-independent comparison."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))
