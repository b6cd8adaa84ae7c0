"""Small synthetic corpora, including the edge cases that every text operator must handle."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.frames import create_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ONE",
    "\n\none\n\n",
    "naïve café 日本語 😀 \x00 \x1c İ ΟΔΟΣ é ́x",
    "x" * 50_000,
    "la " * 3_000,
    "a" * 40 + "b " + "a" * 40 + "c",
]

# Names that the operators use for intermediate or output columns.
CONFLICTING_COLUMNS = """block document place key size count words line spans score kept host version copy take left group shard
    training n_words n_removed n_lines length offset item family toxic component target taken weight `a.b`""".split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def random_words(rng: random.Random, count: int, vocab_size: int = 5000) -> list[str]:
    syllables = ["ba", "ke", "li", "mo", "nu", "ré", "sa", "ti", "vo", "zu"]
    return [
        "".join(syllables[int(digit)] for digit in str(rng.randrange(vocab_size)))
        for _ in range(count)
    ]


def apply_random_edits(
    rng: random.Random, words: list[str], n_edits: int, vocab_size: int = 5000
) -> list[str]:
    words = list(words)
    for _ in range(n_edits):
        pos = rng.randrange(len(words) + 1)
        n_deleted, n_inserted = rng.choice([(1, 1), (1, 0), (0, 1)])
        words[pos : pos + n_deleted] = random_words(rng, n_inserted, vocab_size)
    return words


def numbered(texts: Iterable[str | None]) -> list[tuple[int, str | None]]:
    """Assign shuffled ids to the texts, including negative ids and ids outside the 32-bit range."""
    texts = list(texts)
    ids = [(i - 3) * 3_000_000_019 for i in range(len(texts))]
    random.Random(0).shuffle(ids)
    return list(zip(ids, texts, strict=True))


def create_corpus(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_df(spark, "doc_id long, text string", rows)


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.select(
        "*", *(F.expr(f"'mine' AS {name}") for name in CONFLICTING_COLUMNS)
    )
