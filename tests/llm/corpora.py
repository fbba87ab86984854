"""Small synthetic corpora and pure Python reference implementations for the operator tests."""

from __future__ import annotations

import re
import string
from collections.abc import Iterable, Sequence
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.rows import create_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "One\ttwo",
    "one two ",
    "ÉCOLE",
    "école",
    "a\xa0b \x00 😀",
    "12 345 !!",
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "at count digest document edge ids lot n_removed node offset piece rank row score sequence_id shard shingles size "
    "slot start starts stops verdict words"
).split()


def prose(rng: Random, n_words: int, vocabulary: int = 5000) -> str:
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def apply_random_edits(rng: Random, text: str, n_edits: int) -> str:
    words = text.split()
    for _ in range(n_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randint(0, 1)] = [
            f"x{rng.randrange(50)}"
        ] * rng.randint(0, 1)
    return " ".join(words)


def documents(spark: SparkSession, texts: Sequence[str | None]) -> DataFrame:
    """Create a multi-partition DataFrame of texts with IDs from 0, plus columns with conflicting names."""
    return with_conflicting_columns(
        create_df(spark, "doc_id long, text string", enumerate(texts)).repartition(3)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})


def split(text: str | None, lower: bool = False) -> list[str]:
    case_map = (
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase) if lower else {}
    )
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(case_map))


def classes(n_nodes: int, edges: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Return each node's connected component ID (the smallest reachable node ID) and degree."""
    component_ids, degrees = list(range(n_nodes)), [0] * n_nodes
    for src, dst in edges:
        degrees[src] += 1
        degrees[dst] += 1
        low, high = sorted((component_ids[src], component_ids[dst]))
        if low != high:
            component_ids = [low if label == high else label for label in component_ids]
    return list(zip(component_ids, degrees))
