"""Builders for small synthetic corpora, and reference implementations of the operators."""

from __future__ import annotations

import random
import re
from collections.abc import Callable, Iterable, Sequence
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from haulwatch.llm.documents import WORD_PATTERN
from haulwatch.session import create_local_df

DOCUMENT_COLUMNS = "doc_id long, text string, source string, lang string"

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = """
    row_key document node component size score count words lines line cut pattern range place
    matched toxic shared bucket found hash item number repeats copy row rank weight a.b
""".split()


def frame(spark: SparkSession, rows: Iterable[Sequence], columns: str) -> DataFrame:
    """Create a DataFrame from rows and a DDL schema, padding short rows with nulls."""
    schema = StructType.fromDDL(columns)
    return create_local_df(
        spark, [dict(zip(schema.names, row)) for row in rows], schema
    )


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame of doc_id, text, source and lang, plus `CONFLICTING_COLUMNS`."""
    return with_conflicting_columns(frame(spark, rows, DOCUMENT_COLUMNS))


def with_conflicting_columns(rows: DataFrame) -> DataFrame:
    extra_columns = (
        lit("extra").alias(name)
        for name in CONFLICTING_COLUMNS
        if name not in rows.columns
    )
    return rows.select("*", *extra_columns)


def generate_text(seed: int, n_words: int) -> str:
    """Generate a deterministic sequence of random words that is unique to the seed."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("bcdfgklmpqvwxz", k=5)) for _ in range(n_words))


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def tokenize(text: str | None) -> list[str]:
    return re.findall(WORD_PATTERN, (text or "").encode().lower().decode())


def get_shingles(text: str | None, width: int) -> set[tuple[str, ...]]:
    words = tokenize(text)
    starts = range(max(1, len(words) - width + 1)) if words else ()
    return {tuple(words[start : start + width]) for start in starts}


def is_similar(left: set, right: set, threshold_pct: int) -> bool:
    overlap = len(left & right)
    return overlap > 0 and 100 * overlap >= threshold_pct * (
        len(left) + len(right) - overlap
    )


def brute_force_components(
    nodes: Iterable, has_edge: Callable[[object, object], bool]
) -> dict:
    """Map each node to the smallest node in its connected component by checking every pair."""
    components = {node: node for node in nodes}
    for left, right in combinations(list(components), 2):
        if components[left] != components[right] and has_edge(left, right):
            min_label, max_label = sorted((components[left], components[right]))
            components = {
                node: min_label if label == max_label else label
                for node, label in components.items()
            }
    return components


def to_sorted_tuples(rows: DataFrame | Iterable[Sequence]) -> list[tuple]:
    """Return the rows as tuples in a deterministic order, regardless of input order."""
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )
