"""Remove boilerplate lines that appear on many sites, using only built-in Spark functions."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count_distinct,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    posexplode,
    sequence,
    size,
    split,
    transform,
    when,
    xxhash64,
)

from haulwatch.llm.documents import wrap_with_row_key, let, row_key
from haulwatch.operators.joins import apply_bloom_filter
from haulwatch.sources.workspace import Materialiser, interim_steps, materialized

# An estimate within this many standard errors of the threshold is replaced by an exact count.
MARGIN_STANDARD_ERRORS = 6

TRIM_CHARS = " \t\r\x0b\x0c"


def remove_boilerplate(
    docs: DataFrame,
    site_column: str = "source",
    min_sites: int = 10,
    keep_first: bool = False,
    hll_precision: int = 12,
) -> DataFrame:
    """Remove lines that occur on at least `min_sites` distinct sites from every document.

    Returns each input row, with all its columns, as the struct `document`, alongside the cleaned
    `text`, `n_lines` and `n_removed`.

    Text is split on line feeds, and lines are trimmed for comparison. Blank lines are kept, as are
    lines on too few sites, regardless of frequency. Duplicate rows are therefore cleaned the same
    way and do not affect site counts. A null site counts as one site. Null text stays null and has
    zero lines, text that is all boilerplate becomes empty, and empty input yields empty output.
    Runtime is linear in text length.

    Args:
        site_column: The column that identifies a document's site.
        keep_first: Keep each boilerplate line in the document with the lowest non-null `doc_id`,
            so that one copy of a widely syndicated article is retained.
        hll_precision: Base-2 logarithm of the number of registers in each HyperLogLog sketch.
    """
    with interim_steps(docs.sparkSession) as materialize:
        lines = materialize(hash_lines(docs, site_column))
        matches = lines.join(
            materialize(
                find_boilerplate_lines(lines, min_sites, hll_precision, materialize)
            ),
            "line",
        )
        if keep_first:
            matches = matches.where("(row_key.doc_id = first_doc_id) IS NOT TRUE")
        removals = materialized(
            matches.groupBy("row_key").agg(collect_set("position").alias("cut"))
        )

    split_docs = (
        wrap_with_row_key(docs)
        .join(removals, "row_key", "left")
        .select("document", split("document.text", "\n").alias("lines"), "cut")
    )
    retained_positions = array_except(sequence(lit(0), size("lines") - 1), "cut")
    retained_lines = let(
        col("lines"),
        lambda lines: transform(retained_positions, lambda pos: lines[pos]),
    )
    cleaned_text = array_join(retained_lines, "\n")
    return split_docs.select(
        "document",
        when(col("cut").isNull(), col("document.text"))
        .otherwise(cleaned_text)
        .alias("text"),
        coalesce(array_size("lines"), lit(0)).cast("long").alias("n_lines"),
        coalesce(array_size("cut"), lit(0)).cast("long").alias("n_removed"),
    )


def hash_lines(docs: DataFrame, site_column: str) -> DataFrame:
    """Return `row_key`, `position` and the `site` and `line` hashes for each non-blank line."""
    lines = docs.select(row_key(), xxhash64(site_column).alias("site"), "text").select(
        "row_key", "site", posexplode(split("text", "\n")).alias("position", "line")
    )
    trimmed_line = btrim("line", lit(TRIM_CHARS))
    return lines.where(trimmed_line != "").withColumn("line", xxhash64(trimmed_line))


def find_boilerplate_lines(
    lines: DataFrame, min_sites: int, hll_precision: int, materialize: Materialiser
) -> DataFrame:
    """Return `line`, `first_doc_id`, `n_sites` and `is_exact` for line hashes meeting `min_sites`.

    Sketches are merged before and after the shuffle, so a line present in every document costs one
    sketch per task. Only lines near the threshold are counted exactly. These have few sites but any
    number of rows, so they are also pre-aggregated within each task and joined only after counting.
    """
    margin = MARGIN_STANDARD_ERRORS * 1.04 / math.sqrt(2**hll_precision)
    lower_bound = math.floor(min_sites * (1 - margin))
    upper_bound = math.ceil(min_sites * (1 + margin))
    estimate = hll_sketch_estimate(hll_sketch_agg("site", hll_precision))
    approx_counts = materialize(
        lines.groupBy("line")
        .agg(F.min("row_key.doc_id").alias("first_doc_id"), estimate.alias("n_sites"))
        .where(col("n_sites") >= lower_bound)
    )
    is_above_margin = col("n_sites") > upper_bound
    borderline_lines = approx_counts.where(~is_above_margin).drop("n_sites")
    exact_counts = (
        apply_bloom_filter(lines, borderline_lines, "line")
        .groupBy("line")
        .agg(count_distinct("site").alias("n_sites"), lit(True).alias("is_exact"))
        .where(col("n_sites") >= min_sites)
        .join(borderline_lines, "line")
    )
    return (
        approx_counts.where(is_above_margin)
        .withColumn("is_exact", lit(False))
        .unionByName(exact_counts)
    )
