"""Build a training mix from raw documents: filter, clean, deduplicate, decontaminate and sample.

Each stage takes a SparkSession, the previous stage's output, and the directory containing the
`labels` and `benchmark` tables. Extra columns are passed through regardless of their names. Texts
are processed without truncation, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from haulwatch.llm.decontamination import ContainmentSearch
from haulwatch.llm.documents import WORD_PATTERN, read_table, word_count
from haulwatch.llm.jaccard_join import JaccardJoin
from haulwatch.llm.jobs import build_default_mix, train_toxicity_model
from haulwatch.llm.line_dedup import remove_boilerplate
from haulwatch.sources.workspace import interim_steps, materialized, released_storage


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score >= 0.5. Null or empty texts and duplicates are kept."""
    return train_toxicity_model(docs, sf_dir).reject_toxic(docs)


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many sources, except from the first document that contains them.

    Documents left with no words are dropped. Texts that were already null or empty are kept, and
    duplicate rows are treated identically. `n_chars` is recomputed when the text changes.
    """
    cleaned_df = remove_boilerplate(docs, keep_first=True)
    is_unchanged = col("n_removed") == 0
    document = col("document").withField("text", col("text"))
    if "n_chars" in docs.columns:
        length = when(is_unchanged, col("document.n_chars")).otherwise(F.length("text"))
        document = document.withField("n_chars", length)
    filtered_df = cleaned_df.where(is_unchanged | col("text").rlike(WORD_PATTERN))
    return filtered_df.select(document.alias("document")).select("document.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest `doc_id` in each cluster of near-duplicates.

    Documents are linked when their 5-word shingles have a Jaccard similarity of at least 0.8.
    Duplicate rows are kept once. Null and empty texts belong to no cluster and are kept.
    """
    return JaccardJoin(width=5, threshold=0.8).deduplicate(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a benchmark item. Keep null or empty texts and clean duplicates."""
    return ContainmentSearch().decontaminate(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to three times, returning one row per sample, numbered by `copy`.

    A null source is treated as a separate source, texts with no words are never sampled, and
    duplicate rows are counted individually.
    """
    return build_default_mix(docs, word_count()).corpus()


STAGES = [
    ("toxicity", reject_toxic),
    ("line_dedup", strip_boilerplate),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing intermediate results as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    *upstream_stages, (_, final_stage) = STAGES
    with interim_steps(spark) as store:
        for _, stage in upstream_stages:
            with released_storage(spark):
                docs = store(stage(spark, docs, sf_dir))
        return materialized(final_stage(spark, docs, sf_dir))
