"""Predefined corpus jobs. Each takes a SparkSession and a folder of tables, which it reads in full.

The tables are `documents` (doc_id, text, lang, source), `labels` (doc_id, toxic), `benchmark`
(item_id, text) and `embeddings` (vec_id, embedding).
"""

from __future__ import annotations

from importlib import resources
from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, asc_nulls_last, broadcast, col, lit

from haulwatch.llm.class_model import ClassModel
from haulwatch.llm.decontamination import ContainmentSearch
from haulwatch.llm.documents import is_held_out, read_table, word_count
from haulwatch.llm.jaccard_join import JaccardJoin
from haulwatch.llm.language_id import LanguageModel
from haulwatch.llm.line_dedup import remove_boilerplate
from haulwatch.llm.mixing import MAX_PATTERNS, Mix, mix_sources
from haulwatch.llm.paragraph_dedup import ParagraphDedup
from haulwatch.llm.pseudonyms import pseudonymise
from haulwatch.llm.topk_search import quantize_vectors, top_k
from haulwatch.llm.toxicity import ToxicityModel
from haulwatch.sources.workspace import materialized

# Sampling weights, assigned round-robin to sources sorted by name with nulls last.
SOURCE_WEIGHTS = (5, 2, 1)

# Number of folds. One is held out so that each model can be evaluated on unseen documents.
CLASSIFIER_FOLDS, LANGUAGE_MODEL_FOLDS = 5, 10

# Vectors whose ID is a multiple of this interval are used as queries.
QUERY_SAMPLE_INTERVAL = 100

# Spark config key for the pseudonymisation secret. The fallback secret is public: it is only for
# trying out the job and provides no protection.
SECRET_SETTING = "spark.haulwatch.pseudonym.secret"
TRIAL_SECRET = "for trials only"

SQL_FOLDER = resources.files(__package__) / "sql"

# Brute-force DuckDB reference queries that define the expected output of the jobs of the same name.
BENCHMARK_LEAKS_SQL = (SQL_FOLDER / "benchmark_leaks.sql").read_text("utf-8")
BOILERPLATE_REMOVAL_SQL = (SQL_FOLDER / "boilerplate_removal.sql").read_text("utf-8")
NEAREST_VECTORS_SQL = (SQL_FOLDER / "nearest_vectors.sql").read_text("utf-8")
NEAR_DUPLICATE_GROUPS_SQL = (SQL_FOLDER / "near_duplicate_groups.sql").read_text(
    "utf-8"
)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words sampled from each document under the default source weights."""
    docs = read_table(spark, folder, "documents")
    doc_sizes = materialized(
        docs.select("doc_id", "source", word_count().alias("size"))
    )
    mix = build_default_mix(doc_sizes, col("size"))
    sampled_docs = mix.documents.select("document.*", "repeats")
    # Safe to broadcast: there are at most `MAX_PATTERNS` sources.
    sources = broadcast(mix.sources.withColumnRenamed("source", "name"))
    return sampled_docs.join(sources, col("source").eqNullSafe(col("name"))).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (col("size") * col("repeats")).alias("taken"),
        "repeats",
        "source",
    )


def perplexity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document with a class-based language model and a unigram baseline."""
    docs = read_table(spark, folder, "documents")
    held_out = is_held_out(LANGUAGE_MODEL_FOLDS)
    model = ClassModel.fit(docs.where(~held_out))
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("long").alias("train_tokens"),
        col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's benchmark contamination flag, matched item count and containment."""
    docs, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return ContainmentSearch().report(docs, benchmark)


def boilerplate_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Remove lines that appear in ten or more sources from each document."""
    cleaned = remove_boilerplate(read_table(spark, folder, "documents"))
    return cleaned.select("document.doc_id", "text", "n_lines", "n_removed")


def repeated_passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 20-word paragraphs and 50-word passages duplicated from earlier documents."""
    return (
        ParagraphDedup()
        .deduplicate(read_table(spark, folder, "documents"))
        .drop("removed")
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each document's toxicity probability from its abusive clauses."""
    docs = read_table(spark, folder, "documents")
    return (
        train_toxicity_model(docs, folder)
        .score(docs)
        .select(
            "doc_id",
            is_held_out(CLASSIFIER_FOLDS).alias("held_out"),
            "score",
            (col("score") >= 0.5).cast("int").alias("predicted"),
            "n_clauses",
        )
    )


def pseudonymised_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Replace each document's PII (identifying numbers, dates and addresses) with pseudonyms."""
    secret = spark.conf.get(SECRET_SETTING, TRIAL_SECRET)
    pseudonymised = pseudonymise(read_table(spark, folder, "documents"), secret)
    return pseudonymised.select(
        "doc_id", "text", F.size("replaced").cast("long").alias("n_replaced")
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language by compressed size and flag low-margin predictions."""
    docs = read_table(spark, folder, "documents")
    held_out = is_held_out(CLASSIFIER_FOLDS)
    return (
        LanguageModel.fit(docs.where(~held_out))
        .predict(docs)
        .select(
            "doc_id",
            held_out.alias("held_out"),
            col("closest").alias("lang_pred"),
            "score",
            "margin",
            (col("language") != col("closest")).alias("rejected"),
        )
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Find the ten nearest other vectors by inner product for every hundredth embedding."""
    vectors = quantize_vectors(
        read_table(spark, folder, "embeddings"), "vec_id", "embedding"
    )
    neighbours = top_k(vectors.where(col("id") % QUERY_SAMPLE_INTERVAL == 0), vectors)
    return neighbours.withColumnRenamed("id", "vec_id")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents using 3-word shingles and a Jaccard threshold of 0.9."""
    return JaccardJoin(width=3, threshold=0.9).components(
        read_table(spark, folder, "documents")
    )


def build_default_mix(docs: DataFrame, size: Column) -> Mix:
    """Resample the sources in `docs` by `SOURCE_WEIGHTS`, targeting the same total word count."""
    distinct_sources = (
        docs.select("source").distinct().orderBy(asc_nulls_last("source"))
    )
    sources = [row.source for row in distinct_sources.limit(MAX_PATTERNS + 1).collect()]
    return mix_sources(
        docs, dict(zip(sources, cycle(SOURCE_WEIGHTS))), array("source"), size
    )


def train_toxicity_model(docs: DataFrame, folder: str) -> ToxicityModel:
    """Train a toxicity model on the labels in `folder`, excluding the held-out fold."""
    labels = read_table(docs.sparkSession, folder, "labels")
    return ToxicityModel.fit(docs, labels.where(~is_held_out(CLASSIFIER_FOLDS)))


JOBS = (
    source_mix,
    perplexity_scores,
    benchmark_leaks,
    boilerplate_removal,
    repeated_passage_removal,
    toxicity_scores,
    pseudonymised_texts,
    document_languages,
    nearest_vectors,
    near_duplicate_groups,
)
