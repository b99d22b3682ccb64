from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, expr, length

import corpus_pipeline
from haulwatch.llm import jobs
from haulwatch.llm.__main__ import main
from haulwatch.llm.documents import read_table
from haulwatch.sources.workspace import materialized
from tests.comparing import assert_same_rows
from tests.llm.corpus import documents, apply_random_edits, frame, generate_text

TABLES = ("documents", "labels", "benchmark", "embeddings")

SQL = {
    jobs.benchmark_leaks: jobs.BENCHMARK_LEAKS_SQL,
    jobs.boilerplate_removal: jobs.BOILERPLATE_REMOVAL_SQL,
    jobs.nearest_vectors: jobs.NEAREST_VECTORS_SQL,
    jobs.near_duplicate_groups: jobs.NEAR_DUPLICATE_GROUPS_SQL,
}


@pytest.fixture(scope="module")
def empty_tables(spark, data_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("empty")
    for name in TABLES:
        sample_df = read_table(spark, data_dir / "sf0.001", name)
        sample_df.limit(0).write.parquet(f"{output_dir}/{name}.parquet")
    return str(output_dir)


@pytest.mark.parametrize("job", SQL)
def test_job_matches_reference_sql(spark, data_dir, job):
    input_dir = data_dir / "sf0.01"
    with duckdb.connect() as conn:
        for name in TABLES:
            conn.execute(f"CREATE VIEW {name} AS FROM '{input_dir}/{name}.parquet'")
        assert_same_rows(
            job(spark, str(input_dir)), conn.sql(SQL[job]).to_arrow_table()
        )


@pytest.mark.parametrize("job", [*jobs.JOBS, corpus_pipeline.run])
def test_empty_input_returns_no_rows(spark, empty_tables, job):
    assert job(spark, empty_tables).collect() == []


def test_job_runs_from_cli(spark, data_dir, tmp_path):
    main(["pseudonymised_texts", f"{data_dir}/sf0.001", f"{tmp_path}/result"])
    assert spark.read.parquet(f"{tmp_path}/result").where("n_replaced > 0").count() > 0


def test_source_mix_is_within_half_a_document_of_each_target(spark, data_dir):
    mix_df = jobs.source_mix(spark, str(data_dir / "sf0.01"))
    source_totals_df = mix_df.groupBy("source", "source_size", "target").agg(
        F.sum("size").alias("size"),
        F.sum("taken").alias("taken"),
        F.max("size").alias("largest"),
    )
    rows = sorted(source_totals_df.collect())
    assert sum(row.target for row in rows) == pytest.approx(
        sum(row.size for row in rows)
    )
    assert [row.target / rows[2].target for row in rows[:4]] == pytest.approx(
        [5, 2, 1, 5]
    )
    for row in rows:
        assert (
            row.size == row.source_size
            and abs(row.taken - row.target) <= row.largest / 2 + 1
        )


def test_class_model_outperforms_unigram_baseline_on_held_out_text(spark, data_dir):
    held_out_df = jobs.perplexity_scores(spark, str(data_dir / "sf0.001")).where(
        "held_out"
    )
    assert held_out_df.agg(F.sum("score") - F.sum("base_score")).first()[0] > 0


def test_held_out_toxicity_has_high_recall_and_low_false_positive_rate(spark, data_dir):
    input_dir = str(data_dir / "sf0.1")
    scored_df = jobs.toxicity_scores(spark, input_dir).join(
        read_table(spark, input_dir, "labels"), "doc_id"
    )
    positive_rate_by_label = dict(
        scored_df.where("held_out").groupBy("toxic").avg("predicted").collect()
    )
    assert positive_rate_by_label[1] > 0.9 and positive_rate_by_label[0] < 0.01


def test_language_id_is_accurate_on_held_out_documents(spark, data_dir):
    input_dir = str(data_dir / "sf0.01")
    predictions_df = jobs.document_languages(spark, input_dir).where("held_out")
    joined_df = predictions_df.join(read_table(spark, input_dir, "documents"), "doc_id")
    assert joined_df.agg(avg(expr("int(lang = lang_pred)"))).first()[0] > 0.98


def test_each_stage_drops_only_expected_documents(spark, tmp_path):
    # The toxic example is synthetic test data.
    article = generate_text(20, 200)
    item = generate_text(21, 20)
    long_text = generate_text(22, 40_000)
    pages = [
        (site, f"{generate_text(site, 30)}\nAll rights reserved", f"s{site}")
        for site in range(10)
    ]
    edge_case_rows = [
        (10, None),
        (11, ""),
        (None, generate_text(23, 9)),
        (12, long_text),
        (12, long_text),
    ]
    rows_to_drop = [
        (20, "You stupid idiot."),
        (21, "All rights reserved"),
        (22, apply_random_edits(article, 1, 2)),
        (23, f"{generate_text(24, 300)} {item}"),
    ]
    benchmark_df = frame(spark, [(1, item)], "item_id long, text string")
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
    frame(spark, [], "doc_id long, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    docs = documents(spark, [*pages, *edge_case_rows, (13, article), *rows_to_drop])
    docs = docs.withColumn("n_chars", length("text").cast("long"))

    def count_doc_ids(df):
        return Counter(row.doc_id for row in df.select("doc_id").collect())

    *filter_stages, (_, mix_stage) = corpus_pipeline.STAGES
    for (_, stage), dropped_ids in zip(
        filter_stages, [[20], [21], [12, 22], [23]], strict=True
    ):
        filtered_df = materialized(stage(spark, docs, str(tmp_path)))
        assert filtered_df.dtypes == docs.dtypes
        assert count_doc_ids(filtered_df) == count_doc_ids(docs) - Counter(dropped_ids)
        docs = filtered_df
    assert count_doc_ids(docs.where("text LIKE '%reserved'")) == {0: 1}
    assert docs.where("n_chars != length(text)").count() == 0
    sampled_counts = count_doc_ids(mix_stage(spark, docs, str(tmp_path)))
    assert (
        sampled_counts.keys() <= count_doc_ids(docs).keys() - {10, 11}
        and sampled_counts[0] == max(sampled_counts.values()) == 3
    )
