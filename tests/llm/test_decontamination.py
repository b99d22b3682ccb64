import random
import re

import duckdb
import pytest

from haulwatch.llm import decontamination
from haulwatch.llm.decontamination import ContainmentSearch
from haulwatch.llm.jobs import BENCHMARK_LEAKS_SQL
from haulwatch.sources.workspace import materialized
from tests.llm.corpus import (
    documents,
    apply_random_edits,
    frame,
    generate_text,
    get_shingles,
    to_sorted_tuples,
    with_conflicting_columns,
)


def make_benchmark_df(spark, items):
    return with_conflicting_columns(frame(spark, items, "item_id long, text string"))


@pytest.mark.parametrize(("percent", "max_broadcast_entries"), [(80, 10_000), (50, 0)])
def test_matches_agree_with_brute_force(spark, percent, max_broadcast_entries):
    rng = random.Random(4)
    items = {
        seed: generate_text(seed, rng.choice([5, 9, 14, 30, 70, 300]))
        for seed in range(25)
    }
    leaks = (
        apply_random_edits(rng.choice(items), seed, rng.randrange(4))
        for seed in range(150)
    )
    texts = {
        n: f"{generate_text(-n, 40)} {leak} {generate_text(n, 9)}"
        for n, leak in enumerate(leaks, start=100)
    }
    expected = [
        (doc_id, item_id, len(item_shingles & doc_shingles) / len(item_shingles))
        for doc_id, doc_shingles in (
            (n, get_shingles(text, 5)) for n, text in texts.items()
        )
        for item_id, item_shingles in (
            (n, get_shingles(text, 5)) for n, text in items.items()
        )
        if 100 * len(item_shingles & doc_shingles) >= percent * len(item_shingles)
    ]
    search = ContainmentSearch(
        threshold=percent / 100, max_broadcast_entries=max_broadcast_entries
    )
    matches_df = search.matches(
        documents(spark, texts.items()), make_benchmark_df(spark, items.items())
    )
    assert to_sorted_tuples(matches_df) == to_sorted_tuples(expected)
    assert 50 < len(expected) < 150


def test_report_and_decontaminate_handle_edge_cases(spark):
    item = generate_text(1, 14)
    obfuscated_text = f"{generate_text(2, 50_000)} {item.upper().replace(' ', '!!  ')}"
    rows = [
        (1, obfuscated_text),
        (2, generate_text(1, 12)),
        (3, generate_text(1, 11)),
        (4,),
        (5, ""),
        (None, item),
    ]
    docs = documents(spark, [*rows, (6, item), (6, item), (6, "too short")])
    items = make_benchmark_df(
        spark, [(1, item), (1, item), (2, None), (3, ""), (None, "too short")]
    )
    search = ContainmentSearch()
    contaminated = [(1, 1.0), (2, 0.8), (None, 1.0), (6, 1.0), (6, 1.0)]
    assert to_sorted_tuples(search.report(docs, items)) == to_sorted_tuples(
        [(doc_id, True, 1, containment) for doc_id, containment in contaminated]
        + [(doc_id, False, 0, 0.0) for doc_id in (3, 4, 5, 6)]
    )
    clean_df = search.decontaminate(docs, items)
    assert clean_df.columns == docs.columns
    assert sorted(row.doc_id for row in clean_df.collect()) == [3, 4, 5, 6]


@pytest.mark.usefixtures("at_scale")
def test_duplicate_and_shared_shingles_count_once_per_item(spark):
    full_text = generate_text(1, 14)
    prefix = generate_text(1, 12)
    docs = documents(
        spark,
        [(None, f"{prefix} {prefix}")] * 3 + [(None, full_text), (None,), (1, "")],
    )
    items = make_benchmark_df(
        spark,
        [(None, full_text), (None, prefix), (7, full_text), (7, full_text), (8, None)],
    )
    assert to_sorted_tuples(
        ContainmentSearch().matches(docs, items)
    ) == to_sorted_tuples(
        [(None, None, 0.8), (None, 7, 0.8), (None, 7, 1.0), *[(None, None, 1.0)] * 3]
    )
    assert ContainmentSearch().report(documents(spark, []), items).count() == 0


def test_shingles_are_filtered_before_shuffle_by_document(spark, monkeypatch, capsys):
    def explain_and_materialize(df):
        df.explain()
        return materialized(df)

    monkeypatch.setattr(decontamination, "materialized", explain_and_materialize)
    docs = documents(spark, [(1, generate_text(1, 500))])
    items = make_benchmark_df(spark, [(2, generate_text(1, 14))])
    assert to_sorted_tuples(ContainmentSearch().matches(docs, items)) == [(1, 2, 1.0)]
    plan = capsys.readouterr().out
    assert not re.search(r"Exchange hashpartitioning.*(shingle|item_id)#", plan)
    assert "xxhash64(shingle#" in plan.partition("Exchange hashpartitioning")[2]


def test_empty_benchmark_keeps_all_documents(spark):
    docs = documents(spark, [(1, generate_text(1, 20))])
    assert (
        ContainmentSearch().decontaminate(docs, make_benchmark_df(spark, [])).count()
        == 1
    )


def test_detects_short_items_and_items_without_spaces(spark):
    # The questions are synthetic test data.
    item_texts = [
        "Who painted Blue Harbour?",
        "Define photosynthesis",
        "Donaudampfschiff",
    ]
    item_texts += [
        "哪条河流经过这座城市",
        "แม่น้ำสายใดไหลผ่านเมืองนี้",
        generate_text(1, 14),
    ]
    leaks = [
        f"{generate_text(2, 30)} WHO painted blue harbour {generate_text(3, 30)}",
        "define: photosynthesis",
    ]
    leaks += [
        "ein Donaudampfschiff",
        f"请问{item_texts[3]}呢",
        f"ถามว่า{item_texts[4]}ครับ",
        item_texts[5],
    ]
    clean_texts = [
        "who painted blue doors",
        "photosynthesis define",
        "Donaudampfschiffe",
        "这座城市很大",
    ]
    docs = documents(spark, enumerate([*leaks, *clean_texts, "well of course"]))
    items = make_benchmark_df(spark, enumerate([*item_texts, "Of course"]))
    expected = [(n, n < 6, int(n < 6), float(n < 6)) for n in range(11)]
    assert to_sorted_tuples(
        ContainmentSearch().report(docs, items)
    ) == to_sorted_tuples(expected)
    with duckdb.connect() as conn:
        conn.register("documents", docs.select("doc_id", "text").toArrow())
        conn.register("benchmark", items.select("item_id", "text").toArrow())
        assert to_sorted_tuples(
            conn.sql(BENCHMARK_LEAKS_SQL).fetchall()
        ) == to_sorted_tuples(expected)
    all_matches_df = ContainmentSearch(min_chars=0).matches(docs, items)
    assert to_sorted_tuples(all_matches_df) == to_sorted_tuples(
        [*((n, n, 1.0) for n in range(6)), (10, 6, 1.0)]
    )
