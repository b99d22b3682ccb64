import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from haulwatch.llm import buckets, jaccard_join
from haulwatch.llm.bundles import (
    compute_bundle_hashes,
    max_bundle_counts,
    max_private_ratio,
)
from haulwatch.llm.fragments import cut_corpus
from haulwatch.llm.jaccard_join import JaccardJoin, with_link_counts
from haulwatch.llm.words import ShingleSets, TokenizedTexts, sizes_to_offsets
from haulwatch.sources.workspace import materialized
from tests.llm.corpus import (
    documents,
    apply_random_edits,
    is_similar,
    brute_force_components,
    generate_text,
    get_shingles,
    to_sorted_tuples,
    tokenize,
)


def generate_near_duplicates() -> dict[int, str | None]:
    """Generate chain and star clusters of near-duplicates around the thresholds, plus edge cases."""
    rng = random.Random(1)
    texts = [None, "", " \t\n", "One", "one ", "one two", "É", "é"]
    for cluster_id in range(12):
        members = [generate_text(cluster_id, rng.choice([8, 40, 90, 200]))]
        for variant in range(rng.randrange(12)):
            members.append(
                apply_random_edits(
                    rng.choice(members), 100 * cluster_id + variant, rng.randrange(4)
                )
            )
        texts += members
    texts += [" ".join(rng.choices("ab", k=rng.randrange(3, 40))) for _ in range(30)]
    texts += [
        generate_text(50, 60_000),
        apply_random_edits(generate_text(50, 60_000), 1, 300),
        generate_text(50, 30_000),
    ]
    rng.shuffle(texts)
    return dict(enumerate(texts, start=-3))


@given(
    st.lists(st.text("aAé  \t\n\x0b\x1f", max_size=25), min_size=1), st.integers(1, 4)
)
def test_shingle_sets_match_regex_reference(texts, width):
    tokenized = TokenizedTexts(pa.array([text.encode() for text in texts]))
    tokens = [
        word.decode() for word in tokenized.distinct.take(tokenized.codes).to_pylist()
    ]
    assert tokens == [word for text in texts for word in tokenize(text)]
    sets = tokenized.shingle_sets(
        tokenized.offsets[:-1], np.diff(tokenized.offsets), width
    )
    expected = [frozenset(get_shingles(text, width)) for text in texts]
    assert sets.sizes.tolist() == list(map(len, expected))
    assert (
        len(set(zip(sets.digests(), expected)))
        == len(set(expected))
        == len(set(sets.digests()))
    )


@pytest.mark.parametrize(("width", "percent"), [(3, 90), (5, 80)])
def test_components_match_brute_force(spark, monkeypatch, width, percent):
    monkeypatch.setattr(buckets, "TILE_SIDE", 3)
    texts = generate_near_duplicates()
    sets = {doc_id: get_shingles(text, width) for doc_id, text in texts.items()}
    expected_components = brute_force_components(
        sets, lambda a, b: is_similar(sets[a], sets[b], percent)
    )
    components_df = JaccardJoin(width, percent / 100).components(
        documents(spark, texts.items())
    )
    assert to_sorted_tuples(components_df) == to_sorted_tuples(
        (doc_id, len(sets[doc_id]), expected_components[doc_id]) for doc_id in sets
    )


def test_links_include_all_similar_pairs_of_distinct_sets(spark):
    texts = generate_near_duplicates()
    members, links = JaccardJoin(3, 0.7).links(documents(spark, texts.items()))
    sets = {row.set_id: get_shingles(texts[row.doc_id], 3) for row in members.collect()}
    assert to_sorted_tuples(links.drop("jaccard")) == to_sorted_tuples(
        (a, b, len(sets[a] & sets[b]))
        for b, a in combinations(sorted(sets), 2)
        if is_similar(sets[a], sets[b], 70)
    )
    shingles_by_doc = {row.doc_id: sets[row.set_id] for row in members.collect()}
    assert dict(
        with_link_counts(members, links).select("doc_id", "n_links").collect()
    ) == {
        a: sum(
            is_similar(shingles_by_doc[a], shingles_by_doc[b], 70)
            for b in shingles_by_doc
            if b != a
        )
        for a in shingles_by_doc
    }


def test_deduplicate_keeps_one_row_per_group_with_null_and_duplicate_ids(spark):
    base_text, similar_text, dissimilar_text = (
        generate_text(1, n_shingles + 4) for n_shingles in (10, 8, 6)
    )
    rows = [
        (5, base_text),
        (5, base_text),
        (None, base_text),
        (6, similar_text),
        (7, dissimilar_text),
        (5, "other"),
        (8,),
        (9,),
    ]
    docs = documents(spark, rows)
    deduplicated_df = JaccardJoin().deduplicate(docs)
    assert deduplicated_df.columns == docs.columns
    assert to_sorted_tuples(
        deduplicated_df.select("doc_id", "text")
    ) == to_sorted_tuples(
        [(5, base_text), (5, "other"), (7, dissimilar_text), (8, None), (9, None)]
    )


@pytest.mark.parametrize("threshold", [0.5, 0.9, 1.0])
def test_components_handle_edge_cases(spark, threshold):
    join = JaccardJoin(3, threshold)
    text = generate_text(1, 12)
    rows = [
        (2, text),
        (2, text),
        (None, text),
        (2, "one"),
        (1, "ONE"),
        (3,),
        (3,),
        (4, ""),
    ]
    assert to_sorted_tuples(
        join.components(documents(spark, rows))
    ) == to_sorted_tuples(
        [
            (2, 10, 2),
            (2, 10, 2),
            (None, 10, 2),
            (2, 1, 1),
            (1, 1, 1),
            *[(3, 0, 3)] * 2,
            (4, 0, 4),
        ]
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_corpus_without_words_has_no_links(spark, rows):
    components_df = JaccardJoin(3, 0.9).components(documents(spark, rows))
    assert to_sorted_tuples(components_df) == [
        (doc_id, 0, doc_id) for doc_id, _ in rows
    ]


@pytest.mark.parametrize("percent", [70, 80, 90, 97])
def test_similar_sets_stay_within_max_private_bundle_ratio(percent):
    threshold = Fraction(percent, 100)
    rng = np.random.default_rng(1)
    for overlap in range(1, 800):
        union = rng.integers(2**64, size=int(overlap / threshold), dtype=np.uint64)
        for n_left_only in (0, (len(union) - overlap) // 2):
            pair = np.sort(union[: n_left_only + overlap]), np.sort(union[n_left_only:])
            sets = ShingleSets(
                np.concatenate(pair), sizes_to_offsets(list(map(len, pair)))
            )
            hashes, nodes = compute_bundle_hashes(sets, threshold)
            assert len(hashes) <= max_bundle_counts(sets.sizes, threshold).sum()
            for node, size in zip(sets.digests(), sets.sizes.tolist()):
                private_hashes = np.setdiff1d(
                    hashes[nodes == node], hashes[nodes != node]
                )
                assert len(union) == overlap or len(
                    private_hashes
                ) <= size * max_private_ratio(threshold)


def test_fragment_bytes_per_ngram_are_bounded_regardless_of_fragment_count():
    lengths = range(50, 1050, 10)
    batch = pa.record_batch(
        {"text": [generate_text(length, length).encode() for length in lengths]}
    )
    for n_fragments in (4, 4000):
        [blocks] = cut_corpus(
            [batch], width=3, threshold=Fraction(9, 10), parts=n_fragments
        )
        assert blocks["nodes"].nbytes + blocks["values"].nbytes < 5 * sum(lengths)


def test_prunes_texts_with_common_ngrams_but_no_near_duplicate(spark):
    rng = random.Random(2)
    vocabulary = generate_text(2, 12).split()
    texts = [" ".join(rng.choices(vocabulary, k=200)) for _ in range(100)]
    docs = documents(spark, enumerate([*texts, apply_random_edits(texts[0], 1, 1)]))
    join = JaccardJoin(3, 0.9)
    assert join._linkable_sets(docs, join._members(docs), materialized).count() == 2


@pytest.mark.usefixtures("at_scale")
def test_sketches_and_segments_are_fetched_only_for_comparisons(spark):
    texts = [
        apply_random_edits(generate_text(cluster_id, 200), 1, n_edits)
        for cluster_id in range(10)
        for n_edits in (0, 1)
    ]
    docs = documents(spark, enumerate(texts))
    join = JaccardJoin(3, 0.9)
    sets = materialized(join._linkable_sets(docs, join._members(docs), materialized))
    entries = materialized(join._rarest_ngrams(sets))
    assert entries.where("traits.sketch IS NULL").count() == entries.count() > 200
    sketches_df = jaccard_join._with_sketches(entries, sets).select(
        "node", "traits.sketch"
    )
    assert to_sorted_tuples(sketches_df.distinct()) == to_sorted_tuples(
        sets.select("node", "sketch")
    )
    pairs = (
        sets.selectExpr("node AS a")
        .crossJoin(sets.selectExpr("node AS b"))
        .where("a > b")
    )
    candidate_pairs = materialized(join._close_by_sketch(pairs, sets))
    assert candidate_pairs.count() == 10
    assert (
        jaccard_join._get_pair_segments(
            sets, materialized(candidate_pairs.limit(1)), "b"
        ).count()
        == join.fragments
    )


def test_bucket_of_duplicates_avoids_all_pairs_comparison(spark):
    entries = spark.range(3000).selectExpr(
        "1L AS bucket",
        "id AS node",
        "0 AS traits",
        "0 AS priority",
        "bigint(NULL) AS previous",
    )
    verified_counts = []

    def verify(pairs):
        verified_counts.append(pairs.count())
        return pairs

    components_df = buckets.find_verified_components(
        entries, lambda *_: lit(True), verify, materialized
    )
    assert components_df.where("component = 0").count() == sum(verified_counts) == 2999
