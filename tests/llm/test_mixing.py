import random
from collections import Counter
from itertools import product

import pytest
from pyspark.sql.functions import col

from haulwatch.llm.flow import allocate_capped_targets, min_cost_max_flow
from haulwatch.llm.mixing import mix_sources
from haulwatch.session import session_options
from tests.llm.corpus import frame, to_sorted_tuples, with_conflicting_columns


def run_mix_sources(spark, rows, weights, **options):
    docs = with_conflicting_columns(
        frame(spark, rows, "doc_id long, tags array<string>, length long")
    )
    return mix_sources(docs, weights, col("tags"), col("length"), **options)


def test_excess_is_redistributed_until_targets_are_within_limits():
    weights = {"a": 5, "b": 2, "c": 1, None: 0}
    limits = {"a": 10, "b": 50, "c": 900, None: 9}
    assert allocate_capped_targets(weights, limits, 100) == {
        "a": 10,
        "b": 50,
        "c": 40,
        None: 0,
    }


@pytest.mark.parametrize("seed", range(25))
def test_min_cost_max_flow_matches_brute_force(seed):
    rng = random.Random(seed)
    patterns = rng.sample([("a",), ("b",), ("a", "b"), ("b", "c"), ("a", "c")], 3)
    sizes = {pattern: rng.randint(1, 2) for pattern in patterns}
    quotas = {source: rng.randint(0, 4) for source in "abc"}
    edges = [(pattern, source) for pattern in sizes for source in pattern]

    def score_flow(flow):
        used, received = Counter(), Counter()
        for (pattern, source), n_words in flow.items():
            used[pattern] += n_words
            received[source] += n_words
        if any(used[p] > 3 * sizes[p] for p in used) or received - Counter(quotas):
            return -1, 0
        cost = sum((1 + i // sizes[p]) ** 2 for p in used for i in range(used[p]))
        return used.total(), -cost

    candidate_flows = product(*(range(quotas[source] + 1) for _, source in edges))
    best_score = max(
        score_flow(dict(zip(edges, amounts))) for amounts in candidate_flows
    )
    assert score_flow(min_cost_max_flow(sizes, quotas, 3)) == best_score


def test_overlapping_sources_reach_their_targets_with_few_repeats(spark):
    rng = random.Random(5)
    tags = [["web"]] * 6 + [["web", "code"], ["code"], ["books", "web"], [None]]
    rows = [(doc_id, rng.choice(tags), rng.randint(1, 20)) for doc_id in range(2000)]
    weights = {"web": 3, "code": 3, "books": 1, None: 5}
    mix = run_mix_sources(spark, rows, weights)
    sampled_sizes, repeats = Counter(), {}
    for row in mix.documents.collect():
        repeats.setdefault(tuple(row.document.tags), set()).add(row.repeats)
        sampled_sizes.update(
            {draw.source: draw.repeats * row.size for draw in row.draws}
        )
    for source in mix.sources.collect():
        assert source.routed == round(source.target)
        assert sampled_sizes[source.source] == pytest.approx(source.target, abs=40)
    assert (repeats["web",], repeats[None,], max(repeats["code",])) == ({0, 1}, {3}, 2)

    def collect_repeats(mix):
        return to_sorted_tuples(mix.documents.select("document.doc_id", "repeats"))

    with session_options(spark, {"spark.sql.shuffle.partitions": "5"}):
        assert collect_repeats(
            run_mix_sources(spark, rows[::-1], weights)
        ) == collect_repeats(mix)
    assert collect_repeats(
        run_mix_sources(spark, rows, weights, seed=1)
    ) != collect_repeats(mix)


def test_handles_edge_case_rows(spark):
    eligible = [(1, ["a"], 5), (1, ["a"], 5), (None, ["a", "a", "unweighted"], 10**12)]
    ineligible = [(2, ["a"], None), (3, ["b"], 0), (4, None, 5), (5, ["unweighted"], 5)]
    mix = run_mix_sources(
        spark, eligible + ineligible, {"a": 1, "b": 1}, budget=10**13, max_repeats=2
    )
    assert mix.documents.count() == 7
    assert to_sorted_tuples(
        mix.corpus().select("doc_id", "copy", "size")
    ) == to_sorted_tuples(
        (doc_id, copy, "extra") for doc_id, _, _ in eligible for copy in (1, 2)
    )
