import math
import random

import pytest

from haulwatch.llm.topk_search import quantize_vectors, top_k
from tests.llm.corpus import frame, to_sorted_tuples, with_conflicting_columns


def make_quantized_vectors(spark, rows):
    dense_vectors = with_conflicting_columns(
        frame(spark, rows, "n long, values array<double>")
    )
    return quantize_vectors(dense_vectors, "n", "values")


@pytest.mark.parametrize("sizes", [{}, {"shard_rows": 40, "block_queries": 4}])
def test_results_match_brute_force_with_many_ties(spark, sizes):
    rng = random.Random(6)
    vectors = {
        n: rng.choices([0, 0, 0, -0.3, 0.0004, 1], k=rng.randint(0, 6))
        for n in range(200)
    }
    expected = []
    for query_id in range(0, 200, 20):
        scores = {
            n: sum(
                math.floor(1024 * x) * math.floor(1024 * y)
                for x, y in zip(vectors[query_id], vector)
            )
            for n, vector in vectors.items()
            if n != query_id
        }
        top_ids = sorted(scores, key=lambda n: (-scores[n], n))[:10]
        expected += [
            (query_id, rank, n, scores[n]) for rank, n in enumerate(top_ids, start=1)
        ]
    candidates = make_quantized_vectors(spark, vectors.items())
    assert to_sorted_tuples(
        top_k(candidates.where("id % 20 = 0"), candidates, **sizes)
    ) == to_sorted_tuples(expected)


def test_handles_edge_case_rows(spark):
    invalid_vectors = [None, [1, None], [math.nan], [math.inf], [3e38]]
    rows = [
        (1, [1]),
        (1, [1]),
        (2, [0.5] * 50_000),
        (3, []),
        (None, [1]),
        *enumerate(invalid_vectors, 4),
    ]
    candidates = make_quantized_vectors(spark, rows)
    result = top_k(candidates.where("id = 1"), candidates)
    assert to_sorted_tuples(result) == [(1, 1, 2, 1024 * 512), (1, 2, 3, 0)]
    assert top_k(candidates, candidates.where("false")).count() == 0
