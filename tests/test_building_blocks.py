"""Test the generic operators against brute-force implementations on skewed input."""

import itertools
import random
import time

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import expr, lit, spark_partition_id, zeroifnull

from haulwatch.operators.clipping import ClipRule, sigma_clip
from haulwatch.operators.components import connected_components
from haulwatch.operators.joins import join_aggregate, lookup_join, bloom_filtered_join
from haulwatch.operators.offsets import find_missing_offsets
from haulwatch.operators.quantiles import exact_percentiles
from haulwatch.operators.regions import label_regions
from haulwatch.operators.timeline import Timeline
from haulwatch.plans.vehicles import anomaly_hotspot_regions
from haulwatch.session import session_options
from haulwatch.sources.workspace import materialized
from tests.builders import records, values


@pytest.fixture
def fixed_partitions(spark):
    """Disable AQE so small partitions are not coalesced and their sizes reflect the row distribution."""
    with session_options(spark, {"spark.sql.adaptive.enabled": "false"}):
        yield


def frame(spark, **columns):
    return spark.createDataFrame(pa.table(columns))


def get_largest_partition_fraction(rows):
    sizes = np.bincount([row["task"] for row in rows])
    return sizes.max() / sizes.sum()


def test_timeline_splits_hot_key_with_exact_results(spark, at_scale, fixed_partitions):
    rng = random.Random(0)
    keys = [
        rng.choice(["busy", "busy", "busy", None, str(n % 90)]) for n in range(6000)
    ]
    # The long run of nulls makes some slices entirely null.
    numbers = [
        None if 1000 < n < 3000 or n % 3 == 0 else rng.randrange(n + 1)
        for n in range(6000)
    ]
    timeline = (
        Timeline.of(
            frame(spark, key=keys, place=range(6000), number=numbers),
            ["key"],
            ["place"],
        )
        .previous(previous="number")
        .following(following="number")
        .max_before(peak="number")
        .running_sum(total=zeroifnull("number"))
    )
    rows = records(timeline.frame().withColumn("task", spark_partition_id()))

    assert len(rows) == 6000
    assert get_largest_partition_fraction(rows) < 0.2
    non_null_by_key = {key: [] for key in keys}
    for position, (key, number) in enumerate(zip(keys, numbers, strict=True)):
        if number is not None:
            non_null_by_key[key].append((position, number))
    for row in rows:
        before = [
            number
            for position, number in non_null_by_key[row["key"]]
            if position < row["place"]
        ]
        after = (
            number
            for position, number in non_null_by_key[row["key"]]
            if position > row["place"]
        )
        assert row["previous"] == (before[-1] if before else None)
        assert row["following"] == next(after, None)
        assert row["peak"] == max(before, default=None)
        assert row["total"] == sum(before) + (row["number"] or 0)


def test_timeline_with_many_slices_is_planned_quickly(spark, at_scale):
    df = spark.range(300_000).selectExpr("0 AS key", "id AS place")
    with session_options(spark, {"spark.sql.shuffle.partitions": "5000"}):
        timeline = Timeline.of(df, ["key"], ["place"])
    lagged = timeline.previous(before="place").frame()
    start_time = time.monotonic()
    lagged.explain()
    assert time.monotonic() - start_time < 30
    assert lagged.where("before = place - 1").count() == 299_999


def test_timeline_deduplication_is_opt_in(spark, at_scale):
    df = frame(spark, place=[*range(2000), *[7] * 2000])
    assert (
        Timeline.of(df, [], ["place"]).previous(before="place").frame().count() == 4000
    )
    ranked = (
        Timeline.one_per_place(df, [], ["place"]).dense_rank("place", "rank").frame()
    )
    assert values(ranked, "place", "rank") == [
        (position, position + 1) for position in range(2000)
    ]


def test_dense_rank_handles_ties_across_partitions(spark, at_scale, fixed_partitions):
    scores = [n if n % 3 == 0 else 300 for n in range(3000)]
    timeline = Timeline.of(
        frame(spark, score=scores, id=range(3000)), [], ["score", "id"]
    )
    ranked = timeline.dense_rank("score", "rank").frame()
    rows = records(ranked.withColumn("task", spark_partition_id()))
    assert all(row["rank"] == row["score"] // 3 + 1 for row in rows)
    assert get_largest_partition_fraction(rows) < 0.2


def test_lookup_join_on_large_table_salts_hot_key(spark, at_scale, fixed_partitions):
    facts = spark.range(6000).withColumn("key", expr("IF(id % 2 = 0, 0, id % 101)"))
    lookup = spark.range(100).selectExpr("id AS key", "id * 2 AS doubled")
    joined = lookup_join(facts, lookup, ["key"], spread_by=["id"])
    rows = records(joined.withColumn("task", spark_partition_id()))
    assert sorted(row["id"] for row in rows) == list(range(6000))
    assert all(
        row["doubled"] == (row["key"] * 2 if row["key"] < 100 else None) for row in rows
    )
    assert get_largest_partition_fraction(rows) < 0.2


def test_hot_key_salting_scales_with_shuffle_partitions(
    spark, at_scale, fixed_partitions
):
    facts = spark.range(6000).withColumn("key", lit(0))
    lookup = frame(spark, key=[0, 1])
    with session_options(spark, {"spark.sql.shuffle.partitions": "64"}):
        joined = lookup_join(facts, lookup, ["key"], spread_by=["id"])
        assert len(set(joined.select(spark_partition_id()).collect())) > 32


def test_join_aggregate_splits_skewed_partition(spark, at_scale):
    facts = spark.range(0, 40_000, numPartitions=16).withColumn(
        "key", expr("id % 2 * id")
    )
    small_partition_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    }
    with session_options(spark, small_partition_conf):
        joined = join_aggregate(facts, facts.groupBy("key").count(), "key")
        rows = records(joined.withColumn("task", spark_partition_id()))
    assert all(row["count"] == (1 if row["key"] else 20_000) for row in rows)
    assert len(rows) == 40_000 and get_largest_partition_fraction(rows) < 0.2


def test_bloom_filter_is_applied_before_join_shuffle(spark, at_scale, capsys):
    joined = bloom_filtered_join(
        spark.range(200_000), spark.range(-50, 200_000, 10), "id"
    )
    assert values(joined, "id") == [(number,) for number in range(0, 200_000, 10)]
    joined.explain()
    plan = capsys.readouterr().out
    assert plan.index("Exchange hashpartitioning(id") < plan.index(
        "BroadcastHashJoin [_word"
    )


def test_percentiles_are_exact(spark):
    rng = np.random.default_rng(0)
    columns = {
        "wide": rng.integers(-(2**52), 2**52, 20_000).tolist(),
        "dense": (10**15 + rng.integers(0, 10**6, 20_000)).tolist(),
        "repeated": [0] * 9_999 + [-5] + [3] * 10_000,
        "single": [None] * 19_999 + [42],
        "empty": pa.nulls(20_000, pa.int64()),
    }
    quantiles = [0, 0.1, 0.5, 0.95, 1]
    result = exact_percentiles(frame(spark, **columns), quantiles)
    assert set(result) == set(columns) - {"empty"}
    for name, percentiles in result.items():
        non_null = [value for value in columns[name] if value is not None]
        assert percentiles == pytest.approx(np.quantile(non_null, quantiles), rel=5e-16)


def compute_clipped_stats(numbers, rule):
    inliers, passes = np.array(numbers), 0
    while passes < rule.max_passes:
        is_inlier = (
            abs(inliers - inliers.mean())
            <= rule.deviations * inliers.std() + rule.slack
        )
        if is_inlier.all():
            break
        inliers, passes = inliers[is_inlier], passes + 1
    return len(numbers), passes, len(inliers), inliers.mean(), inliers.std()


@pytest.mark.parametrize("max_values_in_row", [1000, 3])
def test_in_row_and_multi_pass_sigma_clipping_match_numpy(spark, max_values_in_row):
    rule = ClipRule(max_passes=3)
    groups = {
        "one": [80.0],
        "constant": [1e9] * 30,
        "spiked": [
            *np.random.default_rng(0).normal(80, 2, 100).round(1).tolist(),
            130.0,
        ],
        "settled": [1.0, 2.0, 3.0, 4.0, 5.0],
        "never settles": [0.0] * 40 + [10.0**power for power in range(6)],
    }
    pairs = [(key, number) for key, numbers in groups.items() for number in numbers]
    df = frame(
        spark, key=[key for key, _ in pairs], number=[number for _, number in pairs]
    )
    clipped_stats = sigma_clip(df, "key", "number", rule, max_values_in_row)
    result = {key: stats for key, *stats in clipped_stats.collect()}
    assert result == {
        key: pytest.approx(compute_clipped_stats(group, rule))
        for key, group in groups.items()
    }


def flood_fill(cells):
    region_by_cell = {}
    for origin in sorted(cells):
        stack = [origin]
        while stack:
            y, x = cell = stack.pop()
            if cell in cells and cell not in region_by_cell:
                region_by_cell[cell] = origin
                stack.extend(itertools.product((y - 1, y, y + 1), (x - 1, x, x + 1)))
    return region_by_cell


def test_finds_connected_components_across_partitions(spark):
    path_nodes = random.Random(2).sample(range(100, 160), 60)
    a, b = zip(
        *itertools.pairwise(path_nodes),
        *((leaf, 50) for leaf in range(20)),
        (7, 7),
        (3, 50),
    )
    components = connected_components(
        frame(spark, a=a, b=b).repartition(4), materialized, 20
    )
    expected = {node: 100 for node in range(101, 160)} | dict.fromkeys(
        [*range(1, 20), 50], 0
    )
    assert values(components, "node", "component") == sorted(expected.items())


def test_region_labels_match_flood_fill_across_many_small_tiles(spark):
    rng, extent = random.Random(0), 60
    random_cells = {
        (y, x) for y in range(30) for x in range(extent) if rng.random() < 0.36
    }
    zigzag_cells = {(y, x) for y in range(32, extent, 2) for x in range(extent)}
    zigzag_cells |= {(y, 0 if y % 4 == 1 else extent - 1) for y in range(33, extent, 2)}
    ys, xs = zip(*(random_cells | zigzag_cells), strict=True)
    labelled = label_regions(frame(spark, y=ys, x=xs), extent, tile=5)
    result = {(row.y, row.x): tuple(row.region) for row in labelled.collect()}
    assert result == flood_fill(random_cells | zigzag_cells)


def test_hotspot_cell_groups_are_not_skewed(spark, data_dir, monkeypatch):
    group_sizes = []
    grouped_data_cls = type(spark.range(0).groupBy())
    original_apply = grouped_data_cls.applyInArrow

    def record_sizes_and_apply(grouped, *args):
        group_sizes.extend(row["count"] for row in grouped.count().collect())
        return original_apply(grouped, *args)

    monkeypatch.setattr(grouped_data_cls, "applyInArrow", record_sizes_and_apply)
    anomaly_hotspot_regions(spark, f"{data_dir}/sf0.1")
    assert max(group_sizes) < 0.2 * sum(group_sizes)


def test_offset_gaps_are_found_within_and_between_blocks(spark):
    offsets = [-70, -1, 0, 2, *range(63, 256), 257, 320, 383, 2**40, 2**40]
    readings = frame(spark, kafka_partition=[0] * len(offsets), kafka_offset=offsets)
    expected = [(a + 1, b - 1) for a, b in itertools.pairwise(offsets) if b > a + 1]
    assert (
        values(find_missing_offsets(readings), "first_offset", "last_offset")
        == expected
    )
