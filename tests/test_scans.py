"""Tests for running aggregates and joins under heavy data skew."""

from itertools import groupby
from random import Random

import pytest
from pyspark.sql.functions import spark_partition_id

from poolstay.domain import DAY
from poolstay.functions import alias_exprs
from poolstay.operators import scans
from poolstay.operators.intervals import (
    label_interval_islands,
    overlap_join,
    point_in_interval_join,
)
from poolstay.operators.joins import as_of_join, lookup_join
from poolstay.operators.scans import WindowFrame, max_of, min_of, sum_of
from tests.support import (
    assert_same_rows,
    frame,
    override_large_group_threshold,
    physical_plan,
    settings,
    to_sorted_tuples,
)


@pytest.mark.parametrize("scan", [scans.scan_whole, scans.scan_sliced, scans.running])
def test_scans_match_python_reference(spark, scan):
    rng = Random(1)
    rows = [
        (
            rng.choice(["hot", "hot", None, str(rng.randrange(40))]),
            position,
            rng.choice([None, *range(-9, 10)]),
        )
        for position in range(600)
    ]
    expected = []
    for _, group in groupby(
        sorted(rows, key=lambda row: (str(row[0]), -row[1])), key=lambda row: row[0]
    ):
        group, seen, running_sums = list(group), [], []
        group_max = max(
            (value for _, _, value in group if value is not None), default=None
        )
        for key, position, value in group:
            preceding_min = min(seen, default=None)
            if value is not None:
                seen.append(value)
                running_sums.append(sum(seen))
            expected.append(
                (
                    key,
                    position,
                    value,
                    running_sums[-1] if running_sums else None,
                    preceding_min,
                    group_max,
                    max(running_sums, default=None),
                )
            )

    first_stage = {
        "total": sum_of("value"),
        "low": min_of("value", WindowFrame.BEFORE),
        "top": max_of("value", WindowFrame.WHOLE),
    }
    with override_large_group_threshold(spark, 50):
        df = frame(spark, rows, "key string, place int, value int")
        assert_same_rows(
            scan(df, ["key"], ["place DESC"], first_stage, {"peak": max_of("total")}),
            expected,
        )


@pytest.mark.parametrize("place", ["id", "7"], ids=["distinct rows", "identical rows"])
def test_large_group_is_split_across_partitions(spark, place):
    ids = spark.range(0, 160_000, numPartitions=32)
    df = ids.selectExpr("if(id >= 0, 'hot', 'cold') AS key", f"{place} AS place")
    numbered_df = scans.running(df, ["key"], ["place"], {"number": sum_of("1")})
    partition_sizes = numbered_df.groupBy(spark_partition_id()).count()
    assert max(size for _, size in partition_sizes.collect()) < 40_000
    assert numbered_df.selectExpr(
        "count(DISTINCT number)", "min(number)", "max(number)"
    ).first() == (160_000, 1, 160_000)


def test_sliced_scan_is_deterministic_after_shuffle_output_loss(spark):
    df = spark.range(0, 5_000, numPartitions=8).selectExpr(
        "id", "id % 2 AS key", "id % 7 AS place"
    )
    numbered_df = scans.scan_sliced(df, ["key"], ["place"], {"number": sum_of("1")})
    expected = sorted(numbered_df.collect())
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert sorted(numbered_df.collect()) == expected


def test_lookup_join_uses_aqe_skew_join_when_broadcast_is_disabled(spark):
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.shuffle.partitions": "64",
    }
    with settings(spark, skew_join_conf):
        df = spark.range(0, 90_000, numPartitions=8).selectExpr(
            "if(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS x"
        )
        key_counts = df.groupBy("key").agg(*alias_exprs(size="count(*)"))
        result = (
            lookup_join(df, key_counts, ["key"])
            .groupBy("key")
            .agg(*alias_exprs(n="count(*)", size="max(size)", x="max(x)"))
        )
        assert all(row.n == row.size for row in result.collect())
        assert "skew=true" in physical_plan(result)


@pytest.mark.parametrize(
    "strict, expected", [(False, [None, "b", "b", "c"]), (True, [None, None, "b", "b"])]
)
def test_as_of_join_returns_latest_match(spark, strict, expected):
    left = frame(
        spark, [("k", position) for position in (1, 2, 3, 5)], "key string, place int"
    )
    right_rows = [("k", 2, "b"), ("k", 2, "a"), ("k", 5, "c"), ("other", 0, "z")]
    right = frame(spark, right_rows, "key string, place int, v string")
    assert [
        row[2]
        for row in to_sorted_tuples(
            as_of_join(left, right, ["key"], ["place"], "v", strict=strict)
        )
    ] == expected


def test_interval_joins_match_nested_loops(spark):
    rng = Random(2)

    def generate_intervals(count):
        starts = [rng.randrange(50) * 8 * DAY - rng.randrange(2) for _ in range(count)]
        return [
            (rng.randrange(3), start, start + rng.choice([0, 8, 32, 200]) * DAY)
            for start in starts
        ]

    left_rows = [*generate_intervals(60), (0, 5, 2**63 - 1)]
    right_rows = [*generate_intervals(20), (1, -(2**63), 2**63 - 1)]
    left = frame(spark, left_rows, "key int, a bigint, b bigint")
    right = frame(spark, right_rows, "key int, c bigint, d bigint")
    pairs = [
        (key, a, b, c, d)
        for key, a, b in left_rows
        for right_key, c, d in right_rows
        if key == right_key
    ]
    overlapping = [(key, a, b, c, d) for key, a, b, c, d in pairs if a <= d and c <= b]
    containing = [(key, a, b, c, d) for key, a, b, c, d in pairs if c <= a <= d]
    assert_same_rows(
        overlap_join(left, ("a", "b"), right, ("c", "d"), ["key"]), overlapping
    )
    assert_same_rows(
        point_in_interval_join(left, "a", right, ("c", "d"), ["key"]), containing
    )


def test_islands_merge_overlapping_but_not_adjacent_intervals(spark):
    df = frame(
        spark,
        [(0, 0, 10), (0, 2, 3), (0, 10, 12), (0, 13, 13), (0, 13, 20)],
        "key int, a int, b int",
    )
    labelled_df = label_interval_islands(
        df, scans.scan_whole, ["key"], ("a", "b"), "run"
    )
    assert [row[3] for row in to_sorted_tuples(labelled_df)] == [0, 0, 0, 13, 13]


def test_only_hot_keys_use_sliced_scan_regardless_of_total_row_count(spark):
    def count_sliced_rows(key_expr):
        def keep_if_sliced(df, scan):
            return df.filter(str(scan is scans.scan_sliced))

        with override_large_group_threshold(spark, 100):
            return scans.apply_per_group(
                spark.range(100_000).select(*alias_exprs(key=key_expr)),
                ["key"],
                keep_if_sliced,
            ).count()

    assert count_sliced_rows("id") == 0
    assert 30_000 < count_sliced_rows("greatest(id, 30000)") < 30_200
