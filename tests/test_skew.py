"""Test the skew-safe operators against pure Python reference implementations."""

import itertools
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from offblock.operators import skew
from offblock.operators.graph import connected_components
from tests.comparing import assert_same_rows, to_sorted_tuples

BLOCK_WIDTHS = [1, 7, 1000]


@pytest.fixture(scope="module")
def groups():
    """Ordered (place, value) pairs for a hot key, a constant-valued key and a single-row key."""
    rng = Random(1)
    return {
        "hot": [
            (position, rng.choice([1, 1, 2, None]))
            for position in sorted(rng.sample(range(400), 200))
        ],
        "constant": [(position, 5) for position in range(30)],
        "single": [(3, None)],
    }


@pytest.fixture(scope="module")
def rows(spark, groups):
    records = [
        {"key": key, "place": position, "value": value}
        for key in groups
        for position, value in groups[key]
    ]
    return spark.createDataFrame(pa.Table.from_pylist(records))


@pytest.mark.parametrize("width", BLOCK_WIDTHS)
def test_running_total(rows, groups, width):
    totals_df = skew.running_total(
        rows, ["key"], ["place"], F.floor(rows.place / width), F.col("place")
    )
    expected = [
        (
            key,
            position,
            sum(other for other, _ in group if other <= position),
            sum(other for other, _ in group),
        )
        for key, group in groups.items()
        for position, _ in group
    ]
    assert_same_rows(
        totals_df.select("key", "place", "running_total", "group_total"), expected
    )


@pytest.mark.parametrize("width", BLOCK_WIDTHS)
def test_forward_fill(rows, groups, width):
    filled_df = skew.forward_fill(
        rows, ["key"], ["place"], F.floor(rows.place / width), F.col("value")
    )
    expected = [
        (
            key,
            position,
            next(
                (value for _, value in reversed(group[:index]) if value is not None),
                None,
            ),
        )
        for key, group in groups.items()
        for index, (position, _) in enumerate(group)
    ]
    assert_same_rows(filled_df.select("key", "place", "previous"), expected)


@pytest.mark.parametrize("width", BLOCK_WIDTHS)
def test_aggregate_consecutive_runs(rows, groups, width):
    runs_df = skew.aggregate_consecutive_runs(
        rows, ["key"], ["place"], F.floor(rows.place / width), "value", length=F.lit(1)
    )
    expected = []
    for key, group in groups.items():
        runs = [
            (value, [position for position, _ in run])
            for value, run in itertools.groupby(group, lambda item: item[1])
        ]
        next_starts = [positions[0] for _, positions in runs[1:]] + [None]
        for run_number, ((value, positions), next_start) in enumerate(
            zip(runs, next_starts, strict=True), 1
        ):
            expected.append(
                (
                    key,
                    run_number,
                    value,
                    positions[0],
                    positions[-1],
                    next_start,
                    len(positions),
                )
            )
    assert_same_rows(
        runs_df.select(
            "key", "run", "value", "first_at", "last_at", "next_at", "length"
        ),
        expected,
    )


@pytest.mark.parametrize("width", BLOCK_WIDTHS)
def test_running_min_max(rows, groups, width):
    min_max_df = skew.add_running_min_max(
        rows,
        ["key"],
        "place",
        F.floor(rows.place / width),
        F.col("value"),
        F.col("value"),
    )
    expected = []
    for key, group in groups.items():
        for index, (position, _) in enumerate(group):
            preceding = [value for _, value in group[:index] if value is not None]
            expected.append(
                (
                    key,
                    position,
                    min(preceding, default=None),
                    max(preceding, default=None),
                )
            )
    assert_same_rows(min_max_df.select("key", "place", "least", "greatest"), expected)


def test_joining_halves_yields_each_pair_exactly_once(rows, groups):
    halves_df = skew.halves(rows, ["key"], ["place"], F.floor(F.col("place") / 7))
    lower_df = halves_df.filter("not upper")
    upper_df = halves_df.filter("upper").withColumnRenamed("place", "later")
    expected = [
        (key, a, b)
        for key, group in groups.items()
        for (a, _), (b, _) in itertools.combinations(group, 2)
    ]
    assert_same_rows(
        lower_df.join(upper_df, ["key", "cell"]).select("key", "place", "later"),
        expected,
    )


def test_skew_safe_join_lets_aqe_split_hot_key(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10KB"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10KB")
    skewed_df = session.range(100_000, numPartitions=8).withColumn(
        "key", F.when(F.col("id") < 1000, F.col("id"))
    )
    joined_df = skew.skew_safe_join(
        skewed_df, skewed_df.groupBy("key").count(), ["key"]
    )
    assert len(joined_df.collect()) == 100_000
    assert "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()


def test_connected_components_on_shuffled_chain_and_star_graphs(spark):
    chain = Random(2).sample(range(1, 60), 59)
    edges = [
        *itertools.pairwise(chain),
        *[(500, leaf) for leaf in range(100, 140)],
        (900, 900),
    ]
    components_df = connected_components(
        spark.createDataFrame(
            pa.table(list(zip(*edges, strict=True)), names=["a", "b"])
        )
    )
    expected = [(node, 1) for node in range(2, 60)] + [
        (node, 100) for node in [*range(101, 140), 500]
    ]
    assert to_sorted_tuples(components_df) == to_sorted_tuples(expected)
