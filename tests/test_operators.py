"""Test the generic operators against brute-force results on skewed inputs."""

import random
from collections import Counter
from itertools import accumulate
from statistics import median_low

import pyarrow as pa
import pytest
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    lit,
    sort_array,
    spark_partition_id,
    when,
)

from tallyhouse.operators.components import connected_components
from tallyhouse.operators.constraints import ConstraintError, validate_primary_key
from tallyhouse.operators.groups import apply_per_group
from tallyhouse.operators.joins import lookup_join
from tests.support.compare import to_row_multiset

VALUES_BY_GROUP = {
    "hot": random.Random(1).choices(range(-9, 30), k=200),
    None: [5, 3, 3, 8, 1, 2],
    "small": [2, 1],
    "one": [7],
}


@pytest.fixture
def grouped(spark, at_scale):
    rows = [
        {"key": key, "n": n, "value": value}
        for key, values in VALUES_BY_GROUP.items()
        for n, value in enumerate(values)
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows))


def test_window_results_are_correct_across_slices(grouped):
    def compute(df, groups):
        value = col("value")
        df = groups.running_sum(df, ["n"], total=value)
        df = groups.running_max(df, ["n"], peak=value)
        df = groups.previous(df, [desc("n")], following=value)
        return groups.aggregate(
            groups.median(df, "value", "middle", min_rows=2), size=count("*")
        )

    expected = Counter(
        (
            key,
            n,
            *window_values,
            median_low(values) if len(values) > 1 else None,
            len(values),
        )
        for key, values in VALUES_BY_GROUP.items()
        for n, window_values in enumerate(
            zip(
                values, accumulate(values), accumulate(values, max), [*values[1:], None]
            )
        )
    )
    assert to_row_multiset(apply_per_group(grouped, ["key"], compute)) == expected


def test_previous_does_not_skip_nulls(grouped):
    first_row_flag = when(col("n") == 0, 1)
    result_df = apply_per_group(
        grouped,
        ["key"],
        lambda df, groups: groups.previous(df, ["n"], before=first_row_flag),
    )
    assert to_row_multiset(result_df.dropna(subset="before"), "n") == {(1,): 3}


def test_running_sum_distributes_duplicate_rows_across_partitions(spark, at_scale):
    duplicates_df = spark.range(4000).select(
        lit("hot").alias("key"), lit(1).alias("value")
    )
    numbered_df = apply_per_group(
        duplicates_df,
        ["key"],
        lambda df, groups: groups.running_sum(df, ["value"], place=lit(1)),
    )
    row_numbers, partition_ids = zip(
        *numbered_df.select("place", spark_partition_id()).collect()
    )
    assert sorted(row_numbers) == list(range(1, 4001))
    assert max(Counter(partition_ids).values()) < 800


@pytest.mark.parametrize(("match_nulls", "found"), [(False, None), (True, "for null")])
def test_lookup_join_matches_null_keys_only_when_enabled(spark, match_nulls, found):
    df = spark.createDataFrame(pa.table({"key": [0, 1, None]}))
    lookup_df = spark.createDataFrame(
        pa.table({"key": [0, None], "value": ["for 0", "for null"]})
    )
    joined_df = lookup_join(df, lookup_df, ["key"], match_nulls=match_nulls)
    assert to_row_multiset(joined_df) == Counter(
        [(0, "for 0"), (1, None), (None, found)]
    )


def test_connected_components_handles_long_chain_star_and_cycle(spark):
    chain = random.Random(2).sample(range(400), 400)
    star = [(500, n) for n in range(501, 700)]
    edges = [
        *zip(chain, chain[1:]),
        *star,
        (800, 801),
        (801, 802),
        (802, 800),
        (900, 900),
    ]
    labels_df = connected_components(
        spark.createDataFrame(pa.table(dict(zip(("left", "right"), zip(*edges)))))
    )
    components = (
        labels_df.groupBy("component").agg(sort_array(collect_list("node"))).collect()
    )
    assert sorted(nodes for _, nodes in components) == [
        list(range(400)),
        list(range(500, 700)),
        [800, 801, 802],
    ]


@pytest.mark.parametrize(
    ("keys", "problem"), [([1, None], "is null"), ([1, 2, 2], "repeats 2")]
)
def test_validate_primary_key_rejects_nulls_and_duplicates(spark, keys, problem):
    with pytest.raises(ConstraintError, match=problem):
        validate_primary_key(spark.createDataFrame(pa.table({"key": keys})), "key")


@pytest.mark.parametrize(
    "kinds", [("int", "bigint"), ("bigint", "int"), ("decimal(9,1)", "decimal(30,2)")]
)
def test_lookup_join_matches_keys_of_different_types(spark, at_scale, kinds):
    df, lookup_df = (
        spark.range(100).select(col("id").cast(data_type)) for data_type in kinds
    )
    assert lookup_join(df, lookup_df, ["id"], "inner").count() == 100
