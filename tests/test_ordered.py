"""Test that ordered operators match window functions, including across partition boundaries."""

import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, lag, lead

from tests.support import NO_COALESCE_CONF, assert_same_rows, configured, collect_rows
from wardway.operators import ordered
from wardway.operators.relational import (
    lookup_join,
    prefilter_by_ids,
    repeat_rows,
    semi_join,
    create_local_df,
)


@pytest.fixture(autouse=True)
def many_slices(spark):
    with configured(spark, NO_COALESCE_CONF | {"spark.sql.shuffle.partitions": "9"}):
        yield


@pytest.fixture
def rows(spark):
    rng = random.Random(3)
    keys = ["hot"] * 12 + [None] * 4 + ["a", "z"]
    values = [None, *range(-5, 30)]
    records = [
        (rng.choice(keys), step, rng.choice(values))
        for step in rng.sample(range(999), 300)
    ]
    return create_local_df(spark, records, "key string, step bigint, value bigint")


def test_row_numbers_are_consecutive_from_one(rows):
    numbered_df = ordered.with_row_number(rows, [desc("step")], "place").select(
        "step", "place"
    )
    steps = sorted((row[1] for row in collect_rows(rows)), reverse=True)
    assert dict(collect_rows(numbered_df)) == {
        step: row_number for row_number, step in enumerate(steps, 1)
    }


@pytest.mark.parametrize("block_size", [1, 7, 1000])
def test_lead_lag_matches_window_functions(rows, block_size):
    def build_lead_lag_columns(window):
        return {
            "ahead": lead("step", 2).over(window),
            "behind": lag("step").over(window),
        }

    actual_df = ordered.with_lead_lag(
        rows, ["key"], ["step"], 2, build_lead_lag_columns, block_size
    )
    expected_df = rows.withColumns(
        build_lead_lag_columns(Window.partitionBy("key").orderBy("step"))
    )
    assert_same_rows(collect_rows(actual_df), collect_rows(expected_df))


@pytest.mark.parametrize("combine", [F.sum, F.min, F.max])
def test_preceding_aggregate_matches_window_aggregate(rows, combine):
    actual_df = ordered.with_preceding_aggregate(
        rows, ["key"], ["step"], combine, "value", "so_far"
    )
    preceding_window = (
        Window.partitionBy("key")
        .orderBy("step")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    assert_same_rows(
        collect_rows(actual_df),
        collect_rows(rows.select("*", combine("value").over(preceding_window))),
    )


def test_quantiles_match_numpy(rows):
    probabilities = {"least": 0, "median": 0.5, "high": 0.9, "most": 1}
    counts_df = rows.groupBy("key", "value").count()
    actual_df = ordered.exact_quantiles(
        counts_df, ["key"], "value", "count", probabilities
    )
    non_null_rows = collect_rows(rows.dropna(subset="value"))
    expected_rows = [
        (
            key,
            *np.quantile(
                [row[2] for row in non_null_rows if row[0] == key],
                list(probabilities.values()),
            ),
        )
        for key in {row[0] for row in non_null_rows}
    ]
    assert_same_rows(collect_rows(actual_df), expected_rows)


def test_repeated_rows_are_numbered_across_chunks(spark):
    counts_df = create_local_df(
        spark, [("a", 7), ("b", 0), ("c", 3)], "key string, n bigint"
    )
    expected_rows = [("a", n) for n in range(7)] + [("c", n) for n in range(3)]
    assert (
        sorted(collect_rows(repeat_rows(counts_df, "n", "copy", chunk=3)))
        == expected_rows
    )


def test_lookup_join_is_null_safe_and_fans_out_on_duplicate_keys(spark):
    left_df = create_local_df(spark, [(1,), (2,), (None,)], "key int")
    lookup_df = create_local_df(
        spark, [(1, "x"), (1, "y"), (None, "z")], "key int, label string"
    )
    expected_rows = [(1, "x"), (1, "y"), (2, None), (None, "z")]
    assert_same_rows(collect_rows(lookup_join(left_df, lookup_df)), expected_rows)


@pytest.mark.parametrize("keys", [["a", "z"], [None, "a"], [None], []])
def test_semi_join_keeps_only_matching_keys(spark, rows, keys):
    actual_df = semi_join(
        rows, create_local_df(spark, [(key,) for key in keys * 2], "key string")
    )
    assert_same_rows(
        collect_rows(actual_df), [row for row in collect_rows(rows) if row[0] in keys]
    )


@pytest.mark.parametrize("most_ids, kept", [(2, [3, 6]), (1, [3, 4, 5, 6])])
def test_prefilter_falls_back_to_range_filter_above_broadcast_limit(
    spark, most_ids, kept
):
    actual_df = prefilter_by_ids(
        spark.range(10), create_local_df(spark, [(3,), (6,)], "id bigint"), most_ids
    )
    assert sorted(row.id for row in actual_df.collect()) == kept
