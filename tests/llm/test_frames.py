"""Test that joins salt hot keys and sampling selects the distinct rows with the smallest hashes."""

from pyspark.sql.functions import spark_partition_id, xxhash64

from tests import support
from wardway.llm import frames


def test_salted_join_distributes_hot_key_and_matches_unsalted_join(spark):
    skewed_df = spark.range(200_000).selectExpr(
        "id", "IF(id % 3 = 0, 0, nullif(id, 1)) AS key"
    )
    lookup_df = spark.range(0, 400_000, 2).selectExpr("id div 4 AS key", "id AS value")
    config = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "12",
    }
    with support.configured(spark, support.NO_COALESCE_CONF | config):
        joined_df = frames.salted_join(skewed_df, lookup_df, ["key"], ["id"], "left")
        actual = joined_df.withColumn("task", spark_partition_id()).toArrow()
    sort_keys = [("id", "ascending"), ("value", "ascending")]
    expected = skewed_df.join(lookup_df, "key", "left").toArrow()
    assert (
        actual.drop_columns("task").sort_by(sort_keys).to_pydict()
        == expected.sort_by(sort_keys).to_pydict()
    )
    assert max(actual["task"].value_counts().field("counts").to_pylist()) < 0.2 * len(
        actual
    )


def test_sample_includes_all_distinct_rows_of_low_cardinality_class(spark):
    df = spark.range(9000).selectExpr(
        "id % 2 AS label", "IF(id % 2 = 0, id % 6, id) AS value"
    )
    ranked_rows = sorted(
        set(support.collect_rows(df.select("label", xxhash64(*df.columns), "value")))
    )
    sampled_df = frames.sample_classes(df, "label", 20)
    support.assert_same_rows(
        support.collect_rows(sampled_df), [row[::2] for row in ranked_rows[: 3 + 20]]
    )
