"""Random forest regression for trip duration, fitted with ``pyspark.ml``."""

import math
from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, greatest, least, lit

from wardway.session import materialize

# Keep leaves large: a few outlier trips last for hours and would skew the mean of a small leaf.
FOREST_PARAMS = {
    "numTrees": 20,
    "maxDepth": 6,
    "maxBins": 64,
    "minInstancesPerNode": 40,
    "featureSubsetStrategy": "0.7",
}
ROWS_PER_PARTITION = 1_000_000
FEWEST_PARTITIONS = 8


def forest_predictions(
    train: DataFrame, df: DataFrame, label: str, features: Sequence[str], seed: int
) -> DataFrame:
    """Fit on ``train`` and add ``preds_forest`` to ``df``; the column is null if ``train`` is empty.

    Bootstrap samples depend on partitioning and row order, so the data is repartitioned and sorted
    by ``order_id``. A given seed then produces the same forest on any cluster, and lost partitions
    are recomputed with the same samples.
    """
    train = materialize(train.select("order_id", label, *features))
    num_rows, min_label, max_label = train.agg(
        count("*"), F.min(label), F.max(label)
    ).first()
    if not num_rows:
        return df.withColumn("preds_forest", lit(None).cast("double"))
    num_partitions = max(FEWEST_PARTITIONS, math.ceil(num_rows / ROWS_PER_PARTITION))
    partitioned = train.repartition(num_partitions, "order_id").sortWithinPartitions(
        "order_id"
    )
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    forest = RandomForestRegressor(labelCol=label, seed=seed, **FOREST_PARAMS)
    scored = forest.fit(assembler.transform(partitioned)).transform(
        assembler.transform(df)
    )
    # Clamp predictions: rounding error can push the average of leaf means outside the label range.
    clamped = least(greatest("prediction", lit(min_label)), lit(max_label))
    return scored.select(*df.columns, clamped.alias("preds_forest"))
