"""Select the regression tree size by cross-validated cost-complexity pruning."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, posexplode, sqrt, stddev_pop

from wardway.models.tree import (
    ROOT_ID,
    Tree,
    TreeLimits,
    grow_fold_trees,
    predict_leaf_by_tree,
)
from wardway.operators.relational import create_local_df

_PRUNING_SCHEMA = (
    "splits int, complexity double, train_rel_error double, cv_rel_error double,"
    " cv_std_error double, cv_mae double, chosen boolean"
)


def pruning_table(
    train: DataFrame,
    label: str,
    features: Sequence[str],
    num_folds: int,
    limits: TreeLimits,
) -> DataFrame:
    """Return one row per pruning level with its training and cross-validation error.

    ``train`` must be materialized, with ``fold`` from 1 to ``num_folds``. Squared errors are
    relative to the root's. ``chosen`` marks the smallest tree within one standard error of the best.
    """
    trees = grow_fold_trees(train, label, features, num_folds, limits)
    if not trees[0].nodes:
        return create_local_df(train.sparkSession, [], _PRUNING_SCHEMA)
    # When weakest links tie on complexity, keep only the smallest tree as the pruning level.
    levels = {
        max(alpha, limits.complexity): tree
        for alpha, tree in trees[0].pruning_sequence()
    }
    alphas = list(levels)
    cv_alphas = [math.sqrt(low * high) for low, high in zip(alphas, alphas[1:])] + [
        math.inf
    ]
    cv_errors = _held_out_errors(train, label, trees, cv_alphas)

    root = trees[0].nodes[ROOT_ID]
    variance = root.squared_error / root.trips or 1.0
    rows = []
    for level, (complexity, tree) in enumerate(levels.items()):
        gains = tree.gains()
        train_rel_error = (
            (root.squared_error - sum(gains.values())) / root.trips / variance
        )
        mse, std_err, mae = cv_errors.get(level, (None, None, None))
        cv_rel_errors = (
            (None, None) if mse is None else (mse / variance, std_err / variance)
        )
        rows.append((len(gains), complexity, train_rel_error, *cv_rel_errors, mae))
    chosen = len(rows) - 1
    if cv_errors:
        min_mse, std_err, _ = min(cv_errors.values())
        chosen = max(
            level
            for level, errors in cv_errors.items()
            if errors[0] <= min_mse + std_err
        )
    flagged_rows = [(*row, level == chosen) for level, row in enumerate(rows)]
    return create_local_df(train.sparkSession, reversed(flagged_rows), _PRUNING_SCHEMA)


def _held_out_errors(
    train: DataFrame, label: str, trees: Sequence[Tree], complexities: Sequence[float]
) -> dict[int, tuple[float, float, float]]:
    """Return the MSE, its standard error and the MAE across all folds, keyed by pruning level."""
    leaf_means = []
    for fold, tree in enumerate(trees[1:], start=1):
        pruned = tree.pruned(complexities)
        leaves = [
            node_id for node_id, node in tree.nodes.items() if node.feature is None
        ]
        leaf_means += [
            (fold, leaf, [subtree.node_over(leaf).mean for subtree in pruned])
            for leaf in leaves
        ]
    lookup = create_local_df(
        train.sparkSession, leaf_means, "fold int, leaf bigint, means array<double>"
    )
    error = col(label) - col("mean")
    metrics = (
        train.select("fold", predict_leaf_by_tree("fold", trees).alias("leaf"), label)
        .join(lookup, ["fold", "leaf"])
        .select(label, posexplode("means").alias("level", "mean"))
        .groupBy("level")
        .agg(
            avg(error * error),
            stddev_pop(error * error) / sqrt(count("*")),
            avg(F.abs(error)),
        )
    )
    return {level: tuple(errors) for level, *errors in metrics.collect()}
