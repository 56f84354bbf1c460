"""A regression tree with exact splits, trained level by level on Spark.

The features are indicators and minutes rounded to one decimal, so any number of trips aggregates to
a small table of distinct feature values with label totals. Each level runs one small job over that
table. Totals are decimals, so the tree is deterministic regardless of partitioning, which
``pyspark.ml`` cannot guarantee because it samples its thresholds.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import expr, lit

from wardway.operators.relational import aggregate
from wardway.session import materialize

ROOT_ID = 1
# With lookahead, a split is tried if it achieves this fraction of the required gain.
LOOKAHEAD = 0.1

_TOTAL_COLUMNS = ("trips", "total", "squares")


@dataclass(frozen=True)
class TreeLimits:
    """Stopping criteria for splitting a node.

    Attributes:
        complexity: Minimum gain of a split, as a fraction of the root's squared error.
        min_split: Minimum number of rows required to split a node.
        min_leaf: Minimum number of rows in each child.
        max_depth: Maximum number of splits between the root and any leaf.
    """

    complexity: float = 0.01
    min_split: int = 20
    min_leaf: int = 7
    max_depth: int = 30


@dataclass(frozen=True)
class Node:
    """A tree node with its label count, sum and sum of squares, and an optional split."""

    trips: int
    total: Fraction
    squares: Fraction
    feature: str | None = None
    threshold: float | None = None

    @property
    def mean(self) -> float:
        """The mean label, used as the node's prediction."""
        return float(self.total / self.trips)

    @property
    def squared_error(self) -> float:
        """The sum of squared deviations of the labels from their mean."""
        return max(0.0, float(self.squares - self.total**2 / self.trips))


@dataclass
class Tree:
    """A binary tree keyed by node id. Node k has children 2k (feature <= threshold) and 2k + 1."""

    nodes: dict[int, Node]

    def prediction(self) -> Column:
        """Return the mean of each row's leaf, or null if there were no training rows."""
        means = {node_id: f"{node.mean!r}D" for node_id, node in self.nodes.items()}
        return expr(f"double({self.descend(means)})")

    def gains(self) -> dict[int, float]:
        """Return each split's reduction in squared error, keyed by node id."""
        errors = {node_id: node.squared_error for node_id, node in self.nodes.items()}
        split_ids = [node_id for node_id, node in self.nodes.items() if node.feature]
        return {k: errors[k] - errors[2 * k] - errors[2 * k + 1] for k in split_ids}

    def importance(self, feature: str) -> tuple[int, float, float]:
        """Return a feature's split count, total gain and share of the tree's total gain."""
        all_gains = self.gains()
        gains = [
            gain for k, gain in all_gains.items() if self.nodes[k].feature == feature
        ]
        return (
            len(gains),
            sum(gains, 0.0),
            sum(gains) / sum(all_gains.values()) if gains else 0.0,
        )

    def describe(self) -> list[dict]:
        """Return each node's split and label statistics, ordered by node id."""
        return [
            {
                "node_id": node_id,
                "feature": node.feature,
                "threshold": node.threshold,
                "trips": node.trips,
                "mean_duration": node.mean,
                "squared_error": node.squared_error,
            }
            for node_id, node in sorted(self.nodes.items())
        ]

    def pruning_sequence(self) -> Iterator[tuple[float, "Tree"]]:
        """Yield successively smaller subtrees by weakest-link pruning (Breiman et al., 1984).

        Each is paired with the lowest complexity at which it is optimal (0 for the unpruned tree).
        """
        complexity, tree = 0.0, self
        while gains := tree.gains():
            yield complexity, tree
            subtree_gains: dict[int, list[float]] = {node_id: [] for node_id in gains}
            for node_id, gain in gains.items():
                for ancestor in _path_to_root(node_id):
                    subtree_gains[ancestor].append(gain)
            mean_gain, weakest = min(
                (sum(g) / len(g), k) for k, g in subtree_gains.items()
            )
            complexity = max(complexity, mean_gain / self.nodes[ROOT_ID].squared_error)
            nodes = {
                k: n
                for k, n in tree.nodes.items()
                if weakest not in _path_to_root(k // 2)
            }
            tree = Tree(
                nodes | {weakest: replace(nodes[weakest], feature=None, threshold=None)}
            )
        yield complexity, tree

    def pruned(self, complexities: Sequence[float]) -> list["Tree"]:
        """Return the optimal subtree for each complexity value."""
        sequence = list(self.pruning_sequence())
        return [
            [tree for min_cp, tree in sequence if min_cp <= cp][-1]
            for cp in complexities
        ]

    def node_over(self, node_id: int) -> Node:
        """Return the node, or its nearest remaining ancestor if it was pruned."""
        return next(self.nodes[k] for k in _path_to_root(node_id) if k in self.nodes)

    def descend(self, leaf_values: Mapping[int, str], node_id: int = ROOT_ID) -> str:
        """Build SQL that routes a row to a leaf and returns its entry in ``leaf_values``."""
        node = self.nodes.get(node_id)
        if node is None or node.feature is None:
            return leaf_values.get(node_id, "NULL")
        left = self.descend(leaf_values, 2 * node_id)
        right = self.descend(leaf_values, 2 * node_id + 1)
        return f"IF({node.feature} <= {node.threshold!r}D, {left}, {right})"

    def split(self, node_id: int, feature: str, threshold: float, left: Node) -> None:
        """Split a leaf in place, given the totals of its rows at or below the threshold."""
        parent = self.nodes[node_id]
        self.nodes[node_id] = replace(parent, feature=feature, threshold=threshold)
        self.nodes[2 * node_id] = left
        self.nodes[2 * node_id + 1] = Node(
            parent.trips - left.trips,
            parent.total - left.total,
            parent.squares - left.squares,
        )


def grow_tree(
    train: DataFrame,
    label: str,
    features: Sequence[str],
    limits: TreeLimits = TreeLimits(),
    lookahead: bool = False,
) -> Tree:
    """Grow a tree greedily, applying each node's best split if it meets the minimum gain.

    With ``lookahead``, weaker splits are also tried, and a subtree is kept if the mean gain of its
    splits is high enough.
    """
    fit_limits = replace(
        limits, complexity=limits.complexity * (LOOKAHEAD if lookahead else 1)
    )
    (tree,) = grow_fold_trees(
        train.withColumn("fold", lit(1)), label, features, 0, fit_limits
    )
    return tree.pruned([limits.complexity])[0] if lookahead else tree


def grow_fold_trees(
    train: DataFrame,
    label: str,
    features: Sequence[str],
    num_folds: int,
    limits: TreeLimits,
) -> list[Tree]:
    """Grow one tree on all rows and, in the same jobs, one per held-out ``fold`` (1-based)."""
    label_stats = aggregate(
        train,
        ["fold", *features],
        trips="count(*)",
        total=f"sum(CAST({label} AS decimal(22,12)))",
        squares=f"sum(CAST({label} * {label} AS decimal(32,12)))",
    )
    sample_sql = f"explode(sequence(0, {num_folds:d})) AS sample"
    label_stats = (
        materialize(label_stats).selectExpr("*", sample_sql).filter("sample != fold")
    )

    trees = [Tree({}) for _ in range(num_folds + 1)]
    for sample, *totals in label_stats.groupBy("sample").sum(*_TOTAL_COLUMNS).collect():
        trees[sample].nodes[ROOT_ID] = _make_node(*totals)

    def get_min_gain(sample: int) -> float:
        root = trees[sample].nodes[ROOT_ID]
        # The lower bound prevents rounding error in the totals from counting as a gain.
        return max(limits.complexity * root.squared_error, 1e-9 * root.trips)

    def can_split(sample: int, node_id: int) -> bool:
        node = trees[sample].nodes[node_id]
        return node.trips >= limits.min_split and node.squared_error >= get_min_gain(
            sample
        )

    frontier = [(sample, ROOT_ID) for sample, tree in enumerate(trees) if tree.nodes]
    for _ in range(limits.max_depth):
        candidates, frontier = [
            node_key for node_key in frontier if can_split(*node_key)
        ], []
        if not candidates:
            break
        for split in _find_best_splits(
            label_stats, trees, candidates, features, limits.min_leaf
        ):
            if split.gain >= get_min_gain(split.sample):
                left = _make_node(split.trips, split.total, split.squares)
                trees[split.sample].split(
                    split.node, features[split.which], split.threshold, left
                )
                frontier += [
                    (split.sample, 2 * split.node),
                    (split.sample, 2 * split.node + 1),
                ]
    return trees


def predict_leaf_by_tree(tree_index_col: str, trees: Sequence[Tree]) -> Column:
    """Return each row's leaf id in the tree that ``tree_index_col`` selects from ``trees``."""
    cases = [
        f"WHEN {index} THEN {tree.descend({node_id: f'{node_id}L' for node_id in tree.nodes})}"
        for index, tree in enumerate(trees)
    ]
    return expr(f"bigint(CASE {tree_index_col} {' '.join(cases)} END)")


def _find_best_splits(
    label_stats: DataFrame,
    trees: Sequence[Tree],
    candidates: Sequence[tuple[int, int]],
    features: Sequence[str],
    min_leaf: int,
) -> Iterable[Row]:
    """Return one row per candidate node with its best split and the left child's totals."""
    candidates_sql = ", ".join(
        f"({sample}, {node_id}L)" for sample, node_id in candidates
    )
    keys = ["sample", "node", "which"]
    # All steps below operate per node and feature, so they reuse this single shuffle.
    values = (
        label_stats.withColumn("node", predict_leaf_by_tree("sample", trees))
        .filter(f"(sample, node) IN ({candidates_sql})")
        .selectExpr("*", f"posexplode(array({', '.join(features)})) AS (which, value)")
        .repartition(*keys)
    )
    by_value = aggregate(
        values, [*keys, "value"], **{name: f"sum({name})" for name in _TOTAL_COLUMNS}
    )
    partition = f"PARTITION BY {', '.join(keys)}"
    splits = by_value.selectExpr(
        *keys,
        f"(value + lead(value) OVER ({partition} ORDER BY value)) / 2 AS threshold",
        *[
            f"sum({name}) OVER ({partition} ORDER BY value) AS {name}"
            for name in _TOTAL_COLUMNS
        ],
        f"sum(trips) OVER ({partition}) AS all_trips",
        f"double(sum(total) OVER ({partition})) AS all_total",
    ).filter(f"least(trips, all_trips - trips) >= {max(min_leaf, 1):d}")
    gain_sql = (
        "pow(double(total) - all_total * trips / all_trips, 2)"
        " * all_trips / trips / (all_trips - trips)"
    )
    best_sql = (
        f"max(struct({gain_sql} AS gain, threshold, {', '.join(_TOTAL_COLUMNS)}))"
    )
    per_feature = (
        aggregate(splits, keys, best=best_sql).selectExpr(*keys, "best.*").collect()
    )
    ranked = sorted(per_feature, key=lambda split: (split.gain, -split.which))
    return {(split.sample, split.node): split for split in ranked}.values()


def _make_node(trips: int, total: Decimal, squares: Decimal) -> Node:
    return Node(trips, Fraction(total), Fraction(squares))


def _path_to_root(node_id: int) -> list[int]:
    return [node_id >> steps for steps in range(node_id.bit_length())]
