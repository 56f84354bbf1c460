"""Test the modelling jobs against NumPy reference models, using features computed in SQL."""

import math
from collections import defaultdict
from itertools import compress
from unittest import mock

import numpy as np
import pytest

from tests.builders import make_event, make_trip, write_tables
from tests.support import assert_same_rows, connect, collect_rows, sql_rows
from wardway import Inputs
from wardway.models.features import FEATURES
from wardway.plans import modelling
from wardway.sources import sinks


def complete_cases(rows, is_train):
    """Return the IDs, features and durations of rows without nulls in the train or test split."""
    complete_rows = [
        row for row in rows if row.is_train == is_train and None not in row
    ]
    x = np.array([row[3:] for row in complete_rows])
    return (
        [row.order_id for row in complete_rows],
        x,
        np.array([row.duration for row in complete_rows]),
    )


def with_intercept(x):
    return np.column_stack([np.ones(len(x)), x])


def least_squares(x, y):
    return np.linalg.lstsq(with_intercept(x), y, rcond=None)[0]


def two_sided_p_value(t, dof):
    """Return the two-sided p-value to six decimals by integrating the Student's t density."""
    peak = math.exp(math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2)) / math.sqrt(
        dof * math.pi
    )
    midpoints = (np.arange(200_000) + 0.5) / 200_000 * t
    return round(
        1 - 2 * abs(t) * peak * np.mean((1 + midpoints**2 / dof) ** (-(dof + 1) / 2)), 6
    )


def greedy_tree(x, y, min_gain, node_id=1):
    """Fit a regression tree by exhaustive split search.

    Return one (node ID, feature, threshold, count, mean, sum of squared errors) row per node.
    """

    def sse(labels):
        return labels.var() * len(labels)

    candidate_splits = [
        (sse(y) - sse(y[left_mask]) - sse(y[~left_mask]), -feature_index, threshold)
        for feature_index, column in enumerate(x.T)
        for threshold in (np.unique(column)[:-1] + np.unique(column)[1:]) / 2
        if 7 <= (left_mask := column <= threshold).sum() <= len(y) - 7
    ]
    gain, negated_index, threshold = max(candidate_splits, default=(0, 0, 0))
    if len(y) < 20 or gain < min_gain:
        return [(node_id, None, None, len(y), y.mean(), sse(y))]
    left_mask = x[:, -negated_index] <= threshold
    return [
        (node_id, FEATURES[-negated_index], threshold, len(y), y.mean(), sse(y)),
        *greedy_tree(x[left_mask], y[left_mask], min_gain, 2 * node_id),
        *greedy_tree(x[~left_mask], y[~left_mask], min_gain, 2 * node_id + 1),
    ]


class ReferenceModels:
    """Linear and tree models fitted locally, with their predictions for the test trips."""

    def __init__(self, rows):
        self.rows = rows
        _, self.x, self.y = complete_cases(rows, True)
        self.test_ids, self.test_x, self.test_y = complete_cases(rows, False)
        # Mask selecting the intercept and the features that the recipe did not zero out.
        self.in_fit = with_intercept(self.x).any(axis=0)
        self.coefficients = least_squares(self.x, self.y)
        self.residuals = self.y - with_intercept(self.x) @ self.coefficients
        self.lm = with_intercept(self.test_x) @ self.coefficients
        tree_nodes = greedy_tree(self.x, self.y, 0.01 * self.y.var() * len(self.y))
        self.nodes = {node[0]: node for node in tree_nodes}
        self.tree = np.array([self.leaf_mean(row) for row in self.test_x])

    def leaf_mean(self, row, node_id=1):
        _, feature, threshold, _, mean, _ = self.nodes[node_id]
        if feature is None:
            return mean
        return self.leaf_mean(
            row, 2 * node_id + int(row[FEATURES.index(feature)] > threshold)
        )


@pytest.fixture(scope="module")
def expected(duck):
    return ReferenceModels(sql_rows(duck, "feature_recipe"))


def test_coefficients_and_standard_errors(spark, rough, expected):
    design = with_intercept(expected.x)[:, expected.in_fit]
    coefs = expected.coefficients[expected.in_fit]
    variance = (expected.residuals**2).sum() / (len(design) - len(coefs))
    std_errors = np.sqrt(variance * np.linalg.inv(design.T @ design).diagonal())
    terms = ["intercept", *FEATURES]
    p_values = [
        two_sided_p_value(t, len(design) - len(coefs)) for t in coefs / std_errors
    ]
    expected_rows = list(
        zip(
            compress(terms, expected.in_fit),
            coefs,
            std_errors,
            coefs / std_errors,
            p_values,
        )
    )
    expected_rows += [
        (term, None, None, None, None) for term in compress(terms, ~expected.in_fit)
    ]
    assert_same_rows(
        collect_rows(modelling.linear_coefficients(spark, rough)), expected_rows
    )


def test_fit_summary(spark, rough, expected):
    num_rows = len(expected.y)
    num_features = int(expected.in_fit.sum()) - 1
    sse = (expected.residuals**2).sum()
    sst = expected.y.var() * num_rows
    dof = num_rows - num_features - 1
    f_statistic = (sst - sse) / num_features / (sse / dof)
    fit_stats = (1 - sse / sst, 1 - sse / sst * (num_rows - 1) / dof, f_statistic)
    quartiles = np.quantile(expected.residuals, [0, 0.25, 0.5, 0.75, 1])
    expected_row = (num_rows, dof, np.sqrt(sse / dof), *fit_stats, *quartiles)
    assert_same_rows(
        collect_rows(modelling.linear_fit_summary(spark, rough)), [expected_row]
    )


@pytest.mark.parametrize("tables", ["sample", "rough"])
def test_tree_selects_best_split_at_every_node(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    expected_nodes = ReferenceModels(
        sql_rows(connect(input_dir), "feature_recipe")
    ).nodes.values()
    assert_same_rows(
        collect_rows(modelling.tree_nodes(spark, input_dir)), expected_nodes
    )


def test_feature_importance_sums_split_gains(spark, rough, expected):
    nodes = expected.nodes
    gains_by_feature = {feature: [] for feature in FEATURES}
    for node_id, feature, *_, sse in nodes.values():
        if feature:
            gains_by_feature[feature].append(
                sse - nodes[2 * node_id][-1] - nodes[2 * node_id + 1][-1]
            )
    total_gain = sum(map(sum, gains_by_feature.values()))
    expected_rows = [
        (name, len(gains), sum(gains), sum(gains) / total_gain)
        for name, gains in gains_by_feature.items()
    ]
    assert_same_rows(
        collect_rows(modelling.tree_importance(spark, rough)), expected_rows
    )


def test_scores_only_complete_test_trips(spark, rough, expected):
    y = expected.test_y
    predictions = (expected.lm, expected.tree)
    errors = [abs(predicted - y) for predicted in predictions]
    scored = zip(
        expected.test_ids, y, *predictions, *errors, *(error / y for error in errors)
    )
    skipped = [row for row in expected.rows if not row.is_train and None in row]
    assert skipped
    expected_rows = [
        *scored,
        *[(row.order_id, row.duration, *[None] * 6) for row in skipped],
    ]
    assert_same_rows(
        collect_rows(modelling.prediction_errors(spark, rough)), expected_rows
    )


def test_strict_means_are_null_if_any_trip_is_unscored(spark, rough, expected):
    durations = [row.duration for row in expected.rows if not row.is_train]
    predictions = np.array([expected.lm, expected.tree])
    errors = abs(predictions - expected.test_y)
    scores = {
        "prediction": predictions,
        "error": errors,
        "pct_error": errors / expected.test_y,
    }
    counts = len(durations), len(durations) - len(expected.test_y)
    expected_rows = [
        (name, *counts, *values.mean(axis=1), None, None)
        for name, values in scores.items()
    ]
    expected_rows.append(("duration", len(durations), 0, *[np.mean(durations)] * 4))
    assert_same_rows(
        collect_rows(modelling.scored_column_means(spark, rough)), expected_rows
    )


def test_model_comparison_returns_metrics_and_writes_report(
    spark, rough, expected, tmp_path
):
    split_sizes = len(expected.y), len(expected.test_y)
    predictions = (expected.lm, expected.tree, expected.test_x[:, 0])
    errors = [abs(predicted - expected.test_y).mean() for predicted in predictions]
    actual_rows = collect_rows(
        modelling.model_comparison(spark, rough, output_dir=tmp_path)
    )
    assert_same_rows(
        actual_rows, [(*split_sizes, len(expected.rows) - sum(split_sizes), *errors)]
    )
    report = sinks.read_document(spark, tmp_path, "model_report")
    assert (
        report["filled_share"]["duration"]
        == 1
        > report["filled_share"]["avg_ip_to_complete"]
    )
    assert len(report["tree_nodes"]) == len(expected.nodes)


def test_incomplete_trip_yields_null_errors_without_skip_nulls(spark, rough, expected):
    (row,) = collect_rows(modelling.model_comparison(spark, rough, skip_nulls=False))
    assert (*row[:2], *row[3:]) == (
        len(expected.y),
        len(expected.test_y),
        None,
        None,
        None,
    )


def test_interrupted_save_preserves_previous_model(spark, tmp_path):
    def write_inputs(completed):
        events = [
            row
            for order_id in range(8)
            for row in make_trip(order_id, completed=completed)
        ]
        pending_event = make_event(9, "Pending", "10:00", current_status="Pending")
        return write_tables(tmp_path / "in", transport_events=[*events, pending_event])

    modelling.save_duration_model(spark, write_inputs("10:10"), tmp_path)
    failing_write = mock.patch.object(
        sinks, "write_document", side_effect=RuntimeError("made-up power cut")
    )
    with failing_write, pytest.raises(RuntimeError, match="power cut"):
        modelling.save_duration_model(spark, write_inputs("10:30"), tmp_path)
    scored_df = modelling.score_with_saved_model(spark, tmp_path / "in", tmp_path)
    assert_same_rows(collect_rows(scored_df), [(9, 101, 102, 10.0, 10.0)])


def test_errors_by_segment(spark, rough, duck, expected):
    trips = {row.order_id: row for row in sql_rows(duck, "trips_by_id")}
    rows_by_segment = defaultdict(list)
    for order_id, actual, predicted in zip(
        expected.test_ids, expected.test_y, expected.lm
    ):
        for segment in (
            "transport_mode",
            "request_source",
            "hour_assigned",
            "day_assigned",
        ):
            value = getattr(trips[order_id], segment)
            level = None if value is None else str(value)
            rows_by_segment[segment, level].append(
                (actual, predicted, abs(actual - predicted))
            )
    expected_rows = [
        (*key, len(rows), *np.mean(rows, axis=0))
        for key, rows in rows_by_segment.items()
    ]
    assert_same_rows(
        collect_rows(modelling.error_by_segment(spark, rough)), expected_rows
    )


def test_forest_mae_is_comparable_to_linear_model(spark, rough, expected):
    ids, _, predicted, errors = zip(
        *collect_rows(modelling.forest_predictions(spark, rough))
    )
    assert sorted(ids) == sorted(expected.test_ids)
    assert expected.y.min() <= min(predicted) < max(predicted) <= expected.y.max()
    assert np.mean(errors) <= 1.1 * abs(expected.lm - expected.test_y).mean()


def test_pruning_levels_are_ordered_from_root_to_full_tree(spark, rough):
    pruning_pdf = modelling.tree_size_selection(spark, rough, folds=3).toPandas()
    assert (
        pruning_pdf.splits[0],
        pruning_pdf.train_rel_error[0],
        pruning_pdf.chosen.sum(),
    ) == (0, 1, 1)
    assert pruning_pdf.splits.is_monotonic_increasing and pruning_pdf.splits.is_unique
    assert pruning_pdf.complexity.is_monotonic_decreasing
    assert pruning_pdf.train_rel_error.is_monotonic_decreasing
    best = pruning_pdf.loc[pruning_pdf.cv_rel_error.idxmin()]
    within_one_se = pruning_pdf[
        pruning_pdf.cv_rel_error <= best.cv_rel_error + best.cv_std_error
    ]
    assert pruning_pdf.splits[pruning_pdf.chosen].item() == within_one_se.splits.min()


def test_selected_tree_outperforms_mean_baseline_on_held_out_trips(spark, sample):
    chosen = (
        modelling.tree_size_selection(spark, sample, folds=3).where("chosen").first()
    )
    assert chosen.cv_rel_error < 0.9


def test_cross_validation_excludes_held_out_fold_from_training(spark, rough, duck):
    expected_rows = []
    for fold, hex_range in enumerate(
        ("'0' AND '3'", "'4' AND '7'", "'8' AND 'b'", "'c' AND 'f'"), 1
    ):
        train_predicate = f"md5('22:' || order_id)[1] NOT BETWEEN {hex_range}"
        rows = sql_rows(
            duck,
            "feature_recipe",
            ("md5('22:' || order_id)[1] <= 'b'", train_predicate),
            (
                "FROM trips_by_id\nGROUP BY",
                f"FROM trips_by_id WHERE {train_predicate} GROUP BY",
            ),
        )
        (_, x, y), (_, test_x, test_y) = complete_cases(rows, True), complete_cases(
            rows, False
        )
        predictions = (with_intercept(test_x) @ least_squares(x, y), test_x[:, 0])
        expected_rows.append(
            (fold, len(y), len(test_y), *(abs(p - test_y).mean() for p in predictions))
        )
    assert_same_rows(
        collect_rows(modelling.linear_cross_validation(spark, rough)), expected_rows
    )


def test_backtest_scores_later_trips_with_pre_cutoff_estimates(spark, rough, duck):
    history_clause = "FROM trips_by_id WHERE assigned_at < '2018-04-01' GROUP BY"
    estimates = sql_rows(
        duck, "pair_estimates", ("FROM trips_by_id\nGROUP BY", history_clause)
    )
    estimates_by_pair = {row[:2]: (row.method, row.estimate) for row in estimates}
    rows_by_method = defaultdict(list)
    for row in sql_rows(duck, "trips_by_id"):
        if str(row.assigned_at) >= "2018-04-01":
            method, estimate = estimates_by_pair.get(
                (row.from_dept, row.to_dept), ("no_row", np.inf)
            )
            rows_by_method[method].append(
                (row.duration, estimate, abs(estimate - row.duration))
            )
    expected_rows = [
        (
            method,
            len(rows),
            *(mean if mean < np.inf else None for mean in np.mean(rows, axis=0)),
        )
        for method, rows in rows_by_method.items()
    ]
    assert_same_rows(
        collect_rows(modelling.estimate_backtest(spark, rough)), expected_rows
    )


def test_scores_open_requests_with_saved_model(spark, rough, duck, expected, tmp_path):
    departments = dict(sql_rows(duck, "department_by_id"))
    estimates = {
        row[:2]: row[-1] for row in sql_rows(duck, "pair_estimates") if row[-1] < np.inf
    }
    model_rows = sql_rows(duck, "model_frame")
    imputed_mean = np.mean(
        [row[-1] for row in model_rows if row.is_train and row[-1] is not None]
    )
    open_requests = duck.sql("""
        SELECT transport_request_id, transport_from_location_id, transport_to_location_id,
          transport_mode, request_source, additional_requirements IS NOT NULL
        FROM transport_events e WHERE region_name = 'Main Region'
        QUALIFY current_status IN ('Pending', 'Assigned', 'Acknowledged', 'In Progress')
          AND 1 = row_number() OVER (
            PARTITION BY transport_request_id ORDER BY event_instant_local_dttm DESC, e)
        """).fetchall()
    expected_rows = []
    for order_id, origin, destination, mode, source, has_requirements in open_requests:
        pair = departments.get(origin), departments.get(destination)
        indicators = (
            mode == "Stretcher",
            mode == "Wheelchair",
            source == "Discharge",
            has_requirements,
        )
        predicted = expected.coefficients @ (
            1,
            estimates.get(pair, imputed_mean),
            *indicators,
        )
        is_complete = source is not None or not expected.in_fit[4]
        expected_rows.append(
            (order_id, *pair, estimates.get(pair), predicted if is_complete else None)
        )
    assert expected_rows
    scored_df = modelling.score_open_requests(spark, rough, output_dir=tmp_path)
    assert_same_rows(collect_rows(scored_df), expected_rows)

    pending_event = make_event(
        1, "Pending", "10:00", current_status="Pending", request_source="Ward Call"
    )
    new_inputs = Inputs(write_tables(tmp_path / "in", transport_events=[pending_event]))
    assert_same_rows(
        collect_rows(modelling.score_with_saved_model(spark, new_inputs, tmp_path)),
        [(1, 101, 102, None, expected.coefficients[:2] @ (1, imputed_mean))],
    )
