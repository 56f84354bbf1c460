"""Evaluation of estimates and models on held-out trips."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    inline,
    lit,
    map_from_entries,
    sequence,
    struct,
    when,
)

from wardway.functions.clock import timestamp_ntz_literal
from wardway.functions.numbers import null_if_infinite
from wardway.models.features import (
    ESTIMATE,
    FEATURES,
    IS_COMPLETE_SQL,
    LABEL,
    Recipe,
    assign_fold,
    is_train,
)
from wardway.models.linear import LinearModel
from wardway.operators.estimates import estimate_pairs
from wardway.operators.pairs import PAIR_KEYS, merge_totals, pair_totals
from wardway.operators.relational import aggregate, create_local_df
from wardway.session import materialize
from wardway.settings import Settings


def with_errors(df: DataFrame, predictions: Mapping[str, Column]) -> DataFrame:
    """Add ``preds_``, ``error_`` and ``pct_error_`` columns for each named prediction.

    ``pct_error_`` is the absolute error as a fraction of the duration. Rows with missing features
    get nulls.
    """
    is_complete = expr(IS_COMPLETE_SQL)
    pred_cols = {
        f"preds_{name}": when(is_complete, value) for name, value in predictions.items()
    }
    return df.withColumns(pred_cols).selectExpr(
        "*",
        *[f"abs(preds_{name} - {LABEL}) AS error_{name}" for name in predictions],
        *[
            f"abs(preds_{name} - {LABEL}) / {LABEL} AS pct_error_{name}"
            for name in predictions
        ],
    )


def compare_predictions(
    features_df: DataFrame,
    predictions: Mapping[str, Column],
    skip_nulls: bool = True,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the train and test counts and the test MAE of each prediction and the lookup baseline.

    Test rows with missing features have null errors. They are skipped, or make the MAE null if
    ``skip_nulls`` is false. The result is a single row, or one row per group if ``by`` is set.
    """
    predictions = {**predictions, "lookup": col(ESTIMATE)}
    train_count_sql = f"count_if({IS_COMPLETE_SQL} AND is_train)"

    def build_mae_sql(error_col: str) -> str:
        condition = f"{train_count_sql} > 0"
        if not skip_nulls:
            condition += f" AND count_if({error_col} IS NULL AND NOT is_train) = 0"
        return f"IF({condition}, avg({error_col}) FILTER (WHERE NOT is_train), NULL)"

    return aggregate(
        with_errors(features_df, predictions),
        by,
        train_trips=train_count_sql,
        test_trips=f"count_if({IS_COMPLETE_SQL} AND NOT is_train)",
        skipped_trips=f"count_if(NOT {IS_COMPLETE_SQL})",
        **{f"mae_{name}": build_mae_sql(f"error_{name}") for name in predictions},
    )


def column_means(scored: DataFrame, models: Sequence[str]) -> DataFrame:
    """Average the ``with_errors`` columns in one pass: one row per measure, even for empty input.

    Each model gets a ``mean_`` column that ignores nulls and a ``strict_mean_`` column that is null
    if any value is null.
    """
    columns = {
        "duration": LABEL,
        "prediction": "preds_{}",
        "error": "error_{}",
        "pct_error": "pct_error_{}",
    }

    def summarise(measure: str) -> Column:
        values = {model: col(columns[measure].format(model)) for model in models}
        null_count = count("*") - count(coalesce(*values.values()))
        means = {model: avg(value) for model, value in values.items()}
        return struct(
            lit(measure).alias("measure"),
            count("*").alias("trips"),
            null_count.alias("missing_trips"),
            *[means[model].alias(f"mean_{model}") for model in models],
            *[
                when(null_count == 0, means[model]).alias(f"strict_mean_{model}")
                for model in models
            ],
        )

    return scored.agg(array(*map(summarise, columns)).alias("rows")).select(
        inline("rows")
    )


def errors_by_segment(scored: DataFrame, segments: Sequence[str]) -> DataFrame:
    """Return the linear model's mean prediction and MAE for each level of each segment column."""
    measures = [LABEL, "preds_lm", "error_lm"]
    unpivoted = (
        scored.dropna(subset="preds_lm")
        .selectExpr(*measures, *[f"string({name}) AS {name}" for name in segments])
        .unpivot(measures, list(segments), "segment", "level")
    )
    return aggregate(
        unpivoted,
        ["segment", "level"],
        trips="count(*)",
        mean_duration=f"avg({LABEL})",
        mean_prediction="avg(preds_lm)",
        mae="avg(error_lm)",
    )


def cross_validate_linear(
    trips: DataFrame, settings: Settings, num_folds: int
) -> DataFrame:
    """Evaluate each fold using the estimates, recipe and linear model fitted on the other folds.

    All folds are processed together, with one pass each for the pair totals, recipes, models and
    errors.
    """
    trips = materialize(
        trips.withColumn("own_fold", assign_fold(settings.seed, num_folds))
    )
    train_totals = (
        pair_totals(trips, ["own_fold"])
        .withColumn("fold", explode(sequence(lit(1), lit(num_folds))))
        .filter("fold != own_fold")
    )
    totals = materialize(merge_totals(train_totals, ["fold"]))
    fold_estimate = struct("fold", null_if_infinite("estimate"))
    estimates = materialize(
        estimate_pairs(totals, settings, ["fold"])
        .join(totals.select(PAIR_KEYS), PAIR_KEYS, "left_semi")
        .groupBy(PAIR_KEYS)
        .agg(map_from_entries(collect_list(fold_estimate)).alias("known"))
    )
    fold_ids = list(range(1, num_folds + 1))
    fold = col("fold")
    cv_df = (
        trips.join(estimates, PAIR_KEYS, "left")
        .withColumn("fold", explode(lit(fold_ids)))
        .withColumns(
            {ESTIMATE: col("known")[fold], "is_train": col("own_fold") != fold}
        )
    )

    def select_by_fold(values: Sequence[Column]) -> Column:
        return coalesce(*[when(fold == n, value) for n, value in zip(fold_ids, values)])

    recipes = Recipe.fit_each(cv_df.filter("is_train"), fold_ids)
    columns = [recipes[fold_id].features() for fold_id in fold_ids]
    features_df = cv_df.withColumns(
        {f: select_by_fold([cols[f] for cols in columns]) for f in FEATURES}
    )
    train = features_df.filter(f"is_train AND {IS_COMPLETE_SQL}")
    models_by_fold = LinearModel.fit_each(train, LABEL, FEATURES, ["fold"])
    models = [
        models_by_fold.get((fold_id,), LinearModel.untrained()) for fold_id in fold_ids
    ]
    predictions = {"lm": select_by_fold([model.prediction() for model in models])}
    # Placeholder rows count as neither train nor test, but ensure empty folds appear in the output.
    placeholders = create_local_df(
        trips.sparkSession, [(fold_id,) for fold_id in fold_ids], "fold int"
    )
    padded = features_df.unionByName(placeholders, allowMissingColumns=True)
    return compare_predictions(padded, predictions, by=["fold"]).drop("skipped_trips")


def backtest(trips: DataFrame, settings: Settings, cutoff: date) -> DataFrame:
    """Estimate from materialized ``trips`` assigned before ``cutoff``; score the rest by method."""
    is_history = col("assigned_at") < timestamp_ntz_literal(cutoff)
    estimates = estimate_pairs(
        materialize(pair_totals(trips.filter(is_history))), settings
    )
    lookup = materialize(
        estimates.select(
            *PAIR_KEYS, "method", null_if_infinite("estimate").alias("estimate")
        )
    )
    return aggregate(
        trips.filter(~is_history)
        .join(lookup, PAIR_KEYS, "left")
        .fillna({"method": "no_row"}),
        ["method"],
        trips="count(*)",
        mean_duration=f"avg({LABEL})",
        mean_estimate="avg(estimate)",
        mae=f"avg(abs(estimate - {LABEL}))",
    )


def sweep_min_trips(
    trips: DataFrame, settings: Settings, max_threshold: int
) -> DataFrame:
    """Return coverage and test MAE of pair means for ``min_trips`` from 1 to ``max_threshold``.

    The materialized ``trips`` are scored once per pair. Each pair and department then counts toward
    all thresholds up to its own trip count.
    """
    means = materialize(pair_totals(trips.filter(is_train(settings))))
    test = trips.filter(~is_train(settings))
    covered = aggregate(
        test.join(means, PAIR_KEYS),
        ["trips"],
        covered="count(*)",
        error=f"sum(abs({LABEL} - avg_time))",
    )
    endpoints = means.selectExpr("explode(array(from_dept, to_dept)) AS node", "trips")
    nodes = aggregate(endpoints, ["node"], trips="max(trips)")
    test_total = test.selectExpr(f"{max_threshold:d} AS trips", "count(*) AS tested")
    combined = means.selectExpr("trips", "true AS pair")
    for df in (nodes, covered, test_total):
        combined = combined.unionByName(df, allowMissingColumns=True)
    return aggregate(
        combined.selectExpr(
            "*",
            f"explode(sequence(1, int(least(trips, {max_threshold:d})))) AS min_trips",
        ),
        ["min_trips"],
        supported_pairs="count(pair)",
        nodes="count(node)",
        covered_trips="zeroifnull(sum(covered))",
        coverage="try_divide(zeroifnull(sum(covered)), sum(tested))",
        mae="sum(error) / sum(covered)",
    )
