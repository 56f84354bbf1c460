"""Jobs that train and evaluate trip duration models built on the pair estimates."""

import logging
from dataclasses import asdict, dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

from wardway import folders
from wardway.models import evaluation, features, forest, pruning
from wardway.models.features import (
    ESTIMATE,
    FEATURES,
    IS_COMPLETE_SQL,
    LABEL,
    PREDICTORS,
    Recipe,
)
from wardway.models.linear import LinearModel
from wardway.models.tree import Tree, TreeLimits, grow_tree
from wardway.operators import trips
from wardway.operators.estimates import finite_estimates
from wardway.operators.events import in_region, with_departments
from wardway.operators.ordered import exact_quantiles
from wardway.operators.pairs import PAIR_KEYS
from wardway.operators.relational import create_local_df
from wardway.plans.loading import Loader
from wardway.session import materialize, run_concurrently, tidy
from wardway.settings import BY_ID, Settings
from wardway.sources import sinks
from wardway.sources.tables import Inputs

log = logging.getLogger(__name__)

CLOCK_COLUMNS = ("hour_assigned", "day_assigned")
SAVED_MODEL = "duration_model"
SAVED_ESTIMATES = "duration_model_estimates"

_TRIP_COLUMNS = (
    LABEL,
    *(name for name in PREDICTORS if name != ESTIMATE),
    *CLOCK_COLUMNS,
)
_NODE_SCHEMA = (
    "node_id bigint, feature string, threshold double, trips bigint, mean_duration double,"
    " squared_error double"
)


@dataclass(frozen=True)
class Study:
    """The trips and preprocessed features used to fit models in a single run."""

    settings: Settings
    estimates: DataFrame
    recipe: Recipe
    rows: DataFrame

    @classmethod
    def prepare(
        cls, spark: SparkSession, inputs: Inputs | str, settings: Settings
    ) -> "Study":
        """Build features from the input tables, fitting the recipe on the training set only."""
        estimates, model_df = _build_model_inputs(spark, inputs, settings)
        model_df = materialize(model_df)
        recipe = Recipe.fit(model_df.filter("is_train"))
        for feature, reason in recipe.unused_features().items():
            log.warning("feature %s is 0 in every row: %s", feature, reason)
        return cls(settings, estimates, recipe, recipe.apply(model_df))

    @property
    def train(self) -> DataFrame:
        """Training rows with no missing features."""
        return self.rows.filter(f"is_train AND {IS_COMPLETE_SQL}")

    @property
    def test(self) -> DataFrame:
        """All test rows."""
        return self.rows.filter("NOT is_train")

    def fit_linear(self) -> LinearModel:
        """Fit the linear model."""
        return LinearModel.fit(self.train, LABEL, FEATURES)

    def fit_tree(self) -> Tree:
        """Fit the regression tree."""
        limits = TreeLimits(self.settings.tree_complexity)
        return grow_tree(
            self.train, LABEL, FEATURES, limits, self.settings.tree_lookahead
        )

    def fit_both(self) -> tuple[LinearModel, Tree]:
        """Fit the linear model and the regression tree concurrently."""
        fit_fns = [self.fit_linear, self.fit_tree]
        return tuple(
            run_concurrently(self.rows.sparkSession, lambda fit_fn: fit_fn(), fit_fns)
        )


@tidy
def model_frame(
    spark: SparkSession, inputs: Inputs | str, settings: Settings = BY_ID
) -> DataFrame:
    """Join each trip to its pair estimate and apply a deterministic train/test split."""
    _, model_df = _build_model_inputs(spark, inputs, settings)
    return model_df.select("order_id", "is_train", LABEL, *PREDICTORS)


@tidy
def near_zero_variance(
    spark: SparkSession, inputs: Inputs | str, settings: Settings = BY_ID
) -> DataFrame:
    """Profile the training predictors and flag those with near-zero variance."""
    _, model_df = _build_model_inputs(spark, inputs, settings)
    return features.profile_predictors(model_df.filter("is_train")).drop(
        "common", "mean"
    )


@tidy
def category_levels(
    spark: SparkSession, inputs: Inputs | str, settings: Settings = BY_ID
) -> DataFrame:
    """Classify the training set's mode and source levels as pooled, baseline or dummy-encoded."""
    train_df = (
        Loader(spark, inputs, settings).trips().filter(features.is_train(settings))
    )
    return features.category_levels(train_df)


@tidy
def dummy_encoded_trips(
    spark: SparkSession, inputs: Inputs | str, settings: Settings = BY_ID
) -> DataFrame:
    """Dummy-encode mode and source into all their indicator columns for feature exploration."""
    trips_df = Loader(spark, inputs, settings).reusable_trips(*features.BASELINES)
    split_df = trips_df.withColumn("is_train", features.is_train(settings))
    return features.dummy_encode(
        split_df, features.category_levels(split_df.filter("is_train"))
    )


@tidy
def feature_recipe(
    spark: SparkSession, inputs: Inputs | str, settings: Settings = BY_ID
) -> DataFrame:
    """Fit the preprocessing recipe on the training set and apply it to all trips.

    Logs a warning for each feature that is dropped or eliminated by category pooling.
    """
    features_df = Study.prepare(spark, inputs, settings).rows
    return features_df.select("order_id", "is_train", LABEL, *FEATURES)


@tidy
def linear_coefficients(
    spark: SparkSession, inputs: Inputs | str, settings: Settings = BY_ID
) -> DataFrame:
    """Fit the linear model of trip duration and return its coefficient table."""
    model = Study.prepare(spark, inputs, settings).fit_linear()
    return create_local_df(
        spark,
        [(name, *model.term(name).values()) for name in ("intercept", *FEATURES)],
        "term string, coefficient double, std_error double, t_value double, p_value double",
    )


@tidy
def linear_fit_summary(
    spark: SparkSession, inputs: Inputs | str, settings: Settings = BY_ID
) -> DataFrame:
    """Return the linear model's training goodness-of-fit metrics and exact residual quartiles."""
    study = Study.prepare(spark, inputs, settings)
    model = study.fit_linear()
    residual = (col(LABEL) - model.prediction()).alias("residual")
    residual_counts_df = materialize(study.train.groupBy(residual).count())
    quartile_names = ("min", "q1", "median", "q3", "max")
    quartiles = {
        f"residual_{name}": index / 4 for index, name in enumerate(quartile_names)
    }
    return exact_quantiles(
        residual_counts_df, [], "residual", "count", quartiles
    ).select(
        lit(model.rows).cast("long").alias("train_trips"),
        lit(model.residual_df).cast("long").alias("residual_df"),
        *[
            lit(value).cast("double").alias(name)
            for name, value in model.goodness().items()
        ],
        *quartiles,
    )


@tidy
def tree_nodes(
    spark: SparkSession, inputs: Inputs | str, settings: Settings = BY_ID
) -> DataFrame:
    """Fit the regression tree of trip duration and return its nodes."""
    tree = Study.prepare(spark, inputs, settings).fit_tree()
    return create_local_df(
        spark, [tuple(node.values()) for node in tree.describe()], _NODE_SCHEMA
    )


@tidy
def tree_importance(
    spark: SparkSession, inputs: Inputs | str, settings: Settings = BY_ID
) -> DataFrame:
    """Compute feature importance as each feature's contribution to the tree's error reduction."""
    tree = Study.prepare(spark, inputs, settings).fit_tree()
    rows = [(feature, *tree.importance(feature)) for feature in FEATURES]
    return create_local_df(
        spark, rows, "feature string, splits bigint, gain double, share double"
    )


@tidy
def tree_size_selection(
    spark: SparkSession,
    inputs: Inputs | str,
    settings: Settings = BY_ID,
    folds: int = 10,
    complexity: float = 0.001,
) -> DataFrame:
    """Return the cross-validated error at each pruning level, for selecting the tree size.

    The tree is grown well past the usual limit, with a minimum split gain of ``complexity`` times
    the root error. Folds are drawn from the training set only, to avoid test set leakage.
    """
    fold = features.assign_fold(settings.seed + 1, folds).alias("fold")
    train_df = materialize(
        Study.prepare(spark, inputs, settings).train.select(fold, LABEL, *FEATURES)
    )
    return pruning.pruning_table(
        train_df, LABEL, FEATURES, folds, TreeLimits(complexity)
    )


@tidy
def prediction_errors(
    spark: SparkSession, inputs: Inputs | str, settings: Settings = BY_ID
) -> DataFrame:
    """Score every test trip with both models and return its absolute and relative errors."""
    study = Study.prepare(spark, inputs, settings)
    linear, tree = study.fit_both()
    predictions = {"lm": linear.prediction(), "tree": tree.prediction()}
    output_cols = [
        f"{prefix}_{name}"
        for prefix in ("preds", "error", "pct_error")
        for name in predictions
    ]
    return evaluation.with_errors(study.test, predictions).select(
        "order_id", LABEL, *output_cols
    )


@tidy
def scored_column_means(
    spark: SparkSession, inputs: Inputs | str, settings: Settings = BY_ID
) -> DataFrame:
    """Compute column means of the scored test trips, both ignoring and propagating nulls."""
    return evaluation.column_means(
        prediction_errors(spark, inputs, settings), ["lm", "tree"]
    )


@tidy
def model_comparison(
    spark: SparkSession,
    inputs: Inputs | str,
    settings: Settings = BY_ID,
    output_dir: str | None = None,
    skip_nulls: bool = True,
) -> DataFrame:
    """Train the linear model and the tree, and compare their test error with the lookup baseline.

    Writes ``model_report`` with the fill rate of each training column and a summary of each model.
    If ``skip_nulls`` is false, a single test trip with missing features makes the errors null.
    """
    study = Study.prepare(spark, inputs, settings)
    linear, tree = study.fit_both()
    report = {
        "filled_share": study.recipe.filled_share,
        "unused_features": study.recipe.unused_features(),
        "linear_terms": {name: linear.term(name) for name in ("intercept", *FEATURES)},
        "linear_fit": linear.goodness(),
        "tree_nodes": tree.describe(),
    }
    sinks.write_document(
        spark, report, sinks.resolve_output_dir(spark, output_dir), "model_report"
    )
    predictions = {"lm": linear.prediction(), "tree": tree.prediction()}
    return evaluation.compare_predictions(study.rows, predictions, skip_nulls)


@tidy
def error_by_segment(
    spark: SparkSession, inputs: Inputs | str, settings: Settings = BY_ID
) -> DataFrame:
    """Break down the linear model's test error by mode, source, hour and weekday."""
    study = Study.prepare(spark, inputs, settings)
    scored_df = evaluation.with_errors(
        study.test, {"lm": study.fit_linear().prediction()}
    )
    return evaluation.errors_by_segment(
        scored_df, [*features.BASELINES, *CLOCK_COLUMNS]
    )


@tidy
def forest_predictions(
    spark: SparkSession, inputs: Inputs | str, settings: Settings = BY_ID
) -> DataFrame:
    """Score test trips with a random forest that uses hour and weekday as additional features."""
    study = Study.prepare(spark, inputs, settings)
    test_df = study.test.filter(IS_COMPLETE_SQL)
    feature_cols = [*FEATURES, *CLOCK_COLUMNS]
    scored_df = forest.forest_predictions(
        study.train, test_df, LABEL, feature_cols, settings.seed
    )
    abs_error = F.abs(col("preds_forest") - col(LABEL))
    return scored_df.select(
        "order_id", LABEL, "preds_forest", abs_error.alias("error_forest")
    )


@tidy
def linear_cross_validation(
    spark: SparkSession,
    inputs: Inputs | str,
    settings: Settings = BY_ID,
    folds: int = 4,
) -> DataFrame:
    """Cross-validate the linear model, rebuilding the estimates and features in every fold."""
    columns = ["order_id", *PAIR_KEYS, "duration_seconds", *_TRIP_COLUMNS]
    trips_df = Loader(spark, inputs, settings).trips().select(columns)
    return evaluation.cross_validate_linear(trips_df, settings, folds)


@tidy
def estimate_backtest(
    spark: SparkSession,
    inputs: Inputs | str,
    settings: Settings = BY_ID,
    cutoff: date = date(2018, 4, 1),
) -> DataFrame:
    """Backtest estimates built from trips before ``cutoff`` against the later trips."""
    trips_df = Loader(spark, inputs, settings).reusable_trips(LABEL, "assigned_at")
    return evaluation.backtest(trips_df, settings, cutoff)


@tidy
def min_trips_sweep(
    spark: SparkSession,
    inputs: Inputs | str,
    settings: Settings = BY_ID,
    highest: int = 20,
) -> DataFrame:
    """Sweep the minimum trip count per pair to show the trade-off between coverage and error."""
    trips_df = Loader(spark, inputs, settings).reusable_trips(LABEL)
    return evaluation.sweep_min_trips(trips_df, settings, highest)


@tidy
def save_duration_model(
    spark: SparkSession,
    inputs: Inputs | str,
    model_dir: str,
    settings: Settings = BY_ID,
) -> None:
    """Fit and save the scoring artifacts: the estimates, the recipe and the linear model.

    Each run creates a new version, which becomes visible only after both writes complete.
    """
    study = Study.prepare(spark, inputs, settings)
    model_params = {
        "recipe": asdict(study.recipe),
        "linear": asdict(study.fit_linear()),
    }
    version = str(_latest_model_version(spark, model_dir) + 1)
    sinks.write_table(
        study.estimates, folders.join(model_dir, SAVED_ESTIMATES), version
    )
    sinks.write_document(
        spark, model_params, folders.join(model_dir, SAVED_MODEL), version
    )


@tidy
def score_with_saved_model(
    spark: SparkSession,
    inputs: Inputs | str,
    model_dir: str,
    settings: Settings = BY_ID,
) -> DataFrame:
    """Predict the duration of open requests using the latest saved model, without refitting."""
    version = str(_latest_model_version(spark, model_dir))
    if version == "0":
        raise LookupError(f"{model_dir} holds no saved model")
    model_params = sinks.read_document(
        spark, folders.join(model_dir, SAVED_MODEL), version
    )
    recipe = Recipe(**model_params["recipe"])
    model = LinearModel(**model_params["linear"])
    estimates = spark.read.parquet(folders.join(model_dir, SAVED_ESTIMATES, version))
    loader = Loader(spark, inputs, settings)
    open_requests_df = trips.open_requests(
        loader.table("transport_events").filter(in_region(settings))
    )
    enriched_df = with_departments(open_requests_df, loader.department_by_id()).join(
        estimates, PAIR_KEYS, "left"
    )
    prediction = when(expr(IS_COMPLETE_SQL), model.prediction()).alias(
        "predicted_duration"
    )
    features_df = recipe.apply(enriched_df.withColumn(ESTIMATE, col("estimate")))
    return features_df.select("order_id", *PAIR_KEYS, "estimate", prediction)


@tidy
def score_open_requests(
    spark: SparkSession,
    inputs: Inputs | str,
    settings: Settings = BY_ID,
    output_dir: str | None = None,
) -> DataFrame:
    """Fit and save the linear model, then score open requests with the saved model."""
    model_dir = sinks.resolve_output_dir(spark, output_dir)
    save_duration_model(spark, inputs, model_dir, settings)
    return score_with_saved_model(spark, inputs, model_dir, settings)


def _latest_model_version(spark: SparkSession, model_dir: str) -> int:
    versions = folders.list_completed_subfolders(
        spark, folders.join(model_dir, SAVED_MODEL)
    )
    return max(map(int, versions), default=0)


def _build_model_inputs(
    spark: SparkSession, inputs: Inputs | str, settings: Settings
) -> tuple[DataFrame, DataFrame]:
    loader = Loader(spark, inputs, settings)
    trips_df = loader.reusable_trips(
        *_TRIP_COLUMNS, features.is_train(settings).alias("is_train")
    )
    estimates = materialize(finite_estimates(loader.estimates(trips_df)))
    return estimates, features.with_estimate(trips_df, estimates)
