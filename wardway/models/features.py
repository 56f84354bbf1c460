"""Train/test splitting and feature preprocessing."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import coalesce, col, explode, expr, lit, signum, when

from wardway.operators.pairs import PAIR_KEYS
from wardway.operators.relational import aggregate, create_local_df
from wardway.operators.trips import MISSING_MODE
from wardway.session import materialize
from wardway.settings import Settings

LABEL = "duration"
ESTIMATE = "avg_ip_to_complete"
FLAG = "additional_requirements_flag"
PREDICTORS = ("transport_type", "transport_mode", "request_source", FLAG, ESTIMATE)

# The reference level of each categorical predictor.
BASELINES = {"transport_mode": MISSING_MODE, "request_source": "Scheduling"}
# The indicator features that the models use, with their predictor and level.
INDICATORS = {
    "transport_mode_stretcher": ("transport_mode", "Stretcher"),
    "transport_mode_wheelchair": ("transport_mode", "Wheelchair"),
    "request_source_discharge": ("request_source", "Discharge"),
}
FEATURES = (ESTIMATE, *INDICATORS, FLAG)
IS_COMPLETE_SQL = "(" + " AND ".join(f"{name} IS NOT NULL" for name in FEATURES) + ")"

# Levels below this share of the non-null training rows are pooled into a single level.
RARE_SHARE, POOLED = 0.1, "other"
# A predictor has near-zero variance if the frequency ratio of its two most common values exceeds
# FREQUENCY_CUT and its distinct count is at most UNIQUE_PERCENT_CUT percent of the row count.
FREQUENCY_CUT, UNIQUE_PERCENT_CUT = 19, 10


def is_train(settings: Settings) -> Column:
    """Return a boolean column that is true for trips in the training set."""
    return expr(f"{_seeded_uniform_sql(settings.seed)} < {settings.train_fraction}D")


def assign_fold(seed: int, num_folds: int) -> Column:
    """Return each trip's 1-based cross-validation fold."""
    return expr(f"int({_seeded_uniform_sql(seed)} * {num_folds:d}) + 1")


def with_estimate(trips: DataFrame, estimates: DataFrame) -> DataFrame:
    """Left join the pair estimate onto each trip as a predictor; null for unmatched pairs."""
    return trips.join(
        estimates.selectExpr(*PAIR_KEYS, f"estimate AS {ESTIMATE}"), PAIR_KEYS, "left"
    )


def profile_predictors(
    train: DataFrame, predictors: Sequence[str] = PREDICTORS, folds: Sequence[int] = ()
) -> DataFrame:
    """Return one row per predictor with its completeness, cardinality and ``dropped`` flag.

    ``common`` lists the non-rare levels (at most ten), and ``mean`` is the mean of a numeric
    predictor. If ``folds`` is given, each ``fold`` is profiled separately.
    """
    by = ["fold"] if folds else []
    counts = _level_counts(train, predictors, by)
    keys = [*by, "predictor"]
    order = "level IS NULL, trips DESC, level"
    rank = f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order})"
    top_levels = (
        counts.selectExpr(*keys, "struct(trips, level) AS leader", f"{rank} AS rank")
        .filter(f"rank <= {round(1 / RARE_SHARE)}")
        .filter("leader.level IS NOT NULL")
    )
    combined = create_local_df(
        train.sparkSession, [(name,) for name in predictors], "predictor string"
    )
    if folds:
        combined = combined.withColumn("fold", explode(lit(list(folds))))
    for df in (counts, top_levels):
        combined = combined.unionByName(df, allowMissingColumns=True)
    totals = aggregate(
        combined,
        keys,
        size="sum(trips)",
        filled="sum(IF(level IS NULL, 0, trips))",
        distinct_values="count(level)",
        total="double(sum(try_cast(level AS decimal(18,6)) * trips))",
        top="sort_array(collect_list(leader), false)",
    )
    ratio = "get(top, 0).trips / get(top, 1).trips"
    near_zero_var = f"{ratio} > {FREQUENCY_CUT} AND distinct_values * 100 <= size * {UNIQUE_PERCENT_CUT}"
    return totals.selectExpr(
        *keys,
        "try_divide(filled, size) AS filled_share",
        "distinct_values",
        f"{ratio} AS freq_ratio",
        f"distinct_values < 2 OR ({near_zero_var}) AS dropped",
        f"filter(top, leader -> leader.trips / filled >= {RARE_SHARE}D).level AS common",
        "try_divide(total, filled) AS mean",
    )


def category_levels(train: DataFrame) -> DataFrame:
    """Return each mode and source level with its share, pooled level and dummy column name.

    The first level after pooling has no dummy column. This is the baseline, unless the baseline was
    itself pooled as rare.
    """
    counts = materialize(_level_counts(train, list(BASELINES)).dropna())
    non_null_counts = aggregate(counts, ["predictor"], filled="sum(trips)")
    levels = counts.join(non_null_counts, "predictor").selectExpr(
        "predictor",
        "level",
        "trips",
        "trips / filled AS share",
        f"IF(trips / filled < {RARE_SHARE}D, '{POOLED}', level) AS pooled_level",
    )
    is_baseline = " OR ".join(
        f"predictor = '{name}' AND pooled_level = '{level}'"
        for name, level in BASELINES.items()
    )
    order = f"NOT ({is_baseline}), pooled_level = '{POOLED}', pooled_level"
    ranked_levels = (
        levels.select("predictor", "pooled_level")
        .distinct()
        .selectExpr(
            "*",
            f"row_number() OVER (PARTITION BY predictor ORDER BY {order}) AS level_no",
        )
    )
    return levels.join(ranked_levels, ["predictor", "pooled_level"]).selectExpr(
        *levels.columns,
        "level_no",
        "IF(level_no > 1, predictor || '_' || pooled_level, NULL) AS dummy_column",
    )


def dummy_encode(df: DataFrame, levels: DataFrame) -> DataFrame:
    """Dummy-encode trips in long format, with one ``value`` per ``category_levels`` dummy column.

    Levels unseen in training are treated as pooled. The value is null if the predictor is null.
    """
    encodings = aggregate(
        levels,
        ["predictor"],
        common="collect_set(pooled_level)",
        dummies="collect_set(struct(pooled_level, dummy_column)) FILTER (WHERE level_no > 1)",
    )
    pooled_sql = f"IF(NOT array_contains(common, level), '{POOLED}', level)"
    return (
        df.unpivot(["order_id", "is_train"], list(BASELINES), "predictor", "level")
        .join(materialize(encodings), "predictor")
        .selectExpr("order_id", "is_train", f"{pooled_sql} AS own", "inline(dummies)")
        .selectExpr(
            "order_id",
            "is_train",
            "dummy_column",
            "double(own = pooled_level) AS value",
        )
    )


@dataclass(frozen=True)
class Recipe:
    """Feature preprocessing fitted on training data. Applies to any DataFrame with the predictors.

    Attributes:
        filled_share: The non-null share of training rows for the label and each predictor.
        dropped: Predictors excluded for near-zero variance.
        common_levels: For mode and source, the levels that are not pooled.
        mean_estimate: The value used to impute missing pair estimates.
    """

    filled_share: dict[str, float | None]
    dropped: list[str]
    common_levels: dict[str, list[str]]
    mean_estimate: float | None

    @classmethod
    def fit(cls, train: DataFrame) -> "Recipe":
        """Fit the recipe in a single pass over the training data."""
        return cls._from_profile(_collect_profile(train))

    @classmethod
    def fit_each(cls, train: DataFrame, folds: Sequence[int]) -> dict[int, "Recipe"]:
        """Fit one recipe per ``fold`` in a single pass over the training data."""
        rows = _collect_profile(train, folds)
        return {
            n: cls._from_profile([row for row in rows if row.fold == n]) for n in folds
        }

    @classmethod
    def _from_profile(cls, rows: Sequence[Row]) -> "Recipe":
        profile = {row.predictor: row for row in rows}
        return cls(
            filled_share={
                name: profile[name].filled_share for name in (LABEL, *PREDICTORS)
            },
            dropped=[name for name in PREDICTORS if profile[name].dropped],
            common_levels={
                name: sorted(profile[name].common or []) for name in BASELINES
            },
            mean_estimate=profile[ESTIMATE].mean,
        )

    def unused_features(self) -> dict[str, str]:
        """Map each feature that is always 0 to the reason it is unused."""
        reasons = {}
        for feature in FEATURES:
            predictor, level = INDICATORS.get(feature, (feature, None))
            if predictor in self.dropped:
                reasons[feature] = f"{predictor} is nearly constant"
            elif level and level not in self.common_levels[predictor]:
                reasons[feature] = f"{level} is pooled as a rare level"
        return reasons

    def pooled(self, predictor: str) -> Column:
        """Return the predictor with rare and unseen levels pooled, preserving nulls."""
        level = col(predictor)
        is_common = level.isin(self.common_levels[predictor])
        return when(is_common, level).when(level.isNotNull(), POOLED)

    def apply(self, df: DataFrame) -> DataFrame:
        """Add the five feature columns. The estimate and the flag overwrite their raw columns."""
        return df.withColumns(self.features())

    def features(self) -> dict[str, Column]:
        """Return the five feature expressions, keyed by name."""
        features = {
            ESTIMATE: coalesce(ESTIMATE, lit(self.mean_estimate)),
            **{
                name: self.pooled(source) == level
                for name, (source, level) in INDICATORS.items()
            },
            FLAG: col(FLAG),
            **dict.fromkeys(self.unused_features(), lit(0)),
        }
        return {name: value.cast("double") for name, value in features.items()}


def _seeded_uniform_sql(seed: int) -> str:
    """Build SQL for a deterministic value in [0, 1) per request, from the MD5 of the seed and id.

    Unlike ``randomSplit`` it does not depend on partitioning, row order or any other row.
    """
    return f"bigint(conv(left(md5('{seed:d}:' || order_id), 8), 16, 10)) / {16**8}"


def _collect_profile(train: DataFrame, folds: Sequence[int] = ()) -> list[Row]:
    # Only the label's non-null share is needed, so take its sign to reduce cardinality.
    label_sign_df = train.withColumn(LABEL, signum(LABEL))
    return profile_predictors(label_sign_df, (LABEL, *PREDICTORS), folds).collect()


def _level_counts(
    train: DataFrame, predictors: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Count ``trips`` by ``predictor`` and ``level``, including the null level."""
    string_df = train.selectExpr(
        *by, *[f"string({name}) AS {name}" for name in predictors]
    )
    unpivoted = string_df.unpivot(list(by), list(predictors), "predictor", "level")
    return aggregate(unpivoted, [*by, "predictor", "level"], trips="count(*)")
