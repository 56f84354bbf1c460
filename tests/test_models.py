"""Test feature preparation, the linear model and the regression tree on small synthetic tables."""

import math
from itertools import product

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression

from tests.support import assert_same_rows, collect_rows
from wardway.models import features
from wardway.models.features import Recipe
from wardway.models.linear import LinearModel, two_sided_p_value
from wardway.models.pruning import pruning_table
from wardway.models.tree import TreeLimits, grow_tree
from wardway.operators.relational import create_local_df

MODEL_FRAME_SCHEMA = (
    "duration double, transport_type string, transport_mode string, request_source string,"
    " additional_requirements_flag int, avg_ip_to_complete double"
)


def test_drops_predictor_only_when_both_thresholds_are_crossed(spark):
    rows = [(int(n < 96), int(n < 95), 1, None, max(n, 89)) for n in range(100)]
    schema = "lopsided int, borderline int, flat int, blank int, varied int"
    df = create_local_df(spark, rows, schema)
    profile_df = features.profile_predictors(df, df.columns)
    assert dict(collect_rows(profile_df.select("predictor", "dropped"))) == {
        "lopsided": True,
        "borderline": False,
        "flat": True,
        "blank": True,
        "varied": False,
    }


def test_pools_rare_levels_and_replaces_pooled_reference_level(spark):
    sources = (
        ["Scheduling"] * 50 + ["Discharge"] * 30 + ["x"] * 10 + ["Y"] * 6 + ["Z"] * 4
    )
    modes = ["Wheelchair"] * 60 + ["Stretcher"] * 35 + ["Missing"] * 5
    df = create_local_df(
        spark, zip(modes, sources), "transport_mode string, request_source string"
    )
    levels_df = features.category_levels(df).select("level", "level_no", "dummy_column")
    assert sorted(collect_rows(levels_df)) == [
        ("Discharge", 2, "request_source_Discharge"),
        ("Missing", 3, "transport_mode_other"),
        ("Scheduling", 1, None),
        ("Stretcher", 1, None),
        ("Wheelchair", 2, "transport_mode_Wheelchair"),
        ("Y", 4, "request_source_other"),
        ("Z", 4, "request_source_other"),
        ("x", 3, "request_source_x"),
    ]


def test_fitted_recipe_transforms_new_rows(spark):
    train_rows = [
        (9.0, "Patient", "Stretcher", "Discharge", 1, 2.0),
        (9.0, "Patient", "Bed", "Scheduling", 1, 4.0),
        (9.0, "Patient", "Bed", None, 1, None),
    ]
    new_rows = [
        (1.0, None, "Stretcher", "Unseen", 1, None),
        (2.0, None, "Wheelchair", None, 0, 100.0),
    ]
    recipe = Recipe.fit(create_local_df(spark, train_rows, MODEL_FRAME_SCHEMA))
    features_df = recipe.apply(
        create_local_df(spark, new_rows, MODEL_FRAME_SCHEMA)
    ).select(*features.FEATURES)
    assert sorted(collect_rows(features_df)) == [(3, 1, 0, 0, 0), (100, 0, 0, None, 0)]
    assert list(recipe.unused_features()) == [
        "transport_mode_wheelchair",
        features.FLAG,
    ]
    assert recipe.filled_share["request_source"] == 2 / 3


def test_linear_model_matches_spark_ml(spark):
    a, b, noise = np.random.default_rng(1).normal(size=(3, 23))
    df = create_local_df(
        spark, zip(a, b, 1 + 0.3 * a + noise), "a double, b double, y double"
    )
    model = LinearModel.fit(df, "y", ["a", "b"])
    assembled_df = VectorAssembler(
        inputCols=["a", "b"], outputCol="features"
    ).transform(df)
    spark_model = LinearRegression(labelCol="y", solver="normal").fit(assembled_df)
    summary = spark_model.summary
    expected = [
        [*spark_model.coefficients, spark_model.intercept],
        summary.coefficientStandardErrors,
    ]
    actual = [list(model.term(name).values()) for name in ("a", "b", "intercept")]
    assert np.allclose(
        np.transpose(actual), expected + [summary.tValues, summary.pValues], atol=1e-6
    )
    assert model.goodness()["adj_r_squared"] == pytest.approx(summary.r2adj)


def test_collinear_features_are_dropped_and_exact_fit_has_no_t_values(spark):
    rows = [
        (0.1, a, b, 1 - a + b, 1 + 2 * a + 3 * b)
        for a, b in product([0, 1, 5], repeat=2)
    ]
    df = create_local_df(
        spark, rows, "flat double, a double, b double, mix double, y double"
    )
    model = LinearModel.fit(df, "y", ["flat", "a", "b", "mix"])
    assert model.coefficients == pytest.approx({"intercept": 1, "a": 2, "b": 3})
    assert set(model.term("mix").values()) == {None}
    assert (model.term("a")["std_error"], model.term("a")["t_value"]) == (0, None)
    assert (model.goodness()["r_squared"], model.goodness()["f_statistic"]) == (1, None)


@pytest.mark.parametrize("rows, intercept", [([], None), ([(1.0, 4.0)], 4.0)])
def test_statistics_are_undefined_with_too_few_rows(spark, rows, intercept):
    model = LinearModel.fit(
        create_local_df(spark, rows, "a double, y double"), "y", ["a"]
    )
    assert list(model.term("intercept").values()) == [intercept, None, None, None]
    assert set(model.goodness().values()) == {None}


# Two-sided 5% critical values from published Student's t tables.
@pytest.mark.parametrize(
    "df, critical",
    [
        (1, 12.7062),
        (2, 4.3027),
        (3, 3.1824),
        (4, 2.7764),
        (5, 2.5706),
        (30, 2.0423),
        (10**9, 1.96),
    ],
)
def test_p_values_match_published_t_tables(df, critical):
    assert two_sided_p_value(-critical, df) == pytest.approx(0.05, abs=1e-5)


@pytest.mark.parametrize("t", [0, 0.3, 1.519, 2.5, 6, 40, 1e9])
def test_p_values_match_closed_forms_and_converge_to_normal(t):
    assert two_sided_p_value(t, 1) == pytest.approx(
        1 - math.atan(t) * 2 / math.pi, abs=1e-12
    )
    for dof in (2, 4, 58, 60, 1000, 100_000):
        terms = np.cumprod(
            [1, *((k - 1) / k * dof / (dof + t * t) for k in range(2, dof, 2))]
        )
        exact_p_value = 1 - t / math.sqrt(dof + t * t) * terms.sum()
        assert two_sided_p_value(t, dof) == pytest.approx(exact_p_value, abs=1e-10)
    for dof in (10**6, 10**7, 10**7 + 1, 10**10):
        first_order_term = (
            (t**3 + t) * math.exp(-t * t / 2) / math.sqrt(8 * math.pi) / dof
        )
        normal_p_value = math.erfc(t / math.sqrt(2))
        assert two_sided_p_value(t, dof) == pytest.approx(
            normal_p_value + first_order_term, abs=1e-11
        )


def test_tree_fits_step_function_with_single_split(spark):
    rows = [(float(x), 5.0 if x <= 20 else 15.0) for x in range(1, 41)]
    tree = grow_tree(create_local_df(spark, rows, "x double, y double"), "y", ["x"])
    assert_same_rows(
        [tuple(node.values()) for node in tree.describe()],
        [
            (1, "x", 20.5, 40, 10, 1000),
            (2, None, None, 20, 5, 0),
            (3, None, None, 20, 15, 0),
        ],
    )


@pytest.mark.parametrize(
    "labels, sizes",
    [
        ([99.0] * 2 + [1.0] * 18, [20, 7, 13]),
        ([99.0] * 9 + [1.0] * 10, [19]),
        ([1 / 3] * 50, [50]),
    ],
)
def test_tree_respects_min_node_sizes_and_does_not_split_constant_labels(
    spark, labels, sizes
):
    df = create_local_df(
        spark, [(float(x), y) for x, y in enumerate(labels)], "x double, y double"
    )
    assert [node["trips"] for node in grow_tree(df, "y", ["x"]).describe()] == sizes


def test_lookahead_keeps_low_gain_split_with_high_gain_children(spark):
    rows = [
        (a, b, 10.0 * (a != b) + 0.5 * a) for a, b in product([0.0, 1.0], repeat=2)
    ] * 20
    df = create_local_df(spark, rows, "a double, b double, y double")
    assert len(grow_tree(df, "y", ["a", "b"]).nodes) == 1
    assert len(grow_tree(df, "y", ["a", "b"], lookahead=True).nodes) == 7


def test_cross_validation_selects_true_number_of_splits(spark):
    rng = np.random.default_rng(4)
    x = rng.integers(60, size=900).astype(float)
    y = 10 * (x >= 20) + 6 * (x >= 40) + rng.normal(0, 4, size=900)
    rows = zip(x, y, np.arange(900) % 3 + 1)
    train_df = create_local_df(spark, rows, "x double, y double, fold int")
    pruning_rows = pruning_table(
        train_df, "y", ["x"], 3, TreeLimits(complexity=0.0005)
    ).collect()
    assert [row.splits for row in pruning_rows if row.chosen] == [2]
    assert pruning_rows[-1].splits > 2
    out_of_fold_means = [y[np.arange(900) % 3 != fold].mean() for fold in range(3)]
    errors = y - np.tile(out_of_fold_means, 300)
    assert pruning_rows[0].cv_rel_error == pytest.approx((errors**2).mean() / y.var())
    assert pruning_rows[0].cv_std_error == pytest.approx(
        (errors**2).std() / math.sqrt(900) / y.var()
    )
