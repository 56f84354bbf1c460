"""Ordinary least squares from a single aggregation over the training data.

The means and covariances determine the coefficients, standard errors and fit statistics, and also
identify collinear features. ``pyspark.ml`` needs extra passes for its summary and reports no
standard errors if a feature is constant.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from wardway.operators.relational import aggregate

# Residual variance below these fractions of a column's variance or squared mean is rounding error.
_NOISE_OF_VARIANCE, _NOISE_OF_MEAN = 1e-11, 1e-20
_QUADRATURE_NODES = 64


@dataclass(frozen=True)
class LinearModel:
    """A fitted linear model.

    Attributes:
        rows: Number of training rows.
        coefficients: Keyed by term: 'intercept' and each selected feature. Empty if untrained.
        variance_factors: Each term's coefficient variance divided by the residual variance.
        residual_squares: Residual sum of squares.
        total_squares: Total sum of squares of the label about its mean.
    """

    rows: int
    coefficients: dict[str, float]
    variance_factors: dict[str, float]
    residual_squares: float
    total_squares: float

    @classmethod
    def fit(
        cls, train: DataFrame, label: str, features: Sequence[str]
    ) -> "LinearModel":
        """Fit on rows without nulls. Features collinear with earlier terms are dropped."""
        return cls.fit_each(train, label, features, by=())[()]

    @classmethod
    def fit_each(
        cls, train: DataFrame, label: str, features: Sequence[str], by: Sequence[str]
    ) -> dict[tuple, "LinearModel"]:
        """Fit one model for each of a small number of groups, such as folds, in a single pass."""
        groups = _compute_moments(train, [*features, label], by)
        return {key: cls._solve(features, *moments) for key, *moments in groups}

    @classmethod
    def untrained(cls) -> "LinearModel":
        """Return a model with no training rows, which always predicts null."""
        return cls(0, {}, {}, 0.0, 0.0)

    @classmethod
    def _solve(
        cls,
        features: Sequence[str],
        num_rows: int,
        means: np.ndarray,
        covariance: np.ndarray,
    ) -> "LinearModel":
        if not num_rows:
            return cls.untrained()

        def residual_variance(target: int, by: list[int]) -> float:
            cross_cov = covariance[by, target]
            target_var = covariance[target, target]
            residual = target_var - cross_cov @ np.linalg.solve(
                covariance[np.ix_(by, by)], cross_cov
            )
            tolerance = max(
                _NOISE_OF_VARIANCE * target_var, _NOISE_OF_MEAN * means[target] ** 2
            )
            return float(residual) if residual > tolerance else 0.0

        selected: list[int] = []
        for candidate in range(len(features)):
            if residual_variance(candidate, selected):
                selected.append(candidate)
        inverse = np.linalg.inv(covariance[np.ix_(selected, selected)])
        slopes = inverse @ covariance[selected, -1]
        terms = ["intercept", *(features[i] for i in selected)]
        coefficients = [means[-1] - means[selected] @ slopes, *slopes]
        factors = (
            np.array(
                [1 + means[selected] @ inverse @ means[selected], *inverse.diagonal()]
            )
            / num_rows
        )
        return cls(
            rows=num_rows,
            coefficients=dict(zip(terms, map(float, coefficients))),
            variance_factors=dict(zip(terms, map(float, factors))),
            residual_squares=num_rows * residual_variance(-1, selected),
            total_squares=num_rows * residual_variance(-1, []),
        )

    @property
    def residual_df(self) -> int | None:
        """The residual degrees of freedom."""
        return self.rows - len(self.coefficients) if self.rows else None

    def prediction(self) -> Column:
        """Return the prediction column, which is null if the model is untrained."""
        slopes = dict(self.coefficients)
        intercept = lit(slopes.pop("intercept", None)).cast("double")
        return sum((col(name) * slope for name, slope in slopes.items()), intercept)

    def term(self, name: str) -> dict[str, float | None]:
        """Return a term's coefficient, standard error, t and two-sided p; None where undefined."""
        coefficient = self.coefficients.get(name)
        variance = _safe_divide(self.residual_squares, self.residual_df)
        is_defined = coefficient is not None and variance is not None
        std_error = (
            math.sqrt(variance * self.variance_factors[name]) if is_defined else None
        )
        t_value = _safe_divide(coefficient, std_error)
        p_value = (
            None
            if t_value is None
            else round(two_sided_p_value(t_value, self.residual_df), 6)
        )
        return {
            "coefficient": coefficient,
            "std_error": std_error,
            "t_value": t_value,
            "p_value": p_value,
        }

    def goodness(self) -> dict[str, float | None]:
        """Return residual standard error, R^2, adjusted R^2 and F; None where undefined."""
        variance = _safe_divide(self.residual_squares, self.residual_df)
        explained = self.total_squares - self.residual_squares
        unexplained_ratio = _safe_divide(
            variance, _safe_divide(self.total_squares, self.rows - 1)
        )
        return {
            "residual_se": None if variance is None else math.sqrt(variance),
            "r_squared": _safe_divide(explained, self.total_squares),
            "adj_r_squared": (
                None if unexplained_ratio is None else 1 - unexplained_ratio
            ),
            "f_statistic": _safe_divide(
                _safe_divide(explained, len(self.coefficients) - 1), variance
            ),
        }


def two_sided_p_value(t_value: float, dof: int) -> float:
    """Return the two-sided p-value under Student's t-distribution with ``dof`` degrees of freedom.

    With t = sqrt(dof) * tan(angle), the angle's density is proportional to cos(angle) ** (dof - 1).
    This is smooth enough for a fixed Gauss-Legendre rule to integrate to 12 digits for any dof.
    """
    nodes, weights = np.polynomial.legendre.leggauss(_QUADRATURE_NODES)
    # Beyond twelve standard deviations the density is below 1e-30 of its peak.
    end = min(math.pi / 2, 12 / math.sqrt(dof))

    def integrate_tail(start: float) -> float:
        angles = start + (end - start) * (nodes + 1) / 2
        return (end - start) * float(
            weights @ np.exp((1 - dof) / 2 * np.log1p(np.tan(angles) ** 2))
        )

    return integrate_tail(
        min(math.atan(abs(t_value) / math.sqrt(dof)), end)
    ) / integrate_tail(0)


def _compute_moments(
    df: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> Iterator[tuple]:
    """Yield the key, row count, column means and covariance matrix of each group."""
    means = ", ".join(f"avg({name})" for name in columns)
    covars = ", ".join(
        f"covar_pop({a}, {b})" for a, b in combinations_with_replacement(columns, 2)
    )
    groups = aggregate(
        df, by, size="count(*)", centre=f"array({means})", upper=f"array({covars})"
    )
    for *key, count, group_means, upper_triangle in groups.collect():
        covariance = np.zeros((len(columns), len(columns)))
        upper_idx = np.triu_indices(len(columns))
        covariance[upper_idx] = covariance.T[upper_idx] = np.array(
            upper_triangle, dtype=float
        )
        yield tuple(key), count, np.array(group_means, dtype=float), covariance


def _safe_divide(numerator: float | None, denominator: float | None) -> float | None:
    return numerator / denominator if numerator is not None and denominator else None
