"""Cross-product sums (Gram matrices), the sufficient statistics for least-squares regression."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Any

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from fareline.functions.numbers import literal
from fareline.models import kernels
from fareline.models.linear import LinearModel


@dataclass(frozen=True, eq=False)
class Moments:
    """The Gram matrix of the constant 1 and a set of numeric columns.

    Moments are additive, so they can be computed per task, fold or micro-batch and merged, and one
    pass supports any number of fits. Values are centred on ``origin``; an origin near the data
    keeps the sums small and limits rounding error.
    """

    terms: tuple[str, ...]
    origin: np.ndarray
    sums: np.ndarray

    @classmethod
    def empty(
        cls, terms: Sequence[str], origin: Mapping[str, float] | None = None
    ) -> Moments:
        """Create empty moments. Terms missing from ``origin`` default to an origin of 0."""
        offsets = np.array(
            [(origin or {}).get(term, 0.0) for term in terms], dtype=float
        )
        return cls(tuple(terms), offsets, np.zeros((len(terms) + 1, len(terms) + 1)))

    @property
    def n(self) -> int:
        """The number of rows."""
        return int(self.sums[0, 0])

    def __add__(self, other: Moments) -> Moments:
        return replace(self, sums=self.sums + other.sums)

    def triangles(self, df: DataFrame, *group_cols: str) -> DataFrame:
        """Aggregate the upper triangle of each group's Gram matrix into a ``sums`` array column."""
        aliases = [f"_term{index}" for index in range(len(self.terms))]
        centred_df = df.selectExpr(
            *group_cols,
            *(
                f"{term} - {literal(offset)} AS {alias}"
                for term, offset, alias in zip(
                    self.terms, self.origin, aliases, strict=True
                )
            ),
        )
        products = [
            *aliases,
            *(f"{a} * {b}" for i, a in enumerate(aliases) for b in aliases[i:]),
        ]
        sums_sql = ", ".join(
            ["double(count(*))", *(f"sum({product})" for product in products)]
        )
        return centred_df.groupBy(*group_cols).agg(expr(f"array({sums_sql}) AS sums"))

    def including(self, df: DataFrame) -> Moments:
        """Return these moments merged with those of ``df``, whose terms must all be non-null."""
        return self._plus(self.triangles(df).collect()[0].sums)

    def per_group(
        self, df: DataFrame, group_col: str, keys: Sequence[Any]
    ) -> dict[Any, Moments]:
        """Apply ``including`` per group in a single pass.

        ``group_col`` is a low-cardinality column whose possible values are listed in ``keys``.
        """
        sums_by_key = dict(self.triangles(df, group_col).collect())
        return {
            key: self._plus(sums_by_key[key]) if key in sums_by_key else self
            for key in keys
        }

    def _plus(self, triangle: Sequence[float | None]) -> Moments:
        delta = kernels.unpack_symmetric(
            np.array([total or 0.0 for total in triangle]), len(self.sums)
        )
        return replace(self, sums=self.sums + delta)

    def mean(self, term: str) -> float:
        """Return the mean of a term."""
        index = self.terms.index(term)
        return float(self.origin[index] + self.sums[0, index + 1] / self.n)

    def deviation(self, term: str) -> float:
        """Return the population standard deviation of a term."""
        index = self.terms.index(term) + 1
        variance = (
            self.sums[index, index] / self.n - (self.sums[0, index] / self.n) ** 2
        )
        return float(np.sqrt(max(variance, 0.0)))

    def scatter(self, terms: Sequence[str]) -> np.ndarray:
        """Return the scatter matrix (mean-centred cross-product sums) of the given terms."""
        indices = [self.terms.index(term) + 1 for term in terms]
        totals = self.sums[0, indices]
        return self.sums[np.ix_(indices, indices)] - np.outer(totals, totals) / self.n

    def fit(
        self, features: Sequence[str], target: str, penalty: float = 0.0
    ) -> LinearModel:
        """Fit a least-squares model with an intercept, returning one solution if it is not unique.

        Minimises the MSE plus ``penalty`` times the sum of squared coefficients, each weighted by
        its feature's variance. A model fitted on empty moments predicts null.
        """
        term_indices = np.array(
            [self.terms.index(term) for term in (*features, target)]
        )
        gram_indices = [0, *(term_indices + 1)]
        solution = kernels.least_squares(
            self.sums[np.ix_(gram_indices, gram_indices)][None], penalty
        )
        slopes = solution.slopes[0]
        origin = self.origin[term_indices]
        intercept = solution.intercept[0] + origin[-1] - slopes @ origin[:-1]
        return LinearModel(
            float(intercept), dict(zip(features, slopes.tolist())), self.n
        )

    def mean_squared_error(self, model: LinearModel, target: str) -> float:
        """Compute any linear model's MSE from these moments, without rescanning the data."""
        weights = {**model.coefficients, target: -1.0}
        vector = np.array(list(weights.values()))
        bias = model.intercept + sum(
            weight * self.mean(term) for term, weight in weights.items()
        )
        return float(
            max(vector @ self.scatter(list(weights)) @ vector, 0.0) / self.n + bias**2
        )

    def to_json(self) -> dict[str, Any]:
        """Serialise the moments losslessly to a JSON-compatible dict."""
        return {
            "terms": self.terms,
            "origin": self.origin.tolist(),
            "sums": self.sums.tolist(),
        }

    @classmethod
    def from_json(cls, data: Mapping[str, Any]) -> Moments:
        """Deserialise moments from the output of ``to_json``."""
        return cls(
            tuple(data["terms"]), np.array(data["origin"]), np.array(data["sums"])
        )


def build_cross_product_table(
    df: DataFrame, term_columns: Mapping[str, str]
) -> DataFrame:
    """Return the uncentred cross-product sums with columns ``term_a``, ``term_b`` and ``total``.

    ``term_columns`` maps each term name to its column. The constant term is named ``one``.
    """
    names = ["one", *term_columns]
    pairs = [(a, b) for index, a in enumerate(names) for b in names[index:]]
    stack_args = ", ".join(
        f"'{a}', '{b}', coalesce(sums[{i}], 0)" for i, (a, b) in enumerate(pairs)
    )
    sums_df = Moments.empty(list(term_columns.values())).triangles(df)
    return sums_df.selectExpr(
        f"stack({len(pairs)}, {stack_args}) AS (term_a, term_b, total)"
    )


def compute_partial_vectors(df: DataFrame, kernel: Callable) -> DataFrame:
    """Apply a kernel that reduces each partition to a sparse vector of ``(slot, value)`` rows."""
    return df.mapInArrow(kernel, "slot bigint, value double")


def combine_vectors(partials_df: DataFrame, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the element-wise sum and maximum of the partial vectors.

    Aggregation runs in Spark, so at most ``size`` rows reach the driver regardless of task count.
    """
    agg_exprs = F.sum("value").alias("total"), F.max("value").alias("peak")
    combined = partials_df.groupBy("slot").agg(*agg_exprs).toArrow()
    totals, maxima = np.zeros(size), np.zeros(size)
    slots = combined["slot"].to_numpy()
    totals[slots], maxima[slots] = (
        combined["total"].to_numpy(),
        combined["peak"].to_numpy(),
    )
    return totals, maxima
