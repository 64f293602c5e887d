"""A multiplicative price model, in which each feature's price impact depends on all the others.

A premium class adds more to a long flight than to a short one, and late booking adds more to an
expensive fare than to a cheap one. The model is additive in the inverse hyperbolic sine (asinh) of
the price, which acts as a log transform for typical prices but is also defined at 0 and below. Each
flight and category value has its own effect, and each class has its own booking curve.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, least, lit, sinh

from fareline.functions.numbers import literal
from fareline.models.effects import EffectsModel, fit_effects
from fareline.schema import INDEXED_COLUMNS
from fareline.workspace import compute_aggregates

# Pseudo-count that shrinks each effect toward 0 to avoid overfitting rare flights.
SHRINKAGE = 1.0

# Price scaling unit as a fraction of the typical price; asinh is roughly linear below one unit.
UNIT_SHARE = 0.05

_LOG_DAYS = "asinh(days_left)"
_LOG_HOURS = "asinh(duration)"

# A booking curve has two buckets per doubling of days_left, so fewer than 256 over the int range.
_BOOKING_CURVE = (
    f"{INDEXED_COLUMNS['class']} * 256 + 128 + floor({_LOG_DAYS} * 2 / ln(2))"
)


@dataclass(frozen=True)
class MultiplicativeModel:
    """An additive effects model of ``asinh(price / unit)``."""

    effects: EffectsModel
    unit: float

    @classmethod
    def fit(cls, encoded_df: DataFrame) -> MultiplicativeModel:
        """Fit on fares transformed by a ``FeatureEncoder``, without filtering on price."""
        typical_price = compute_aggregates(
            encoded_df, {"price": "exp(avg(log1p(abs(double(price)))))"}
        )["price"]
        unit = UNIT_SHARE * (typical_price or 1.0)
        effects = fit_effects(
            encoded_df,
            target=f"asinh(price / {literal(unit)})",
            slopes=[_LOG_HOURS, _LOG_DAYS],
            factors=[*INDEXED_COLUMNS.values(), _BOOKING_CURVE],
            shrinkage=SHRINKAGE,
        )
        return cls(effects, unit)

    def predict(
        self, encoded_df: DataFrame, output_col: str = "prediction"
    ) -> DataFrame:
        """Add the predicted price, clipped to the int range, to fares encoded as in training."""
        limit = math.asinh(2**31 / self.unit)
        clipped = greatest(least(col(output_col), lit(limit)), lit(-limit))
        return self.effects.predict(encoded_df, output_col).withColumn(
            output_col, self.unit * sinh(clipped)
        )
