"""Scale numeric columns to unit standard deviation, without centring."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from typing import Any

from pyspark.sql import DataFrame

from fareline.functions.names import to_column_map
from fareline.functions.numbers import finite_or_null, literal
from fareline.workspace import compute_aggregates


@dataclass(frozen=True)
class ScalerStats:
    """Per-column sample standard deviation (0 for constant columns) and mean."""

    deviations: Mapping[str, float]
    means: Mapping[str, float]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> ScalerStats:
        """Compute statistics for all columns in one pass, using each column's finite values."""
        finite_df = df.selectExpr(
            *(f"double({finite_or_null(c)}) AS {c}" for c in columns)
        )
        stats = compute_aggregates(
            finite_df,
            {
                c: f"array(IF(min({c}) < max({c}), stddev_samp({c}), 0), coalesce(avg({c}), 0))"
                for c in columns
            },
        )
        return cls({c: stats[c][0] for c in columns}, {c: stats[c][1] for c in columns})

    def apply(self, df: DataFrame, output_cols: Mapping[str, str]) -> DataFrame:
        """Add a scaled output column for each input column; non-finite values become null."""
        return df.withColumns(
            to_column_map({name: self._scaled(c) for c, name in output_cols.items()})
        )

    def scaled_mean(self, column: str) -> float:
        """Return the mean of a column after scaling."""
        stddev = self.deviations[column]
        return self.means[column] / stddev if stddev else 0.0

    def _scaled(self, column: str) -> str:
        stddev = self.deviations[column]
        value = finite_or_null(column)
        return f"{value} / {literal(stddev)}" if stddev else f"abs(double({value})) * 0"

    def to_json(self) -> dict[str, Any]:
        """Return a JSON-serializable dict that can be restored with ``ScalerStats(**data)``."""
        return asdict(self)
