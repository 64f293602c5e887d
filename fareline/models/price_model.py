"""The end-to-end price model: a feature encoder and a regression that must be used together."""

from __future__ import annotations

from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession

from fareline.models.linear import LinearModel
from fareline.models.moments import Moments
from fareline.operators.cleaning import filter_valid_fares
from fareline.operators.features import FeatureEncoder
from fareline.schema import FEATURE_COLUMNS
from fareline.sources import files
from fareline.sources.tables import VersionStore

FEATURES = tuple(FEATURE_COLUMNS.values())


def fit_regression(
    encoded_df: DataFrame, encoder: FeatureEncoder, target: str
) -> LinearModel:
    """Fit a least-squares regression of ``target`` on the ten encoded features in a single pass."""
    moments = Moments.empty([*FEATURES, target], encoder.centre)
    return moments.including(encoded_df).fit(FEATURES, target)


@dataclass(frozen=True)
class PriceModel:
    """Predicts an offer's price from its categorical and numeric columns."""

    encoder: FeatureEncoder
    regression: LinearModel

    @classmethod
    def fit(cls, fares_df: DataFrame) -> PriceModel:
        """Fit the category indices, feature scales and coefficients on all valid fares."""
        valid_df = filter_valid_fares(fares_df)
        encoder = FeatureEncoder.fit(valid_df)
        return cls(
            encoder, fit_regression(encoder.transform(valid_df), encoder, "price")
        )

    def predict(
        self, offers_df: DataFrame, output_col: str = "prediction"
    ) -> DataFrame:
        """Add features and predictions, dropping offers with null ``duration`` or ``days_left``."""
        valid_df = offers_df.filter("duration IS NOT NULL AND days_left IS NOT NULL")
        return self.regression.predict(self.encoder.transform(valid_df), output_col)

    def save(self, path: str) -> None:
        """Save the model atomically as a new version that supersedes any already at ``path``."""
        spark = self.encoder.dictionary.entries.sparkSession

        def write_model(staging_dir: str) -> bool:
            self.encoder.write(staging_dir)
            files.write_json_if_absent(
                spark, f"{staging_dir}/regression.json", asdict(self.regression)
            )
            return True

        versions = VersionStore(path)
        files.create_if_absent(
            spark, versions.path(versions.following(spark)), write_model
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> PriceModel:
        """Load the latest model version saved at ``path``."""
        version_dir = VersionStore(path).latest(spark)
        if version_dir is None:
            raise FileNotFoundError(f"no model has been saved at {path}")
        regression = LinearModel(
            **files.read_json(spark, f"{version_dir}/regression.json")
        )
        return cls(FeatureEncoder.read(spark, version_dir), regression)
