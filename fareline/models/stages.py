"""The feature encoder as an MLlib pipeline stage, compatible with any MLlib estimator.

It is equivalent to eight string indexers, two standard scalers and a vector assembler, but fits
in two concurrent passes and keeps its dictionaries distributed::

    pipeline = Pipeline(stages=[FareFeaturizer(), LinearRegression(labelCol="price")])
    pipeline.fit(filter_valid_fares(fares_df)).save(path)
"""

from __future__ import annotations

from pyspark.ml import Estimator, Model, PipelineModel, Predictor
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasFeaturesCol
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
)
from pyspark.sql import DataFrame

from fareline.operators.features import FeatureEncoder
from fareline.schema import FEATURE_COLUMNS
from fareline.workspace import materialize_as_parquet


class _FeaturizerParams(HasFeaturesCol):
    withLabel = Param(
        Params._dummy(),
        "withLabel",
        "whether to add the frequency rank of the price as the column label",
        TypeConverters.toBoolean,
    )
    handleInvalid = Param(
        Params._dummy(),
        "handleInvalid",
        "what to do with a fare that lacks a measure: error, skip, or keep it with NaN",
        TypeConverters.toString,
    )


class FareFeaturizer(
    Estimator, _FeaturizerParams, DefaultParamsReadable, DefaultParamsWritable
):
    """Fits frequency-ordered category indices and feature scales on typed fares."""

    def __init__(
        self,
        featuresCol: str = "features",
        withLabel: bool = False,
        handleInvalid: str = "error",
    ) -> None:
        super().__init__()
        self._set(
            featuresCol=featuresCol, withLabel=withLabel, handleInvalid=handleInvalid
        )

    def _fit(self, dataset: DataFrame) -> FareFeaturizerModel:
        encoder = FeatureEncoder.fit(dataset, self.getOrDefault(self.withLabel))
        return self._copyValues(FareFeaturizerModel(encoder))


class FareFeaturizerModel(
    Model, _FeaturizerParams, DefaultParamsReadable, DefaultParamsWritable
):
    """Adds the ten feature columns to typed fares and assembles them into an MLlib vector."""

    def __init__(self, encoder: FeatureEncoder | None = None) -> None:
        super().__init__()
        self.encoder = encoder

    def _transform(self, dataset: DataFrame) -> DataFrame:
        assembler = VectorAssembler(
            inputCols=list(FEATURE_COLUMNS.values()),
            outputCol=self.getFeaturesCol(),
            handleInvalid=self.getOrDefault(self.handleInvalid),
        )
        encoded_df = self.encoder.transform(dataset, self.getOrDefault(self.withLabel))
        return assembler.transform(encoded_df)

    def write(self) -> DefaultParamsWriter:
        """Return a writer that saves the dictionaries and scales alongside the params."""
        return _FeaturizerModelWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        """Return a reader for models saved with ``write``."""
        return _FeaturizerModelReader(cls)


def fit_pipeline(fares_df: DataFrame, predictor: Predictor) -> PipelineModel:
    """Fit the featurizer and then an MLlib predictor of ``price`` or ``label`` on valid fares.

    Unlike a plain ``Pipeline``, this encodes the fares once, however many passes the predictor
    makes. The vectors are materialised as Parquet, which is read in splits of bounded size. Caching
    them would take ten times the size of the stored fares without increasing the partition count.
    """
    features_col = predictor.getFeaturesCol()
    label_col = predictor.getLabelCol()
    featurizer = FareFeaturizer(features_col, withLabel=label_col == "label").fit(
        fares_df
    )
    train_df = materialize_as_parquet(
        featurizer.transform(fares_df).select(features_col, label_col), "examples"
    )
    return PipelineModel([featurizer, predictor.fit(train_df)])


class _FeaturizerModelWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        self.instance.encoder.write(f"{path}/encoder")


class _FeaturizerModelReader(DefaultParamsReader):
    def load(self, path: str) -> FareFeaturizerModel:
        model = super().load(path)
        model.encoder = FeatureEncoder.read(self.sparkSession, f"{path}/encoder")
        return model
