"""Queries for encoding, scaling, feature assembly, train/test splits and encoding audits."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from fareline.functions.json_fields import parse_payloads
from fareline.functions.numbers import finite_or_null
from fareline.operators import cleaning, dictionary, drift, profiles, splits
from fareline.operators.features import FEATURE_VECTOR, FeatureEncoder, assemble
from fareline.operators.scaling import ScalerStats
from fareline.plans.dictionaries import StoredDictionary
from fareline.schema import (
    CATEGORICAL_COLUMNS,
    CODE_COLUMNS,
    FEATURES,
    INDEXED_COLUMNS,
    NUMERIC_FEATURES,
    SCALED_COLUMNS,
)
from fareline.sources import files, messages
from fareline.sources.catalog import read_csv_lines, read_messages, read_table
from fareline.sources.tables import overwrite_table
from fareline.workspace import run_concurrently, new_folder, observe_aggregates

log = logging.getLogger(__name__)


def _read_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fares")


def frequency_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the value counts and frequency codes of the eight categorical columns.

    The codes are saved because a model is only valid with the encoding it was trained on.
    """
    category_dictionary = dictionary.build_frequency_dictionary(
        _read_fares(spark, data_dir), CATEGORICAL_COLUMNS
    )
    return overwrite_table(category_dictionary.entries, new_folder(spark, "dictionary"))


def frequency_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index categorical columns by frequency to produce numeric regression inputs.

    Nulls get the column's next unused code, so fares with a missing category are not dropped.
    """
    fares_df = _read_fares(spark, data_dir)
    category_dictionary = dictionary.build_frequency_dictionary(
        fares_df, CATEGORICAL_COLUMNS
    )
    indexed_df = category_dictionary.encode(fares_df, INDEXED_COLUMNS, as_feature=True)
    return indexed_df.select("row_index", *INDEXED_COLUMNS.values())


def label_frequency_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each fare with its price's frequency rank, the target of the timed batch job.

    Ties are broken by comparing prices as strings. Fares with a null price are quarantined and
    their count is logged.
    """
    fares_df = _read_fares(spark, data_dir)
    valid_df = fares_df.filter("price IS NOT NULL").select("row_index", "price")
    invalid_df, observation = observe_aggregates(
        fares_df.filter("price IS NULL"), {"n": "count(*)"}
    )
    invalid_path = new_folder(spark, "invalid")
    label_dictionary, _ = run_concurrently(
        spark,
        lambda: dictionary.build_frequency_dictionary(valid_df, ["price"]),
        lambda: overwrite_table(invalid_df, invalid_path),
    )
    if observation.get.get("n"):
        log.warning(
            "%d fares have no price; they are listed in %s",
            observation.get["n"],
            invalid_path,
        )
    return label_dictionary.encode(valid_df, {"price": "label"}, as_feature=True)


def _encode_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    fares_df = _read_fares(spark, data_dir)
    category_dictionary = dictionary.build_first_seen_dictionary(
        fares_df, CATEGORICAL_COLUMNS, "row_index"
    )
    return category_dictionary.encode(fares_df, CODE_COLUMNS)


def first_seen_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode categories in first-seen order by ``row_index``, matching the streaming encoder.

    Unlike frequency codes, these codes remain stable when rows are appended.
    """
    return _encode_first_seen(spark, data_dir).selectExpr(
        "row_index",
        *CODE_COLUMNS.values(),
        f"{finite_or_null('duration')} AS duration",
        "days_left",
        "price",
    )


def json_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build JSON envelopes from the stored fares to backfill the encoder's output topic."""
    encoded_df = _encode_first_seen(spark, data_dir).selectExpr(
        "*", "row_index AS msg_offset"
    )
    return messages.build_envelope_messages(encoded_df).select(
        "msg_offset", "msg_key", "payload"
    )


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale ``duration`` and ``days_left`` to unit variance and save the statistics for reuse.

    Values are not mean-centered, which preserves zeros and signs. A constant column scales to 0.
    """
    fares_df = _read_fares(spark, data_dir)
    stats_path = f"{new_folder(spark, 'scales')}/scales.json"
    files.write_json_if_absent(
        spark, stats_path, ScalerStats.fit(fares_df, NUMERIC_FEATURES).to_json()
    )
    scaled_df = ScalerStats(**files.read_json(spark, stats_path)).apply(
        fares_df, SCALED_COLUMNS
    )
    return scaled_df.select("row_index", *SCALED_COLUMNS.values())


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble each envelope's ten encoded features into a vector, with NaN for missing values.

    ``n_missing`` counts the missing features so consumers can decide how to handle incomplete rows.
    """
    feature_columns = [CODE_COLUMNS.get(name, name) for name in FEATURES]
    fields = {
        name: messages.ENCODED_FIELDS[name] for name in (*feature_columns, "price")
    }
    parsed_df = parse_payloads(
        read_messages(spark, data_dir, "encoded_messages"), fields
    )
    assembled_df = assemble(
        parsed_df.filter("is_object"), feature_columns, missing="keep"
    )
    return assembled_df.select("msg_offset", "features", "n_missing", "price")


def train_fitted_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the feature encoder on the training set and transform both the training and test sets.

    Fitting codes and scaling statistics on training rows only prevents data leakage.
    """
    split_df = splits.split_by_hash(
        cleaning.filter_valid_fares(_read_fares(spark, data_dir))
    )
    encoded_df = FeatureEncoder.fit(split_df.filter("is_train")).transform(split_df)
    return encoded_df.selectExpr(
        "row_index", "price", "is_train", f"{FEATURE_VECTOR} AS features"
    )


def dictionary_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extend a saved dictionary with new categories from the raw messages.

    Existing codes are preserved, so models trained on them remain valid.
    """
    stored_dictionary = StoredDictionary(new_folder(spark, "dictionary"))
    stored_dictionary.start_from(read_table(spark, data_dir, "saved_codes"))
    stored_dictionary.learn(
        messages.extract_offers(
            read_messages(spark, data_dir, "fare_messages"), CATEGORICAL_COLUMNS
        )
    )
    return stored_dictionary.entries(spark).selectExpr(
        "column_name", "category", "code", "first_offset IS NOT NULL AS is_new"
    )


def code_conflict_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find categories mapped to multiple codes and codes mapped to multiple categories.

    Conflicts occur when upstream encoders race or lose their dictionary on restart. The result is
    empty if the encoding is consistent.
    """
    envelopes_df = messages.unpack_envelopes(
        read_messages(spark, data_dir, "encoded_messages")
    )
    return drift.find_code_conflicts(envelopes_df, CODE_COLUMNS)


def frequency_code_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequency codes that loading the CSV files would change, invalidating a saved model."""
    incoming_df = cleaning.parse_csv_lines(read_csv_lines(spark, data_dir))
    return drift.find_code_changes(
        _read_fares(spark, data_dir), incoming_df, CATEGORICAL_COLUMNS
    )


def category_cardinality_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of the categorical and price columns without building dictionaries.

    Value and null counts are exact. Distinct counts are approximate, typically within 1%.
    """
    return profiles.estimate_cardinalities(
        _read_fares(spark, data_dir), (*CATEGORICAL_COLUMNS, "price")
    )


def hash_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a hash-based 75/25 train/test split whose assignments are stable as rows are added."""
    return splits.split_by_hash(_read_fares(spark, data_dir).select("row_index"))


def random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a new random 75/25 train/test split whose assignments are stable across reads."""
    fares_df = _read_fares(spark, data_dir).select("row_index", "flight", "price")
    return splits.split_at_random(fares_df, key="row_index")


def sample_with_replacement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample fares uniformly with replacement; the expected sample size is the input row count."""
    return splits.draw_with_replacement(_read_fares(spark, data_dir))
