"""Train/test splitting and sampling."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, rand

from fareline.workspace import materialize

BUCKETS = 100
TRAIN_FRACTION = 0.75

# Row key for a Parquet table written by a single Spark job: the two numbers in the file name
# (excluding the random job ID between them) and the row's index within that file.
FILE_ROW_POSITION = (
    "substring_index(_metadata.file_name, '-', 2), substring_index(_metadata.file_name, '-', -1),"
    " _metadata.row_index"
)


def generate_seed() -> int:
    """Return a random seed for sampling that need not be reproducible."""
    return secrets.randbits(62)


def with_bucket(df: DataFrame, key: str = "row_index") -> DataFrame:
    """Add ``bucket`` (0 to 99): the first 32 bits of the MD5 of the key as a string, modulo 100."""
    leading_bits = f"bigint(conv(substr(md5(string({key})), 1, 8), 16, 10))"
    return df.withColumn("bucket", expr(f"int({leading_bits} % {BUCKETS})"))


def split_by_hash(
    df: DataFrame, key: str = "row_index", train_fraction: float = TRAIN_FRACTION
) -> DataFrame:
    """Add ``bucket`` and ``is_train``, determined solely by each row's key."""
    is_train = expr(f"bucket < {round(train_fraction * BUCKETS)}")
    return with_bucket(df, key).withColumn("is_train", is_train)


def with_fold(df: DataFrame, n_folds: int, key: str = "row_index") -> DataFrame:
    """Add ``fold`` by dividing the hash buckets into ``n_folds`` equal ranges."""
    return with_bucket(df, key).withColumn(
        "fold", expr(f"int(bucket * {n_folds} div {BUCKETS})")
    )


def split_at_random(
    df: DataFrame,
    key: str | None = None,
    train_fraction: float = TRAIN_FRACTION,
    seed: int | None = None,
) -> DataFrame:
    """Add ``is_train``, sampled independently for each row and stable across repeated reads.

    With a unique ``key``, the split uses a seeded hash of it and needs no materialization. Without
    one, the result is materialized because a retried task could assign rows differently.
    """
    seed = generate_seed() if seed is None else seed
    if key is None:
        return materialize(df.withColumn("is_train", rand(seed) < train_fraction))
    uniform_expr = f"shiftrightunsigned(xxhash64({seed}L, {key}), 11) / {2**53}"
    return df.withColumn("is_train", expr(f"{uniform_expr} < {train_fraction}"))


def draw_with_replacement(
    df: DataFrame, expected_count: int | None = None, seed: int | None = None
) -> DataFrame:
    """Sample rows uniformly with replacement.

    Returns ``expected_count`` rows on average, defaulting to the input row count.
    """
    fraction = 1.0 if expected_count is None else expected_count / max(df.count(), 1)
    return df.sample(True, fraction, generate_seed() if seed is None else seed)
