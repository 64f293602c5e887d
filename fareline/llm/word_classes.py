"""Exchange clustering of words into Brown classes (Kneser and Ney, 1993).

Spark aggregates the corpus bigrams into a context profile per word: how often each class precedes
and follows it. A sweep uses these profiles to reassign each word in turn to the class that most
improves the class bigram model's likelihood. Spark then recomputes them for the new classes.

When the vocabulary is too large to sweep on the driver, the excess words are clustered as pools. A
final distributed step reassigns each pooled word to the best class for its own profile.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, from_json, lit

# The end-of-text token has word ID 0 and is the only member of class 0.
END_TOKEN = 0


def exchange_clustering(
    bigrams_df: DataFrame, n_words: int, n_classes: int, max_sweeps: int
) -> tuple[np.ndarray, np.ndarray]:
    """Cluster words and return their class assignments and the class bigram counts.

    ``bigrams_df`` (first, second, n) holds word IDs below ``n_words``, most frequent words first.
    Words are initially assigned round-robin to classes 1 to ``n_classes``. If a sweep does not
    improve the likelihood, the search stops early and keeps the previous assignments.
    """
    classes = np.concatenate([[END_TOKEN], np.arange(n_words - 1) % n_classes + 1])
    profiles = _build_context_profiles(bigrams_df, classes, n_classes + 1)
    class_bigrams = _sum_by_class(profiles, classes)[:, 0]
    for _ in range(max_sweeps):
        new_classes = _run_exchange_sweep(profiles, classes)
        if np.array_equal(new_classes, classes):
            break
        new_profiles = _build_context_profiles(bigrams_df, new_classes, n_classes + 1)
        new_class_bigrams = _sum_by_class(new_profiles, new_classes)[:, 0]
        if class_log_likelihood(new_class_bigrams) <= class_log_likelihood(
            class_bigrams
        ):
            break
        classes = new_classes
        profiles = new_profiles
        class_bigrams = new_class_bigrams
    return classes, class_bigrams


def exchange_step(words_df: DataFrame, class_bigrams: np.ndarray) -> DataFrame:
    """Replace each word's profile with ``word_class``, its best class with all other words fixed.

    ``class_bigrams`` counts each word under its ``pool_class``. Profiles are sparse: ``counts``
    holds the values, and ``cells`` indexes the following classes and then the preceding classes.
    """
    passthrough_df = words_df.drop("cells", "counts")

    def assign_classes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.stack([class_bigrams, class_bigrams.T], 1)
        sizes = class_bigrams.sum(1)

        def select_class(pool_class: int, cells: list[int], counts: list[int]) -> int:
            profile = np.zeros(totals.shape[1:])
            profile.flat[cells] = counts
            _add(profile, pool_class, totals, sizes, -1)
            word_class = _best_class(profile, totals, sizes)
            _add(profile, pool_class, totals, sizes)
            return word_class

        for batch in batches:
            rows = batch.select(["pool_class", "cells", "counts"]).to_pylist()
            classes = pa.array([select_class(**row) for row in rows], pa.int32())
            yield batch.drop_columns(["cells", "counts"]).append_column(
                "word_class", classes
            )

    return words_df.mapInArrow(
        assign_classes, f"{passthrough_df.schema.toDDL()}, word_class int"
    )


def class_log_likelihood(class_bigrams: np.ndarray) -> float:
    """Return the class-dependent part of the training log-likelihood."""
    return _n_log_n(class_bigrams).sum() - 2 * _n_log_n(class_bigrams.sum(1)).sum()


def _n_log_n(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))


def _build_context_profiles(
    bigrams_df: DataFrame, classes: np.ndarray, n_classes: int
) -> np.ndarray:
    """Count the classes after (``[word, 0, class]``) and before (``[word, 1, class]``) a word."""
    class_lookup = from_json(lit(str(classes.tolist())), "array<int>")
    first, second = col("first"), col("second")
    cells = array(
        first * 2 * n_classes + class_lookup[second],
        (second * 2 + 1) * n_classes + class_lookup[first],
    )
    cell_counts = (
        bigrams_df.select(explode(cells).alias("cell"), "n")
        .groupBy("cell")
        .sum("n")
        .toArrow()
    )
    profiles = np.zeros(len(classes) * 2 * n_classes)
    profiles[cell_counts[0].to_numpy()] = cell_counts[1].to_numpy()
    return profiles.reshape(-1, 2, n_classes)


def _sum_by_class(profiles: np.ndarray, classes: np.ndarray) -> np.ndarray:
    totals = np.zeros((profiles.shape[2], *profiles.shape[1:]))
    np.add.at(totals, classes, profiles)
    return totals


def _run_exchange_sweep(profiles: np.ndarray, classes: np.ndarray) -> np.ndarray:
    classes, totals = classes.copy(), _sum_by_class(profiles, classes)
    counts = profiles[:, 0].sum(1)
    sizes = totals[:, 0].sum(1)
    for word in np.flatnonzero(counts[1:]) + 1:
        _add(profiles[word], classes[word], totals, sizes, -1)
        classes[word] = _best_class(profiles[word], totals, sizes)
        _add(profiles[word], classes[word], totals, sizes)
    return classes


def _add(
    profile: np.ndarray,
    word_class: int,
    totals: np.ndarray,
    sizes: np.ndarray,
    weight: int = 1,
) -> None:
    totals[word_class] += weight * profile
    sizes[word_class] += weight * profile[0].sum()


def _best_class(profile: np.ndarray, totals: np.ndarray, sizes: np.ndarray) -> int:
    """Return the class with the highest likelihood gain, given class totals excluding the word."""
    nonzero = profile > 0
    gains = (
        _n_log_n(totals[:, nonzero] + profile[nonzero]) - _n_log_n(totals[:, nonzero])
    ).sum(1)
    gains -= 2 * (_n_log_n(sizes + profile[0].sum()) - _n_log_n(sizes))
    return int(np.argmax(gains[1:])) + 1
