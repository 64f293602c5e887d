"""Score document quality with a conditional random field (CRF) that labels lines good or bad.

Each line's features come from the line itself and its two neighbours. Forward-backward gives the
probability that it is good, and a document's score is the length-weighted mean over its lines.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    col,
    lit,
    regexp_count,
    xxhash64,
)

from fareline.llm import crf
from fareline.llm.arrays import (
    lengths_to_bounds,
    sequence_indices,
    positions_in_sequence,
    run_start_mask,
    sums,
    to_list_array,
)
from fareline.llm.corpus import deduplicate_by_doc_id, select_id_and_text
from fareline.llm.staging import scratch
from fareline.llm.text_blocks import TextBlock, iter_text_blocks
from fareline.sources import files

# Character classes whose ratios are used as line features. All other letters, in any script, fall
# into the default class.
_CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    "\"'(),-.:;",
    "!?",
    "#$%&*+/<=>@\\^_|~",
)
_BYTE_TO_CLASS = sum(
    class_id * np.isin(np.arange(256), list(chars.encode()))
    for class_id, chars in enumerate(_CHARACTER_CLASSES, 1)
)

_N_BASE_FEATURES = len(_CHARACTER_CLASSES) + 8
_N_FEATURES = 1 + 4 * _N_BASE_FEATURES


@dataclass(frozen=True)
class TrainingConfig:
    """Training sample limits and regularization penalties.

    Whole labelled documents are sampled by id hash until either limit is reached. Lines inherit
    their document's label, so training never sees a label change within a text. The transition
    penalty, which scales with the number of lines, keeps such changes possible at inference time.
    """

    max_documents: int = 20_000
    max_lines: int = 100_000
    weight_penalty: float = 0.5
    transition_penalty: float = 0.002


def extract_line_features(
    block: TextBlock,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the per-line feature matrix, line lengths in bytes, and text bounds in lines."""
    line_bounds, text_bounds = block.lines()
    base_features = _extract_base_features(block, line_bounds)
    prev_features = np.roll(base_features, 1, 0)
    next_features = np.roll(base_features, -1, 0)
    prev_features[text_bounds[:-1]] = next_features[text_bounds[1:] - 1] = 0
    length_interactions = base_features * base_features[:, :1]
    features = np.column_stack(
        [
            np.ones(len(base_features)),
            base_features,
            length_interactions,
            prev_features,
            next_features,
        ]
    )
    return features, np.diff(line_bounds), text_bounds


def _extract_base_features(block: TextBlock, line_bounds: np.ndarray) -> np.ndarray:
    word_bounds = np.searchsorted(block.starts, line_bounds)
    n_words = np.diff(word_bounds)
    n_bytes = sums(block.ends - block.starts, word_bounds)
    n_classes = len(_CHARACTER_CLASSES) + 1
    bin_indices = (
        sequence_indices(line_bounds) * n_classes
        + _BYTE_TO_CLASS[block.data[: line_bounds[-1]]]
    )
    class_counts = np.bincount(bin_indices, minlength=len(n_words) * n_classes).reshape(
        -1, n_classes
    )[:, 1:]

    hashes = block.word_hashes()
    positions = positions_in_sequence(word_bounds)
    first_bytes = block.data[block.starts]
    last_bytes = block.data[block.ends - 1]
    is_last = np.roll(positions, -1) == 0
    word_masks = (
        ~run_start_mask(hashes) & (positions > 0),
        block.in_repeated_window(hashes, 3),
        np.isin(first_bytes, list(string.punctuation.encode())),
    )
    return np.column_stack(
        [
            np.log1p(n_words) / 4,
            n_words == 0,
            np.log1p(n_bytes / np.maximum(n_words, 1)) / 2,
            np.sqrt(class_counts / np.maximum(n_bytes, 1)[:, None]),
            *(sums(mask, word_bounds) / np.maximum(n_words, 1) for mask in word_masks),
            sums(
                (positions == 0)
                & (first_bytes >= ord("a"))
                & (first_bytes <= ord("z")),
                word_bounds,
            ),
            sums(is_last & np.isin(last_bytes, list(b".!?")), word_bounds),
        ]
    )


@dataclass(frozen=True)
class QualityModel:
    """A line-level CRF defined by its feature weights and label transition scores."""

    weights: list[float]
    transitions: list[list[float]]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        config: TrainingConfig = TrainingConfig(),
    ) -> QualityModel:
        """Train on the documents that ``labels`` (doc_id, quality) marks as 0 (bad) or 1 (good).

        Null and other label values are ignored, as are documents with conflicting labels. With no
        labels, the model scores every text 0.5. Null or duplicate ids are handled as in
        ``deduplicate_by_doc_id``.
        """
        sample = _sample_training_data(
            deduplicate_by_doc_id(select_id_and_text(docs)), labels, config
        )
        feature_lists = sample["features"].combine_chunks()
        features = (
            feature_lists.flatten().to_numpy().astype(float).reshape(-1, _N_FEATURES)
        )
        n_lines = feature_lists.value_lengths().to_numpy() // _N_FEATURES
        weights, transitions = crf.fit(
            features,
            np.repeat(sample["quality"].to_numpy(), n_lines),
            lengths_to_bounds(n_lines),
            config.weight_penalty,
            config.weight_penalty + config.transition_penalty * len(features),
        )
        return cls(weights.tolist(), transitions.tolist())

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> QualityModel:
        """Load a saved model."""
        return cls(**files.read_json(spark, path))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as JSON, raising ``FileExistsError`` if the path already exists."""
        if not files.write_json_if_absent(spark, path, asdict(self)):
            raise FileExistsError(path)

    def score(self, text_col: str = "text") -> Column:
        """Score quality from 0 to 1 using only the text. Null is treated as one empty line."""
        parameters = np.array(self.weights), np.array(self.transitions)

        @arrow_udf("double")
        def quality(texts: pa.Array) -> pa.Array:
            scores = [np.empty(0)]
            for _, block in iter_text_blocks([pa.record_batch({"text": texts})]):
                marginals, lengths, bounds = _line_marginals(block, *parameters)
                scores.append(sums(marginals * lengths, bounds) / sums(lengths, bounds))
            return pa.array(np.concatenate(scores))

        return quality(col(text_col).cast("string"))

    def label_lines(self, docs: DataFrame) -> DataFrame:
        """Return each row's doc_id and ``good``, the probability that each of its lines is good."""
        parameters = np.array(self.weights), np.array(self.transitions)

        def label_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch, block in iter_text_blocks(batches):
                marginals, _, bounds = _line_marginals(block, *parameters)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "good": to_list_array(marginals, bounds),
                    }
                )

        return select_id_and_text(docs).mapInArrow(
            label_batches, "doc_id bigint, good array<double>"
        )

    def keep_good(self, docs: DataFrame, min_score: float) -> DataFrame:
        """Filter to rows scoring at least ``min_score``, without checking ids or deduplicating."""
        return docs.filter(self.score() >= min_score)


def _line_marginals(
    block: TextBlock, weights: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    features, lengths, bounds = extract_line_features(block)
    posterior = crf.forward_backward((features * weights).sum(1), transitions, bounds)
    return np.minimum(posterior.marginals, 1.0), lengths, bounds


def _sample_training_data(
    texts: DataFrame, labels: DataFrame, config: TrainingConfig
) -> pa.Table:
    """Collect doc_id, quality and flattened line features for sampled documents, sorted by id."""
    sample_order = xxhash64("doc_id"), "doc_id"
    valid_labels = labels.filter("quality IN (0, 1)").selectExpr(
        "bigint(doc_id)", "int(quality)"
    )
    mean_labels = valid_labels.groupBy("doc_id").agg(avg("quality").alias("quality"))
    consistent_labels = mean_labels.filter("quality IN (0, 1)").selectExpr(
        "doc_id", "int(quality)"
    )
    sampled_labels = (
        consistent_labels.join(texts, "doc_id", "left_semi")
        .orderBy(*sample_order)
        .limit(config.max_documents)
    )
    n_lines = regexp_count("text", lit("\n")) + 1
    with scratch(texts.sparkSession) as materialize:
        labelled_texts = texts.join(broadcast(sampled_labels), "doc_id").withColumn(
            "n_lines", n_lines
        )
        candidates = materialize(labelled_texts).rows.filter(
            f"n_lines <= {config.max_lines}"
        )
        cumulative_lines = F.sum("n_lines").over(Window.orderBy(*sample_order))
        running_totals = candidates.select("doc_id", cumulative_lines.alias("n"))
        selected_ids = broadcast(running_totals.filter(f"n <= {config.max_lines}"))
        features_df = candidates.join(selected_ids, "doc_id", "left_semi").mapInArrow(
            _featurize_batches, "doc_id bigint, quality int, features array<float>"
        )
        return features_df.toArrow().sort_by("doc_id")


def _featurize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, block in iter_text_blocks(batches):
        features, _, bounds = extract_line_features(block)
        flat_features = to_list_array(
            features.astype(np.float32).ravel(), bounds * _N_FEATURES
        )
        yield batch.select(["doc_id", "quality"]).append_column(
            "features", flat_features
        )
