"""Score texts with a class-based bigram language model (Brown et al., 1992).

The probability of a token is P(class | previous class) * P(token | class). A text is tokenised
into its words, with ASCII letters lowercased, followed by an end-of-text token.

Every training word has an exact count in a distributed vocabulary table. Classes are first learnt
on a bounded set of *units*: the most frequent words, plus suffix buckets that pool all other words.
Every pooled word that meets the minimum count is then reassigned to its best class, with no cap on
the number of such words. Rarer and out-of-vocabulary words use the class of their suffix bucket.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    floor,
    from_json,
    lag,
    lit,
    log10,
    log2,
    shiftright,
    when,
    zeroifnull,
)

from fareline.llm.arrays import lengths_to_bounds, sums, count_keys, to_list_array
from fareline.llm.corpus import deduplicate_by_doc_id, select_id_and_text
from fareline.llm.staging import Stage, scratch, stage
from fareline.llm.text_blocks import TextBlock, iter_text_blocks
from fareline.llm.word_classes import END_TOKEN, exchange_clustering, exchange_step
from fareline.llm.word_profiles import build_word_profiles
from fareline.sources import files
from fareline.workspace import compute_aggregates, create_local_df

# Additive smoothing pseudocount, also used as the count of each class's single unknown word.
SMOOTHING = 0.5

# A token is a 64-bit word hash whose low bits depend only on the word's suffix.
_SUFFIX_BUCKETS = 1 << 9
_SUFFIX_BYTES = 3

# Bloom filter size. Adding more words yields more false positives, which are dropped later.
_SIEVE_BITS = 1 << 25

_CLASS_TABLES = ("classes", "class_bigrams", "class_words")


@dataclass(frozen=True)
class ModelSizeConfig:
    """Size limits that bound memory use. Every word is counted regardless of these limits.

    Each word occurring at least ``min_clustered_count`` times is assigned a class individually: up
    to ``clustered_words`` in every sweep, and the rest once after the final sweep. The counts and
    classes of up to ``resident_words`` are sent to every task, and the rest are looked up with a
    join. Raising ``resident_words`` above ``clustered_words`` does not affect scores.
    """

    classes: int = 48
    sweeps: int = 5
    clustered_words: int = 4096
    min_clustered_count: int = 10
    resident_words: int = 1 << 18


class _Lexicon(NamedTuple):
    """The in-memory vocabulary: the end token, then the resident words by descending frequency.

    The first ``clustered`` entries are clustering units.
    """

    tokens: pd.Index
    counts: np.ndarray
    clustered: int

    @property
    def n_units(self) -> int:
        return self.clustered + _SUFFIX_BUCKETS

    @property
    def least_count(self) -> int:
        """The frequency cutoff: words with at least this count are resident."""
        return int(self.counts[1:].min(initial=np.iinfo(np.int64).max))

    def look_up(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's lexicon index (-1 if not resident) and its unit."""
        indices = self.tokens.get_indexer(tokens)
        is_unit = (indices >= 0) & (indices < self.clustered)
        return indices, np.where(
            is_unit, indices, self.clustered + (tokens & _SUFFIX_BUCKETS - 1)
        )


class _BloomFilter(NamedTuple):
    """A single-hash Bloom filter that drops most tokens absent from a table before a shuffle."""

    bits: np.ndarray

    @classmethod
    def of(cls, words: DataFrame) -> _BloomFilter:
        slot = shiftright("token", 32).bitwiseAND(_SIEVE_BITS - 1)
        grouped = words.select(slot.alias("slot")).groupBy(expr("slot div 64"))
        bitmasks = grouped.agg(expr("bit_or(shiftleft(1L, int(slot % 64)))")).toArrow()
        bits = np.zeros(_SIEVE_BITS // 64, np.int64)
        bits[bitmasks[0].to_numpy()] = bitmasks[1].to_numpy()
        return cls(bits)

    def passed(self, tokens: np.ndarray, mask: np.ndarray) -> np.ndarray:
        """Return the indices of the tokens selected by ``mask`` that may be in the table."""
        indices = np.flatnonzero(mask)
        slots = (tokens[indices] >> 32) & (64 * len(self.bits) - 1)
        return indices[(self.bits[slots >> 6] >> (slots & 63)) & 1 == 1]


@dataclass(frozen=True)
class ClassBigramModel:
    """A fitted model: word counts, each unit's class, class bigram counts and class sizes.

    ``joined_classes`` (token, word_class) holds any non-resident words whose class differs from
    that of their suffix bucket.
    """

    vocabulary: DataFrame
    lexicon: _Lexicon
    classes: np.ndarray
    class_bigrams: np.ndarray
    class_words: np.ndarray
    joined_classes: DataFrame | None = None

    @classmethod
    def fit(
        cls, docs: DataFrame, config: ModelSizeConfig = ModelSizeConfig()
    ) -> ClassBigramModel:
        """Fit the model in two to five passes over the documents, deduplicated by ``doc_id``."""
        texts = deduplicate_by_doc_id(select_id_and_text(docs))
        vocabulary = stage(_count_by_key(texts, _tokenize).toDF("token", "n")).rows
        lexicon = _build_lexicon(vocabulary, config)
        with scratch(docs.sparkSession) as stage_temp:
            unit_bigrams = stage_temp(_count_unit_bigrams(texts, lexicon)).rows
            classes, class_bigrams = exchange_clustering(
                unit_bigrams, lexicon.n_units, config.classes, config.sweeps
            )
            class_words = np.bincount(
                classes, _count_words_per_unit(vocabulary, lexicon), len(class_bigrams)
            )
            profiles = _build_pooled_profiles(
                texts, vocabulary, lexicon, classes, config
            )
            assignments = stage_temp(exchange_step(profiles, class_bigrams))
            model = cls(vocabulary, lexicon, classes, class_bigrams, class_words)
            return (
                model._after(assignments.rows, texts, stage_temp)
                if assignments.n_rows
                else model
            )

    def _after(
        self, assignments: DataFrame, texts: DataFrame, stage_temp: Stage
    ) -> ClassBigramModel:
        """Return a model with the given pooled words reassigned and the class counts recomputed."""
        class_words = self.class_words.copy()
        is_resident = col("n") >= self.lexicon.least_count
        for old_class, new_class, n_words in (
            assignments.groupBy("pool_class", "word_class").count().collect()
        ):
            class_words[old_class] -= n_words
            class_words[new_class] += n_words

        # In the lexicon, the reassigned resident words directly follow the existing word units.
        resident = assignments.where(is_resident).toArrow()
        n_clustered = self.lexicon.clustered
        order = np.argsort(self.lexicon.look_up(resident["token"].to_numpy())[0])
        classes = np.insert(
            self.classes, n_clustered, resident["word_class"].to_numpy()[order]
        )
        lexicon = self.lexicon._replace(clustered=n_clustered + len(order))
        non_resident = assignments.where(~is_resident).where("word_class != pool_class")
        joined_classes = (
            None
            if non_resident.isEmpty()
            else stage(non_resident.select("token", "word_class")).rows
        )
        class_bigrams = _count_class_bigrams(texts, lexicon, classes, len(class_words))
        if joined_classes is not None:
            deltas = _compute_bigram_deltas(
                texts, lexicon, classes, len(class_words), joined_classes
            )
            class_bigrams += _to_bigram_matrix(
                stage_temp(deltas.groupBy("key").sum("n")).rows, len(class_words)
            )
        return ClassBigramModel(
            self.vocabulary,
            lexicon,
            classes,
            class_bigrams,
            class_words,
            joined_classes,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ClassBigramModel:
        """Read a saved model."""
        model_data = files.read_json(spark, f"{path}/classes.json")
        tokens, counts = (
            np.array(model_data[name], np.int64) for name in ("tokens", "counts")
        )
        lexicon = _Lexicon(pd.Index(tokens), counts, model_data["clustered"])
        tables = (np.array(model_data[name]) for name in _CLASS_TABLES)
        joined_classes = (
            spark.read.parquet(f"{path}/joined_classes")
            if model_data.get("joined")
            else None
        )
        return cls(
            spark.read.parquet(f"{path}/vocabulary"), lexicon, *tables, joined_classes
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Atomically save the model to a new directory. An unsaved model lasts only for the run."""
        tokens, counts, n_clustered = self.lexicon
        model_data = {
            "tokens": tokens.tolist(),
            "counts": counts.tolist(),
            "clustered": n_clustered,
        }
        model_data |= {name: getattr(self, name).tolist() for name in _CLASS_TABLES}
        model_data["joined"] = self.joined_classes is not None

        def write_model(temp_path: str) -> bool:
            self.vocabulary.write.parquet(f"{temp_path}/vocabulary")
            if model_data["joined"]:
                self.joined_classes.write.parquet(f"{temp_path}/joined_classes")
            files.write_json_if_absent(spark, f"{temp_path}/classes.json", model_data)
            return True

        if not files.create_if_absent(spark, path, write_model):
            raise FileExistsError(path)

    def score(self, docs: DataFrame) -> DataFrame:
        """Return n_tokens, n_known, train_tokens, base_score, score and perplexity per document.

        ``score`` is the log10 probability of the text, and ``base_score`` is the same under a
        smoothed unigram model. An empty text contains only the end token. Scores are finite even
        without training data. Null and duplicate ids are handled as in ``deduplicate_by_doc_id``.
        """
        texts = deduplicate_by_doc_id(select_id_and_text(docs))
        gains = self._class_gains(texts)
        partial_scores = stage(self._partial_scores(texts)).rows
        rare_word_scores = (
            partial_scores.select("doc_id", explode("others").alias("token"))
            .join(self.vocabulary, "token")
            .groupBy("doc_id")
            .agg(
                count("*").alias("rare_known"),
                F.sum(log10(1 + col("n") / SMOOTHING)).alias("rare_lift"),
            )
        )
        train_tokens = int(self.class_bigrams.sum())
        unknown_log_prob = math.log10(
            SMOOTHING / (train_tokens + SMOOTHING * (self.class_words.sum() + 1))
        )
        lift = col("lift") + zeroifnull("rare_lift")
        score_terms = partial_scores.join(rare_word_scores, "doc_id", "left").join(
            gains, "doc_id", "left"
        )
        scored = score_terms.select(
            "doc_id",
            "n_tokens",
            (col("n_known") + zeroifnull("rare_known")).alias("n_known"),
            lit(train_tokens).cast("bigint").alias("train_tokens"),
            (col("n_tokens") * unknown_log_prob + lift).alias("base_score"),
            (col("floor") + zeroifnull("gain") + lift).alias("score"),
        )
        return scored.withColumn("perplexity", expr("pow(10, -score / n_tokens)"))

    @property
    def _steps(self) -> np.ndarray:
        """The log10 probability of an unknown word, indexed by (previous class, class)."""
        smoothed = self.class_bigrams + SMOOTHING
        unknown_probs = SMOOTHING / (
            self.class_bigrams.sum(0) + SMOOTHING * (self.class_words + 1)
        )
        return np.log10(smoothed / smoothed.sum(1, keepdims=True) * unknown_probs)

    def _class_gains(self, texts: DataFrame) -> DataFrame:
        """Compute the score ``gain`` from applying ``joined_classes`` to each affected text."""
        if self.joined_classes is None:
            return create_local_df(texts.sparkSession, [], "doc_id bigint, gain double")
        n_classes = len(self.class_words)
        deltas = _compute_bigram_deltas(
            texts, self.lexicon, self.classes, n_classes, self.joined_classes
        )
        log_probs = from_json(lit(str(self._steps.ravel().tolist())), "array<double>")
        gain = F.sum(col("n") * log_probs[col("key")])
        return stage(deltas.groupBy("doc_id").agg(gain.alias("gain"))).rows

    def _partial_scores(self, texts: DataFrame) -> DataFrame:
        """Score each text as if all tokens were unknown, and compute the lift from resident tokens.

        A token's count scales its probability by the same factor in the class and unigram models.
        Non-resident tokens, whose counts are not available to the task, are returned as ``others``
        and scored with the class of their suffix bucket.
        """
        lexicon = self.lexicon
        classes = self.classes
        log_probs = self._steps

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            lifts = np.log10(1 + np.append(lexicon.counts, 0) / SMOOTHING)
            for batch, block in iter_text_blocks(batches, lower=True):
                tokens, bounds = _tokenize_with_bounds(block)
                indices, units = lexicon.look_up(tokens)
                token_classes = classes[units]
                lift = lifts[indices]
                is_non_resident = indices < 0
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "n_tokens": np.diff(bounds),
                        "n_known": sums(lift > 0, bounds),
                        "floor": sums(
                            log_probs[np.roll(token_classes, 1), token_classes], bounds
                        ),
                        "lift": sums(lift, bounds),
                        "others": to_list_array(
                            tokens[is_non_resident],
                            lengths_to_bounds(sums(is_non_resident, bounds)),
                        ),
                    }
                )

        base_schema = "doc_id bigint, n_tokens bigint, n_known bigint"
        return texts.mapInArrow(
            score_batches,
            f"{base_schema}, floor double, lift double, others array<bigint>",
        )


def _tokenize_with_bounds(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """Return all tokens and per-text bounds. Each end token doubles as the next text's start."""
    suffix_hashes = block.hashes(
        np.maximum(block.starts, block.ends - _SUFFIX_BYTES), block.ends
    )
    word_tokens = (
        block.word_hashes().view(np.int64) & -_SUFFIX_BUCKETS
        | suffix_hashes.view(np.int64) & _SUFFIX_BUCKETS - 1
    )
    bounds = block.word_bounds
    return np.insert(word_tokens, bounds[1:], END_TOKEN), bounds + np.arange(
        len(bounds)
    )


def _tokenize(block: TextBlock) -> np.ndarray:
    return _tokenize_with_bounds(block)[0]


def _count_by_key(
    texts: DataFrame, extract_keys: Callable[[TextBlock], np.ndarray]
) -> DataFrame:
    """Count the occurrences of each key that ``extract_keys`` returns for the text blocks."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return count_keys(
            extract_keys(block) for _, block in iter_text_blocks(batches, lower=True)
        )

    partial_counts = texts.select("text").mapInArrow(
        count_partition, "key bigint, n bigint"
    )
    return partial_counts.groupBy("key").agg(F.sum("n").alias("n"))


def _build_lexicon(vocabulary: DataFrame, config: ModelSizeConfig) -> _Lexicon:
    """Build the lexicon from narrow frequency bands, highest first, while whole bands still fit."""
    words = vocabulary.where(f"token != {END_TOKEN}").withColumn(
        "band", floor(log2("n") * 64)
    )
    bands = sorted(words.groupBy("band").count().collect(), reverse=True)
    cumulative_sizes = np.cumsum([0, *(size for _, size in bands)])
    n_resident_bands = int(
        (
            cumulative_sizes[1:] <= max(config.resident_words, config.clustered_words)
        ).sum()
    )
    resident = words.where(
        col("band")
        > (bands[n_resident_bands][0] if n_resident_bands < len(bands) else -1)
    )
    table = resident.toArrow().sort_by([("n", "descending"), ("token", "ascending")])
    tokens = table["token"].to_numpy()
    counts = table["n"].to_numpy()
    n_frequent = int((counts >= config.min_clustered_count).sum())
    n_clustered = min(
        int(cumulative_sizes[cumulative_sizes <= config.clustered_words][-1]),
        n_frequent,
    )
    n_end_tokens = sum(
        row.n for row in vocabulary.where(f"token = {END_TOKEN}").collect()
    )
    return _Lexicon(
        pd.Index(np.append(END_TOKEN, tokens)),
        np.append(n_end_tokens, counts),
        1 + n_clustered,
    )


def _count_unit_bigrams(texts: DataFrame, lexicon: _Lexicon) -> DataFrame:
    def extract_bigram_keys(block: TextBlock) -> np.ndarray:
        units = lexicon.look_up(_tokenize(block))[1]
        return np.roll(units, 1) * lexicon.n_units + units

    first = f"int(key div {lexicon.n_units})"
    second = f"int(key % {lexicon.n_units})"
    return _count_by_key(texts, extract_bigram_keys).selectExpr(
        f"{first} AS first", f"{second} AS second", "n"
    )


def _count_words_per_unit(vocabulary: DataFrame, lexicon: _Lexicon) -> np.ndarray:
    """Count the distinct training tokens mapped to each unit."""
    is_seen = lexicon.counts[: lexicon.clustered] > 0
    clustered_suffixes = (
        lexicon.tokens[: lexicon.clustered].to_numpy() & _SUFFIX_BUCKETS - 1
    )
    bucket_sizes = -np.bincount(clustered_suffixes[is_seen], minlength=_SUFFIX_BUCKETS)
    for bucket, n_words in (
        vocabulary.groupBy(expr(f"token & {_SUFFIX_BUCKETS - 1}")).count().collect()
    ):
        bucket_sizes[bucket] += n_words
    return np.concatenate([is_seen, bucket_sizes])


def _build_pooled_profiles(
    texts: DataFrame,
    vocabulary: DataFrame,
    lexicon: _Lexicon,
    classes: np.ndarray,
    config: ModelSizeConfig,
) -> DataFrame:
    """Return the token, count and profile of each frequent pooled word, for ``exchange_step``."""
    is_frequent = col("n") >= config.min_clustered_count
    bloom_filter = _BloomFilter.of(
        vocabulary.where(is_frequent & (col("n") < lexicon.least_count))
    )
    is_reassignable = np.append(lexicon.counts >= config.min_clustered_count, False)
    is_reassignable[: lexicon.clustered] = False

    def extract_contexts(block: TextBlock) -> np.ndarray:
        tokens = _tokenize(block)
        indices, units = lexicon.look_up(tokens)
        positions = np.append(
            np.flatnonzero(is_reassignable[indices]),
            bloom_filter.passed(tokens, indices < 0),
        )
        token_classes = classes[units]
        return np.column_stack(
            [
                tokens[positions],
                token_classes[positions + 1],
                token_classes[positions - 1],
            ]
        )

    n_tokens = compute_aggregates(vocabulary, {"n": "coalesce(sum(n), 0)"})["n"]
    profiles = build_word_profiles(
        texts, extract_contexts, config.classes + 1, n_tokens
    )
    pool_class = lit(classes[lexicon.clustered :].tolist())[
        expr(f"token & {_SUFFIX_BUCKETS - 1}")
    ]
    return profiles.where(is_frequent).withColumn("pool_class", pool_class)


def _compute_bigram_deltas(
    texts: DataFrame,
    lexicon: _Lexicon,
    classes: np.ndarray,
    size: int,
    joined_classes: DataFrame,
) -> DataFrame:
    """Compute each text's class bigram deltas from reassigning the words in ``joined_classes``.

    ``key`` encodes a bigram over ``size`` classes, and ``n`` is 1 or -1. Only these words and their
    neighbouring classes are shuffled, not the texts. Words are reassigned from left to right, so
    each sees the final class of the previous token and the unit class of the next.
    """
    bloom_filter = _BloomFilter.of(joined_classes)

    def extract_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, block in iter_text_blocks(batches, lower=True):
            tokens, bounds = _tokenize_with_bounds(block)
            indices, units = lexicon.look_up(tokens)
            positions = bloom_filter.passed(tokens, indices < 0)
            doc_indices = np.searchsorted(bounds, positions, "right") - 1
            prev_class, pool_class, next_class = (
                classes[units[positions + offset]] for offset in (-1, 0, 1)
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "position": positions - bounds[doc_indices],
                    "token": tokens[positions],
                    "trigram": (prev_class * size + pool_class) * size + next_class,
                }
            )

    doc_window = Window.partitionBy("doc_id").orderBy("position")
    is_prev_reassigned = lag("position").over(doc_window) == col("position") - 1
    reassigned_prev_class = when(is_prev_reassigned, lag("word_class").over(doc_window))
    delta_exprs = ", ".join(
        f"before * {size} + {class_expr}, {delta}, {class_expr} * {size} + trigram % {size}, {delta}"
        for class_expr, delta in [
            ("bigint(word_class)", 1),
            (f"(trigram div {size} % {size})", -1),
        ]
    )
    return (
        texts.mapInArrow(
            extract_candidates,
            "doc_id bigint, position bigint, token bigint, trigram bigint",
        )
        .join(joined_classes, "token")
        .withColumn(
            "before",
            reassigned_prev_class.otherwise(expr(f"trigram div {size * size}")),
        )
        .selectExpr("doc_id", f"stack(4, {delta_exprs}) AS (key, n)")
    )


def _count_class_bigrams(
    texts: DataFrame, lexicon: _Lexicon, classes: np.ndarray, size: int
) -> np.ndarray:
    """Count class bigrams in a ``size`` x ``size`` matrix, using the class of each token's unit."""

    def extract_bigram_keys(block: TextBlock) -> np.ndarray:
        token_classes = classes[lexicon.look_up(_tokenize(block))[1]]
        return np.roll(token_classes, 1) * size + token_classes

    return _to_bigram_matrix(_count_by_key(texts, extract_bigram_keys), size)


def _to_bigram_matrix(counts: DataFrame, size: int) -> np.ndarray:
    """Collect a DataFrame of class bigram keys and counts into a dense matrix."""
    table = counts.toArrow()
    return np.bincount(table[0].to_numpy(), table[1].to_numpy(), size * size).reshape(
        size, size
    )
