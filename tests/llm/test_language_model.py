"""Tests for the class-based bigram model, using reference counts and a synthetic grammar."""

import math
import random
import zlib
from collections import Counter
from itertools import pairwise

import pytest

from fareline.llm import language_model, queries, word_profiles
from fareline.llm.language_model import ClassBigramModel, ModelSizeConfig
from tests.llm.corpora import (
    index_by_doc_id,
    make_documents_df,
    ascii_lower,
    split_words,
)

END_TOKEN = "\n"
GRAMMAR = {
    "article": ["the", "a", "this", "every"],
    "noun": ["owl", "hill", "boat", "lamp", "river", "stone"],
    "verb": ["sees", "hides", "lifts", "follows", "meets"],
}


def tokenize(text):
    return [*split_words(ascii_lower(text)), END_TOKEN]


def generate_sentences(count):
    rng = random.Random(6)
    pos_tags = ["article", "noun", "verb", "article", "noun"]
    return [
        " ".join(rng.choice(GRAMMAR[tag]) for tag in pos_tags) for _ in range(count)
    ]


def assert_scored_by_parts_of_speech(scores, test_texts, train_texts, grammar):
    tag_by_word = {END_TOKEN: END_TOKEN} | {
        word: tag for tag, words in grammar.items() for word in words
    }
    tokens = [token for text in train_texts for token in tokenize(text)]
    word_counts = Counter(tokens)
    tag_counts = Counter(map(tag_by_word.get, tokens))
    bigram_counts = Counter(pairwise(map(tag_by_word.get, [END_TOKEN, *tokens])))
    vocab_sizes = Counter(tag_by_word.values())
    for doc_id, text in enumerate(test_texts):
        expected = 0.0
        for prev_token, token in pairwise([END_TOKEN, *tokenize(text)]):
            prev_tag, tag = tag_by_word[prev_token], tag_by_word[token]
            expected += math.log10(
                (bigram_counts[prev_tag, tag] + 0.5)
                / (tag_counts[prev_tag] + 0.5 * len(tag_counts))
            )
            expected += math.log10(
                (word_counts[token] + 0.5)
                / (tag_counts[tag] + 0.5 * vocab_sizes[tag] + 0.5)
            )
        assert scores[doc_id]["score"] == pytest.approx(expected)


def test_exchange_clustering_learns_and_scores_by_parts_of_speech(spark):
    train_texts = generate_sentences(400)
    test_texts = ["The owl sees a boat", "owl the boat a sees", ""]
    model = ClassBigramModel.fit(
        make_documents_df(spark, train_texts), ModelSizeConfig(classes=3, sweeps=10)
    )
    scores = index_by_doc_id(model.score(make_documents_df(spark, test_texts)))
    assert_scored_by_parts_of_speech(scores, test_texts, train_texts, GRAMMAR)
    assert scores[0]["base_score"] == pytest.approx(scores[1]["base_score"])
    assert 20 * scores[0]["perplexity"] < scores[1]["perplexity"]


@pytest.mark.parametrize("resident", [0, 16, 1000])
def test_unclustered_words_get_correct_class_regardless_of_suffix(
    spark, tmp_path, resident
):
    grammar = GRAMMAR | {
        "noun": [*GRAMMAR["noun"], "rings"],
        "verb": [*GRAMMAR["verb"], "brings"],
    }
    train_texts = [
        *generate_sentences(400),
        *["the rings brings a boat"] * 10,
        *["a lamp sees the rings"] * 2,
    ]
    test_texts = [
        "this owl brings the rings",
        "",
        "rings brings rings",
        "a hill",
        "brings",
    ]
    config = ModelSizeConfig(
        classes=3, sweeps=10, clustered_words=15, resident_words=resident
    )
    model = ClassBigramModel.fit(make_documents_df(spark, train_texts), config)
    path = str(tmp_path / "model")
    model.save(spark, path)
    scores = index_by_doc_id(
        ClassBigramModel.load(spark, path).score(make_documents_df(spark, test_texts))
    )
    assert_scored_by_parts_of_speech(scores, test_texts, train_texts, grammar)


def test_word_class_joins_exclude_text_column(spark, monkeypatch):
    docs_df = make_documents_df(spark, generate_sentences(400))
    joined_columns = set()
    original_join = type(docs_df).join

    def spy_join(left, right, *args, **kwargs):
        joined_columns.update(left.columns, right.columns)
        return original_join(left, right, *args, **kwargs)

    monkeypatch.setattr(type(docs_df), "join", spy_join)
    model = ClassBigramModel.fit(
        docs_df, ModelSizeConfig(3, 0, clustered_words=4, resident_words=0)
    )
    assert model.score(docs_df).count() == 400
    assert "word_class" in joined_columns and "text" not in joined_columns


def test_saturated_prefilter_and_small_buckets_do_not_change_scores(
    spark, sample, monkeypatch
):
    docs_df = make_documents_df(spark, sample.texts)
    in_memory_model = ClassBigramModel.fit(
        docs_df, ModelSizeConfig(8, 1, clustered_words=50)
    )
    monkeypatch.setattr(language_model, "_SIEVE_BITS", 64)
    monkeypatch.setattr(word_profiles, "BUCKET_TOKENS", 2000)
    join_model = ClassBigramModel.fit(
        docs_df, ModelSizeConfig(8, 1, clustered_words=50, resident_words=0)
    )
    assert (
        in_memory_model.joined_classes is None and join_model.joined_classes is not None
    )
    assert (join_model.class_bigrams == in_memory_model.class_bigrams).all()
    expected, actual = (
        index_by_doc_id(model.score(docs_df)) for model in (in_memory_model, join_model)
    )
    assert all(
        actual[doc_id] == pytest.approx(row, rel=1e-9)
        for doc_id, row in expected.items()
    )


def test_query_counts_every_training_token(spark, corpus):
    scores = index_by_doc_id(queries.language_model_scores(spark, corpus.folder))
    held_out_ids = {
        doc_id for doc_id in corpus.texts if zlib.crc32(str(doc_id).encode()) % 5 == 1
    }
    train_texts = (
        text for doc_id, text in corpus.texts.items() if doc_id not in held_out_ids
    )
    token_counts = Counter(token for text in train_texts for token in tokenize(text))
    total_tokens = token_counts.total()
    for doc_id, text in corpus.texts.items():
        row, frequencies = scores[doc_id], [
            token_counts[token] for token in tokenize(text)
        ]
        assert (row["held_out"], row["train_tokens"]) == (
            doc_id in held_out_ids,
            total_tokens,
        )
        assert (row["n_tokens"], row["n_known"]) == (
            len(frequencies),
            len(frequencies) - frequencies.count(0),
        )
        unigram_score = sum(
            math.log10((n + 0.5) / (total_tokens + 0.5 * (len(token_counts) + 1)))
            for n in frequencies
        )
        assert row["base_score"] == pytest.approx(unigram_score, rel=1e-9)
        assert -math.inf < row["score"] < 0


def test_join_and_in_memory_models_beat_unigram_baseline_on_held_out_text(
    spark, sample
):
    docs_df = make_documents_df(spark, sample.texts)
    train_df = docs_df.filter("doc_id >= 200")
    held_out_df = docs_df.filter("doc_id < 200")
    configs = (
        ModelSizeConfig(16, 2, clustered_words=300, resident_words=n)
        for n in (0, 10**6)
    )
    join_scores, in_memory_scores = (
        index_by_doc_id(ClassBigramModel.fit(train_df, config).score(held_out_df))
        for config in configs
    )
    assert all(
        join_scores[doc_id] == pytest.approx(row)
        for doc_id, row in in_memory_scores.items()
    )
    assert sum(
        row["score"] > row["base_score"] for row in join_scores.values()
    ) > 0.9 * len(join_scores)


def test_model_trained_on_empty_corpus_gives_finite_scores(spark):
    row = index_by_doc_id(
        ClassBigramModel.fit(make_documents_df(spark, [])).score(
            make_documents_df(spark, ["two words"])
        )
    )[0]
    assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (3, 0, 0)
    assert row["base_score"] == 0 and -math.inf < row["score"] < 0


def test_saved_model_preserves_scores_and_cannot_be_overwritten(spark, tmp_path):
    config = ModelSizeConfig(3, 1, clustered_words=4, resident_words=4)
    path = str(tmp_path / "model")
    model = ClassBigramModel.fit(
        make_documents_df(spark, generate_sentences(100)), config
    )
    model.save(spark, path)
    with pytest.raises(FileExistsError):
        model.save(spark, path)
    docs_df = make_documents_df(spark, ["the owl sees a heron", None])
    expected, actual = (
        index_by_doc_id(m.score(docs_df))
        for m in (model, ClassBigramModel.load(spark, path))
    )
    assert actual[0]["n_known"] == 5
    assert all(actual[doc_id] == pytest.approx(row) for doc_id, row in expected.items())
