"""Test the line-level CRF against brute-force label enumeration and check its held-out accuracy."""

import zlib
from itertools import pairwise, product

import numpy as np
import pytest

from fareline.llm import crf, queries
from fareline.llm.arrays import lengths_to_bounds
from fareline.llm.quality_classifier import QualityModel, TrainingConfig
from fareline.workspace import create_local_df
from tests.llm.corpora import TextGenerator, index_by_doc_id, make_documents_df

LABEL_SCHEMA = "doc_id bigint, quality int"


@pytest.fixture(scope="module")
def model(spark, sample):
    return queries.train_quality_model(spark, sample.folder)


def enumerate_label_sequences(emissions, transitions):
    paths = np.array(list(product((0, 1), repeat=len(emissions))))
    return paths, np.exp(
        paths @ emissions + transitions[paths[:, :-1], paths[:, 1:]].sum(1)
    )


def test_forward_backward_matches_brute_force_enumeration():
    rng = np.random.default_rng(1)
    bounds = lengths_to_bounds(np.array([1, 2, 9, 1, 8, 3, 5]))
    emissions = 3 * rng.normal(size=bounds[-1])
    transitions = rng.normal(size=(2, 2))
    posterior = crf.forward_backward(emissions, transitions, bounds)
    expected_transitions = np.zeros((2, 2))
    log_partition = 0.0
    for start, end in pairwise(bounds):
        paths, weights = enumerate_label_sequences(emissions[start:end], transitions)
        assert posterior.marginals[start:end] == pytest.approx(
            weights @ paths / weights.sum()
        )
        np.add.at(
            expected_transitions,
            (paths[:, :-1], paths[:, 1:]),
            weights[:, None] / weights.sum(),
        )
        log_partition += np.log(weights.sum())
    assert posterior.transitions == pytest.approx(expected_transitions)
    assert posterior.log_partition == pytest.approx(log_partition)


def test_long_chain_with_extreme_emissions_does_not_overflow_or_underflow():
    emissions = np.tile([1e4, -1e4, -1e4], 40_000)
    posterior = crf.forward_backward(
        emissions, 8 * np.eye(2), np.array([0, len(emissions)])
    )
    assert np.allclose(posterior.marginals, emissions > 0)


def test_fit_recovers_true_crf_parameters():
    rng = np.random.default_rng(2)
    weights = np.array([1.5, -0.7])
    transitions = 0.8 * np.eye(2)
    features = rng.normal(size=(3000, 4, 2))
    labels = []
    for chain in features:
        paths, path_weights = enumerate_label_sequences(chain @ weights, transitions)
        labels.extend(rng.choice(paths, p=path_weights / path_weights.sum()))
    fitted_params = crf.fit(
        features.reshape(-1, 2), np.array(labels), np.arange(3001) * 4, 0.1, 0.1
    )
    assert fitted_params[0] == pytest.approx(weights, abs=0.08)
    assert fitted_params[1] == pytest.approx(transitions - 0.4, abs=0.08)


def test_quality_scores_predict_held_out_labels(spark, sample):
    scored = index_by_doc_id(queries.quality_scores(spark, sample.folder))
    assert scored.keys() == sample.texts.keys()
    for doc_id, row in scored.items():
        assert row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.3)
    held_out = [
        row for row in sample.rows("labels") if scored[row["doc_id"]]["held_out"]
    ]
    for quality in (0, 1):
        predictions = [
            scored[r["doc_id"]]["predicted"]
            for r in held_out
            if r["quality"] == quality
        ]
        assert predictions.count(quality) >= 0.9 * len(predictions) > 0


def test_held_out_labels_do_not_leak_into_training(spark, sample, write_corpus, model):
    flipped_labels = [
        (
            row["doc_id"],
            row["quality"] ^ (zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0),
        )
        for row in sample.rows("labels")
    ]
    flipped_corpus = write_corpus(
        make_documents_df(spark, sample.texts), flipped_labels
    )
    assert queries.train_quality_model(spark, flipped_corpus.folder) == model


def test_document_score_is_length_weighted_mean_of_line_marginals(spark, model):
    generator = TextGenerator(10)
    # Generate synthetic spam by appending symbols to the words of normal prose.
    prose = generator.prose(6)
    spam = generator.prose(6).replace(" ", "$$$ ")
    docs_df = make_documents_df(spark, [f"{prose}\n{spam}", None])
    marginals = index_by_doc_id(model.label_lines(docs_df))
    scores = index_by_doc_id(docs_df.select("doc_id", model.score().alias("score")))
    assert [probability > 0.5 for probability in marginals[0]["good"]] == [True] * 6 + [
        False
    ] * 6
    lengths = [len(line.encode()) + 1 for line in f"{prose}\n{spam}".split("\n")]
    assert scores[0]["score"] == pytest.approx(
        np.average(marginals[0]["good"], weights=lengths)
    )
    assert [scores[1]["score"]] == marginals[1]["good"]


def test_model_save_load_round_trip(spark, model, tmp_path):
    model.save(spark, str(tmp_path / "model.json"))
    assert QualityModel.load(spark, str(tmp_path / "model.json")) == model


@pytest.mark.parametrize(
    "bounds, lines", [((4, 1000), 12), ((1000, 20), 18), ((1000, 2), 0)]
)
def test_training_sample_respects_size_limits(spark, monkeypatch, bounds, lines):
    original_fit, sample_sizes = crf.fit, []
    monkeypatch.setattr(
        crf,
        "fit",
        lambda *args: sample_sizes.append(len(args[0])) or original_fit(*args),
    )
    docs_df = make_documents_df(
        spark, [TextGenerator(seed).prose(3) for seed in range(30)]
    )
    labels_df = create_local_df(spark, [(n, n % 2) for n in range(90)], LABEL_SCHEMA)
    QualityModel.fit(docs_df, labels_df, TrainingConfig(*bounds))
    assert sample_sizes == [lines]


def test_scores_default_to_one_half_without_valid_labels(spark):
    docs_df = make_documents_df(spark, ["one", "two\nlines", "three"])
    labels_df = create_local_df(
        spark, [(0, 0), (0, 1), (1, None), (2, 7), (None, 1)], LABEL_SCHEMA
    )
    scores = docs_df.select(QualityModel.fit(docs_df, labels_df).score()).collect()
    assert [score for (score,) in scores] == [0.5] * 3
