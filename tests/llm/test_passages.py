"""Test passage deduplication against exhaustive window search and quadratic chaining and alignment."""

from itertools import pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fareline.llm import chaining, queries
from fareline.llm.chaining import Match
from fareline.llm.passages import PassageRule, remove_duplicate_passages, find_passages
from tests.llm.corpora import (
    TextGenerator,
    index_by_doc_id,
    make_documents_df,
    ascii_lower,
    split_words,
)
from tests.support import collect_records

thorough_settings = settings(max_examples=300, deadline=None, derandomize=True)


def levenshtein(target, source):
    row = list(range(len(source) + 1))
    for i, target_word in enumerate(target, 1):
        prev_row, row = row, [i]
        for j, source_word in enumerate(source, 1):
            row.append(
                min(
                    prev_row[j] + 1,
                    row[-1] + 1,
                    prev_row[j - 1] + (target_word != source_word),
                )
            )
    return row[-1]


def find_repeated_word_positions(texts, window_size=50):
    """Map each document ID to the word positions in windows that also occur in a lower-ID document."""
    seen, repeated = set(), {}
    for doc_id, text in sorted(texts.items()):
        words = split_words(ascii_lower(text))
        windows = [
            hash(tuple(words[i : i + window_size]))
            for i in range(len(words) - window_size + 1)
        ]
        starts = (i for i, window in enumerate(windows) if window in seen)
        repeated[doc_id] = {
            position for i in starts for position in range(i, i + window_size)
        }
        seen.update(windows)
    return repeated


def get_covered_positions(passages, doc_id):
    return {
        i
        for p in passages
        if p["doc_id"] == doc_id
        for i in range(p["start"], p["end"])
    }


@thorough_settings
@given(*[st.lists(st.integers(0, 2), max_size=12)] * 2, st.integers(0, 12))
def test_edit_distance_is_exact_up_to_limit(target, source, limit):
    distance = levenshtein(target, source)
    assert chaining.edit_distance(target, source, limit) == (
        distance if distance <= limit else None
    )


@thorough_settings
@given(
    st.lists(
        st.tuples(*[st.integers(0, 150)] * 2, st.integers(1, 20)),
        min_size=1,
        unique=True,
    )
)
def test_tree_based_chaining_matches_quadratic_reference(triples):
    def compute_gap_cost(prev, curr):
        gaps = curr.start - prev.end, curr.source_start - prev.source_end
        return chaining.GAP_COST * sum(gaps) if min(gaps) >= 0 else float("inf")

    matches = sorted(Match(x, x + n, y, y + n) for x, y, n in triples)
    best_scores = {}
    for match in matches:
        best_scores[match] = match.length + max(
            [
                0,
                *(
                    best_scores[prev] - compute_gap_cost(prev, match)
                    for prev in best_scores
                ),
            ]
        )
    chains = list(chaining.find_collinear_chains(matches))
    score = sum(m.length for m in chains[0]) - sum(
        compute_gap_cost(*pair) for pair in pairwise(chains[0])
    )
    assert score == pytest.approx(max(best_scores.values()))
    assert sorted(match for chain in chains for match in chain) == matches


def assert_passages_complete_and_valid(spark, texts):
    passages = collect_records(find_passages(make_documents_df(spark, texts)))
    repeated = find_repeated_word_positions(texts)
    assert any(repeated.values())
    for doc_id, positions in repeated.items():
        assert positions <= get_covered_positions(passages, doc_id)
    assert_passages_valid(passages, texts)


def assert_passages_valid(passages, texts):
    words = {doc_id: split_words(ascii_lower(text)) for doc_id, text in texts.items()}
    for p in passages:
        target = words[p["doc_id"]][p["start"] : p["end"]]
        source = words[p["source_id"]][p["source_start"] : p["source_end"]]
        assert (
            p["source_id"] < p["doc_id"] and len(target) == p["end"] - p["start"] >= 50
        )
        assert p["edits"] <= 0.2 * max(len(target), len(source)) + 1e-9
        if len(target) < 400 or not p["edits"]:
            assert target == source or levenshtein(target, source) <= p["edits"]


def test_covers_all_exact_repeats_without_false_positives(spark, corpus):
    assert_passages_complete_and_valid(spark, corpus.texts)


def test_covers_all_repeats_in_spliced_and_periodic_texts(spark):
    generator = TextGenerator(16)
    word_lists = [generator.words(200), *[["ha"] * 100_000 + generator.words(30)] * 2]
    for _ in range(500):
        words = []
        for _ in range(4):
            source = generator.choice([word_lists[0], *word_lists[3:]])
            length = generator.randint(10, 75)
            start = generator.randrange(len(source))
            periodic = (list("abc"[: generator.randint(1, 3)]) * 75)[:length]
            copied = source[start : start + length]
            words += generator.choice(
                [copied, copied, copied, generator.words(length), periodic]
            )
        word_lists.append(words)
    generator.shuffle(word_lists)
    assert_passages_complete_and_valid(
        spark, dict(enumerate(map(" ".join, word_lists)))
    )


def test_detects_edited_and_reordered_passages_and_ignores_short_ones(spark):
    generator = TextGenerator(2)
    first = generator.words(160)
    second = generator.words(50)
    too_short = generator.words(49)
    edited = list(first)
    edited[127:129], edited[95], edited[61:62], edited[30:30] = [], "other", [], ["new"]
    word_lists = [
        [
            *generator.words(20),
            *first,
            *generator.words(70),
            *second,
            *generator.words(9),
            *too_short,
        ],
        [*generator.words(33), *edited, *generator.words(40)],
        [*second, *generator.words(30), *first],
        [*generator.words(25), *too_short, *generator.words(25)],
    ]
    docs_df = make_documents_df(spark, [" ".join(words) for words in word_lists])
    assert sorted(
        tuple(row.values()) for row in collect_records(find_passages(docs_df))
    ) == [
        (1, 0, 33, 33 + len(edited), 20, 180, 5),
        (2, 0, 0, 50, 250, 300, 0),
        (2, 0, 80, 240, 20, 180, 0),
    ]


def test_high_recall_on_passages_with_scattered_edits(spark):
    generator, texts = TextGenerator(3), []
    cases = [(55, 1), (80, 4), (150, 15), (400, 40)]
    for length, edits in cases * 100:
        passage = generator.words(length)
        for words in (passage, generator.edited(passage, edits)):
            texts.append(" ".join([*generator.words(60), *words, *generator.words(60)]))
    passages = collect_records(find_passages(make_documents_df(spark, texts)))
    assert all(
        row["doc_id"] % 2 and row["source_id"] == row["doc_id"] - 1 for row in passages
    )
    detected_cases = [
        doc_id // 2 % len(cases) for doc_id in {row["doc_id"] for row in passages}
    ]
    assert all(detected_cases.count(case_idx) >= 95 for case_idx in range(len(cases)))


def test_detects_passage_when_all_fragments_occur_in_earlier_documents(spark):
    generator = TextGenerator(3)
    passage = generator.words(52)
    word_lists = [passage[i : i + 12] for i in range(0, 44, 4)] + [passage, passage]
    texts = [
        " ".join([*generator.words(30), *words, *generator.words(30)])
        for words in word_lists
    ]
    passages = collect_records(find_passages(make_documents_df(spark, texts)))
    assert [tuple(row.values()) for row in passages] == [(12, 11, 30, 82, 30, 82, 0)]


@pytest.mark.parametrize("piece", [12, 30])
def test_detects_edited_passage_when_all_fragments_occur_in_earlier_documents(
    spark, piece
):
    generator = TextGenerator(5)
    passage = generator.words(150)
    edited = [f"other{i}" if i % 30 == 15 else word for i, word in enumerate(passage)]
    word_lists = [passage[i : i + piece] for i in range(0, 144, 4)] + [passage, edited]
    texts = [
        " ".join([*generator.words(30), *words, *generator.words(30)])
        for words in word_lists
    ]
    passages = collect_records(find_passages(make_documents_df(spark, texts)))
    assert [tuple(row.values()) for row in passages] == [(37, 36, 30, 180, 30, 180, 5)]


def test_high_recall_on_passages_with_many_edited_copies(spark):
    generator, texts = TextGenerator(6), {}
    for _ in range(5):
        passage = generator.words(80)
        for words in (passage, *(generator.edited(passage, 8) for _ in range(100))):
            texts[len(texts)] = " ".join(
                [*generator.words(60), *words, *generator.words(60)]
            )
    passages = collect_records(find_passages(make_documents_df(spark, texts)))
    assert_passages_valid(passages, texts)
    assert len({row["doc_id"] for row in passages}) >= 490


def test_keeps_only_first_occurrence_of_passage_shared_by_all_documents(spark):
    generator = TextGenerator(4)
    passage = generator.text(51)
    contexts = [
        (f"{generator.text(15)} {n}", f"{n} {generator.text(15)}") for n in range(600)
    ]
    texts = [f"{prefix} {passage}\n\n{suffix}\n" for prefix, suffix in contexts] + [
        f" {passage} "
    ]
    deduped = index_by_doc_id(
        remove_duplicate_passages(make_documents_df(spark, texts))
    )
    assert (
        deduped[0]["text"],
        deduped[0]["removed_words"],
        deduped[0]["source_ids"],
    ) == (texts[0], 0, [])
    assert deduped[600]["text"] == ""
    for doc_id, (prefix, suffix) in list(enumerate(contexts))[1:]:
        assert deduped[doc_id]["text"] == f"{prefix}\n\n{suffix}\n"
        assert (deduped[doc_id]["removed_words"], deduped[doc_id]["source_ids"]) == (
            51,
            [0],
        )


def test_passage_dedup_word_counts_reconcile(spark, sample):
    deduped = index_by_doc_id(queries.passage_dedup(spark, sample.folder))
    assert deduped.keys() == sample.texts.keys()
    for doc_id, row in deduped.items():
        assert row["n_words"] == len(split_words(sample.texts[doc_id]))
        assert row["n_words"] == row["removed_words"] + len(split_words(row["text"]))
        assert (row["text"] == sample.texts[doc_id]) == (row["n_passages"] == 0)


def test_rejects_seeds_too_sparse_for_min_passage_length():
    with pytest.raises(ValueError, match="two seeds"):
        PassageRule(min_words=30)
