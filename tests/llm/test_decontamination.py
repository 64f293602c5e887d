"""Tests for benchmark overlap detection, using exhaustive substitutions and a reference search."""

import re
from itertools import combinations

import pytest

from fareline.llm import queries
from fareline.llm.decontamination import OverlapRule, drop_contaminated, find_overlaps
from fareline.workspace import create_local_df
from tests.llm.corpora import TextGenerator, index_by_doc_id, make_documents_df
from tests.support import collect_records


def make_benchmark_df(spark, *texts):
    return create_local_df(spark, list(enumerate(texts)), "item_id bigint, text string")


def test_detects_overlaps_with_up_to_two_substitutions_but_not_three(spark):
    generator = TextGenerator(5)
    item_words = generator.words(30)
    substitutions = [
        positions for count in range(4) for positions in combinations(range(13), count)
    ]
    texts = []
    for positions in substitutions:
        start = generator.randrange(18)
        window = [
            "other" if i in positions else item_words[start + i] for i in range(13)
        ]
        padding = (generator.words(generator.choice([0, 1, 40])) for _ in range(2))
        texts.append(" ".join([*next(padding), *window, *next(padding)]))
    clean_docs = index_by_doc_id(
        drop_contaminated(
            make_documents_df(spark, texts),
            make_benchmark_df(spark, " ".join(item_words)),
        )
    )
    assert sorted(clean_docs) == [
        doc_id for doc_id, positions in enumerate(substitutions) if len(positions) == 3
    ]


def test_locates_overlaps_ignoring_case_and_punctuation(spark):
    generator = TextGenerator(6)
    long_item, short_item, tiny_item = (
        [f"{word}x" for word in generator.words(n)] for n in (20, 8, 4)
    )
    long_item = [word.replace("ß", "s") for word in long_item]
    texts = [
        f"{generator.text(7)}\n" + "!! ".join(long_item).upper(),
        " ".join(
            [
                *long_item[5:12],
                "other",
                *long_item[13:],
                *generator.words(3),
                *long_item[:13],
            ]
        ),
        f"{generator.text(2)} ({' '.join(short_item)})",
        " ".join([*short_item[:-1], "other", *tiny_item, *long_item[:10]]),
        " ".join(tiny_item),
    ]
    benchmark_df = make_benchmark_df(
        spark, *map(" ".join, (long_item, short_item, tiny_item)), None
    )
    overlaps = collect_records(
        find_overlaps(make_documents_df(spark, texts), benchmark_df.union(benchmark_df))
    )
    assert sorted(tuple(row.values()) for row in overlaps) == [
        (0, 0, 7, 27, 0, 20),
        (1, 0, 0, 15, 5, 14),
        (1, 0, 18, 31, 0, 13),
        (2, 1, 2, 10, 0, 8),
    ]


def test_contamination_query_matches_sliding_window_reference(spark, sample):
    def tokenize(text):
        return re.findall(r"[^\W_]+", text.lower())

    def has_overlap(words, item):
        # A 13-word window with at most two substitutions always contains an exact 4-gram match.
        ngram_offsets = {tuple(item[j : j + 4]): j for j in range(len(item) - 3)}
        doc_ngrams = zip(words, words[1:], words[2:], words[3:])
        for shift in {
            i - ngram_offsets[ngram]
            for i, ngram in enumerate(doc_ngrams)
            if ngram in ngram_offsets
        }:
            matches = [
                a == b for a, b in zip(words[max(shift, 0) :], item[max(-shift, 0) :])
            ]
            if any(sum(matches[i : i + 13]) >= 11 for i in range(len(matches) - 12)):
                return True
        return False

    items = [tokenize(row["text"]) for row in sample.rows("benchmark")]
    report = index_by_doc_id(queries.benchmark_contamination(spark, sample.folder))
    assert 0 < sum(row["contaminated"] for row in report.values()) < len(report) / 10
    for doc_id, text in sample.texts.items():
        words = tokenize(text)
        assert report[doc_id]["n_items"] == sum(
            has_overlap(words, item) for item in items
        )


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="no mask survives"):
        OverlapRule(masks=("111111",))
