"""Tests for substring and suffix-array deduplication against a brute-force reference."""

from hashlib import sha256
from itertools import groupby, pairwise
from math import inf
from os.path import commonprefix
from random import Random

import numpy as np
import pytest

from mintlake.llm.arrays import lengths_to_offsets
from mintlake.llm.queries import repeated_bytes, repeated_windows
from mintlake.llm.substring_dedup import remove_repeated_windows
from mintlake.llm.suffix_dedup import remove_repeated_bytes
from mintlake.llm.suffixes import build_lcp_array, build_suffix_array, append_separators
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_dataframe,
    sort_rows,
    generate_sentence,
    read_sample_rows,
    words,
)
from tests.support import as_dicts, physical_plan, sample_dir, values


def remove_duplicate_spans(rows, width, dedup_within_doc):
    """Yield (doc_id, length, removed spans, retained tokens) for each (doc_id, tokens) row."""

    def iter_windows(doc_id, tokens):
        for start in range(len(tokens) - width + 1):
            position = (
                inf if doc_id is None else doc_id,
                start if dedup_within_doc else 0,
            )
            yield start, tokens[start : start + width], position

    first_occurrence = {}
    for row in rows:
        for _, window, position in iter_windows(*row):
            first_occurrence[window] = min(
                first_occurrence.get(window, position), position
            )
    for doc_id, tokens in rows:
        is_removed = [False] * len(tokens)
        for start, window, position in iter_windows(doc_id, tokens):
            if first_occurrence[window] < position:
                is_removed[start : start + width] = [True] * width
        runs = groupby(range(len(tokens)), is_removed.__getitem__)
        removed_runs = [list(run) for removed, run in runs if removed]
        retained = [token for token, removed in zip(tokens, is_removed) if not removed]
        yield doc_id, len(tokens), [
            (run[0], run[-1] + 1) for run in removed_runs
        ], retained


def expected_word_dedup(rows, width):
    deduplicated = remove_duplicate_spans(
        [(n, tuple(words(text))) for n, text in rows], width, False
    )
    return sort_rows((*row, " ".join(retained)) for *row, retained in deduplicated)


def expected_byte_dedup(rows, width):
    deduplicated = remove_duplicate_spans(
        [(n, (text or "").encode()) for n, text in rows], width, True
    )
    return sort_rows((*row, bytes(retained)) for *row, retained in deduplicated)


def as_tuples(df):
    return sort_rows(
        (doc_id, length, [(span["start"], span["end"]) for span in removed], retained)
        for doc_id, length, removed, retained in map(dict.values, as_dicts(df))
    )


def count_shuffles(df):
    """Count the shuffle exchanges in the final executed plan."""
    return physical_plan(df).partition("== Initial Plan ==")[0].count("- Exchange ")


@pytest.fixture(scope="session")
def tangled():
    """Build rows with duplicates, periodic text, and edge-case texts and IDs.

    One passage appears in about a third of the texts to introduce skew.
    """
    rng = Random(1)
    hot_passage = generate_sentence(rng, 25)
    duplicate = generate_sentence(rng, 60)
    texts = [
        f"{generate_sentence(rng, rng.randrange(20))} {hot_passage} {generate_sentence(rng, 9)}"
        for _ in range(40)
    ]
    texts += [duplicate] * 8 + [
        duplicate.replace(" ", "\t\n", 9),
        duplicate[:150],
        duplicate[150:],
        duplicate * 2,
    ]
    texts += [
        "a" * 101,
        "b" * 100,
        "b" * 99,
        "ab " * 700,
        "é" * 300,
        *EDGE_CASE_TEXTS * 2,
    ]
    texts += ["".join(rng.choices("ab ", k=200)) for _ in range(20)] + [
        generate_sentence(rng, 3_000)
    ]
    rows = list(zip(rng.sample(range(-50, 500), len(texts)), texts))
    sentence = generate_sentence(rng, 40)
    return [
        *rows,
        *rows[:3],
        (600, sentence),
        (600, sentence),
        (600, f"x {sentence}"),
        (None, sentence),
        (2**62, hot_passage),
    ]


@pytest.mark.parametrize(
    ("window", "block_bytes"), [(13, 1 << 20), (13, 700), (1, 3_000)]
)
def test_window_dedup_matches_brute_force(spark, tangled, window, block_bytes):
    result = remove_repeated_windows(
        make_dataframe(spark, tangled), window, block_bytes
    )

    assert as_tuples(result) == expected_word_dedup(tangled, window)
    assert count_shuffles(result) == 3


@pytest.mark.parametrize(
    ("min_length", "crowd", "block_bytes"),
    [(100, 4_096, 1 << 20), (100, 3, 2_000), (7, 20, 9_000)],
)
def test_byte_dedup_matches_brute_force(spark, tangled, min_length, crowd, block_bytes):
    result = remove_repeated_bytes(
        make_dataframe(spark, tangled), min_length, crowd, block_bytes
    )

    assert as_tuples(result) == expected_byte_dedup(tangled, min_length)
    assert count_shuffles(result) == 6


def test_duplicate_of_very_long_text_is_fully_removed(spark):
    text = generate_sentence(Random(2), 40_000)
    docs = make_dataframe(spark, [(2, f"<{text}>"), (1, text)])

    assert values(remove_repeated_bytes(docs), "kept_bytes") == sorted(
        [b"<>", text.encode()]
    )


def test_window_report_on_sample_data(spark):
    rows = read_sample_rows("documents", "doc_id", "text")
    expected = [
        (
            doc_id,
            n_words,
            n_words - len(words(retained)),
            sha256(retained.encode()).hexdigest(),
        )
        for doc_id, n_words, _, retained in expected_word_dedup(rows, 13)
    ]
    result = repeated_windows(spark, sample_dir("sf0.01"))

    assert values(result, *result.columns) == expected


def test_byte_report_on_sample_data(spark):
    rows = read_sample_rows("documents", "doc_id", "text", scale="sf0.001")
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(retained),
            len(removed),
            sha256(retained).hexdigest(),
        )
        for doc_id, n_bytes, removed, retained in expected_byte_dedup(rows, 100)
    ]
    result = repeated_bytes(spark, sample_dir("sf0.001"))

    assert values(result, *result.columns) == expected


def test_suffix_and_lcp_arrays_match_brute_force():
    rng = Random(3)
    for _ in range(100):
        lengths = [rng.randrange(30) for _ in range(rng.randint(1, 4))]
        symbols = np.array(rng.choices(range(rng.randint(1, 3)), k=sum(lengths)))
        text, limit = append_separators(
            symbols, lengths_to_offsets(lengths)
        ), rng.randint(1, 12)
        suffixes = sorted((text[start:].tolist(), start) for start in range(len(text)))

        suffix_array, _ = build_suffix_array(text)
        lcp_array = build_lcp_array(
            np.maximum(text[suffix_array - 1] - len(lengths) + 1, 0), limit
        )

        assert suffix_array.tolist() == [start for _, start in suffixes]
        prefix_lengths = [
            len(commonprefix([a, b])) for (a, _), (b, _) in pairwise(suffixes)
        ]
        assert lcp_array.tolist() == [
            0,
            *(min(length, limit) for length in prefix_lengths),
        ]
