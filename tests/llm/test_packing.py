"""Tests for tokenization and sequence packing: token IDs, offsets, utilization and bin assignment."""

import os
from collections import Counter, defaultdict
from pathlib import Path
from random import Random
from zlib import crc32

import numpy as np
import pytest
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from mintlake.llm.packing import (
    assemble_sequences,
    pack_pieces,
    assign_bins_by_sum_of_squares,
)
from mintlake.llm.queries import packed_sequences
from mintlake.llm.tokens import DEFAULT_TOKENIZER, tokenize_into_pieces
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_dataframe,
    sort_rows,
    generate_sentence,
    read_sample_rows,
)
from tests.support import as_dicts, sample_dir, values

PIECE_COLUMNS = ("doc_id", "piece", "start", "length")


def tokenizer_path(name=DEFAULT_TOKENIZER):
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def expected_pieces(rows, max_length, tokenizer_name=DEFAULT_TOKENIZER):
    tokenizer = Tokenizer.from_file(tokenizer_path(tokenizer_name))
    tokenizer.encode_special_tokens = True
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        ends = sorted(range(len(ids), 0, -max_length))
        for piece, (start, end) in enumerate(zip([0, *ends], ends)):
            yield doc_id, piece, start, end - start, np.array(
                ids[start:end], "<u4"
            ).tobytes()


def get_sequence_lengths(packed):
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in values(
        packed, "sequence_id", "offset", "length"
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    return list(sequence_lengths.values())


@pytest.mark.parametrize("name", [DEFAULT_TOKENIZER, "word_bpe_49k.json"])
def test_pieces_match_full_text_tokenization(spark, name):
    rng = Random(1)
    fragments = [
        *"  \n\n\t\r.,'!aZ19é漢😀\x85\x1c",
        "'s",
        "'ll",
        "the",
        "<|endoftext|>",
    ]
    fragments += [
        "\N{NO-BREAK SPACE}",
        "\N{EM SPACE}",
        "\N{IDEOGRAPHIC SPACE}",
        "\N{OGHAM SPACE MARK}",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(2_000)]
    rows = [
        *enumerate([*texts, *EDGE_CASE_TEXTS, generate_sentence(rng, 20_000)]),
        (0, texts[0]),
        (None, "a"),
    ]

    pieces = tokenize_into_pieces(
        make_dataframe(spark, rows), tokenizer_path(name), max_length=16
    )

    assert values(pieces, *PIECE_COLUMNS, "ids") == sort_rows(
        expected_pieces(rows, 16, name)
    )


def test_sample_packing_is_near_optimal(spark):
    expected = expected_pieces(read_sample_rows("documents", "doc_id", "text"), 2_048)

    packed = as_dicts(packed_sequences(spark, sample_dir("sf0.01")))

    assert values(packed, *PIECE_COLUMNS, "ids_crc32") == sort_rows(
        (*p, crc32(i)) for *p, i in expected
    )
    sequence_lengths = get_sequence_lengths(packed)
    assert max(sequence_lengths) <= 2_048
    assert len(sequence_lengths) < 1.01 * sum(sequence_lengths) / 2_048


def test_each_bin_assignment_minimizes_sum_of_squares():
    rng, capacity, gaps = Random(2), 20, []
    lengths = [rng.randint(1, capacity) for _ in range(300)]

    def compute_placement_cost(bin_index, length):
        new_gaps = [
            gap - length * (i == bin_index) for i, gap in enumerate([*gaps, capacity])
        ]
        return sum(
            count**2 for gap, count in Counter(new_gaps).items() if 0 < gap < capacity
        )

    for length, bin_index in zip(
        lengths, assign_bins_by_sum_of_squares(lengths, capacity)
    ):
        feasible_bins = [i for i, gap in enumerate([*gaps, capacity]) if gap >= length]
        assert bin_index in feasible_bins
        assert compute_placement_cost(bin_index, length) == min(
            compute_placement_cost(n, length) for n in feasible_bins
        )
        gaps += [capacity] * (bin_index == len(gaps))
        gaps[bin_index] -= length


def test_duplicate_rows_in_different_shards_get_separate_sequences(spark):
    pieces = spark.range(400).selectExpr("1L AS doc_id", "0 AS piece", "5L AS length")

    packed = as_dicts(pack_pieces(pieces, capacity=10, shard_size=50))

    assert len({row["sequence_id"] >> 32 for row in packed}) == 9
    sequence_lengths = get_sequence_lengths(packed)
    assert (
        sum(sequence_lengths) == 2_000
        and max(sequence_lengths) == 10
        and len(sequence_lengths) <= 205
    )


def test_assembled_sequences_unpack_to_original_pieces(spark):
    rows = [(n, generate_sentence(Random(n), n)) for n in range(30)]
    packed = pack_pieces(
        tokenize_into_pieces(make_dataframe(spark, rows), max_length=32), capacity=32
    )

    unpacked = [
        (doc_id, piece.tobytes())
        for row in as_dicts(assemble_sequences(packed))
        for doc_id, piece in zip(
            row["doc_ids"],
            np.split(np.frombuffer(row["ids"], "<u4"), np.cumsum(row["lengths"])),
        )
    ]

    assert sorted(unpacked) == sorted(
        (piece[0], piece[-1]) for piece in expected_pieces(rows, 32)
    )


def test_piece_exceeding_capacity_raises(spark):
    pieces = spark.range(1).selectExpr("id AS doc_id", "0 AS piece", "11 AS length")

    with pytest.raises(PythonException, match="from 1 to 10"):
        pack_pieces(pieces, capacity=10).collect()
