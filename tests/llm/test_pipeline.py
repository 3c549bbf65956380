"""Tests for the corpus pipeline. The texts and the secret token they contain are synthetic."""

import os
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from mintlake.llm.corpus import TABLES, read_table
from mintlake.llm.packing import assemble_sequences
from mintlake.llm.tokens import DEFAULT_TOKENIZER
from mintlake.scratch import materialize
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_dataframe,
    generate_sentence,
    write_corpus,
)
from tests.support import assert_same_rows, values


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    clean, duplicated, benchmark_text, prefix, trimmed = (
        generate_sentence(Random(seed), 300) for seed in range(5)
    )
    texts = [
        clean,
        "buy$$$ now### " * 30,
        duplicated,
        f"Home | Shop | Help\n{duplicated}",
        f"{generate_sentence(Random(9), 900)} {benchmark_text}",
        f"{prefix} token = madeup-0123 ends.",
        f"{trimmed}\nAll rights reserved.",
        None,
    ]
    rows = [(n, text, "en", "web", len(text or "")) for n, text in enumerate(texts)]
    data_dir = write_corpus(
        tmp_path, documents=[*rows, rows[0]], benchmark=[(1, benchmark_text)]
    )

    docs = read_table(spark, data_dir, "documents")
    doc_ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, data_dir))
        assert dict(docs.dtypes) == TABLES["documents"]
        doc_ids_by_stage.append(values(docs, "doc_id"))

    assert doc_ids_by_stage == [
        [0, 0, 2, 3, 4, 5, 6],
        [0, 2, 4, 5, 6],
        [0, 2, 5, 6],
        [0, 2, 5, 6],
    ]
    expected_texts = [clean, duplicated, f"{prefix} token = [REDACTED] ends.", trimmed]
    assert values(docs, "text", "n_chars") == sorted(
        (text, len(text)) for text in expected_texts
    )
    packed = corpus_pipeline.pack_sequences(spark, docs, data_dir)
    result = corpus_pipeline.run(spark, data_dir)
    assert_same_rows(result, packed)
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
    ids = np.frombuffer(b"".join(values(assemble_sequences(result), "ids")), "<u4")
    tokenized_docs = np.split(ids, np.flatnonzero(ids == 0) + 1)[:-1]
    assert sorted(
        tokenizer.decode(tokens[:-1].tolist()) for tokens in tokenized_docs
    ) == sorted(expected_texts)


@pytest.mark.parametrize(
    ("position", "kept"),
    [
        (0, [8]),
        (1, [0, 3, 4, 5, 6, 7, 8]),
        *((n, [None, *range(9)]) for n in (2, 3, 4)),
    ],
)
def test_stage_handles_edge_case_rows_and_extra_columns(
    spark, tmp_path, position, kept
):
    texts = [*EDGE_CASE_TEXTS, generate_sentence(Random(1), 100_000)]
    docs = make_dataframe(spark, [*enumerate(texts), ()] * 2).withColumns(
        dict.fromkeys(
            ["kept", "clean_text", "id_hash", "contaminated", "spans", "ids"], F.lit(1)
        )
    )
    _, stage = corpus_pipeline.STAGES[position]

    assert set(values(stage(spark, docs, write_corpus(tmp_path)), "doc_id")) == set(
        kept
    )


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).collect() == []
