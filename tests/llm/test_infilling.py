"""Tests that fill-in-the-middle examples match a string-slicing reference and are reversible."""

import re
from hashlib import sha256
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from mintlake.llm.code_points import MultibyteIndex
from mintlake.llm.infilling import InfillingConfig, fill_in_middle, restore_text
from mintlake.llm.queries import infilling_examples
from tests.llm.support import EDGE_CASE_TEXTS, make_dataframe, sort_rows
from tests.support import physical_plan, sample_dir, values

COLUMNS = ("doc_id", "n_units", "form", "prefix_chars", "middle_chars", "output")


def expected_infilling_row(doc_id, text, config):
    units = (
        re.findall(r"[^\n]*\n|[^\n]+", text) if config.unit == "line" else list(text)
    )
    digest = sha256(
        f"{config.seed}:{'' if doc_id is None else doc_id}".encode()
    ).hexdigest()
    draws = [int(digest[8 * n : 8 * n + 8], 16) for n in range(4)]
    has_marker = any(marker in text for marker in config.markers)
    if not text or has_marker or draws[2] % 100 >= config.percent:
        return doc_id, len(units), "plain", None, None, text
    start, end = sorted(draw % (len(units) + 1) for draw in draws[:2])
    prefix, middle, suffix = map(
        "".join, (units[:start], units[start:end], units[end:])
    )
    context = [config.prefix + prefix, config.suffix + suffix]
    form = "psm"
    if draws[3] % 100 < config.suffix_first_percent:
        context, form = context[::-1], "spm"
    output = "".join([*context, config.middle, middle])
    return doc_id, len(units), form, len(prefix), len(middle), output


@pytest.mark.parametrize(
    "infilling",
    [
        InfillingConfig(),
        InfillingConfig("char"),
        InfillingConfig("char", 60, 10, 3, "«pre»", "«suf»", "«mid»"),
    ],
    ids=["lines", "characters", "other markers"],
)
def test_examples_match_reference_and_round_trip(spark, infilling):
    rng = Random(1)
    alphabet = ["a", "\n", "\r\n", "é", "漢", "😀", " ", "<", "P>", "S", ">"]
    texts = ["".join(rng.choices(alphabet, k=rng.randint(0, 30))) for _ in range(600)]
    texts += [
        *EDGE_CASE_TEXTS,
        "\n",
        "\n\n",
        "a<M>b",
        "«mid»",
        "zwölf 😀 lines\n" * 400_000,
    ]
    rows = [
        *enumerate(texts, -20),
        (None, "a\nb\nc"),
        (2**63 - 1, "a\nb"),
        (2**63 - 1, "a\nb"),
    ]

    result = fill_in_middle(make_dataframe(spark, rows), infilling)

    restored = result.withColumn(
        "back", restore_text(F.col("output"), F.col("form"), infilling)
    )
    expected = [
        (*expected_infilling_row(n, text or "", infilling), text or "")
        for n, text in rows
    ]
    assert {row[2] for row in expected} == {"plain", "psm", "spm"}
    assert values(restored, *COLUMNS, "back") == sort_rows(expected)


def test_invalid_utf8_is_replaced(spark):
    # The second byte is intentionally invalid UTF-8.
    docs = spark.sql("SELECT 1L AS doc_id, CAST(X'61C362' AS string) AS text")

    result = fill_in_middle(docs, InfillingConfig("char", percent=0))

    assert values(result.drop("text"), "n_units", "output") == [(3, "a�b")]


@pytest.mark.parametrize("text", ["", "plain ASCII", "é", "a😀漢éb\x7f\x80߿ࠀ￿😀"])
def test_index_stores_only_multibyte_characters_and_converts_all_offsets(text):
    index = MultibyteIndex(np.frombuffer(text.encode(), np.uint8))
    char_offsets = np.arange(len(text) + 1)
    byte_offsets = np.array([len(text[:offset].encode()) for offset in char_offsets])

    assert len(index.byte_starts) == sum(not character.isascii() for character in text)
    assert list(index.to_bytes(char_offsets)) == list(byte_offsets)
    assert list(index.to_points(byte_offsets)) == list(char_offsets)


@pytest.mark.parametrize(
    "setting",
    [
        {"unit": "word"},
        {"prefix": ""},
        {"prefix": "<S>"},
        {"prefix": "##"},
        {"middle": ">x"},
    ],
)
def test_rejects_irreversible_config(setting):
    with pytest.raises(ValueError):
        InfillingConfig(**setting)


def test_plan_has_one_udf_evaluation_and_no_shuffle(spark):
    plan = physical_plan(infilling_examples(spark, sample_dir("sf0.001")))

    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan
