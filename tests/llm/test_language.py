"""Tests for language identification: held-out accuracy, calibration and training data selection."""

from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from mintlake.llm.corpus import read_table
from mintlake.llm.language import (
    LanguageModel,
    TrainingConfig,
    identify_languages,
    train_language_model,
)
from mintlake.llm.queries import language_predictions
from tests.llm.support import make_dataframe, read_sample_rows, write_corpus
from tests.support import as_dicts, assert_same_rows, sample_dir, values


def is_held_out(doc_id):
    return crc32(str(doc_id).encode()) % 4 == 2


def test_held_out_accuracy(spark):
    labels = dict(read_sample_rows("documents", "doc_id", "lang"))

    result = as_dicts(language_predictions(spark, sample_dir("sf0.01")))

    assert values(result, "doc_id", "held_out") == [
        (n, is_held_out(n)) for n in sorted(labels)
    ]
    assert all(0 <= row["score"] <= 1 for row in result)
    assert (
        np.mean(
            [r["lang_pred"] == labels[r["doc_id"]] for r in result if r["held_out"]]
        )
        > 0.98
    )


def test_scores_are_calibrated_and_rejection_improves_accuracy(spark):
    docs = read_table(spark, sample_dir("sf0.01"), "documents")
    model = train_language_model(docs.filter("doc_id % 2 = 0"))
    held_out = [
        row[1:]
        for row in read_sample_rows("documents", "doc_id", "text", "lang")
        if row[0] % 2
    ]
    snippets = [
        (text[len(text) // 2 :][:n], lang)
        for text, lang in held_out
        for n in (8, 20, 60, 200)
    ]

    predicted, scores, rejected = map(
        np.array, zip(*(model.predict(text) for text, _ in snippets))
    )

    is_correct = predicted == [lang for _, lang in snippets]
    assert scores.mean() == pytest.approx(is_correct.mean(), abs=0.02)
    assert is_correct[~rejected].mean() > 0.985 > is_correct[rejected].mean()
    assert 0 < rejected.mean() < 0.25
    assert model.predict("Совсем другой язык")[2]


def test_held_out_rows_are_excluded_from_training(spark, tmp_path):
    rows = read_sample_rows("documents", "doc_id", "text", "lang", scale="sf0.001")
    relabelled = [
        (n, text, "xx" if is_held_out(n) else lang, "elsewhere")
        for n, text, lang in rows
    ]

    assert_same_rows(
        language_predictions(spark, write_corpus(tmp_path, documents=relabelled[::-1])),
        language_predictions(spark, sample_dir("sf0.001")),
    )


def test_prediction_uses_full_text_and_is_undetermined_without_letters(spark):
    labelled = [
        (n, f"{word} " * n, word) for n in range(3, 20) for word in ("aaba", "zzyz")
    ]
    invalid = [(50, None, "none"), (51, "123", "digits"), (52, "qqq", None)]
    model = train_language_model(
        make_dataframe(spark, [*labelled, *labelled[:1] * 100, *invalid])
    )
    texts = [None, "", "12 + 3 😀", "aaba " * 20_000 + "zzyz " * 60_000, "AABA", "AABA"]

    result = identify_languages(make_dataframe(spark, enumerate(texts)), model)

    assert model.languages == ["aaba", "zzyz"]
    expected = ["und", "und", "und", "zzyz", "aaba", "aaba"]
    assert values(result, "doc_id", "lang_pred") == list(enumerate(expected))
    assert (
        values(result.filter("lang_pred = 'und'"), "score", "rejected")
        == [(0, True)] * 3
    )


def test_small_training_sample_includes_rare_language(spark):
    word = F.when(F.col("id") < 10, "rare").otherwise("usual")
    docs = spark.range(5_000).select(
        F.concat(word, "id").alias("text"), word.alias("lang")
    )

    assert train_language_model(docs, TrainingConfig(max_documents=20)).languages == [
        "rare",
        "usual",
    ]


def test_model_without_training_examples_predicts_undetermined(spark):
    docs = make_dataframe(spark, [(1, "Some text.")])

    assert values(
        identify_languages(docs, train_language_model(docs)), "lang_pred"
    ) == ["und"]


def test_duplicates_do_not_change_the_model(spark):
    word = F.when(F.col("id") < 20, "aaba").otherwise("zzyz")
    docs = spark.range(520).select(
        F.concat(word, "id").alias("text"), word.alias("lang")
    )
    duplicates = docs.filter("text < 'b' OR text = 'zzyz20'").withColumn(
        "n", F.expr("explode(sequence(1, 5000))")
    )

    baseline, with_duplicates = (
        train_language_model(df, TrainingConfig(max_documents=60))
        for df in (docs, docs.union(duplicates.drop("n")))
    )

    assert baseline.languages == with_duplicates.languages == ["aaba", "zzyz"]
    assert all(
        map(np.array_equal, vars(baseline).values(), vars(with_duplicates).values())
    )


def test_training_uses_full_text_of_sampled_documents(spark):
    rare_chars = [chr(0x4E00 + n) for n in range(200)]
    long_text = "".join(f"{'aaba ' * 100}{character} " for character in rare_chars)

    model = train_language_model(
        make_dataframe(spark, [(1, long_text, "a"), (2, "zzyz " * 20_000, "z")])
    )

    def has_embedding(character):
        return model.embeddings[(ord(character) * 0x9E3779B1 % 2**32) >> 16].any()

    assert all(map(has_embedding, rare_chars)) and not has_embedding("ж")


@pytest.mark.parametrize(
    "text", ["a", "Straße 😀 x", "long enough for three steps " * 700], ids=len
)
def test_prediction_matches_softmax_over_mean_subword_embedding(text):
    rng = np.random.default_rng(1)
    padded = f" {text.lower()} "
    embeddings = []
    model = LanguageModel(
        list("abc"), rng.normal(size=(64, 4)), rng.normal(size=(4, 3)), 2, 0.1
    )
    for start in range(len(padded)):
        subword_hash = 0
        for character in padded[start : start + 4]:
            subword_hash = (subword_hash ^ ord(character)) * 0x9E3779B1 % 2**32
            embeddings.append(model.embeddings[subword_hash * 64 >> 32])

    exp_logits = np.exp(
        2 * len(text) ** 0.1 * np.mean(embeddings, axis=0) @ model.weights
    )

    assert model.predict(text)[:2] == (
        "abc"[exp_logits.argmax()],
        pytest.approx(exp_logits.max() / exp_logits.sum()),
    )
