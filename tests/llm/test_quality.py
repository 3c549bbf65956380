"""Tests for line rules, document filtering and quality metrics against reference implementations."""

import re
from random import Random

import pytest

from mintlake.llm.quality import NOTICE_STEMS, NOTICE_PATTERNS, clean_documents
from mintlake.llm.queries import quality_verdicts
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_dataframe,
    generate_sentence,
    read_sample_rows,
    words,
    write_corpus,
)
from tests.support import as_dicts, physical_plan, sample_dir, values

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
COOKIE_NOTICE = (
    "We use cookies to give you the best experience on our website and to show you what matters "
    "most. If you go on from here, we will assume that you are happy now."
)


def compute_quality_metrics(text):
    tokens = words(text)
    lines = (text or "").split("\n")
    starts_by_ngram = {}
    for start in range(len(tokens) - 4):
        starts_by_ngram.setdefault(" ".join(tokens[start : start + 5]), []).append(
            start
        )
    repeated_positions = {
        s + n
        for starts in starts_by_ngram.values()
        if len(starts) > 1
        for s in starts
        for n in range(5)
    }
    return (
        len(tokens),
        sum(map(len, tokens)),
        sum(character in "#*$%&|<>" for character in text or ""),
        sum(bool(words(line)) and line in lines[:i] for i, line in enumerate(lines)),
        len(repeated_positions),
        len(tokens) < 10 or 100 * len(repeated_positions) > 20 * len(tokens),
    )


def test_metrics_match_reference_implementation(spark, tmp_path):
    texts = [
        text for (text,) in read_sample_rows("documents", "text")
    ] + EDGE_CASE_TEXTS
    texts += ["a " * 6, "a\n \na\n \na\r\n", generate_sentence(Random(1), 200_000)]

    result = quality_verdicts(spark, write_corpus(tmp_path, documents=enumerate(texts)))

    assert values(result, "doc_id", *METRIC_COLUMNS) == [
        (n, *compute_quality_metrics(t)) for n, t in enumerate(texts)
    ]
    assert result.filter("kept IS NULL OR (base_failed AND kept)").isEmpty()


def test_removed_lines_report_first_violated_rule(spark):
    expected_removals = {
        "Home | Products | About us | Contact": "navigation",
        "Start > Garden > Tools": "navigation",
        "© 2020 Example Ltd.": "boilerplate",
        "This site uses cookies. Read our Privacy Policy.": "boilerplate",
        "Alle Rechte vorbehalten.": "boilerplate",
        "Nous utilisons des cookies. Lisez notre Politique de confidentialité.": "boilerplate",
        "TODOS LOS DERECHOS RESERVADOS.": "boilerplate",
        **{
            COOKIE_NOTICE * n + " Ok." * n_suffixes: "boilerplate"
            for n in (1, 30)
            for n_suffixes in (0, 1)
        },
        "BUY!! THIS!! THING!! NOW.": "overpunctuated",
        "cheap$$$ pills### here.": "overpunctuated",
        "a line that just stops": "unpunctuated",
    }
    valid_lines = [
        "An ordinary sentence.",
        "",
        "  ",
        'They asked, "Is it?"',
        "A sentence ends here. The rest trails off",
        "The shell pipes one command into the next with |, as the manual explains at length.",
        "We found that x > 5.",
        "We need the following:",
        "这是一个句子。",
        f"The privacy policy was discussed at length, {'and then again, ' * 10}until dusk.",
    ]
    text = "\n".join([*valid_lines[:3], *expected_removals, *valid_lines[3:]])

    (row,) = as_dicts(clean_documents(make_dataframe(spark, [(1, text)])))

    assert {
        entry["line"]: entry["rule"] for entry in row["removed_lines"]
    } == expected_removals
    assert row["clean_text"] == "\n".join(valid_lines)
    assert row["lost_chars"] == len("".join(expected_removals).replace(" ", ""))


def test_line_rules_match_reference_implementation(spark):
    rng = Random(2)
    fragments = [
        "word",
        "a longer stretch of words",
        "ends.",
        "asks?",
        "as:",
        "|",
        ">",
        "7",
        "$$",
        "©",
    ]
    fragments += ["Privacy policy", "aviso legal", "website"]
    lines = {
        " ".join(rng.choices(fragments, k=rng.randint(1, 12))) for _ in range(3_000)
    }

    def find_violated_rule(line):
        tokens = line.lower().split()
        n_arrows = sum(
            a == ">" and not b.isdigit() for a, b in zip(tokens[1:], tokens[2:])
        )
        n_separators = tokens.count("|") + n_arrows
        has_notice = "©" in line or any(
            re.search(pattern, line.lower()) for pattern in NOTICE_PATTERNS
        )
        if n_separators and 25 * (n_separators + 1) >= len(line):
            return "navigation"
        n_notice_words = sum(word.startswith(("©", *NOTICE_STEMS)) for word in tokens)
        if has_notice and 100 * n_notice_words >= 8 * len(tokens):
            return "boilerplate"
        if 25 * tokens.count("$$") >= len(line):
            return "overpunctuated"
        return (
            None
            if line[-1] == ":" or any(w[-1] in ".?" for w in tokens)
            else "unpunctuated"
        )

    (row,) = as_dicts(clean_documents(make_dataframe(spark, [(1, "\n".join(lines))])))

    removed = {entry["line"]: entry["rule"] for entry in row["removed_lines"]}
    assert removed == {
        line: find_violated_rule(line) for line in lines if find_violated_rule(line)
    }
    assert len(set(map(find_violated_rule, lines))) == 5


@pytest.mark.parametrize(("lost", "is_kept"), [(0, True), (11, True), (12, False)])
def test_document_is_kept_when_at_most_half_is_removed(spark, lost, is_kept):
    docs = make_dataframe(spark, [(1, f"a b c d e f g h i j.\n{'x' * lost}")] * 2)

    assert values(clean_documents(docs), "kept") == [is_kept] * 2


def test_verdicts_match_quality_labels(spark):
    labels = dict(read_sample_rows("labels", "doc_id", "quality"))
    verdicts = quality_verdicts(spark, sample_dir("sf0.01")).filter("NOT base_failed")

    is_correct = [
        kept == labels[n]
        for n, kept in values(verdicts, "doc_id", "kept")
        if n in labels
    ]

    assert sum(is_correct) >= 0.99 * len(is_correct) > 300


def test_filtering_avoids_shuffle_and_evaluates_rules_once(spark):
    plan = physical_plan(quality_verdicts(spark, sample_dir("sf0.001")).filter("kept"))

    assert "Exchange" not in plan
    assert plan.count("ArrowEvalPython") == plan.count("lorem ipsum") == 1
