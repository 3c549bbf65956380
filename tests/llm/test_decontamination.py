"""Tests for benchmark decontamination. The questions are synthetic."""

import re
from random import Random

import pytest

from mintlake.llm import decontamination
from mintlake.llm.corpus import read_table
from mintlake.llm.decontamination import (
    MatchConfig,
    flag_contamination,
    match_templates,
)
from mintlake.llm.queries import benchmark_leaks
from mintlake.scratch import materialize
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_dataframe,
    sort_rows,
    generate_sentence,
    read_sample_rows,
    count_shuffled_rows,
    write_corpus,
)
from tests.support import as_dicts, physical_plan, sample_dir, values

QUESTION_TEMPLATE = "{} walks {} {} to the mill with {}, and {} then carries {} sacks for {} more {} to {}."
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(
    "Tom", 5, "miles", "Ann", "Tom", 12, 5, "miles", "Ann"
)
ARITHMETIC_TEMPLATE = "add {} and {} then take away {} and multiply that by {} before you compare {} with {}"
RESULT_COLUMNS = ("doc_id", "n_items", "first_item_id", "reparameterised")
ANY_WINDOW_MATCHING = MatchConfig(min_percent=0)


def test_sample_documents_are_flagged_iff_they_contain_a_benchmark_item(spark):
    def normalize(text):
        return " ".join(re.findall(r"\w+", text.lower()))

    items = [normalize(text) for (text,) in read_sample_rows("benchmark", "text")]
    texts = {
        n: normalize(text)
        for n, text in read_sample_rows("documents", "doc_id", "text")
    }
    expected = sorted(
        (n, any(item in text for item in items)) for n, text in texts.items()
    )

    result = benchmark_leaks(spark, sample_dir("sf0.01"))

    assert any(is_contaminated for _, is_contaminated in expected)
    assert values(result, "doc_id", "contaminated") == expected


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20], ids=["shuffled", "broadcast"])
def test_substitutions_are_flagged_only_when_consistent(spark, broadcast_bytes):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    filler = generate_sentence(Random(1), 30_000)
    expected_flags = {
        f"{filler} {ORIGINAL_QUESTION} {filler}": (True, False),
        ORIGINAL_QUESTION.upper(): (True, False),
        ORIGINAL_QUESTION.lower().replace(" ", "\n* "): (True, False),
        QUESTION_TEMPLATE.format(
            "Éva", "2.5", "km", "Li", "Éva", "nine", "2.5", "km", "Li"
        ): (True, True),
        QUESTION_TEMPLATE.format("Ann", 7, "km", "Tom", "Ann", 7, 7, "km", "Tom"): (
            True,
            True,
        ),
        QUESTION_TEMPLATE.format("Eva", 3, "km", "Li", "Bo", 4, 3, "km", "Li"): (
            False,
            False,
        ),
        QUESTION_TEMPLATE.format("Eva", 3, "km", "Eva", "Eva", 4, 3, "km", "Eva"): (
            False,
            False,
        ),
        QUESTION_TEMPLATE.format("Eva", 3, "km", "Li", "Eva", 4, 8, "km", "Li"): (
            False,
            False,
        ),
        QUESTION_TEMPLATE.format("Eva", 3, "km", "Li", "Eva", 4, 3, "kg", "Li"): (
            False,
            False,
        ),
        " ".join(ORIGINAL_QUESTION.split()[:10]): (True, False),
        " ".join(ORIGINAL_QUESTION.split()[:9]): (False, False),
        **dict.fromkeys(EDGE_CASE_TEXTS, (False, False)),
    }
    rows = [
        *enumerate(expected_flags),
        (1, ORIGINAL_QUESTION.upper()),
        (1, ""),
        (None, ORIGINAL_QUESTION.upper()),
    ]
    benchmark = make_dataframe(
        spark,
        [(1, ORIGINAL_QUESTION), (1, ORIGINAL_QUESTION), (2, None), (3, "")],
        "benchmark",
    )

    result = flag_contamination(
        make_dataframe(spark, rows), benchmark, ANY_WINDOW_MATCHING, broadcast_bytes
    )

    expected = sort_rows((doc_id, *expected_flags[text]) for doc_id, text in rows)
    assert values(result, "doc_id", "contaminated", "reparameterised") == expected


def test_short_items_and_consecutive_placeholders(spark):
    items = [
        "what is the square root of 81",
        "too short to tell",
        "1 2 3 4 5 6 7 8 9 10 11 12",
    ]
    texts = [
        "So, what is the square root of 49?",
        "what is the square root",
        *items[1:],
    ]
    texts.append("5 8 13 21 34 55 89 144 233 377 610 987")
    benchmark = make_dataframe(spark, zip([None, 1, 2], items), "benchmark")

    result = flag_contamination(
        make_dataframe(spark, enumerate(texts)), benchmark
    ).where("contaminated")

    assert values(result, "doc_id", "first_item_id", "n_items") == [
        (0, None, 1),
        (2, 1, 1),
        (3, 2, 1),
    ]


def test_all_item_lengths_match_and_codegen_stays_under_jit_limit(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    items = [
        (length, generate_sentence(Random(length), length)) for length in range(6, 11)
    ]
    complete = [(length, f"so {item}") for length, item in items]
    truncated = [(-length, item.rpartition(" ")[0] + " so") for length, item in items]

    matches = match_templates(
        make_dataframe(spark, complete + truncated),
        make_dataframe(spark, items, "benchmark"),
    )

    expected = [(length, length, 1, length + 1) for length, _ in items]
    assert values(matches, "doc_id", "item_id", "start", "end") == sorted(expected * 2)
    codegen = spark._jvm.PythonSQLUtils.explainString(
        matches._jdf.queryExecution(), "codegen"
    )
    assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", codegen))) < 8_000


def test_common_phrase_is_matched_once_without_python_udfs(spark):
    phrase = "read the passage below with great care and then pick the best answer"
    items = [(n, f"{phrase} {generate_sentence(Random(n), 12)}") for n in range(50)]
    docs = make_dataframe(spark, [(1, f"now {phrase}")])

    matches = match_templates(docs, make_dataframe(spark, items, "benchmark"))

    assert (
        values(as_dicts(matches), "item_id", "start", "end", "n_windows")
        == [(0, 1, 14, 4)] * 2
    )
    assert not re.search(
        "Python|Pandas|InArrow|Cartesian|NestedLoop", physical_plan(matches)
    )


def test_clean_documents_are_not_shuffled_even_for_a_large_benchmark(spark, tmp_path):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    texts = [
        ORIGINAL_QUESTION,
        *(generate_sentence(Random(n), 100) for n in range(200)),
    ]
    data_dir = write_corpus(
        tmp_path, documents=enumerate(texts), benchmark=[(7, ORIGINAL_QUESTION)]
    )
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )

    matches = match_templates(docs, benchmark, broadcast_bytes=0)
    flagged = flag_contamination(docs, benchmark, broadcast_bytes=0)

    assert {(row.doc_id, row.item_id) for row in matches.collect()} == {(0, 7)}
    assert sorted(
        (row.doc_id, row.text, row.contaminated) for row in flagged.collect()
    ) == [(n, text, n == 0) for n, text in enumerate(texts)]
    assert 0 < count_shuffled_rows(matches) < 100
    assert 0 < count_shuffled_rows(flagged) < 10


def test_document_scan_uses_codegen_and_shuffles_only_benchmark_windows(
    spark, tmp_path
):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    item = " ".join(ORIGINAL_QUESTION.split()[:12])
    texts = [item, *(generate_sentence(Random(n), 100) for n in range(200))]
    data_dir = write_corpus(tmp_path, documents=enumerate(texts), benchmark=[(7, item)])
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    benchmark_windows = materialize(
        decontamination._benchmark_windows(benchmark, MatchConfig())
    )

    for use_broadcast in (True, False):
        signatures = decontamination._compute_signatures(
            docs, benchmark_windows, [6, 7, 8, 9, 10], use_broadcast
        )

        assert [row.doc_id for row in signatures.collect()] == [0]
        assert 0 < count_shuffled_rows(signatures) < 100
        assert not re.search(
            "Python|Pandas|InArrow|Cartesian|NestedLoop", physical_plan(signatures)
        )
        codegen = spark._jvm.PythonSQLUtils.explainString(
            signatures._jdf.queryExecution(), "codegen"
        )
        assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", codegen))) < 8_000


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20], ids=["shuffled", "broadcast"])
def test_distinguishes_items_with_the_same_template(spark, broadcast_bytes):
    items = [ARITHMETIC_TEMPLATE.format(*range(6 * n, 6 * n + 6)) for n in range(50)]
    excerpt = " ".join(items[21].split()[2:14])
    texts = [
        items[37],
        ". ".join(items),
        ARITHMETIC_TEMPLATE.format(*range(900, 906)),
        excerpt,
        f"so {items[37]}",
    ]
    docs = make_dataframe(spark, enumerate(texts))
    benchmark = make_dataframe(spark, enumerate(items), "benchmark")

    result = flag_contamination(docs, benchmark, ANY_WINDOW_MATCHING, broadcast_bytes)

    assert values(result, *RESULT_COLUMNS, "n_windows") == [
        (0, 1, 37, False, 10),
        (1, 50, 0, False, 500),
        (2, 50, 0, True, 10),
        (3, 1, 21, False, 3),
        (4, 1, 37, False, 10),
    ]


def test_item_matches_when_others_with_the_same_template_repeat_values(spark):
    item_operands = [(1, 2, 3, 4, 5, 5), (6, 6, 7, 8, 9, 10), (11, 12, 13, 14, 15, 16)]
    items = [ARITHMETIC_TEMPLATE.format(*operands) for operands in item_operands]
    texts = [*items, ARITHMETIC_TEMPLATE.format(*range(21, 27)), items[2].title()]
    docs = make_dataframe(spark, enumerate(texts))
    benchmark = make_dataframe(spark, enumerate(items), "benchmark")

    result = flag_contamination(docs, benchmark).where("contaminated")

    verbatim = [(n, 1, n, False) for n in range(3)]
    assert values(result, *RESULT_COLUMNS) == [
        *verbatim,
        (3, 1, 2, True),
        (4, 1, 2, False),
    ]


def test_common_phrase_matches_all_its_items_unless_a_longer_match_exists(spark):
    phrase = "read the passage below with great care and then pick the best answer"
    items = [
        *(f"{phrase} {n * 'x'}y {generate_sentence(Random(n), 12)}" for n in range(5)),
        phrase,
    ]
    docs = make_dataframe(spark, [(1, f"now {phrase}"), (2, items[3])])
    benchmark = make_dataframe(spark, enumerate(items), "benchmark")

    result = flag_contamination(docs, benchmark, ANY_WINDOW_MATCHING)
    (match,) = (
        match_templates(docs, benchmark, ANY_WINDOW_MATCHING)
        .where("doc_id = 1 AND is_verbatim")
        .collect()
    )

    assert values(result, *RESULT_COLUMNS) == [(1, 6, 0, False), (2, 2, 3, False)]
    assert match.item_ids == list(range(6))


def test_short_item_with_many_numbers_and_units_is_matched_by_template(spark):
    template = "Convert {} {} per {} to {} per {}."
    items = [
        template.format(5, "miles", "hour", "km", "second"),
        "Is 3 km more than 3 miles or 4?",
    ]
    texts = [
        template.format(7, "miles", "hour", "km", "second"),
        items[0].title(),
        "Is 8 km more than 8 miles or 9?",
        "Is 8 km more than 7 miles or 9?",
    ]
    docs = make_dataframe(spark, enumerate(texts))
    benchmark = make_dataframe(spark, enumerate(items), "benchmark")

    result = flag_contamination(docs, benchmark).where("contaminated")

    assert values(result, *RESULT_COLUMNS) == [
        (0, 1, 0, True),
        (1, 1, 0, False),
        (2, 1, 1, True),
    ]


def test_multiword_values_short_items_and_common_phrases(spark):
    apples_template = "{} has {} apples and gives 5 to {}. How many are left?"
    train_template = (
        "A train covers {} km before noon and then rests at the station for a while."
    )
    common_phrase = "Which of the following statements is true about the process of"
    long_item = generate_sentence(Random(1), 200)
    items = [
        apples_template.format("Anna", 12, "Ben"),
        train_template.format(120),
        "Who wrote the Iliad?",
        long_item,
    ]
    items.append(f"{common_phrase} photosynthesis in green plants?")
    expected_flags = {
        apples_template.format("Anna", "twenty-five", "Ben"): True,
        apples_template.format("Mary Ann", "one hundred and two", "Jean-Luc Roy"): True,
        train_template.format("two hundred"): True,
        "A quiz: WHO WROTE THE ILIAD?": True,
        "Who wrote the Aeneid?": False,
        f"{common_phrase} filing a tax return?": False,
        " ".join(long_item.split()[50:70]): True,
        " ".join(long_item.split()[50:69]): False,
    }

    result = flag_contamination(
        make_dataframe(spark, enumerate(expected_flags)),
        make_dataframe(spark, enumerate(items), "benchmark"),
    )

    assert dict(values(result, "text", "contaminated")) == expected_flags


def test_contamination_flags_match_sliding_window_brute_force(spark):
    rng, config = Random(3), MatchConfig(window=6)
    slot_types = dict.fromkeys(["Ann", "Bo Li", "Cy"], "name") | dict.fromkeys(
        ["km", "kg"], "unit"
    )
    slot_types |= dict.fromkeys(["3", "twenty-five", "two hundred"], "number")

    def generate_tokens(n_tokens):
        return rng.choices([*slot_types, *"abcdefhijkn"], k=n_tokens)

    def perturb(item):
        replacements = {
            v: rng.choice([w for w in slot_types if slot_types[w] == slot_types[v]])
            for v in slot_types
        }
        return [
            replacements.get(t, t) if rng.random() < 0.93 else generate_tokens(1)[0]
            for t in item
        ]

    def normalize(tokens):
        return re.findall(r"\w+", " ".join(tokens).lower())

    def has_match(item, text, slot_types):
        width = min(len(item), config.window)
        min_windows = (len(item) - width + 1) / 2
        padded = [None] * len(item) + text + [None] * len(item)
        for offset in range(len(text) + len(item)):
            pairs = list(zip(item, padded[offset:]))
            windows = [
                pairs[start : start + width] for start in range(len(item) - width + 1)
            ]
            matched_windows = [
                window
                for window in windows
                if all(
                    slot_types.get(source, source) == slot_types.get(target, target)
                    for source, target in window
                )
                and sum(source not in slot_types for source, _ in window) >= 3
                and (width >= config.min_tokens or not slot_types)
            ]
            slots = {
                pair
                for window in matched_windows
                for pair in window
                if pair[0] in slot_types
            }
            names = [target for source, target in slots if slot_types[source] == "name"]
            is_consistent = len(dict(slots)) == len(slots) and len(set(names)) == len(
                names
            )
            if is_consistent and len(matched_windows) >= min_windows:
                return True
        return False

    items = [generate_tokens(n_tokens) for n_tokens in range(4, 18)]
    texts = [
        generate_tokens(3) + perturb(item)[rng.randint(0, 2) :] + generate_tokens(3)
        for item in items * 25
    ]
    docs, benchmark = (list(enumerate(map(", ".join, rows))) for rows in (texts, items))

    result = flag_contamination(
        make_dataframe(spark, docs),
        make_dataframe(spark, benchmark, "benchmark"),
        config,
    )

    expected = [
        any(
            has_match(item, text, slot_types)
            or has_match(normalize(item), normalize(text), {})
            for item in items
        )
        for text in texts
    ]
    assert values(result, "doc_id", "contaminated") == list(enumerate(expected))
    assert 50 < sum(expected) < 300
