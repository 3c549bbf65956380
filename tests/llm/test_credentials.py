"""Tests for secret scanning. All keys, passwords and hosts are fake."""

import re
from hashlib import sha256
from itertools import permutations
from random import Random

from mintlake.llm.credentials import COMPLEMENTARY_ROLES, scan_secrets
from mintlake.llm.queries import secret_findings
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_dataframe,
    read_sample_rows,
    write_corpus,
)
from tests.support import as_dicts, values

ACCESS_KEY = "AKIA" + "MADEUP0123456789"
RANDOM_KEY = "MadeUp0ForThis1Test2Only3xYz/abc+DEF45ghi"


def find_strong_match_spans(text):
    labels = "password|passwd|secret|token|api_?key"
    assignment_pattern = rf"""({labels})["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", f"(?i){assignment_pattern}", 2, 8),
        ("access", "AKIA[A-Z0-9]+", 0, 16),
    ]
    rules.append(("hex", "[0-9a-f]+", 0, 32))
    return sorted(
        (match.start(), rank, kind, match.end())
        for rank, (kind, pattern, group, min_length) in enumerate(rules)
        for match in re.finditer(pattern, text or "", re.ASCII)
        if len(match[group]) >= min_length
    )


def get_reported_credentials(spark, *texts, **options):
    """Return the (kind, value) pairs reported for each text."""
    rows = as_dicts(
        scan_secrets(make_dataframe(spark, enumerate(texts)), **options).orderBy(
            "doc_id"
        )
    )
    return [
        [(s["kind"], row["text"][s["start"] : s["end"]]) for s in row["spans"]]
        for row in rows
    ]


def test_strong_spans_match_regex_reference(spark, tmp_path):
    rng = Random(1)
    fragments = [
        "token",
        "API_KEY",
        "secret",
        "=",
        ": ",
        '"',
        " ",
        "\n",
        "😀",
        "AKIA",
        "A1B2C3",
    ]
    fragments += ["0f" * 8, "to\N{KELVIN SIGN}en", "user=ann", "host=db.example"]
    texts = [
        "".join(rng.choices(fragments, k=60)) for _ in range(500)
    ] + EDGE_CASE_TEXTS
    texts += ["token=secret: abcdefghij", f"{ACCESS_KEY} " * 5_000]
    texts += [text for (text,) in read_sample_rows("documents", "text")]

    result = as_dicts(
        secret_findings(spark, write_corpus(tmp_path, documents=enumerate(texts)))
    )

    assert len(result) == len(texts)
    for row in result:
        spans = find_strong_match_spans(texts[row["doc_id"]])
        expected = [f"{kind}:{start}:{end}" for start, _, kind, end in spans]
        assert row["base_sha256"] == sha256(",".join(expected).encode()).hexdigest()
        assert re.findall(r"\b(?:assign|access|hex):\d+:\d+", row["spans"]) == expected
        for kind in ("assign", "access", "hex"):
            assert row[f"n_{kind}"] == sum(span[2] == kind for span in spans)


def test_assignment_span_starts_at_label(spark, tmp_path):
    texts = ['😀 Token = "abcdefgh"', f"{ACCESS_KEY}TOKEN={'0f' * 16} user=ann"]

    result = secret_findings(spark, write_corpus(tmp_path, documents=enumerate(texts)))

    strong_spans = ["assign:2:19", "access:0:25,assign:20:58,hex:26:58"]
    digests = [sha256(spans.encode()).hexdigest() for spans in strong_spans]
    assert values(result, "doc_id", "spans", "base_sha256") == [
        (0, strong_spans[0], digests[0]),
        (1, f"{strong_spans[1]},account:64:67", digests[1]),
    ]


def test_weak_matches_require_complementary_role(spark):
    unpaired = [
        "pwd=tulip",
        "user=ann host=db.example",
        RANDOM_KEY,
        "see https://docs.example/a",
    ]
    unpaired.append("Call Win32GetProcessMemoryInfo2 as shown on https://example.org")
    paired = ["user=ann pwd=tulip", f"{ACCESS_KEY} {RANDOM_KEY}"]
    paired.append("pg://ann:tulip@db.example:5432/x")

    assert get_reported_credentials(spark, *unpaired, *paired) == [
        *[[]] * len(unpaired),
        [("account", "ann"), ("password", "tulip")],
        [("access", ACCESS_KEY), ("random", RANDOM_KEY)],
        [
            ("url_user", "ann"),
            ("url_password", "tulip"),
            ("url_host", "db.example:5432"),
        ],
    ]


def test_linking_respects_max_distance_and_scope(spark):
    separators = [" " * 6, "\n", " " * 7, "\n\n", "\n[b]\n"]

    findings = get_reported_credentials(
        spark, *(f"user=ann{sep}pwd=tulip" for sep in separators), reach=10
    )

    assert [len(matches) for matches in findings] == [2, 2, 0, 0, 0]


def test_linking_matches_pairwise_brute_force(spark):
    rng, max_distance = Random(2), 25
    components = [
        ("user=", "ann", "identifier"),
        ("pwd=", "tulip", "secret"),
        ("", RANDOM_KEY, "key"),
    ]
    components.append(("host=", "db.example", "endpoint"))
    texts, expected = [], []
    for _ in range(400):
        text, spans = "", []
        for label, value, role in rng.choices(components, k=8):
            text += rng.choice([" ", "\n", "\n\n", " " * rng.randint(15, 30)]) + label
            spans.append((len(text), len(text) + len(value), role, text.count("\n\n")))
            text += value
        texts.append(text)
        linked = {
            a[:3]
            for a, b in permutations(spans, 2)
            if b[2] in COMPLEMENTARY_ROLES[a[2]]
            and a[3] == b[3]
            and max(a[0] - b[1], b[0] - a[1]) <= max_distance
        }
        expected.append(sorted(linked))

    rows = as_dicts(
        scan_secrets(
            make_dataframe(spark, enumerate(texts)), reach=max_distance
        ).orderBy("doc_id")
    )

    assert [values(row["spans"], "start", "end", "role") for row in rows] == expected


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    texts = [f'é token = "x{"ab" * 20}" host=db.example end', "nothing here", "", None]

    result = scan_secrets(
        make_dataframe(spark, [*enumerate(texts), (0, texts[0])]), mask="#"
    )

    masked = 'é token = "#" host=db.example end'
    expected = [(0, masked), (0, masked), (1, "nothing here"), (2, ""), (3, None)]
    assert values(result, "doc_id", "redacted_text") == expected
