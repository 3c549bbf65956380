"""Tests for response body parsing and pagination."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from mintlake.plans import previews
from mintlake.sources.documents import with_document
from mintlake.sources.responses import ANY_ARRAY, ANY_OBJECT
from tests.support import as_dicts, physical_plan, make_response, values


def parse_documents(spark, texts, schema):
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    return {
        r["text"]: r["document"]
        for r in as_dicts(with_document(df, F.col("text"), schema))
    }


@pytest.mark.parametrize(
    ("schema", "sound"),
    [(ANY_ARRAY, {"[]", " [1, {}, null]\n"}), (ANY_OBJECT, {"{}", '{"a": 1, "a": 2}'})],
)
def test_parses_only_a_single_valid_json_value_of_the_expected_type(
    spark, schema, sound
):
    # Intentionally invalid inputs.
    invalid_texts = [
        None,
        "",
        "null",
        "7",
        '"[]"',
        "[1,]",
        "[1]]",
        "[][]",
        "{} x",
        "{}}",
        "[NaN]",
    ]
    invalid_texts += [
        "{'a': 1}",
        '{"a": 1',
        '["a\tb"]',
        '[],"value":[]',
        '{},"x":1',
        "<html>",
        "[01]",
    ]
    texts = [*invalid_texts, "[]", " [1, {}, null]\n", "{}", '{"a": 1, "a": 2}']

    parsed = parse_documents(spark, texts, schema)

    assert {text for text, document in parsed.items() if document is not None} == sound


def test_unparseable_value_nulls_only_its_own_field(spark):
    text = '[{"n": "x", "s": 1}, 5, "{}", null, {"n": true, "b": [], "s": ""},{"n": 3, "b": false}]'

    (parsed,) = parse_documents(
        spark, [text], "array<struct<n: bigint, b: boolean, s: string>>"
    ).values()

    assert parsed == [
        {"n": None, "b": None, "s": "1"},
        None,
        None,
        None,
        {"n": None, "b": None, "s": ""},
        {"n": 3, "b": False, "s": None},
    ]


@pytest.mark.parametrize("other_field", ["1", '"unreadable"'])
def test_amounts_round_half_up_to_nine_decimal_places(spark, other_field):
    amounts = {
        "1.0000000005": Decimal("1.000000001"),
        "1234567890123456789.1234567894": Decimal("1234567890123456789.123456789"),
        "2.5e3": Decimal(2500),
        "1e19": None,
    }
    expected = {
        f'{{"a": {text}, "n": {other_field}}}': value for text, value in amounts.items()
    }

    parsed = parse_documents(spark, expected, "struct<a: decimal(28,9), n: int>")

    assert {text: document["a"] for text, document in parsed.items()} == expected


@pytest.mark.parametrize("sibling", ["", ', "n": "x"', ', "inner": 5', "}, 7, {"])
@pytest.mark.parametrize("partial_results", ["true", "false"])
def test_leaf_fields_are_parsed_consistently(spark, sibling, partial_results):
    spark.conf.set("spark.sql.json.enablePartialResults", partial_results)
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "false")
    expected = {
        '"amount": "1,5"': None,
        '"amount": "1.5"': Decimal("1.5"),
        '"amount": 12345678901234567.0000000005': Decimal(
            "12345678901234567.000000001"
        ),
        '"amount": 1, "amount": 2': 2,
        '"amount": {"x": 1, "x": 2}': None,
        '"flag": "y"': None,
        '"flag": "no"': None,
        '"flag": 1': None,
        '"flag": false': False,
        '"count": 1.5': None,
        '"count": 1.2e1': 12,
        '"count": 9223372036854775807': 2**63 - 1,
        '"count": 9223372036854775808': None,
        '"text": "\\"amount\\": 5"': '"amount": 5',
    }
    fields = "amount: decimal(28,9), flag: boolean, count: bigint, text: string, n: int"
    schema = f"array<struct<{fields}, inner: struct<n: int>>>"
    texts = {leaf: f"[{{{leaf}{sibling}}}]" for leaf in expected}

    parsed = parse_documents(spark, texts.values(), schema)

    assert {
        leaf: parsed[text][0][leaf.split('"')[1]] for leaf, text in texts.items()
    } == expected


def test_body_with_duplicate_key_and_type_mismatch_is_not_rejected(spark, export):
    discord_body = '{"type": "x", "guild": {"id": "1", "id": "2", "nsfw_level": []}}'
    drops_body = r'[{"links": {"twitter": "a", "twitter": "b"}, "assets": "{\"profileImage\": 1}"}]'
    data_dir = export(
        responses=[
            make_response(1, "discord", discord_body),
            make_response(2, "drops", drops_body),
        ]
    )

    assert values(previews.discord_invites(spark, data_dir), "guild_id", "reason") == [
        (2, None)
    ]
    assert values(previews.catalogue_records(spark, data_dir), "twitter", "image") == [
        ("b", None)
    ]


def test_pages_are_not_reparsed_after_pagination_is_resolved(spark, odd_dir):
    assert "from_json" not in physical_plan(previews.activity_events(spark, odd_dir))


def test_filters_do_not_cause_a_body_to_be_parsed_twice(spark, odd_dir):
    observations_df = previews.market_observations(spark, odd_dir)
    valid_df = observations_df.filter("reason IS NULL AND floor_price > 0")

    # The other ``from_json`` calls are the fallback for bodies that fail the first parse.
    plan = physical_plan(valid_df)
    assert plan.count("from_json(StructField(sealed,MapType(StringType,Struct") == 1
    assert plan.count("from_json(") == physical_plan(observations_df).count(
        "from_json("
    )


def test_pagination_stop_conditions(spark, export):
    def make_pages(symbol, *sizes, step=2):
        return [
            (symbol, page_index * step, [{}] * size if size is not None else "[")
            for page_index, size in enumerate(sizes)
        ]

    pages = [
        *make_pages("short", 2, 2, 1, 2),
        *make_pages("failed", 2, None, 2),
        *make_pages("failed first", None, 2),
        *make_pages("cap", 2, 2, 2, None, step=5_000),
        *make_pages("repeated", 2, 2, step=0),
    ]
    data_dir = export(
        responses=[
            make_response(
                -seq, "activity", body, symbol, page_offset=offset, page_limit=2
            )
            for seq, (symbol, offset, body) in enumerate(pages)
        ]
    )

    requests_df = previews.assemble_pages(spark, data_dir)

    assert values(
        requests_df, "nft_symbol", "pages_taken", "records", "stop_reason"
    ) == [
        ("cap", 3, 6, "cap"),
        ("failed", 1, 2, "failed"),
        ("failed first", 0, 0, "failed"),
        ("repeated", 2, 4, "open"),
        ("short", 3, 5, "short"),
    ]
    assert previews.activity_events(spark, data_dir).count() == 17
