"""Tests for column expressions."""

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import functions as F

from mintlake.functions.amounts import listed_ratio
from mintlake.functions.text import extract_discord_invite_code, extract_twitter_handle
from mintlake.functions.times import (
    block_day,
    ceil_epoch_seconds,
    parse_instant,
    time_cutoff,
)
from mintlake.settings import Hosts
from tests.support import as_dicts, timestamp_at, epoch_seconds_at


def evaluate(spark, column_fn, inputs, data_type="string"):
    df = spark.createDataFrame([(value,) for value in inputs], f"given {data_type}")
    results = as_dicts(df.withColumn("result", column_fn(F.col("given"))))
    return {row["given"]: row["result"] for row in results}


def test_extract_discord_invite_code_strips_only_known_prefixes(spark):
    cases = {
        "https://dsc.example/invite/abc": "abc",
        "https://www.discord.example/abc/": "abc/",
        "http://dsc.example/abc": "http://dsc.example/abc",
        "https://dscXexample/abc": "https://dscXexample/abc",
        "a\nhttps://dsc.example/$1": "a\n$1",
        "https://dsc.example/https://dsc.example/x": "https://dsc.example/x",
        None: None,
    }
    assert (
        evaluate(spark, lambda url: extract_discord_invite_code(url, Hosts()), cases)
        == cases
    )


def test_extract_twitter_handle_uses_configured_host(spark):
    cases = {
        "https://www.bird-site.test/Abc?lang=en": "Abc?lang=en",
        "https://twitter.example/Abc": "https://twitter.example/Abc",
    }
    hosts = Hosts(twitter="bird-site.test")
    assert (
        evaluate(spark, lambda url: extract_twitter_handle(url, hosts), cases) == cases
    )


def test_parse_instant_parses_iso_timestamps_and_nulls_invalid_input(spark):
    cases = {
        "2024-01-31T00:00:00.000Z": timestamp_at(),
        "2024-01-31T02:00:00+02:00": timestamp_at(),
        "2024-01-30T23:00-0100": timestamp_at(),
        "2024-01-31T00:00:00.000001": timestamp_at(microseconds=1),
        **dict.fromkeys(["", "soon", "2024", "T10:00", "2024-02-30T00:00:00Z", None]),
    }
    assert evaluate(spark, parse_instant, cases) == cases


def test_block_day_returns_utc_date_or_null_when_out_of_range(spark):
    cases = {
        epoch_seconds_at(): date(2024, 1, 31),
        epoch_seconds_at(seconds=-1): date(2024, 1, 30),
        -1: date(1969, 12, 31),
        2**62: None,
    }
    assert evaluate(spark, block_day, cases, "bigint") == cases


def test_listed_ratio_is_null_when_either_operand_is_zero(spark):
    df = spark.createDataFrame(
        [(114, 1000), (0, 1000), (114, 0), (None, 5)], "a long, b long"
    )
    assert [ratio for (ratio,) in df.select(listed_ratio("a", "b")).collect()] == [
        0.114,
        None,
        None,
        None,
    ]


def test_time_cutoff_treats_naive_datetimes_as_utc():
    assert time_cutoff(datetime(2024, 1, 31), 3) == timestamp_at(hours=-3)
    assert (
        time_cutoff(datetime(2024, 1, 31, 2, tzinfo=timezone(timedelta(hours=2))), 0)
        == timestamp_at()
    )
    assert ceil_epoch_seconds(timestamp_at(milliseconds=1)) == epoch_seconds_at(
        seconds=1
    )
