"""Helpers for cleaning text and turning stored social URLs into lookup request URLs."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from mintlake.settings import Hosts

# Placeholder produced when a feed serializes a missing value as a string.
UNDEFINED = "undefined"


def empty_to_null(text: Column) -> Column:
    """Replace empty strings with null, since the feeds use them for missing links and wallets."""
    return F.nullif(text, F.lit(""))


def remove_first(text: Column, literals: Iterable[str]) -> Column:
    """Remove the first occurrence of each literal in order, at any position. Case-sensitive."""
    for literal in literals:
        text = F.regexp_replace(text, rf"(?s)\A(.*?){re.escape(literal)}", "$1")
    return text


def extract_discord_invite_code(url: Column, hosts: Hosts) -> Column:
    """Extract the invite code from a Discord URL by stripping known prefixes."""
    # Supported invite URL formats. Longer prefixes must be tried first.
    prefixes = (
        f"https://{hosts.discord_short}/invite/",
        f"https://www.{hosts.discord_short}/invite/",
        f"https://www.{hosts.discord}/invite/",
        f"https://{hosts.discord}/invite/",
        f"https://www.{hosts.discord_short}/",
        f"https://www.{hosts.discord}/",
        f"https://{hosts.discord}/",
        f"https://{hosts.discord_short}/",
    )
    return remove_first(url, prefixes)


def extract_twitter_handle(url: Column, hosts: Hosts) -> Column:
    """Extract the handle from a Twitter profile URL by stripping known prefixes."""
    return remove_first(
        url, (f"https://www.{hosts.twitter}/", f"https://{hosts.twitter}/")
    )


def build_request_url(prefix: str, key: Column, suffix: str = "") -> Column:
    """Build a URL from ``prefix``, ``key`` and ``suffix``. The key is not trimmed or escaped."""
    return F.concat(F.lit(prefix), key, F.lit(suffix))
