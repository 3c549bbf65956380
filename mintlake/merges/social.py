"""Result type shared by the social network merges."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame


class SocialMerge(NamedTuple):
    """Rows to append and rejected rows. Each new account also serves as its link table row.

    Snapshots also include their ``run_id`` and the ``nft_symbol`` that was looked up.
    """

    accounts: DataFrame
    snapshots: DataFrame
    rejects: DataFrame
