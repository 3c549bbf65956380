"""Generate small synthetic tables with a high rate of edge cases.

Values have low cardinality to produce duplicate keys, timestamp ties and exact boundary values.
Nullable columns are frequently null. All names, wallets and URLs are fictitious.
"""

from __future__ import annotations

import json
from itertools import count
from random import Random

from tests.support import timestamp_at, make_response, epoch_seconds_at

_MISSING = object()

STORED_SYMBOLS = [
    "a",
    "A",
    "a ",
    "",
    "é",
    "b",
    "c",
    "d",
    "e",
    "f",
    "g",
    "h",
    "i",
    "j",
    "k",
    "l",
]
NEW_SYMBOLS = ["new1", "new2", "new3", "new4", "new5"]
NAMES = ["One", "One", "One", "one", "Two\n", ""]
WALLETS = ["w1", "w2", "w3", "W3", "", "𝔴", "ｗ"]
DISCORD_URLS = [
    "https://dsc.example/invite/x",
    "https://www.discord.example/https://www.discord.example/y",
    " https://dsc.example/z?\n",
    "http://dsc.example/x",
    "https://dscXexample/x",
    "undefined",
    "",
]
TWITTER_URLS = [
    "https://twitter.example/p",
    "https://www.twitter.example/https://twitter.example/@q/",
    "HTTPS://twitter.example/p",
    "https://dsc.example/invite/x",
    "undefined",
    "",
]
DATES = ["2024-02-01T10:00:00.123Z", "2024-01-31T23:30:00-02:00", "soon", ""]


class _TableGenerator:
    def __init__(self, seed: int):
        self.random = Random(seed)

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def pick(self, choices, null: float = 0.1):
        return None if self.chance(null) else self.random.choice(list(choices))

    def ids(self, n_ids: int) -> list[int]:
        return self.random.sample(range(1, 2 * n_ids), n_ids)

    def fields(self, **choices) -> dict:
        """Generate a JSON object in which any field may be null or missing."""
        sampled = {
            key: self.pick([*values] * 6 + [_MISSING])
            for key, values in choices.items()
        }
        return {key: value for key, value in sampled.items() if value is not _MISSING}

    def history(self, n_rows: int, **column_generators) -> list[dict]:
        hours = [
            -900,
            -720,
            -100,
            -96,
            -72,
            -49,
            -48,
            -27,
            -24,
            -6,
            -3,
            -3,
            -2,
            -1,
            0,
            1,
        ]
        snapshots = [
            {
                **{
                    column: generate() for column, generate in column_generators.items()
                },
                "created_at": self.pick(
                    [timestamp_at(hours=h) for h in hours[: 9 + seq % 8]], null=0.03
                ),
                "seq": seq,
            }
            for seq in self.ids(n_rows)
        ]
        return snapshots + self.random.choices(snapshots, k=n_rows // 5)

    def stored(self) -> dict[str, list[dict]]:
        pick = self.pick
        symbols = [*STORED_SYMBOLS, "lost"]
        block_times = [
            epoch_seconds_at(hours=h, seconds=s)
            for h in (-200, -96, -72, -48)
            for s in (0, 600, 601)
        ]
        return {
            "marketplaces": [
                {"marketplace_id": 1, "name": "One"},
                {"marketplace_id": 2},
            ],
            "nfts": [
                {
                    "nft_id": nft_id,
                    "nft_symbol": pick(STORED_SYMBOLS),
                    "name": pick(NAMES),
                    "description": pick(["old", ""]),
                    "discord": pick(DISCORD_URLS, 0.3),
                    "twitter": pick(TWITTER_URLS, 0.3),
                    "mint_size": pick([0, 10, 500], 0.3),
                    "mint_price": pick([0, "0.8", "1.1", 3], 0.3),
                    "mint_date": pick(
                        [timestamp_at(days=-30), timestamp_at(days=-30, seconds=-1)],
                        0.3,
                    ),
                    "has_issue": pick([True, False], 0.3),
                    "mint_marketplace_id": pick([1, 1, 2, 9]),
                    "discord_invalid": pick([False, False, False, True]),
                }
                for nft_id in self.ids(30)
            ],
            "nft_activity": [
                {
                    "activity_id": activity_id,
                    "signature": f"s{pick(range(200), 0)}",
                    "type": pick(["buyNow"] * 8 + ["list", "BuyNow"], 0.03),
                    "source": pick(["x", "undefined", ""]),
                    "token_mint": pick(["t1", "t2", ""]),
                    "nft_symbol": pick(["a"] * 12 + symbols[:6] + ["lost"], 0),
                    "blocktime": pick(block_times, 0.05),
                    "buyer": pick(WALLETS, 0.05),
                    "seller": pick(WALLETS, 0.05),
                    "buyer_referral": pick(["r", ""], 0.7),
                    "seller_referral": pick(["r"], 0.7),
                    "price": pick([0, 1, 1, "2.5", "0.000000001", "7.25", -1]),
                    "created_at": (
                        timestamp_at(hours=-activity_id % 50 - 48)
                        if activity_id % 9
                        else None
                    ),
                    "updated_at": pick([timestamp_at(days=9)], 0.5),
                }
                for activity_id in self.ids(250)
            ],
            "nft_market": self.history(
                120,
                nft_symbol=lambda: pick(["a"] * 8 + symbols),
                floor_price=lambda: pick(
                    [0, 64 * 10**7, 8 * 10**8, 10**9, "1100000000.5"]
                ),
                listed_count=lambda: pick([0, 3, 7]),
                average_24h_price=lambda: pick([0, "1500000000.123456789"]),
                total_volume=lambda: pick([0, 10**12, 10**10]),
            ),
            "discord": [
                {"discord_id": i, "nft_symbol": pick(symbols), "guild_id": pick([1, 2])}
                for i in self.ids(9)
            ],
            "discord_nfts": [
                {"discord_id": pick(range(1, 20), 0), "nft_symbol": pick(symbols, 0)}
                for _ in range(10)
            ],
            "discord_stats": self.history(
                80,
                discord_id=lambda: pick([1] * 8 + [*range(1, 22)], 0),
                nft_symbol=lambda: pick(symbols),
                approximate_member_count=lambda: pick([0, 5, 50, 500]),
                approximate_presence_count=lambda: pick([0, 1, 4]),
                premium_subscription_count=lambda: pick([2]),
            ),
            "twitter": [
                {"twitter_id": i, "nft_symbol": pick(symbols), "remote_id": pick("123")}
                for i in self.ids(6)
            ],
            "twitter_nfts": [
                {"twitter_id": pick(range(1, 14), 0), "nft_symbol": pick(symbols, 0)}
                for _ in range(10)
            ],
            "twitter_stats": self.history(
                60,
                twitter_id=lambda: pick(range(1, 16), 0),
                followers_count=lambda: pick([0, 10, 20, 30]),
            ),
        }

    def body(self, feed: str) -> object:
        fields = self.fields
        symbols = STORED_SYMBOLS + NEW_SYMBOLS * 2
        common = {"symbol": symbols, "name": NAMES, "description": ["new", "newer", ""]}
        links = {"twitter": TWITTER_URLS, "discord": DISCORD_URLS}
        if feed == "market":
            return fields(
                symbol=["other"],
                floorPrice=[0, 5 * 10**8, "n/a"],
                listedCount=[0, 4, [1]],
                avgPrice24hr=[0.0, 1.0000000005, 1030487179.25],
                volumeAll=[10**13, 10**13, 1e30],
            )
        if feed == "discord":
            guild = fields(
                id=["9000000000000000001", "hidden"],
                name=["Guild", ""],
                nsfw=[True, False, "maybe"],
                premium_subscription_count=[0, 3],
            )
            return fields(
                type=[0],
                expires_at=DATES,
                guild=[guild] * 4 + ["gone"],
                approximate_member_count=[0, 9],
                approximate_presence_count=[2, "many"],
            )
        make_element = {
            "drops": lambda: fields(
                **common,
                links=[fields(**links)] * 5 + ["none"],
                assets=[fields(profileImage=["i", ""])],
                launchDate=DATES,
            ),
            "launchpad": lambda: fields(
                **common,
                image=["i", ""],
                size=[0, 7, "?"],
                price=[0, 1.5],
                launchDatetime=DATES,
            ),
            "collections": lambda: fields(
                **common,
                **links,
                image=["j"],
                categories=[[], [" Art", "art ", None], ["", "b"]],
            ),
            "twitter": lambda: fields(
                id="123456789",
                screen_name=["p"],
                protected=[True, False],
                followers_count=[0, 12],
                formatted_followers_count=["12 followers"],
            ),
            "activity": lambda: fields(
                signature=[f"s{number}" for number in range(185, 215)],
                type=["buyNow"] * 5 + ["bid"],
                source=["x", ""],
                tokenMint=["t1"],
                collection=["a"] * 6 + ["A", "new1", "lost"],
                slot=[1, "late"],
                blockTime=[
                    epoch_seconds_at(days=-400),
                    epoch_seconds_at(hours=-48),
                    epoch_seconds_at(hours=1),
                ],
                buyer=WALLETS,
                seller=WALLETS,
                buyerReferral=["", "r"],
                price=[0, 1.25, 2],
            ),
        }.get(feed, dict)
        size = self.pick([0, 1, 3, 3, 3, 3, 4, 4], 0)
        return [
            self.pick([7, "{}", []]) if self.chance(0.04) else make_element()
            for _ in range(size)
        ]

    def responses(self) -> list[dict]:
        feed_counts = {
            "drops": 12,
            "launchpad": 12,
            "collections": 16,
            "market": 30,
            "discord": 50,
        }
        feed_counts |= {"twitter": 70, "activity": 110, "listings": 2}
        feed_names = [
            feed
            for feed, n_responses in feed_counts.items()
            for _ in range(n_responses)
        ]
        self.random.shuffle(feed_names)
        rows = []
        for seq, feed in zip(count(1), feed_names):
            text = json.dumps(self.body(feed))
            # Deliberately malformed or empty response bodies.
            malformed_bodies = [
                text[:-1],
                text + "]",
                text + text,
                "<html>",
                "",
                "null",
                "[]",
                "{}",
            ]
            is_catalogue = feed in ("drops", "launchpad", "collections")
            run_id = self.pick([1, 2, 3, 4], 0)
            rows.append(
                make_response(
                    seq,
                    feed,
                    self.pick(malformed_bodies) if self.chance(0.08) else text,
                    (
                        None
                        if is_catalogue
                        else self.pick(STORED_SYMBOLS + NEW_SYMBOLS, 0.05)
                    ),
                    run_id=run_id,
                    status=self.pick([200] * 40 + [299, 300, 404, 429, 503], 0.02),
                    page_offset=self.pick([0, 3, 3, 6, 10_000, 10_001]),
                    page_limit=self.pick([3, 3, 1, 0], 0.05),
                    fetched_at=timestamp_at(
                        hours={1: 0, 2: 24, 3: 23, 4: 30}[run_id] + self.pick([0, 2], 0)
                    ),
                )
            )
        return rows


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate all tables deterministically from the given seed."""
    generator = _TableGenerator(seed)
    return {**generator.stored(), "responses": generator.responses()}
