"""Plain Python reference implementation that loads record by record, to verify the Spark jobs."""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Iterator
from copy import deepcopy
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

from mintlake.schemas import STORED_TABLES
from tests.support import TABLES


def field(value, *path):
    for key in path:
        value = value.get(key) if isinstance(value, dict) else None
    return value


def parse_int(value):
    if isinstance(value, str) and value.isdigit():
        return int(value)
    return value if type(value) is int else None


def parse_bool(value):
    return value if isinstance(value, bool) else None


def parse_decimal(value):
    if type(value) not in (int, Decimal) or abs(value) >= 10**19:
        return None
    return Decimal(value).quantize(Decimal("1e-9"), ROUND_HALF_UP)


def parse_timestamp(value):
    try:
        return datetime.fromisoformat(value)
    except (TypeError, ValueError):
        return None


def parse_response_body(response: dict):
    """Return the parsed JSON body, or None if the request failed or the body is malformed."""
    if response["status"] not in range(200, 300):
        return None
    try:
        parsed = json.loads(response["body"], parse_float=Decimal)
    except (TypeError, ValueError):
        return None
    expected_type = dict if response["feed"] in ("market", "discord") else list
    return parsed if isinstance(parsed, expected_type) else None


def filter_valid_responses(responses: list[dict], *feeds: str) -> list[dict]:
    """Return the feeds' valid responses in arrival order, dropping pages after pagination ends."""
    finished_requests, valid_responses = set(), []
    for row in sorted(responses, key=lambda row: (row["page_offset"] or 0, row["seq"])):
        request_key = (row["run_id"], row["feed"], row["nft_symbol"])
        body = parse_response_body(row)
        if row["feed"] not in feeds or request_key in finished_requests:
            continue
        if row["feed"] == "activity" and (row["page_offset"] or 0) > 10_000:
            body = None
        if body is not None:
            valid_responses.append({**row, "body": body})
        default_limit = {"collections": 200, "activity": 500}.get(row["feed"])
        limit = default_limit if row["page_limit"] is None else row["page_limit"]
        if default_limit and (body is None or len(body) < limit):
            finished_requests.add(request_key)
    return sorted(valid_responses, key=lambda row: (row["run_id"], row["seq"]))


def records(responses: list[dict], *feeds: str) -> Iterator[tuple[dict, object]]:
    for row in filter_valid_responses(responses, *feeds):
        for position, record in enumerate(row["body"]):
            yield {**row, "position": position}, record


class ReferenceModel:
    """In-memory model of the nine tables, recording each insert and update in ``log``."""

    def __init__(self, tables: dict[str, list[dict]]):
        self.tables = {
            table.name: deepcopy(tables[table.name]) for table in STORED_TABLES
        }
        self.stored_twitter_snapshots = len(tables["twitter_stats"])
        self.stored_ids = {
            id(row): row[key]
            for name, key in (("nfts", "nft_id"), ("nft_activity", "activity_id"))
            for row in self.tables[name]
        }
        self.log: list[dict] = []
        self.cause: dict = {}
        self.rejected_sales: set[tuple[int, int]] = set()

    def added_twitter_snapshots(self) -> list[dict]:
        return [
            {
                **row,
                "owner_symbol": account["nft_symbol"],
                "remote_id": account["remote_id"],
            }
            for row in self.tables["twitter_stats"][self.stored_twitter_snapshots :]
            for account in self.find("twitter", twitter_id=row["twitter_id"])
        ]

    def find(self, table: str, **filters) -> list[dict]:
        if None in filters.values():
            return []
        return [row for row in self.tables[table] if filters.items() <= row.items()]

    def add(self, table: str, **row) -> None:
        self.tables[table].append({**dict.fromkeys(TABLES[table].columns), **row})
        self.note(table, "insert", row)

    def update(self, table: str, row: dict, **updates) -> None:
        if changed_columns := sorted(
            column for column in updates if row[column] != updates[column]
        ):
            row.update(updates)
            self.note(table, "update", row, ",".join(changed_columns))

    def note(
        self, table: str, operation: str, row: dict, changed_columns: str | None = None
    ) -> None:
        self.log.append(
            {
                "table_name": table,
                "run_id": self.cause.get("run_id"),
                "seq": self.cause.get("seq"),
                "position": self.cause.get("position", 0),
                "operation": operation,
                "nft_symbol": row.get("nft_symbol", self.cause.get("nft_symbol")),
                "stored_id": self.stored_ids.get(id(row)),
                "changed_columns": changed_columns,
            }
        )

    def next_id(self, column: str) -> int:
        id_tables = (
            rows for name, rows in self.tables.items() if column in TABLES[name].types
        )
        return 1 + max((row[column] for rows in id_tables for row in rows), default=0)

    def load(self, responses: list[dict]) -> ReferenceModel:
        for stage in (
            self.catalogue,
            self.discord,
            self.twitter,
            self.market,
            self.activity,
        ):
            stage(responses)
        return self

    def load_by_run(self, responses: list[dict]) -> ReferenceModel:
        for run_id in sorted({row["run_id"] for row in responses}):
            self.load([row for row in responses if row["run_id"] == run_id])
        return self

    def load_by_day(self, responses: list[dict]) -> list[dict]:
        responses_by_run = defaultdict(list)
        responses_by_day = defaultdict(list)
        log = []
        for row in responses:
            responses_by_run[row["run_id"]].append(row)
        for run in responses_by_run.values():
            responses_by_day[min(row["fetched_at"] for row in run).date()] += run
        for day in sorted(responses_by_day):
            counts_before = {name: len(rows) for name, rows in self.tables.items()}
            for name, rows in self.load(responses_by_day[day]).tables.items():
                counts = {
                    "rows_added": len(rows) - counts_before[name],
                    "rows_after": len(rows),
                }
                log.append({"load_day": day, "table_name": name, **counts})
        return log

    def catalogue(self, responses: list[dict]) -> None:
        for row, record in records(responses, "drops", "launchpad", "collections"):
            image, links = field(record, "image"), record
            fill_values = {}
            if row["feed"] == "drops":
                links = field(record, "links")
                if links is None or field(record, "assets") is None:
                    continue
                image = field(record, "assets", "profileImage") or None
                fill_values["mint_date"] = parse_timestamp(record.get("launchDate"))
            if row["feed"] == "launchpad":
                if not (isinstance(record, dict) and {"size", "price"} <= set(record)):
                    continue
                fill_values["mint_size"] = parse_int(record["size"])
                fill_values["mint_price"] = parse_decimal(record["price"])
                fill_values["mint_date"] = parse_timestamp(record.get("launchDatetime"))
            else:
                fill_values |= {
                    network: field(links, network) or None
                    for network in ("twitter", "discord")
                }

            symbol, name, self.cause = (
                field(record, "symbol"),
                field(record, "name"),
                row,
            )
            for existing in self.find("nfts", nft_symbol=symbol, name=name):
                self.update(
                    "nfts",
                    existing,
                    **{c: fill_values[c] for c in fill_values if existing[c] is None},
                )
            if not self.find("nfts", nft_symbol=symbol):
                self.add(
                    "nfts",
                    nft_id=self.next_id("nft_id"),
                    nft_symbol=symbol,
                    name=name,
                    description=field(record, "description"),
                    image=image,
                    created_at=row["fetched_at"],
                    discord_invalid=False,
                    **fill_values,
                )

    def discord(self, responses: list[dict]) -> None:
        loaded_seqs = set()
        for row in filter_valid_responses(responses, "discord"):
            self.cause = row
            symbol, body, guild = (
                row["nft_symbol"],
                row["body"],
                row["body"].get("guild"),
            )
            if not isinstance(guild, dict) or not self.find("nfts", nft_symbol=symbol):
                continue
            if not self.find("discord", nft_symbol=symbol):
                link = {"discord_id": self.next_id("discord_id"), "nft_symbol": symbol}
                text_fields = (
                    "name",
                    "splash",
                    "banner",
                    "description",
                    "icon",
                    "vanity_url_code",
                )
                self.add("discord_nfts", **link)
                self.add(
                    "discord",
                    **link,
                    **{key: guild.get(key) for key in text_fields},
                    **{
                        key: parse_int(guild.get(key))
                        for key in ("verification_level", "nsfw_level")
                    },
                    type=parse_int(body.get("type")),
                    expires_at=parse_timestamp(body.get("expires_at")),
                    guild_id=parse_int(guild.get("id")),
                    nsfw=parse_bool(guild.get("nsfw")),
                )
            account, *duplicates = self.find("discord", nft_symbol=symbol)
            if not duplicates:
                loaded_seqs.add(row["seq"])
                self.add(
                    "discord_stats",
                    discord_id=account["discord_id"],
                    nft_symbol=symbol,
                    approximate_member_count=parse_int(
                        body.get("approximate_member_count")
                    ),
                    approximate_presence_count=parse_int(
                        body.get("approximate_presence_count")
                    ),
                    premium_subscription_count=parse_int(
                        guild.get("premium_subscription_count")
                    ),
                    created_at=row["fetched_at"],
                    seq=row["seq"],
                )
        for row in sorted(responses, key=lambda row: (row["run_id"], row["seq"])):
            self.cause = row
            if row["feed"] == "discord" and row["seq"] not in loaded_seqs:
                for collection in self.find("nfts", nft_symbol=row["nft_symbol"]):
                    self.update("nfts", collection, discord_invalid=True)

    def twitter(self, responses: list[dict]) -> None:
        for row in filter_valid_responses(responses, "twitter"):
            symbol, self.cause = row["nft_symbol"], row
            if not row["body"] or not self.find("nfts", nft_symbol=symbol):
                continue
            profile = row["body"][0]
            remote_id = field(profile, "id")
            existing_accounts = self.find("twitter", nft_symbol=symbol)
            if not existing_accounts + self.find("twitter", remote_id=remote_id):
                link = {"twitter_id": self.next_id("twitter_id"), "nft_symbol": symbol}
                self.add("twitter_nfts", **link)
                self.add(
                    "twitter",
                    **link,
                    **{key: field(profile, key) for key in ("screen_name", "name")},
                    **{
                        key: parse_bool(field(profile, key))
                        for key in ("protected", "age_gated")
                    },
                    remote_id=remote_id,
                )
            links = self.find("twitter_nfts", nft_symbol=symbol)
            if len(links) == 1 and self.find(
                "twitter", twitter_id=links[0]["twitter_id"]
            ):
                self.add(
                    "twitter_stats",
                    twitter_id=links[0]["twitter_id"],
                    followers_count=parse_int(field(profile, "followers_count")),
                    formatted_followers_count=field(
                        profile, "formatted_followers_count"
                    ),
                    created_at=row["fetched_at"],
                    seq=row["seq"],
                )

    def market(self, responses: list[dict]) -> None:
        for row in filter_valid_responses(responses, "market"):
            self.cause = row
            if self.find("nfts", nft_symbol=row["nft_symbol"]):
                self.add(
                    "nft_market",
                    nft_symbol=row["nft_symbol"],
                    floor_price=parse_decimal(row["body"].get("floorPrice")) or None,
                    listed_count=parse_int(row["body"].get("listedCount")) or None,
                    average_24h_price=parse_decimal(row["body"].get("avgPrice24hr"))
                    or None,
                    total_volume=parse_decimal(row["body"].get("volumeAll")) or None,
                    created_at=row["fetched_at"],
                    seq=row["seq"],
                )

    def activity(self, responses: list[dict], is_retry: bool = False) -> None:
        for row, event in records(responses, "activity"):
            signature, symbol = field(event, "signature"), field(event, "collection")
            event_key, self.cause = (row["seq"], row["position"]), row
            if (
                field(event, "type") != "buyNow"
                or is_retry
                and event_key not in self.rejected_sales
            ):
                continue
            self.rejected_sales.add(event_key)
            if signature is None or not self.find("nfts", nft_symbol=symbol):
                continue
            existing_sales = self.find(
                "nft_activity", signature=signature, type="buyNow"
            )
            matching_sales = [
                sale for sale in existing_sales if sale["nft_symbol"] == symbol
            ]
            if matching_sales or not existing_sales:
                self.rejected_sales.remove(event_key)
            for sale in [] if is_retry else matching_sales:
                self.update("nft_activity", sale, updated_at=row["fetched_at"])
            if not existing_sales:
                self.add(
                    "nft_activity",
                    activity_id=self.next_id("activity_id"),
                    signature=signature,
                    type="buyNow",
                    source=event.get("source"),
                    token_mint=event.get("tokenMint"),
                    nft_symbol=symbol,
                    slot=parse_int(event.get("slot")),
                    blocktime=parse_int(event.get("blockTime")),
                    buyer=event.get("buyer") or None,
                    buyer_referral=event.get("buyerReferral") or None,
                    seller=event.get("seller") or None,
                    seller_referral=event.get("sellerReferral") or None,
                    price=parse_decimal(event.get("price")),
                    created_at=row["fetched_at"],
                )
