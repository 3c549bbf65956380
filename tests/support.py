"""Test helpers for building small tables, querying them with SQL and comparing rows."""

from __future__ import annotations

import json
import math
import os
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mintlake.definitions import build_query
from mintlake.plans.sale_tables import read_current
from mintlake.schemas import AMOUNT_TYPE, MARKETPLACES, RESPONSES, STORED_TABLES, Table
from mintlake.settings import AS_OF
from mintlake.sources.tables import Warehouse

TABLES = {table.name: table for table in (*STORED_TABLES, RESPONSES, MARKETPLACES)}

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
    AMOUNT_TYPE: pa.decimal128(28, 9),
}

Rows = DataFrame | pa.Table | Iterable[Mapping]


def sample_dir(name: str) -> str:
    """Return the directory of a sample dataset, such as ``sf0.01``."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def timestamp_at(**offset: float) -> datetime:
    """Return the timestamp at the given offset from the default ``as_of``."""
    return AS_OF + timedelta(**offset)


def epoch_seconds_at(**offset: float) -> int:
    """Return :func:`timestamp_at` in epoch seconds."""
    return int(timestamp_at(**offset).timestamp())


def make_response(
    seq: int, feed: str, body: object, symbol: str | None = None, **overrides
) -> dict:
    """Build a successful response for run 1, JSON-encoding ``body`` unless it is a str or None."""
    text = body if body is None or isinstance(body, str) else json.dumps(body)
    row = {
        "run_id": 1,
        "status": 200,
        "fetched_at": timestamp_at(minutes=seq),
        "nft_symbol": symbol,
    }
    return {**row, "seq": seq, "feed": feed, "body": text, **overrides}


def make_sale(activity_id: int, **overrides) -> dict:
    """Build a completed sale, defaulting to token ``t``, collection ``a`` and price 1."""
    row = {
        "type": "buyNow",
        "nft_symbol": "a",
        "token_mint": "t",
        "buyer": "b",
        "seller": "s",
    }
    ids = {"activity_id": activity_id, "signature": f"sig{activity_id}"}
    return {
        **row,
        **ids,
        "blocktime": epoch_seconds_at(days=-10),
        "price": 1,
        **overrides,
    }


def collections(*symbols: str) -> list[dict]:
    """Build collection rows with IDs starting at 1 and uppercased symbols as names."""
    return [
        {
            "nft_id": nft_id,
            "nft_symbol": symbol,
            "name": symbol.upper(),
            "discord_invalid": False,
        }
        for nft_id, symbol in enumerate(symbols, 1)
    ]


def make_sale_event(
    signature: str | None, symbol: str | None = "a", **overrides
) -> dict:
    """Build a sale event in the activity feed's format."""
    return {"signature": signature, "type": "buyNow", "collection": symbol, **overrides}


def corrupt_parquet_files(*paths: str | Path) -> None:
    """Corrupt a test's Parquet files on purpose, so that any job that reads them fails."""
    for path in (Path(str(path).removeprefix("file:")) for path in paths):
        for file in [path] if path.is_file() else path.glob("*.parquet"):
            file.write_text("not Parquet")


def write_rows(path: Path, table: Table, rows: Iterable[Mapping]) -> None:
    """Write rows to a single Parquet file, filling missing columns with nulls."""
    rows = list(rows)
    assert {column for row in rows for column in row} <= set(table.columns)

    def get_values(column: str) -> list:
        raw_values = [row.get(column) for row in rows]
        if table.types[column] == AMOUNT_TYPE:
            return [
                None if value is None else Decimal(str(value)) for value in raw_values
            ]
        return raw_values

    path.parent.mkdir(parents=True, exist_ok=True)
    arrays = {
        c: pa.array(get_values(c), _ARROW_TYPES[dtype])
        for c, dtype in table.types.items()
    }
    pq.write_table(pa.table(arrays), path)


def write_export(folder: Path, **rows_by_table: Iterable[Mapping]) -> str:
    """Write every table to ``folder``, leaving unspecified tables empty."""
    assert set(rows_by_table) <= set(TABLES)
    for name, table in TABLES.items():
        write_rows(folder / f"{name}.parquet", table, rows_by_table.get(name, ()))
    return str(folder)


def read_export(data_dir: str) -> dict[str, list[dict]]:
    """Read every table in ``data_dir`` as a list of rows, keyed by table name."""
    return {
        name: as_dicts(pq.read_table(f"{data_dir}/{name}.parquet")) for name in TABLES
    }


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query with the tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        return connection.sql(query).to_arrow_table()


def expected_repaired_links(data_dir: str) -> dict[str, list[dict]]:
    """Return the Discord and Twitter link tables produced by the ``repair_links`` query."""
    links = as_dicts(run_sql(build_query("repair_links"), data_dir))
    return {
        f"{network}_nfts": [
            {f"{network}_id": link["account_id"], "nft_symbol": link["nft_symbol"]}
            for link in links
            if link["network"] == network
        ]
        for network in ("discord", "twitter")
    }


def as_dicts(rows: Rows) -> list[dict]:
    """Convert rows to dicts, with timestamps in UTC regardless of the system time zone."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = rows.to_pylist()
    return [
        {
            k: v.astimezone(timezone.utc) if isinstance(v, datetime) else v
            for k, v in row.items()
        }
        for row in rows
    ]


def values(rows: Rows, *columns: str) -> list:
    """Return column values sorted with nulls first: scalars for one column, tuples for several."""
    selected = [tuple(row[column] for column in columns) for row in as_dicts(rows)]
    selected.sort(key=lambda row: [(value is not None, value) for value in row])
    return [row[0] for row in selected] if len(columns) == 1 else selected


def as_sorted_tuples(df: DataFrame) -> list[tuple]:
    """Collect all columns in schema order, with rows sorted as in :func:`values`."""
    return values(df, *df.columns)


def assert_same_rows(actual: Rows, expected: Rows) -> None:
    """Assert that columns and rows match in any order, comparing floats with a tolerance."""
    actual, expected = as_dicts(actual), as_dicts(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    if not actual:
        return
    columns = sorted(actual[0])
    assert columns == sorted(expected[0])
    sorted_actual, sorted_expected = (
        sorted((tuple(row[c] for c in columns) for row in rows), key=_sort_key)
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(sorted_actual, sorted_expected):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{columns}: {actual_row} instead of {expected_row}"


def assert_warehouse_matches(
    warehouse: Warehouse, expected_tables: Mapping[str, Rows]
) -> None:
    """Assert that the nine stored tables contain exactly the expected rows."""
    for table in STORED_TABLES:
        assert_same_rows(read_current(warehouse, table), expected_tables[table.name])


def largest_task_share(df: DataFrame) -> float:
    """Measure skew as the fraction of rows in the largest partition."""
    partition_ids = df.withColumn("task", F.spark_partition_id()).toArrow()["task"]
    return max(partition_ids.value_counts().field("counts").to_pylist()) / len(
        partition_ids
    )


def physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text; after an action, this is the final executed plan."""
    return df._jdf.queryExecution().executedPlan().toString()


def _sort_key(row: tuple) -> tuple:
    """Build a sort key with floats rounded and last, so floating-point error does not reorder rows."""
    exact_values = [
        value for value in row if value is not None and not isinstance(value, float)
    ]
    null_mask = [value is None for value in row]
    return (
        null_mask,
        exact_values,
        [float(f"{v:.9g}") for v in row if isinstance(v, float)],
    )


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return found == wanted
