"""Job bookmarks, stored in single-row tables so that progress is committed with the job's output."""

from __future__ import annotations

from mintlake.schemas import Table
from mintlake.sources.tables import Warehouse
from mintlake.sources.writes import replace


class Bookmark:
    """A named integer position that tracks a job's progress."""

    def __init__(self, name: str):
        self.table = Table(name, {"position": "bigint"})

    def read(self, warehouse: Warehouse) -> int | None:
        return (
            warehouse.read(self.table).first()[0]
            if warehouse.holds(self.table)
            else None
        )

    def write(self, warehouse: Warehouse, position: int) -> None:
        replace(
            warehouse,
            self.table,
            warehouse.spark.sql(f"SELECT {position:d}L AS position"),
        )
