"""Validation of not-null, unique and foreign key constraints over whole tables.

Each rule first finds the violating keys from the key columns alone. There are usually few of them,
so the matching rows can be flagged without shuffling the table.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mintlake.operators.joins import anti_join, flag_matching_keys
from mintlake.schemas import Table
from mintlake.scratch import materialize

Reader = Callable[[Table], DataFrame]


@dataclass(frozen=True)
class NotNull:
    """The column must not be null."""

    column: str
    kind: ClassVar[str] = "not_null"


@dataclass(frozen=True)
class Unique:
    """The column, combined with ``within``, must be unique. All rows of a duplicate key fail."""

    column: str
    within: tuple[str, ...] = ()
    kind: ClassVar[str] = "unique"

    def offending_keys(self, df: DataFrame, read_table: Reader) -> DataFrame:
        return (
            df.groupBy(self.column, *self.within)
            .count()
            .filter("count > 1")
            .drop("count")
        )


@dataclass(frozen=True)
class ForeignKey:
    """Every value must exist in a column of the parent table, by default one of the same name."""

    column: str
    parent: Table
    parent_column: str | None = None
    kind: ClassVar[str] = "reference"

    def offending_keys(self, df: DataFrame, read_table: Reader) -> DataFrame:
        parent_keys = (
            read_table(self.parent)
            .select(self.parent_column or self.column)
            .toDF(self.column)
        )
        return anti_join(df.select(self.column).distinct(), parent_keys, self.column)


Rule = NotNull | Unique | ForeignKey


def rule_name(rule: Rule) -> str:
    """Return the name used for a rule in ``broken_rules``, such as ``unique:nft_symbol``."""
    return f"{rule.kind}:{rule.column}"


def with_broken_rules(
    df: DataFrame, rules: Sequence[Rule], read_table: Reader
) -> DataFrame:
    """Add a ``broken_rules`` column listing the rules that each row violates.

    Nulls pass every rule except :class:`NotNull`. ``read_table`` loads foreign key parent tables.
    """
    flagged, violations = df, []
    for index, rule in enumerate(rules):
        if isinstance(rule, NotNull):
            is_violated = F.col(rule.column).isNull()
        else:
            keys = materialize(rule.offending_keys(df, read_table))
            flagged = flag_matching_keys(
                flagged, keys, keys.columns, f"_breaks_{index}"
            )
            is_violated = F.col(f"_breaks_{index}")
        violations.append(F.when(is_violated, rule_name(rule)))
    return flagged.select(
        *df.columns, F.array_compact(F.array(*violations)).alias("broken_rules")
    )
