"""Auditing raw tables against rules that are plain data.

Every table is scanned once for all rules that concern it.  A row contributes one entry per
rule it breaks, one per reference it makes and one per reference it could answer.  All entries
meet in a single aggregation by rule and key, which combines repeated keys before the shuffle.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


class NotNull(NamedTuple):
    """No row of the table has a null in the column."""
    name: str
    table: str
    column: str


class MaxLength(NamedTuple):
    """No text of the column has more than ``length`` characters; null passes."""
    name: str
    table: str
    column: str
    length: int


class Reference(NamedTuple):
    """The columns' values occur together in the parent's columns; rows with a null among them pass.

    ``where`` and ``parent_where`` are SQL conditions on the rows that refer and on those referred to.
    """
    name: str
    table: str
    columns: tuple[str, ...]
    parent: str
    parent_columns: tuple[str, ...]
    where: str = "true"
    parent_where: str = "true"


Rule = NotNull | MaxLength | Reference


def _entry(rule: Rule, when: Column, key: Column, is_parent: bool = False) -> Column:
    return F.when(when, F.struct(F.lit(rule.name).alias("rule"), key.alias("key"), F.lit(is_parent).alias("answers")))


def _key(columns: tuple[str, ...]) -> Column:
    return F.array(*[F.col(c).cast("string") for c in columns])


def _complete(columns: tuple[str, ...]) -> Column:
    return reduce(Column.__and__, [F.col(c).isNotNull() for c in columns])


def _entries(rule: Rule, table: str) -> list[Column]:
    """What a row of ``table`` contributes to one rule."""
    broken = F.lit(None).cast("array<string>")
    match rule:
        case NotNull():
            return [_entry(rule, F.col(rule.column).isNull(), broken)] if rule.table == table else []
        case MaxLength():
            return [_entry(rule, F.length(rule.column) > rule.length, broken)] if rule.table == table else []
    found = []
    if rule.table == table:
        found.append(_entry(rule, F.expr(rule.where) & _complete(rule.columns), _key(rule.columns)))
    if rule.parent == table:
        found.append(_entry(rule, F.expr(rule.parent_where) & _complete(rule.parent_columns), _key(rule.parent_columns), True))
    return found


def audit_tables(spark: SparkSession, read: Callable[[str], DataFrame], rules: list[Rule]) -> DataFrame:
    """``(constraint_name, table_name, violations)`` for every rule; every offending row counts, repeats too."""
    tables = {t for r in rules for t in (r.table, getattr(r, "parent", r.table))}
    parts = []
    for table in sorted(tables):
        entries = F.filter(F.array(*[e for r in rules for e in _entries(r, table)]), lambda e: e.isNotNull())
        parts.append(read(table).select(F.inline(entries)))
    keys = reduce(DataFrame.union, parts).groupBy("rule", "key").agg(F.count_if(~F.col("answers")).alias("n"), F.some("answers").alias("answered"))
    counts = keys.where("not answered").groupBy("rule").agg(F.sum("n").alias("n"))
    named = spark.range(1).select(F.inline(F.array(*[
        F.struct(F.lit(r.name).alias("constraint_name"), F.lit(r.table).alias("table_name")) for r in rules])))
    return named.join(counts, F.col("constraint_name") == F.col("rule"), "left").select(
        "constraint_name", "table_name", F.coalesce("n", F.lit(0)).cast("bigint").alias("violations"))
