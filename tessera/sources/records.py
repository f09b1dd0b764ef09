"""Typed records from delimited text lines, with malformed lines set aside.

A line is split on a literal separator (empty pieces kept), fields are checked and cast
by position, and the line is either kept as a typed row or returned in a rejects frame
with a reason.  ``valid + rejected == input`` always holds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INT_MAX = 2147483647
DIGITS = r"\A[0-9]+\z"


def split_literal(line: Column, sep: str) -> Column:
    """Split on a literal separator, keeping empty pieces."""
    import re
    return F.split(line, re.escape(sep), -1)


def digits_up_to(s: Column, limit: int | None) -> Column:
    """True when ``s`` is ASCII digits whose value fits ``limit`` (or a signed 64-bit long)."""
    val = s.try_cast("bigint")
    ok = s.rlike(DIGITS) & val.isNotNull()
    if limit is not None:
        ok = ok & (val <= F.lit(limit))
    return ok


def split_records(lines: DataFrame, line_col: str, sep: str, fields: list[tuple[str, str, Column | None]],
                  keep: list[str] = (), n_fields: int | None = None):
    """Split ``line_col`` and cast by position.

    ``fields`` is a list of ``(name, spark_type, check)``; ``check`` is a boolean column over
    the raw piece (bound as column ``__f``) or None.  Returns ``(typed, rejects)``; rejects
    carry the ``keep`` columns, the raw line and a ``reason``.
    """
    parts = split_literal(F.col(line_col), sep)
    base = lines.select(*keep, F.col(line_col), parts.alias("__parts"))
    n = n_fields or len(fields)
    reason = F.when(F.size("__parts") != n, F.lit(f"expected {n} fields"))
    for i, (name, typ, check) in enumerate(fields):
        piece = F.get(F.col("__parts"), i)
        if check is not None:
            reason = reason.when(~F.coalesce(check(piece), F.lit(False)), F.lit(f"bad {name}"))
    base = base.withColumn("__reason", reason)
    typed = base.where(F.col("__reason").isNull()).select(
        *keep, *[F.get(F.col("__parts"), i).cast(typ).alias(name) for i, (name, typ, _c) in enumerate(fields)])
    rejects = base.where(F.col("__reason").isNotNull()).select(*keep, F.col(line_col), F.col("__reason").alias("reason"))
    return typed, rejects
