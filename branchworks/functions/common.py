"""Column and DataFrame helpers shared by the operators.

All of them build Catalyst expressions, so they stay inside whole-stage code
generation; none runs Python per row.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def full_name(first: Column, last: Column) -> Column:
    """``first || ' ' || last``; NULL when either part is NULL."""
    return F.concat(first, F.lit(" "), last)


def joined_sorted_distinct(values: Column, sep: str) -> Column:
    """Distinct non-NULL array elements, sorted ascending, joined with ``sep``.

    An empty or all-NULL array gives NULL, never an empty string.
    """
    arr = F.array_sort(F.array_distinct(F.filter(values, lambda x: x.isNotNull())))
    return F.when(F.size(arr) > 0, F.array_join(arr, sep))


def latest_by(df: DataFrame, keys: list[str], order: list[str], keep: list[str]) -> DataFrame:
    """One row per ``keys``: the row whose ``order`` columns are greatest.

    Written as a ``max`` over a struct rather than a ranked window, so Spark
    runs it as a hash aggregate with a map-side partial step: a key with
    millions of rows is reduced before the shuffle instead of being sorted
    in one task. ``order`` is compared left to right, so later columns break
    ties of earlier ones. NULLs sort lowest.
    """
    packed = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in keep if c not in order])
    best = df.groupBy(*keys).agg(F.max(packed).alias("_best"))
    return best.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in keep])


def ntz_lit(value) -> Column:
    """A zone-less time literal from a ``datetime`` or ``date``, read from its text.

    Going through the text keeps the wall-clock value whatever the time zone
    of the Python process or the Spark session.
    """
    text = value.isoformat(sep=" ") if hasattr(value, "hour") else f"{value.isoformat()} 00:00:00"
    return F.lit(text).cast("timestamp_ntz")


def ntz_micros(col: Column) -> Column:
    """Microseconds since 1970-01-01 00:00 of a zone-less time, independent of the session time zone.

    Built from the value's own fields, so ordering and differences never shift
    around daylight-saving changes of the session zone.
    """
    days = F.datediff(F.to_date(col), F.lit("1970-01-01").cast("date")).cast("bigint")
    whole_minutes = days * 1440 + F.hour(col) * 60 + F.minute(col)
    return whole_minutes * 60_000_000 + (F.extract(F.lit("SECOND"), col) * 1_000_000).cast("bigint")


def flag_is(col: Column, value: str) -> Column:
    """``col = value`` where NULL counts as false (null-safe, so Parquet can push it down)."""
    return col.eqNullSafe(F.lit(value))


def stripped(col: Column) -> Column:
    """The text without white space at its ends."""
    return F.btrim(col, F.lit(" \t\n\x0b\f\r"))


def select_typed(df: DataFrame, columns: Iterable[tuple[str, str]]) -> DataFrame:
    """Project to ``(name, type)`` pairs, casting each; missing names become typed NULLs."""
    present = set(df.columns)
    return df.select(
        *[(F.col(n) if n in present else F.lit(None)).cast(t).alias(n) for n, t in columns]
    )


def parse_columns(ddl: str) -> list[tuple[str, str]]:
    """``"a bigint, b decimal(19,9)"`` -> ``[("a", "bigint"), ("b", "decimal(19,9)")]``."""
    return re.findall(r"(\w+)\s+([a-z_]+(?:\(\d+,\d+\))?)", ddl)
