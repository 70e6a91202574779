"""Keeping one row per key: the latest version, or the first row under an ordering.

Both are expressed as a grouped ``min`` over a struct whose leading fields are the ordering, so the
whole winning row travels together (columns are never mixed across rows) and Spark aggregates
partially on the map side before the shuffle: a key holding a large share of the rows is reduced
to one row per input partition first, so a hot key does not overload one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_ORDER_PREFIX = "__o"


def _as_col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def first_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """One whole row per ``keys``: the row smallest by ``order``, NULLs first, ascending.

    ``order`` items are columns or expressions; ties beyond them are broken by the remaining
    ``columns`` in the order given, so the result is deterministic. NULL keys form one group.
    Returns ``keys`` followed by ``columns``.
    """
    keys = list(keys)
    if columns is None:
        columns = [c for c in df.columns if c not in keys]
    fields = [_as_col(o).alias(f"{_ORDER_PREFIX}{i}") for i, o in enumerate(order)]
    fields += [F.col(c).alias(c) for c in columns]
    best = df.groupBy(*keys).agg(F.min(F.struct(*fields)).alias("__best"))
    return best.select(*keys, *[F.col(f"__best.{c}").alias(c) for c in columns])


def newest_first_key(df: DataFrame, time_col: str) -> Column:
    """An ascending key that puts later times first: minus the microseconds since 1970.

    Works on wall-clock (``timestamp_ntz``) and instant (``timestamp``) columns alike, without a
    time-zone conversion that could reorder or merge values.
    """
    col = F.col(time_col)
    if df.schema[time_col].dataType.simpleString() != "timestamp_ntz":
        return F.lit(0) - F.unix_micros(col)
    # Wall-clock value: whole days plus the time of day, all read without a zone conversion.
    days = F.datediff(F.to_date(col), F.lit("1970-01-01").cast("date")).cast("bigint")
    seconds = F.hour(col) * 3600 + F.minute(col) * 60
    micros = (F.date_part(F.lit("SECOND"), col) * 1_000_000).cast("bigint")
    return F.lit(0) - (days * 86_400_000_000 + seconds.cast("bigint") * 1_000_000 + micros)


def latest_version(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    tie_columns: Sequence[str],
) -> DataFrame:
    """One row per ``keys``: the version with the latest ``time_col``.

    Versions tying on the latest time are resolved by the smallest ``tie_columns`` in order,
    NULLs first. Exact repeated rows therefore count once. The result is the same for any split
    of the input into batches merged one after another, because the
    choice is a minimum under a total order.
    """
    newest_first = newest_first_key(df, time_col).alias("__newest_first")
    columns = [c for c in df.columns if c not in keys]
    return first_per_group(df, keys, [newest_first, *tie_columns], columns)
