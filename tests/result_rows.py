"""Query results as sorted plain rows, from Spark and from DuckDB, and their comparison."""

from __future__ import annotations

import math
from decimal import Decimal

TABLES = [
    "media_asset", "asset_text", "asset_genre", "genre", "gui_language", "vod_track", "object_relationship",
    "sheet_cells", "locale_map", "market_snapshot", "trade_zone",
]


def duck(path: str):
    import duckdb

    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}/{name}.parquet')")
    return con


def norm_value(x):
    if x is None:
        return None
    if isinstance(x, float):
        if math.isnan(x):
            return None
        return round(x, 9)
    if isinstance(x, Decimal):
        return round(float(x), 9)
    if isinstance(x, dict):
        return tuple(sorted((k, norm_value(v)) for k, v in x.items()))
    if isinstance(x, (list, tuple)):
        return tuple(norm_value(v) for v in x)
    if hasattr(x, "tolist"):
        return norm_value(x.tolist())
    return x


def sort_key(row):
    return tuple((v is not None, str(type(v)), v if not isinstance(v, tuple) else str(v)) for v in row)


def spark_rows(df) -> list[tuple]:
    return sorted((tuple(norm_value(v) for v in r) for r in df.collect()), key=sort_key)


def duck_rows(con, sql: str, columns: list[str]) -> list[tuple]:
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return sorted((tuple(norm_value(r[i]) for i in idx) for r in rel.fetchall()), key=sort_key)


def assert_same_rows(actual: list[tuple], expected: list[tuple], name: str = ""):
    if actual == expected:
        return
    a, e = set(actual), set(expected)
    msg = f"{name}: {len(actual)} rows vs {len(expected)} expected; "
    msg += f"only actual {sorted(a - e, key=sort_key)[:3]}; only expected {sorted(e - a, key=sort_key)[:3]}"
    raise AssertionError(msg)
