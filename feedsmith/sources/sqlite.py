"""Catalog tables stored as many single-file SQLite databases, read as one typed DataFrame per table.

A catalog export can arrive as one SQLite file per catalog. ``read_catalog_table`` reads one table
from every matching file with a Spark Python data source: each (file, rowid range) is one input
partition, so files are read in parallel by executor tasks and a large file can be split into
several ranges. Each task opens its file read-only with the standard library's ``sqlite3`` and
streams rows out in fetches; the ``catalog`` column tags each row with its file. Only the columns
of the requested schema are selected in SQL; everything else the query does runs in Spark.

The files must sit on a path every executor can open (a shared or mounted folder).
"""

from __future__ import annotations

import datetime as dt
import glob as globlib
import os
import sqlite3
from collections.abc import Iterator, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

SOURCE_NAME = "sqlite_catalog"
CATALOG_COLUMN = "catalog"
_FETCH_ROWS = 10_000


class FileRange(InputPartition):
    """One file, and the rowid range of the table to read from it (None: the whole table)."""

    def __init__(self, path: str, name: str, low: int | None, high: int | None):
        super().__init__((path, low, high))
        self.path = path
        self.name = name
        self.low = low
        self.high = high


def _quote(identifier: str) -> str:
    return '"' + identifier.replace('"', '""') + '"'


def _open(path: str) -> sqlite3.Connection:
    return sqlite3.connect(f"file:{path}?mode=ro", uri=True)


def _timestamp(value):
    if value is None or isinstance(value, dt.datetime):
        return value
    if isinstance(value, (int, float)):  # microseconds since 1970, UTC
        return dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=int(value))
    text = str(value).replace("T", " ").rstrip("Z")
    return dt.datetime.fromisoformat(text)


def _converter(data_type: T.DataType):
    if isinstance(data_type, (T.TimestampType, T.TimestampNTZType)):
        return _timestamp
    if isinstance(data_type, T.BooleanType):
        return lambda v: None if v is None else bool(v)
    if isinstance(data_type, (T.LongType, T.IntegerType, T.ShortType)):
        return lambda v: None if v is None else int(v)
    if isinstance(data_type, (T.DoubleType, T.FloatType)):
        return lambda v: None if v is None else float(v)
    if isinstance(data_type, T.StringType):
        return lambda v: None if v is None else (v.decode("utf-8") if isinstance(v, bytes) else str(v))
    return lambda v: v


class SqliteCatalogReader(DataSourceReader):
    def __init__(self, options: dict, schema: T.StructType):
        self.root = options["path"].removeprefix("file:").rstrip("/")
        self.pattern = options.get("pathGlobFilter", "*.db")
        self.table = options["table"]
        self.rows_per_partition = int(options.get("rowsPerPartition", "0"))
        self.schema = schema

    def partitions(self) -> Sequence[InputPartition]:
        """One partition per file; with ``rowsPerPartition`` a file is cut into rowid ranges.

        Only file names are listed here (and, when cutting, each table's smallest and largest
        rowid, read from the ends of its index); no rows pass through the Spark driver.
        """
        paths = sorted(globlib.glob(os.path.join(self.root, "**", self.pattern), recursive=True))
        parts: list[InputPartition] = []
        for path in paths:
            name = os.path.relpath(path, self.root)
            if self.rows_per_partition <= 0:
                parts.append(FileRange(path, name, None, None))
                continue
            with _open(path) as con:
                low, high = con.execute(f"SELECT min(rowid), max(rowid) FROM {_quote(self.table)}").fetchone()
            if low is None:
                continue
            for start in range(low, high + 1, self.rows_per_partition):
                parts.append(FileRange(path, name, start, min(high, start + self.rows_per_partition - 1)))
        return parts

    def read(self, partition: FileRange) -> Iterator[tuple]:
        fields = [f for f in self.schema.fields if f.name != CATALOG_COLUMN]
        converters = [_converter(f.dataType) for f in fields]
        tag_at = [f.name for f in self.schema.fields].index(CATALOG_COLUMN) if CATALOG_COLUMN in self.schema.names else None
        columns = ", ".join(_quote(f.name) for f in fields)
        sql = f"SELECT {columns} FROM {_quote(self.table)}"
        args: tuple = ()
        if partition.low is not None:
            sql += " WHERE rowid BETWEEN ? AND ?"
            args = (partition.low, partition.high)
        con = _open(partition.path)
        try:
            cursor = con.execute(sql, args)
            while True:
                batch = cursor.fetchmany(_FETCH_ROWS)
                if not batch:
                    break
                for raw in batch:
                    values = [convert(v) for convert, v in zip(converters, raw)]
                    if tag_at is not None:
                        values.insert(tag_at, partition.name)
                    yield tuple(values)
        finally:
            con.close()


class SqliteCatalogSource(DataSource):
    """``spark.read.format("sqlite_catalog").schema(...).option("table", ...).load(folder)``."""

    @classmethod
    def name(cls) -> str:
        return SOURCE_NAME

    def schema(self):
        raise ValueError("give the table's schema with .schema(...)")

    def reader(self, schema: T.StructType) -> DataSourceReader:
        return SqliteCatalogReader(self.options, schema)


def register(spark: SparkSession) -> None:
    spark.dataSource.register(SqliteCatalogSource)


def read_catalog_table(
    spark: SparkSession, root: str, table: str, schema: str | T.StructType, pattern: str = "*.db",
    rows_per_partition: int = 0,
) -> DataFrame:
    """Table ``table`` of every SQLite file under ``root`` matching ``pattern``, with a ``catalog`` column.

    ``schema`` lists the columns to read with their Spark types; the ``catalog`` column (the file's
    path relative to ``root``) is added to it when missing.
    """
    register(spark)
    if isinstance(schema, str):
        schema = T.StructType.fromDDL(schema)
    if CATALOG_COLUMN not in schema.names:
        schema = schema.add(CATALOG_COLUMN, T.StringType())
    return (
        spark.read.format(SOURCE_NAME).schema(schema)
        .option("table", table).option("pathGlobFilter", pattern)
        .option("rowsPerPartition", str(rows_per_partition))
        .load(root)
    )


def read_catalog_databases(
    spark: SparkSession, root: str, schemas: dict[str, str | T.StructType], pattern: str = "*.db",
    rows_per_partition: int = 0,
) -> dict[str, DataFrame]:
    """Every table named in ``schemas`` from every SQLite file under ``root``, tagged by file."""
    return {
        table: read_catalog_table(spark, root, table, schema, pattern, rows_per_partition)
        for table, schema in schemas.items()
    }


def catalog_contents(tables: dict[str, DataFrame]) -> DataFrame:
    """What each catalog file holds: its rows and its different rows per table.

    ``tables`` is the result of :func:`read_catalog_databases`; returns
    ``(catalog, table_name, n_rows, n_different)``. Tables without rows in a file have no row.
    """
    rows = [
        df.groupBy(*df.columns).count().groupBy(CATALOG_COLUMN).agg(
            F.sum("count").alias("n_rows"), F.count(F.lit(1)).alias("n_different")
        ).select(CATALOG_COLUMN, F.lit(name).alias("table_name"), "n_rows", "n_different")
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, rows)
