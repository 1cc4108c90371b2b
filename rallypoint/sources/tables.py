"""Stored tables: plain Parquet folders, and loads that add to them.

A location is a folder with ``{table}.parquet`` for each table. A load writes to folders of its
own inside these, ``{table}.parquet/load={id}``, and puts itself on the list in ``loads.parquet``
last. Readers take finished loads only, so a load that stops part-way leaves no trace. Most tables
are written whole, and their newest load counts; rankings and reports only grow, and all of their
loads count. One writer at a time is assumed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from rallypoint.schemas import TABLES
from rallypoint.sources import files

TABLE_NAMES = tuple(TABLES)


def conform_schema(df: DataFrame, name: str) -> DataFrame:
    """Select the table's columns in order, cast to the declared types."""
    spec = TABLES[name]
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in spec.schema.fields])


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    return spark.createDataFrame([], TABLES[name].schema)


#: Tables to which loads only add rows: the rankings, and what loads report.
GROWING = frozenset({"competitor_rankings", "rejected_rows", "unknown_references"})


def finished_loads(spark: SparkSession, location: str) -> list[Row]:
    """The finished loads of a location, oldest first: number, load, tables and batch_ids."""
    path = f"{location}/loads.parquet"
    return sorted(spark.read.parquet(path).collect()) if files.exists(spark, path) else []


def table_paths(spark: SparkSession, location: str, name: str) -> list[str]:
    """The folders whose files make up a table now; none if no load has written it."""
    loads = finished_loads(spark, location)
    if not loads:
        plain = f"{location}/{name}.parquet"
        return [plain] if files.exists(spark, plain) else []
    paths = [f"{location}/{name}.parquet/load={x.load}" for x in loads if name in x.tables]
    return paths if name in GROWING else paths[-1:]


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """One of the six tables of a location, with the columns of its schema."""
    paths = table_paths(spark, location, name)
    return conform_schema(spark.read.parquet(*paths), name) if paths else empty_table(spark, name)


class Load:
    """One load into a location. What it writes counts once ``finish`` has been called."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark, self.location, self.id = spark, location.rstrip("/"), uuid.uuid4().hex
        self.tables: list[str] = []

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.location, name)

    def written(self, name: str, columns: str) -> DataFrame:
        """The rows of finished loads in the given columns (DDL); those that a file lacks are null."""
        paths = table_paths(self.spark, self.location, name)
        return self.spark.read.schema(columns).parquet(*paths) if paths else self.spark.createDataFrame([], columns)

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write this load's rows of a table, and read them back from the files."""
        path = f"{self.location}/{name}.parquet/load={self.id}"
        df.write.parquet(path)
        self.tables.append(name)
        return self.spark.read.schema(df.schema).parquet(path)

    def finish(self, batch_ids: list[int] = ()) -> None:
        number = len(finished_loads(self.spark, self.location)) + 1
        row = self.spark.createDataFrame([(number, self.id, self.tables, list(batch_ids))],
                                         "number int, load string, tables array<string>, batch_ids array<bigint>")
        row.coalesce(1).write.mode("append").parquet(f"{self.location}/loads.parquet")


def copy_tables(spark: SparkSession, source: str, location: str, changed: dict[str, DataFrame] | None = None) -> str:
    """Start a new location with the six tables of another one, or what they have changed to; returns the new location.

    ``changed`` may hold further tables.
    """
    load = Load(spark, location)
    for name, rows in ({n: read_table(spark, source, n) for n in TABLE_NAMES} | (changed or {})).items():
        load.write(name, rows)
    load.finish()
    return location


def read_tables(spark: SparkSession, location: str, names=TABLE_NAMES) -> dict[str, DataFrame]:
    return {n: read_table(spark, location, n) for n in names}


def register_views(tables: dict[str, DataFrame]) -> None:
    """Expose tables as temporary views under their own names, for SQL."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def create_missing_tables(spark: SparkSession, location: str) -> DataFrame:
    """Create each absent table empty with its schema; leave existing ones untouched.

    Returns one row per table: table_name, existed, columns, rows.
    """
    report = []
    for name, spec in TABLES.items():
        path = f"{location}/{name}.parquet"
        existed = files.exists(spark, path)
        if not existed:
            empty_table(spark, name).write.mode("ignore").parquet(path)
        report.append((name, existed, len(spec.columns)))
    counts = None
    for name, _, _ in report:
        c = read_table(spark, location, name).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), "rows")
        counts = c if counts is None else counts.unionByName(c)
    meta = spark.createDataFrame(report, "table_name string, existed boolean, columns int")
    return meta.join(counts, "table_name").select("table_name", "existed", "columns", "rows")
