"""Intermediate tables in the session's shared folder, and settings for work on long texts."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from rallypoint.session import new_run_dir, shared_dir

_TEXT_SETTINGS = {
    # texts differ in length by orders of magnitude, so Arrow batches are bounded by bytes
    "spark.sql.execution.arrow.maxRecordsPerBatch": "2000",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(16 << 20),
}


def text_session(df: DataFrame) -> SparkSession:
    """The session of ``df``, with a checkpoint folder and small Arrow batches."""
    spark = df.sparkSession
    shared_dir(spark)
    for key, value in _TEXT_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


@contextmanager
def _brief_shuffles(spark: SparkSession) -> Iterator[None]:
    """Writes in this block remove their shuffle files when they are done: later steps read what was written.

    Otherwise the files stay until the driver happens to collect its garbage.
    """
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def stored(df: DataFrame, label: str, compression: str | None = None) -> DataFrame:
    """``df`` written once as Parquet under the shared folder and read back.

    Later steps read the files, so a lost executor never makes the work behind them run again.
    """
    path = new_run_dir(df.sparkSession, label)
    with _brief_shuffles(df.sparkSession):
        df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def partitioned(df: DataFrame, key: str, label: str) -> DataFrame:
    """``df`` stored like ``stored`` does, in buckets of ``key``: joins on it don't move these rows again."""
    spark = df.sparkSession
    path = new_run_dir(spark, label)
    name = path.rpartition("/")[2].replace("-", "_")
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    with _brief_shuffles(spark):
        df.repartition(buckets, key).write.option("path", path).bucketBy(buckets, key).saveAsTable(name)
    return spark.table(name)
