"""Session settings the library relies on, and the shared working folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_SQL_SETTINGS = {
    # a feed object with a repeated key keeps its last value instead of failing the document
    "spark.sql.variant.allowDuplicateKeys": "true",
    # feed documents go to and from Python a few megabytes at a time, not 10,000 at once
    "spark.sql.execution.arrow.maxBytesPerBatch": str(16 << 20),
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime SQL settings the feed parsing and the joins expect."""
    for key, value in _SQL_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    # checkpoints (hierarchy rounds, decoded feeds, new ids) need a checkpoint folder
    shared_dir(spark)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and written tables.

    Taken from ``spark.checkpoint.dir`` of the session. A local session that names none
    gets a local folder; on a cluster, executors could not reach one, so it is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    local = tempfile.mkdtemp(prefix="rallypoint-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared folder for one job run."""
    return f"{shared_dir(spark)}/runs/{label}-{uuid.uuid4().hex[:12]}"


def written(rows: DataFrame, label: str) -> DataFrame:
    """``rows`` written under the shared folder and read back.

    Loops use it rather than checkpoints: a checkpoint keeps the planner's size estimate,
    which joins multiply in every round until it overflows.
    """
    path = new_run_dir(rows.sparkSession, label)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


#: Readers take up to 4,096 rows at once, but never more than a row group holds. A rankings document can take
#: a hundred kilobytes and more, so row groups of the usual 128 MB would fill an executor's memory.
DOCUMENT_ROW_GROUP_BYTES = 2 * 1024 * 1024


#: How many documents a task reads at once from files whose row groups others have chosen.
DOCUMENTS_AT_ONCE = 64


def write_documents(df: DataFrame, path: str) -> None:
    """Write rows that hold whole documents, a few at a time.

    Files that ``df`` reads may have row groups of any size, so their readers take few rows at once. What is
    written gets row groups so small that reading them takes little memory.
    """
    conf, setting = df.sparkSession.conf, "spark.sql.parquet.columnarReaderBatchSize"
    before = conf.get(setting)
    conf.set(setting, DOCUMENTS_AT_ONCE)
    try:
        df.write.option("parquet.block.size", DOCUMENT_ROW_GROUP_BYTES).parquet(path)
    finally:
        conf.set(setting, before)


def kept(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once under the shared folder and read back.

    Later steps read the files: nothing behind them runs again, not even after the loss of an
    executor, and joins are planned with the true size.
    """
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
