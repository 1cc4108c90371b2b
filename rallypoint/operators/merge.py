"""Merging batches into stored tables: last write per key, keyed upsert, new ids.

Nothing here collects rows to the driver or numbers rows in one unpartitioned
window. The last write per key is a ``max_by`` aggregation, which combines map-side,
so a key holding a large share of the rows costs no more than any other. New
consecutive ids come from a range-partitioned, checkpointed copy: per-partition
counts (one number per partition) give each partition its offset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_by_key(rows: DataFrame, key: str, order: str = "_ord") -> DataFrame:
    """One row per non-null key: the row greatest in ``order`` (the last write), whole."""
    cols = [c for c in rows.columns if c != key]
    best = (rows.filter(F.col(key).isNotNull()).groupBy(key)
            .agg(F.max_by(F.struct(*cols), F.col(order)).alias("_row")))
    return best.select(key, *[F.col(f"_row.{c}").alias(c) for c in cols])


def upsert(target: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Replace target rows whose key is in the batch, keep the others, add new keys.

    The batch must hold one row per key (see ``latest_by_key``). An empty batch
    leaves the target as it is, and applying the same batch twice changes nothing.
    """
    cols = target.columns
    kept = target.join(batch.select(key), key, "left_anti")
    return kept.unionByName(batch.select(*cols))


def consecutive_ids(df: DataFrame, order: list[Column | str], start: Column | int, name: str = "row_id",
                    partitions: int | None = None) -> DataFrame:
    """Number rows ``start+1, start+2, …`` in ``order`` (which must be unique), distributed.

    The rows are range-partitioned and sorted on ``order`` and checkpointed to the
    shared folder, which fixes every partition's content and row order, so the
    count pass and the numbering pass see the same data even if an executor is lost.
    A row's id is ``start + rows in earlier partitions + its position in its partition``.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    frozen = df.repartitionByRange(n, *order).sortWithinPartitions(*order).checkpoint(eager=True)
    counts = {r.pid: r.n for r in frozen.groupBy(F.spark_partition_id().alias("pid"))
              .agg(F.count(F.lit(1)).alias("n")).collect()}
    offsets, acc = [], 0
    for pid in range(frozen.rdd.getNumPartitions()):
        offsets.append(acc)
        acc += counts.get(pid, 0)
    start_col = start if isinstance(start, Column) else F.lit(start)
    pid = F.spark_partition_id()
    # position inside the partition: the low 33 bits of the per-partition row counter
    position = F.monotonically_increasing_id() - F.shiftleft(pid.cast("bigint"), 33)
    offset = F.element_at(F.array(*[F.lit(o).cast("bigint") for o in offsets] or [F.lit(0).cast("bigint")]),
                          pid + 1)
    return frozen.withColumn(name, start_col.cast("bigint") + offset + position + 1)
