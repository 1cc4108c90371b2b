"""Sharding a corpus by a k-d tree over document metadata.

The corpus is split at the weighted median of its widest metadata dimension, and so is each
half, until every leaf holds about the target bytes. Documents that are alike in metadata
share a shard, and shards are equally large.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rallypoint.llm.stored import stored, text_session

#: Each pass over the metadata narrows a median to one of this many ranges.
RANGES = 4096
_TOP = 1 << 62


class Node(NamedTuple):
    """A part of the tree that holds ``leaves`` shards from number ``first`` on."""

    first: int
    leaves: int


def shard_documents(
    documents: DataFrame, shards: int | None = None, target_bytes: int | None = None, id_col: str = "doc_id",
    text_col: str = "text", dimensions: tuple[str, ...] = ("source", "lang"),
) -> DataFrame:
    """The shard of every document and its place in it, one row per input row.

    Give the number of shards, or the bytes that each should hold. A document's size is the
    bytes of its text plus 1. Shard sizes differ by about a document for each level of the tree,
    as rows of equal metadata, even equal rows, are split too. Returns the id, ``size``,
    ``text_crc32`` (0 for a null text), ``shard`` and ``slot``, which counts from 0 in each shard.
    With fewer documents than shards some shards stay empty.
    """
    text_session(documents)
    size = F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long") + 1
    coordinates = {"d0": _place(F.log2(size.cast("double")) / 64), "d1": _hashed(F.col(id_col))}
    coordinates |= {f"d{k + 2}": _hashed(F.col(c)) for k, c in enumerate(dimensions)}
    points = documents.select(
        F.col(id_col),
        size.alias("size"),
        F.crc32(F.coalesce(F.col(text_col), F.lit("")).cast("binary")).alias("text_crc32"),
        F.monotonically_increasing_id().alias("row"),
        *(c.alias(name) for name, c in coordinates.items()),
    )
    # the low half of each coordinate is a hash of the row, so that equal values can be split anywhere
    tie = F.xxhash64("row").bitwiseAND((1 << 31) - 1)
    points = stored(points, "shard-points")
    points = stored(points.select(id_col, "size", "text_crc32", "row", *((F.col(c) * (1 << 31) + tie).alias(c) for c in coordinates)), "shard-points")
    if shards is None:
        total = points.agg(F.sum("size")).first()[0] or 0
        shards = max(1, math.ceil(total / target_bytes))
    placed = _split(points.withColumn("shard", F.lit(0)), [Node(0, shards)], list(coordinates))
    return _slots(placed.select(id_col, "size", "text_crc32", "row", "shard")).drop("row")


def _place(share: Column) -> Column:
    return (share * (1 << 31)).cast("long")


def _hashed(value: Column) -> Column:
    return F.xxhash64(value.cast("string")).bitwiseAND((1 << 31) - 1)


def _split(points: DataFrame, nodes: list[Node], dimensions: list[str]) -> DataFrame:
    """Points with their leaf as ``shard``; each round halves every node of the level."""
    spark = points.sparkSession
    while nodes := [n for n in nodes if n.leaves > 1]:
        ends = [f(d).alias(f"{f.__name__}_{d}") for d in dimensions for f in (F.min, F.max)]
        spread = {r["shard"]: r for r in points.groupBy("shard").agg(F.sum("size").alias("bytes"), *ends).collect()}
        nodes = [n for n in nodes if n.first in spread]
        widest, wanted = {}, {}
        for first, leaves in nodes:
            row = spread[first]
            widest[first] = max(dimensions, key=lambda d: row[f"max_{d}"] - row[f"min_{d}"])
            wanted[first] = row["bytes"] * (leaves // 2) / leaves
        cuts = _medians(points, widest, wanted)
        rows = [(n.first, widest[n.first], cuts[n.first], n.first + n.leaves // 2) for n in nodes]
        table = spark.createDataFrame(rows, "shard int, dimension string, cut long, upper int")
        value = _coordinate(dimensions)
        points = points.join(F.broadcast(table), "shard", "left")  # one row for each node of the level
        points = points.withColumn("shard", F.when(value >= F.col("cut"), F.col("upper")).otherwise(F.col("shard")))
        points = points.drop("dimension", "cut", "upper")
        nodes = [m for n in nodes for m in (Node(n.first, n.leaves // 2), Node(n.first + n.leaves // 2, n.leaves - n.leaves // 2))]
    return points


def _coordinate(dimensions: list[str]) -> Column:
    value = F.when(F.col("dimension") == dimensions[0], F.col(dimensions[0]))
    for d in dimensions[1:]:
        value = value.when(F.col("dimension") == d, F.col(d))
    return value


def _medians(points: DataFrame, widest: dict[int, str], wanted: dict[int, float]) -> dict[int, int]:
    """For each node, the coordinate below which the wanted bytes lie.

    Sizes are summed by range, then by range within the range that the median is in, until
    that range has one coordinate or one row.
    """
    spark = points.sparkSession
    open_ = {first: (0, _TOP, 0.0) for first in widest}
    cuts = {}
    while open_:
        rows = [(f, widest[f], low, max(1, -(-(high - low) // RANGES)), high) for f, (low, high, _) in open_.items()]
        table = spark.createDataFrame(rows, "shard int, dimension string, low long, step long, high long")
        value = _coordinate(sorted(set(widest.values())))
        inside = points.join(F.broadcast(table), "shard").withColumn("value", value).where("value >= low AND value < high")
        ranges = inside.groupBy("shard", F.expr("(value - low) div step").alias("range"))
        sums = ranges.agg(F.sum("size").alias("bytes"), F.count("*").alias("n"), F.min("value").alias("least")).collect()
        steps = {r[0]: r[3] for r in rows}
        for first in list(open_):
            low, high, below = open_.pop(first)
            for r in sorted((r for r in sums if r["shard"] == first), key=lambda r: r["range"]):
                if below + r["bytes"] >= wanted[first]:
                    break
                below += r["bytes"]
            if r["n"] == 1 or steps[first] == 1:
                # the row at the median goes to the side that it makes more even
                cuts[first] = r["least"] + (below + r["bytes"] / 2 < wanted[first])
            else:
                start = low + r["range"] * steps[first]
                open_[first] = (start, min(high, start + steps[first]), below)
    return cuts


def _slots(placed: DataFrame) -> DataFrame:
    """Rows numbered from 0 within their shard.

    Each shard is dealt into parts small enough for one task, numbered part after part.
    """
    parts = max(1, placed.count() // 200_000)
    placed = placed.withColumn("part", F.pmod(F.xxhash64("row"), F.lit(parts)).cast("int"))
    counts = placed.groupBy("shard", "part").agg(F.count("*").alias("n"))
    counts = counts.selectExpr("shard", "part", "sum(n) OVER (PARTITION BY shard ORDER BY part) - n AS before")
    numbered = placed.selectExpr("*", "row_number() OVER (PARTITION BY shard, part ORDER BY row) - 1 AS own")
    return numbered.join(counts, ["shard", "part"]).withColumn("slot", F.col("own") + F.col("before")).drop("part", "own", "before")
