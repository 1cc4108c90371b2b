"""Feed documents of a location, decoded once and kept for every later step."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rallypoint.operators.feeds import parse_documents
from rallypoint.session import configure, new_run_dir, shared_dir, write_documents
from rallypoint.sources import files

_kept: dict[tuple, str] = {}


def decoded_documents(spark: SparkSession, location: str) -> DataFrame:
    """One row per feed document of a location, with its value as VARIANT instead of the text.

    The first caller of an application parses the texts and writes the result to the shared folder;
    all others read that. Changed input files are decoded again.
    """
    configure(spark)
    path = f"{location}/feed_documents.parquet"
    key = (shared_dir(spark), path, files.fingerprint(spark, path))
    if key not in _kept:
        target = new_run_dir(spark, "decoded-documents")
        texts = spark.read.parquet(path)
        cores = spark.sparkContext.defaultParallelism
        if texts.rdd.getNumPartitions() < cores:  # a small input in few files, which one core would have to decode
            texts = texts.repartition(cores, "document_id")
        write_documents(parse_documents(texts).drop("body"), target)
        _kept[key] = target
    return spark.read.parquet(_kept[key])
