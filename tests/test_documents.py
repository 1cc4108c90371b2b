"""Decoded documents must be readable a few at a time."""

import glob
import json

import pyarrow.parquet as pq
from pyspark.sql import DataFrameWriter

from rallypoint.schemas import FEED_DOCUMENTS
from rallypoint.session import configure, shared_dir, write_documents
from rallypoint.sources import documents
from rallypoint.sources.tables import copy_tables
from rallypoint.streaming.jobs import start_rankings_feed_load


def made_up_documents(spark, n):
    """Rankings documents of about 80 kB, whose names are hashes made up for the test."""
    item = "to_json(struct(i AS rank, sha2(concat(id, '-', i), 512) AS name))"
    body = f"concat('{{\"rankings\": [', array_join(transform(sequence(1, 500), i -> {item}), ','), ']}}')"
    rows = spark.range(n).selectExpr("id AS document_id", "id AS request_id", "1L AS batch_id", "'doubles_rankings' AS feed",
                                     "timestamp'2025-01-01' AS fetched_at", f"{body} AS body")
    return rows.select([rows[f.name].cast(f.dataType) for f in FEED_DOCUMENTS.fields])


def row_groups(path):
    files = [pq.ParquetFile(f).metadata for f in glob.glob(f"{path.removeprefix('file:')}/*.parquet")]
    return [m.row_group(k) for m in files for k in range(m.num_row_groups)]


def test_decoded_documents_have_small_row_groups(spark, tmp_path):
    made_up_documents(spark, 1600).write.parquet(f"{tmp_path}/feed_documents.parquet")
    decoded = documents.decoded_documents(spark, str(tmp_path))
    groups = row_groups(decoded.inputFiles()[0].rpartition("/")[0].replace("file://", "file:"))
    # sizes are looked at after every 100 rows at the earliest
    assert max(g.num_rows for g in groups) <= 110
    assert sum(g.num_rows for g in groups) == 1600
    assert json.loads(decoded.where("document_id = 7").selectExpr("to_json(doc) AS d").first().d)["rankings"][499]["rank"] == 500


def test_a_stream_decodes_into_small_row_groups(spark, tmp_path, data_root):
    made_up_documents(spark, 400).coalesce(1).write.parquet(f"{tmp_path}/arrivals/part=0")
    runs = f"{shared_dir(spark).removeprefix('file:')}/runs"
    before = set(glob.glob(f"{runs}/decoded-batch-*"))
    target = copy_tables(spark, f"{data_root}/sf0.001", f"{tmp_path}/tables")
    start_rankings_feed_load(spark, f"{tmp_path}/arrivals/*", target, f"{tmp_path}/checkpoint").awaitTermination()
    (decoded,) = set(glob.glob(f"{runs}/decoded-batch-*")) - before
    groups = row_groups(decoded)
    assert max(g.num_rows for g in groups) <= 110 and sum(g.num_rows for g in groups) == 400


def test_documents_are_read_a_few_at_a_time(spark, tmp_path, monkeypatch):
    """Whatever row groups the files have; the session's own setting comes back afterwards."""
    setting, seen, write = "spark.sql.parquet.columnarReaderBatchSize", [], DataFrameWriter.parquet

    def noted(writer, path):
        seen.append(int(spark.conf.get(setting)))
        write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", noted)
    before = configure(spark).conf.get(setting)
    write_documents(made_up_documents(spark, 3), f"{tmp_path}/documents")
    assert seen[0] <= 64 and spark.conf.get(setting) == before
    assert spark.read.parquet(f"{tmp_path}/documents").count() == 3
