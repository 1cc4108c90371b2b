"""Streams must end where the batch jobs over the same input end."""

import collections

import duckdb

from rallypoint import jobs
from rallypoint.sources.tables import copy_tables, read_table
from rallypoint.streaming.jobs import FETCH_HEALTH_SQL, read_latest_ranking, start_latest_ranking, start_rankings_feed_load


def rows(df):
    return collections.Counter(tuple(r) for r in df.collect())


def duck(location, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ["fetch_attempts", "competitors", "competitor_rankings"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{location}/{t}.parquet')")
    return collections.Counter(tuple(r) for r in con.execute(sql).fetchall())


def test_fetch_health(spark, location):
    assert rows(jobs.stream_fetch_health(spark, location)) == duck(location, FETCH_HEALTH_SQL)


def test_rankings_feed_stream_equals_batch(spark, location, tmp_path):
    # late and repeated deliveries: batches arrive newest first, and one file is delivered twice
    src = str(tmp_path / "arrivals")
    docs = spark.read.parquet(f"{location}/feed_documents.parquet")
    ids = sorted(r.batch_id for r in docs.select("batch_id").distinct().collect())
    groups = [ids[i:i + 5] for i in range(0, len(ids), 5)][::-1]
    for n, g in enumerate(groups + groups[:1]):
        docs.filter(docs.batch_id.isin(g)).coalesce(1).write.parquet(f"{src}/part={n:03d}")
    target = copy_tables(spark, location, str(tmp_path / "tables"))
    start_rankings_feed_load(spark, f"{src}/*", target, str(tmp_path / "checkpoint"), max_files=3).awaitTermination()
    batch_rankings = jobs.load_rankings_feed(spark, location).drop("rank_id")
    assert rows(read_table(spark, target, "competitor_rankings").drop("rank_id")) == rows(batch_rankings)
    assert rows(read_table(spark, target, "competitors")) == rows(jobs.load_competitors_feed(spark, location))


def test_restarted_stream_ends_like_the_batch_job(spark, location, tmp_path):
    source, checkpoint = tmp_path / "arrivals", str(tmp_path / "checkpoint")
    competitors = read_table(spark, location, "competitors")
    newest_first = read_table(spark, location, "competitor_rankings").orderBy("ranking_date", ascending=False)
    half = newest_first.count() // 2
    for number, rows_ in enumerate((newest_first.limit(half), newest_first.offset(half))):
        rows_.coalesce(1).write.parquet(str(source / f"part={number}"))
        start_latest_ranking(spark, f"{source}/*", competitors, checkpoint, max_files=1).awaitTermination()
    assert rows(read_latest_ranking(spark, checkpoint)) == rows(jobs.competitor_latest_ranking(spark, location))
