"""Continuous versions of the fetch-log, ranking and load jobs.

Running results live in the state that Spark keeps for a streaming aggregation, under the
query's checkpoint: a restarted query goes on from there, and ``read_*`` functions query the state
of the last finished micro-batch like a table. The load applies each micro-batch through
``foreachBatch``; a replayed one adds nothing, as the tables know their documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rallypoint.operators.feeds import RANKINGS_FEED, parse_documents
from rallypoint.plans.loads import FeedBatch, load_feed
from rallypoint.schemas import FEED_DOCUMENTS, FETCH_ATTEMPTS, TABLES
from rallypoint.session import new_run_dir, write_documents
from rallypoint.sources.tables import Load

FETCH_HEALTH_SQL = """
SELECT feed, CAST(requested_at AT TIME ZONE 'UTC' AS DATE) AS day, COUNT(*) AS attempts,
       COUNT(*) FILTER (WHERE status_code = 200) AS ok,
       COUNT(*) FILTER (WHERE status_code IN (429, 503)) AS throttled,
       COUNT(*) FILTER (WHERE status_code IS NULL) AS no_response,
       COUNT(*) FILTER (WHERE status_code NOT IN (200, 429, 503)) AS other_errors
FROM fetch_attempts GROUP BY 1, 2
"""

OUTCOMES = ["ok", "throttled", "no_response", "other_errors"]


def _start(results: DataFrame, checkpoint: str, available_now: bool) -> StreamingQuery:
    """Run a streaming aggregation for its state alone."""
    writer = results.writeStream.outputMode("update").format("noop").option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def start_fetch_health(spark: SparkSession, source: str, checkpoint: str, max_files: int = 1000,
                       available_now: bool = True) -> StreamingQuery:
    """Count fetch attempts by feed, UTC day of requested_at and outcome.

    No watermark: an attempt that arrives late still counts. The state holds a number for each
    feed, day and outcome, so it stays small.
    """
    attempts = spark.readStream.schema(FETCH_ATTEMPTS).option("maxFilesPerTrigger", max_files).parquet(source)
    status = F.col("status_code")
    outcome = (F.when(status == 200, "ok").when(status.isin(429, 503), "throttled").when(status.isNull(), "no_response")
               .otherwise("other_errors"))
    day = F.date_from_unix_date(F.floor(F.unix_seconds("requested_at") / 86400).cast("int"))
    group = F.struct("feed", day.alias("day"), outcome.alias("outcome"))
    return _start(attempts.select(group.alias("group")).groupBy("group").count(), checkpoint, available_now)


def read_fetch_health(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Per feed and day: attempts and their outcomes, as counted so far."""
    counts = spark.read.format("statestore").load(checkpoint).select("key.group.*", "value.count")
    number = lambda name: F.coalesce(F.sum(F.when(F.col("outcome") == name, F.col("count"))), F.lit(0)).alias(name)
    return counts.groupBy("feed", "day").agg(F.sum("count").alias("attempts"), *map(number, OUTCOMES))


def start_latest_ranking(spark: SparkSession, source: str, competitors: DataFrame, checkpoint: str,
                         max_files: int = 1000, available_now: bool = True) -> StreamingQuery:
    """Keep each stored competitor's latest ranking row while rows arrive in any order.

    The state holds one row per competitor (``max_by`` on date, then smallest rank, then smallest
    id), so an older week arriving late never replaces a newer one.
    """
    rows = (spark.readStream.schema(TABLES["competitor_rankings"].schema).option("maxFilesPerTrigger", max_files).parquet(source)
            .filter(F.col("ranking_date").isNotNull() & F.col("competitor_id").isNotNull()))
    owned = rows.join(competitors.select("competitor_id", "name"), "competitor_id")
    best = F.max_by(F.struct("name", "rank_id", "ranking_date", "rank_pos", "points", "movement"),
                    F.struct("ranking_date", (-F.col("rank_pos")).alias("p"), (-F.col("rank_id")).alias("i")))
    return _start(owned.groupBy("competitor_id").agg(best.alias("row")), checkpoint, available_now)


def read_latest_ranking(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Each competitor's latest ranking row among the rows that have arrived."""
    state = spark.read.format("statestore").load(checkpoint)
    best = state.schema["value"].dataType[0].name  # the row; what it was chosen by follows it
    return state.select("key.competitor_id", f"value.{best}.*")


def _apply_rankings_documents(location: str):
    """foreachBatch sink: load one micro-batch of rankings documents."""

    def apply(documents: DataFrame, epoch_id: int) -> None:
        if documents.isEmpty():
            return
        spark = documents.sparkSession
        load, decoded = Load(spark, location), new_run_dir(spark, "decoded-batch")
        write_documents(parse_documents(documents).drop("body"), decoded)
        batch = FeedBatch(spark.read.parquet(decoded))
        load_feed(load, batch, [RANKINGS_FEED], by_write_order=True)
        load.finish()

    return apply


def start_rankings_feed_load(spark: SparkSession, source: str, location: str, checkpoint: str,
                             max_files: int = 1000, available_now: bool = True) -> StreamingQuery:
    """Load rankings documents as they are delivered: append rankings, upsert competitors.

    Repeated deliveries append nothing (the rankings name the documents they came from), and
    competitor upserts compare load order, so a late document does not overwrite a
    later-fetched one.
    """
    docs = (spark.readStream.schema(FEED_DOCUMENTS).option("maxFilesPerTrigger", max_files).parquet(source)
            .filter(F.col("feed") == RANKINGS_FEED))
    writer = (docs.writeStream.foreachBatch(_apply_rankings_documents(location))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
