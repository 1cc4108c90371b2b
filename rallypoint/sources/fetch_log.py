"""The log of HTTP attempts and delivered documents: retry outcomes and late deliveries.

The loader's policy: at most five attempts per request; status 200 ends the request;
after a failed attempt k that is not the last, wait 5·k seconds for 429 or 503 and
2·k seconds for any other status or no response.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MAX_ATTEMPTS = 5


def _wait(k, status) -> F.Column:
    return (F.when(status == 200, F.lit(0)).when(status.isin(429, 503), F.lit(5) * k)
            .otherwise(F.lit(2) * k))


def fetch_outcomes(attempts: DataFrame, max_attempts: int = MAX_ATTEMPTS) -> DataFrame:
    """Per request: attempts counted, outcome, final status and total wait under the policy.

    The error text is never carried into the result, so no credential in it can leak.
    """
    w = Window.partitionBy("request_id").orderBy("attempt", "attempt_id")
    numbered = attempts.select("request_id", "batch_id", "feed", "status_code",
                               F.row_number().over(w).alias("k")).filter(F.col("k") <= max_attempts)
    first_ok = numbered.groupBy("request_id").agg(
        F.min(F.when(F.col("status_code") == 200, F.col("k"))).alias("first_ok"))
    counted = numbered.join(first_ok, "request_id").filter(
        F.col("k") <= F.coalesce(F.col("first_ok"), F.lit(max_attempts)))
    wait = _wait(F.col("k"), F.col("status_code"))
    return (counted.groupBy("request_id")
            .agg(F.first("batch_id").alias("batch_id"), F.first("feed").alias("feed"),
                 F.count(F.lit(1)).cast("int").alias("attempts"),
                 F.max(F.col("status_code") == 200).alias("ok"),
                 F.max_by("status_code", "k").alias("final_status"),
                 F.sum(wait).alias("all_waits"), F.max_by(wait, F.col("k")).alias("last_wait"))
            .select("request_id", "batch_id", "feed", "attempts",
                    F.when(F.col("ok"), F.lit("ok")).otherwise(F.lit("failed")).alias("outcome"),
                    F.col("final_status").cast("int"),
                    (F.col("all_waits") - F.col("last_wait")).cast("int").alias("wait_seconds")))


def late_documents(feed_documents: DataFrame) -> DataFrame:
    """Documents fetched before the latest fetch of an earlier batch of their feed, and the lag.

    The running maximum is taken over one row per (feed, batch), so the window is
    tiny whatever the number of documents.
    """
    docs = feed_documents.select("document_id", "feed", "batch_id", "fetched_at").dropDuplicates(["document_id"])
    per_batch = docs.groupBy("feed", "batch_id").agg(F.max("fetched_at").alias("latest"))
    earlier = Window.partitionBy("feed").orderBy("batch_id").rowsBetween(Window.unboundedPreceding, -1)
    bound = per_batch.select("feed", "batch_id", F.max("latest").over(earlier).alias("L"))
    return (docs.join(bound, ["feed", "batch_id"])
            .filter(F.col("fetched_at") < F.col("L"))
            .select("document_id", "feed", "batch_id", "fetched_at",
                    F.expr("(unix_micros(L) - unix_micros(fetched_at)) div 1000000").cast("bigint")
                    .alias("lag_seconds")))


FETCH_OUTCOMES_SQL = """
WITH n AS (SELECT request_id, batch_id, feed, status_code,
                  row_number() OVER (PARTITION BY request_id ORDER BY attempt, attempt_id) AS k
           FROM fetch_attempts),
     f AS (SELECT request_id, MIN(CASE WHEN status_code = 200 THEN k END) AS first_ok FROM n WHERE k <= 5
           GROUP BY request_id),
     c0 AS (SELECT n.* FROM n JOIN f USING (request_id) WHERE k <= coalesce(first_ok, 5)),
     c AS (SELECT c0.*, MAX(k) OVER (PARTITION BY request_id) AS last_k FROM c0)
SELECT request_id, any_value(batch_id) AS batch_id, any_value(feed) AS feed, CAST(COUNT(*) AS INTEGER) AS attempts,
       CASE WHEN bool_or(status_code = 200) THEN 'ok' ELSE 'failed' END AS outcome,
       CAST(max_by(status_code, k) AS INTEGER) AS final_status,
       CAST(SUM(CASE WHEN k = last_k OR status_code = 200 THEN 0
                     WHEN status_code IN (429, 503) THEN 5 * k ELSE 2 * k END) AS INTEGER) AS wait_seconds
FROM c GROUP BY request_id
"""

LATE_DOCUMENTS_SQL = """
WITH d AS (SELECT DISTINCT document_id, feed, batch_id, fetched_at FROM feed_documents),
     b AS (SELECT feed, batch_id, MAX(fetched_at) AS latest FROM d GROUP BY feed, batch_id),
     l AS (SELECT feed, batch_id,
                  MAX(latest) OVER (PARTITION BY feed ORDER BY batch_id
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS L FROM b)
SELECT d.document_id, d.feed, d.batch_id, d.fetched_at,
       CAST(floor(epoch_us(l.L - d.fetched_at) / 1000000) AS BIGINT) AS lag_seconds
FROM d JOIN l ON d.feed = l.feed AND d.batch_id = l.batch_id
WHERE d.fetched_at < l.L
"""
