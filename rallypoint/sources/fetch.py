"""Fetching feed documents: a job over a table of requests, run on the executors.

Each request is tried at most ``max_retries`` times with a 30 s timeout. Status 200
returns the body; 429 and 503 wait 5·k seconds and any other status or a transport
error waits 2·k seconds after attempt k, except after the last attempt. A request
that never succeeds becomes an error row instead of stopping the run. Credentials in
URLs (``api_key=…``) never reach a column or a log line.

``requests.repartition(n)`` bounds how many requests run at once (one task per
partition); write the result out once, so that lineage never fetches again.
"""

from __future__ import annotations

import re
import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RESULT_SCHEMA = ("request_id bigint, batch_id bigint, feed string, url string, status_code int, attempts int, "
                 "wait_seconds int, fetched_us bigint, body string, error string")

_SECRET = re.compile(r"(?i)(api_key|apikey|key|token|password)=([^&\s]+)")


def redact(text: str | None) -> str | None:
    """Hide credential values in a URL or message."""
    return None if text is None else _SECRET.sub(r"\1=***", text)


def http_get(url: str, timeout: float = 30.0) -> tuple[int, str]:
    """GET with the standard library; returns (status, body text)."""
    import urllib.error
    import urllib.request
    try:
        with urllib.request.urlopen(url, timeout=timeout) as resp:
            return resp.status, resp.read().decode("utf-8")
    except urllib.error.HTTPError as e:
        return e.code, ""


def fetch_one(url: str, transport: Callable[[str], tuple], max_retries: int = 5,
              sleep: Callable[[float], None] = time.sleep) -> dict:
    """Apply the retry policy to one request.

    ``transport`` returns a status and a body, and may add the time of the response in microseconds.
    """
    waited, status, error = 0, None, None
    for k in range(1, max_retries + 1):
        try:
            status, body, *at = transport(url)
            error = None
            if status == 200:
                return dict(status_code=200, attempts=k, wait_seconds=waited, body=body, error=None,
                            fetched_us=at[0] if at else time.time_ns() // 1000)
            wait = 5 * k if status in (429, 503) else 2 * k
            error = f"HTTP {status}"
        except Exception as e:  # a transport failure is retried like any other error
            status, error = None, redact(f"{type(e).__name__}: {e}")
            wait = 2 * k
        if k < max_retries:
            sleep(wait)
            waited += wait
    return dict(status_code=status, attempts=max_retries, wait_seconds=waited, body=None, error=error, fetched_us=None)


#: Characters of fetched text that a task holds before it passes them on.
HELD_CHARS = 8 << 20


def fetch_batches(batches: Iterator[pd.DataFrame], transport: Callable[[str], tuple], max_retries: int,
                  sleep: Callable[[float], None]) -> Iterator[pd.DataFrame]:
    """Fetch requests one after another; results are passed on as soon as their texts reach ``HELD_CHARS``."""
    columns = [c.split()[0] for c in RESULT_SCHEMA.split(", ")]
    for batch in batches:
        out, held = [], 0
        for r in batch.itertuples(index=False):
            res = fetch_one(r.address, transport, max_retries, sleep)
            out.append(dict(request_id=r.request_id, batch_id=r.batch_id, feed=r.feed, url=redact(r.url), **res))
            held += len(res["body"] or "")
            if held >= HELD_CHARS:
                yield pd.DataFrame(out, columns=columns)
                out, held = [], 0
        yield pd.DataFrame(out, columns=columns)


def fetch_feeds(requests: DataFrame, transport: Callable[[str], tuple] | None = None,
                max_retries: int = 5, sleep: Callable[[float], None] = time.sleep,
                concurrency: int | None = None, address: str = "url") -> DataFrame:
    """Fetch every request (columns request_id, batch_id, feed, url); one result row per request.

    ``address`` names the column that ``transport`` gets, if it is not the URL. Write the result once
    and pass it to ``fetched_documents``; rows without status 200 are the failed requests.
    """
    transport = transport or http_get

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return fetch_batches(batches, transport, max_retries, sleep)

    src = requests.select("request_id", "batch_id", "feed", "url", F.col(address).alias("address"))
    if concurrency:
        src = src.repartition(concurrency)
    results = src.mapInPandas(run, RESULT_SCHEMA)
    return results.withColumn("fetched_at", F.timestamp_micros("fetched_us")).drop("fetched_us")


def fetched_documents(results: DataFrame) -> DataFrame:
    """The feed documents among fetch results, as the loads read them.

    A document's id is its request's number followed by 32 bits of its text: fetching the same text
    again gives the same id, so loading it again adds nothing. Request numbers may go up to 2^31.
    """
    text = F.crc32(F.coalesce(F.concat(F.lit("="), "body"), F.lit("")))
    return results.where("status_code = 200").select(
        F.shiftleft("request_id", 32).bitwiseOR(text).alias("document_id"), "request_id", "batch_id", "feed", "fetched_at", "body")


def read_payload_files(spark, path: str, feed: str) -> DataFrame:
    """Feed documents stored as one JSON document per file, as rows like ``feed_documents``.

    Files are read whole (``wholetext``); the body is kept as text so that the same
    parser handles files and fetched bodies.
    """
    raw = spark.read.option("wholetext", True).text(path).withColumn("_file", F.input_file_name())
    return raw.select(
        F.xxhash64("_file").alias("document_id"), F.lit(None).cast("bigint").alias("request_id"),
        F.lit(None).cast("bigint").alias("batch_id"), F.lit(feed).alias("feed"),
        F.current_timestamp().alias("fetched_at"), F.col("value").alias("body"))
