"""The fetch job's retry policy, with a made-up transport and no network."""

import pandas as pd
import pytest

from rallypoint.sources.fetch import HELD_CHARS, fetch_batches, fetch_feeds, fetch_one, redact


def scripted(statuses):
    calls = iter(statuses)

    def transport(url):
        s = next(calls)
        if isinstance(s, Exception):
            raise s
        return s, '{"ok": true}' if s == 200 else ""
    return transport


def test_throttled_then_ok():
    waits = []
    res = fetch_one("https://feeds.example/x", scripted([429, 503, 200]), sleep=waits.append)
    assert (res["status_code"], res["attempts"], res["wait_seconds"]) == (200, 3, 15)
    assert waits == [5, 10]


def test_not_found_five_times_without_final_wait():
    waits = []
    res = fetch_one("https://feeds.example/x", scripted([404] * 5), sleep=waits.append)
    assert (res["status_code"], res["attempts"], res["body"]) == (404, 5, None)
    assert waits == [2, 4, 6, 8]


def test_transport_error_is_retried_and_redacted():
    # a made-up key in the URL of a made-up failure
    err = ConnectionError("failed for https://feeds.example/x?api_key=SECRET123")
    res = fetch_one("u", scripted([err, 200]), sleep=lambda s: None)
    assert res["status_code"] == 200 and res["wait_seconds"] == 2
    assert "SECRET123" not in redact(str(err))


def test_fetch_job(spark):
    rows = [(1, 7, "competitions", "https://feeds.example/c.json?api_key=SECRET123"),
            (2, 7, "complexes", "https://feeds.example/x.json?api_key=SECRET123")]
    requests = spark.createDataFrame(rows, "request_id bigint, batch_id bigint, feed string, url string")

    def transport(url):
        return (200, '{"categories": []}') if "c.json" in url else (500, "")

    out = {r.request_id: r for r in fetch_feeds(requests, transport, sleep=lambda s: None, concurrency=2).collect()}
    assert out[1].status_code == 200 and out[1].body == '{"categories": []}'
    assert out[2].status_code == 500 and out[2].attempts == 5 and out[2].wait_seconds == 20
    assert all("SECRET123" not in (r.url + (r.error or "")) for r in out.values())


def test_large_texts_are_passed_on_before_the_next_request():
    requests = pd.DataFrame({"request_id": range(5), "batch_id": 7, "feed": "competitions", "url": "u", "address": "u"})
    calls = []
    results = fetch_batches(iter([requests]), lambda url: calls.append(url) or (200, "x" * (HELD_CHARS // 2)), 5, None)
    assert len(next(results)) == len(calls) == 2
    assert [len(rest) for rest in results] == [2, 1]


@pytest.mark.parametrize("text", ["a?api_key=x&b=1", "token=abc"])
def test_redact(text):
    assert "=***" in redact(text)
