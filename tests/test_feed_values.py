"""Feed values at the edges of the rules, on hand-written documents made up for the tests."""

import datetime as dt

import pytest

from rallypoint.operators import checks, feeds
from rallypoint.schemas import FEED_DOCUMENTS
from rallypoint.session import configure


def documents(spark, bodies, feed="doubles_rankings"):
    configure(spark)
    when = dt.datetime(2024, 1, 1)
    rows = [dict(document_id=i, request_id=i, batch_id=1, feed=feed, fetched_at=when, body=b)
            for i, b in enumerate(bodies)]
    names = FEED_DOCUMENTS.fieldNames()
    frame = spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], FEED_DOCUMENTS)
    return feeds.parse_documents(frame)


@pytest.mark.parametrize("body, status", [
    ('{"a":1}', "ok"), (' {"a":1}\n', "ok"), ('{"a":1,"a":2}', "ok"), ("{}", "ok"),
    ('{"a":1}}', "invalid"), ('{"a":1} trailing', "invalid"), ('{"a":1}{"b":2}', "invalid"),
    ('{"a":1},{"b":2}', "invalid"), ('{"a":1}]', "invalid"), ('{"a":', "invalid"), ("", "invalid"),
    ("[1,2]", "not_object"), ("null", "not_object"), ('"{}"', "not_object"), (None, "null")])
def test_only_whole_documents_are_usable(spark, body, status):
    assert documents(spark, [body]).first().status == status


def test_integers_are_rounded_once(spark):
    given = ["2.4999996", "2.5", "-2.5", '"2.5"', "2147483647.4", "2147483647.5", "-2147483648.4", "1e3",
             '"1e3"', "99999999999999999999"]
    body = '{"rankings":[' + ",".join(f'{{"rank":{g}}}' for g in given) + "]}"
    got = [r.rank_pos for r in feeds.ranking_rows(documents(spark, [body])).orderBy("item_pos").collect()]
    assert got == [2, 3, -3, 3, 2147483647, None, -2147483648, 1000, 1000, None]


def test_numbers_become_decimal_text(spark):
    given = {"7": "7", "1e10": "10000000000", "1e2": "100", "1.50": "1.5", "2.5e-7": "0.00000025",
             "-1.25e3": "-1250", "1e25": "10000000000000000000000000", '"1e10"': "1e10"}
    body = '{"rankings":[' + ",".join(f'{{"rank":1,"competitor":{{"id":{g}}}}}' for g in given) + "]}"
    rows = feeds.competitor_rows(documents(spark, [body])).orderBy("item_pos").collect()
    assert [r.competitor_id for r in rows] == list(given.values())


def test_empty_rank_is_missing_and_violations_carry_their_value(spark):
    body = ('{"rankings":[{"rank":""},{"rank":"first"},{"rank":1,"points":[5]},{},{"rank":true},'
            '{"rank":1,"competitor_id":"' + "x" * 51 + '"}]}')
    docs = documents(spark, [body])
    required = checks.check_required_columns(docs).filter("table_name = 'competitor_rankings'").collect()
    assert sorted(r.path for r in required) == ["$.rankings[0]", "$.rankings[3]"]
    found = checks.violations(feeds.ranking_rows(docs), "competitor_rankings").collect()
    values = {(r.path[-2], r.column_name, r.rule): r.value for r in found}
    assert values == {("0", "rank_pos", "required"): "", ("0", "rank_pos", "type"): "",
                      ("1", "rank_pos", "type"): "first", ("2", "points", "type"): "[5]",
                      ("3", "rank_pos", "required"): None, ("4", "rank_pos", "type"): "true",
                      ("5", "competitor_id", "length"): "x" * 51}
