"""Versions of competitors, dry runs and rejected documents, on made-up feeds."""

import datetime as dt

from rallypoint import jobs
from test_loads import BAD_RANKINGS_DOC, write_location


def ranked(*competitors):
    return {"rankings": [{"rank": 1, "competitor": c} for c in competitors]}


def test_versions_dry_run_and_rejections(spark, tmp_path):
    ann, renamed = {"id": "p", "name": "Ann"}, {"id": "p", "name": "Ann B"}
    feeds = [ranked(ann), ranked(ann, {"id": "q", "name": "Bo"}), ranked(ann, renamed), ranked(renamed), ranked(ann), BAD_RANKINGS_DOC,
             ranked(renamed, {"name": "no id"})]
    place = write_location(spark, str(tmp_path), [(1, "doubles_rankings", f) for f in feeds])
    minute = lambda n: dt.datetime(2025, 1, 1, 12, n)
    got = jobs.competitor_change_history(spark, place).orderBy("competitor_id", "version")
    assert [(r.competitor_id, r.version, r.name, r.valid_from, r.valid_to) for r in got.collect()] == [
        ("p", 1, "Ann", minute(0), minute(2)), ("p", 2, "Ann B", minute(2), minute(4)), ("p", 3, "Ann", minute(4), None),
        ("p3", 1, "X", minute(5), None), ("q", 1, "Bo", minute(1), None)]
    current = {(r.competitor_id, r.name) for r in got.where("valid_to IS NULL").collect()}
    assert current == {(r.competitor_id, r.name) for r in jobs.load_competitors_feed(spark, place).collect()}

    changes = jobs.load_change_report(spark, place).where("column_name = 'name'").collect()
    assert {(r.row_key, r.change, r.old_value, r.new_value) for r in changes} == {(i, "added", None, n) for i, n in current}
    assert spark.read.parquet(f"{place}/competitors.parquet").count() == 0

    rejected = jobs.rejected_documents_report(spark, place)
    assert sorted((r.document_id, r.table_name, r.column_name, r.rule, r.violations, r.example_value) for r in rejected.collect()) == [
        (6, "competitor_rankings", "points", "type", 1, "many"), (6, "competitor_rankings", "rank_pos", "required", 1, None),
        (6, "competitor_rankings", "ranking_date", "type", 1, "2024-02-30"), (7, "competitors", "competitor_id", "required", 1, None)]
