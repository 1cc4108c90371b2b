"""The plain analyses on small made-up tables with namesakes, missing and unknown references, and ties."""

import datetime as dt
from decimal import Decimal

import pytest

from rallypoint.plans import competitions as comp
from rallypoint.plans import venues as ven
from rallypoint.schemas import TABLES

OLD, NEW = dt.date(2026, 1, 5), dt.date(2026, 1, 12)
ROWS = {
    "categories": [("a", "ITF Men"), ("b", "ITF Men"), ("c", "itf men "), ("d", "Unused")],
    "competitions": [("1", "Open", None, "singles", "men", "a"), ("2", "Open", "1", "Doubles", "men", "b"), ("3", "Cup", "1", "doubles", "", None),
                     ("4", "Alone", "", " doubles", "men", "nowhere"), ("5", "Lost", "99", "mixed_doubles", "men", "c")],
    "complexes": [("x", "Nacional"), ("y", "Nacional"), ("z", "nacional"), ("w", "Empty")],
    "venues": [("v1", "One", "Rome", "Chile", "CHL", "UTC", "x"), ("v2", "Two", "Rome", "CHILE", "CHL", "", "y"),
               ("v3", "Three", "", "Chile", "UNK", "UTC", "z"), ("v4", "Four", "", "", "UNK", "UTC", None), ("v5", "Five", "", "Peru", "PER", "UTC", "gone")],
    "competitors": [("p", "Ann", "Croatia", "HRV", "A"), ("q", "Bo", "Croatia", "UNK", "B"), ("r", "Cy", "Peru", "PER", "C"), ("s", "Di", "Peru", "PER", "D")],
    "competitor_rankings": [(1, 1, 0, 100, 5, "p", OLD), (2, 1, 2, 90, 5, "q", NEW), (3, 5, 0, 95, 5, "p", NEW), (4, 6, 0, 95, 5, "r", NEW),
                            (5, 2, 0, 999, 5, "stranger", NEW), (6, 3, 1, 50, 5, None, None), (7, 6, 0, 95, 5, "r", NEW), (8, 7, 0, 4, 1, "r", None)],
}


@pytest.fixture(scope="module")
def t(spark):
    return {name: spark.createDataFrame(rows, TABLES[name].schema).repartition(2).cache() for name, rows in ROWS.items()}


def rows(df):
    return [tuple(r) for r in df.collect()]


def anyhow(df):
    return sorted(rows(df), key=str)


def test_competitions(t):
    c, k = t["competitions"], t["categories"]
    whole = {r[0]: r for r in ROWS["competitions"]}
    assert anyhow(comp.competitions_with_category(c, k)) == [
        ("1", "Open", "singles", "men", "ITF Men"), ("2", "Open", "Doubles", "men", "ITF Men"), ("3", "Cup", "doubles", "", None),
        ("4", "Alone", " doubles", "men", None), ("5", "Lost", "mixed_doubles", "men", "itf men ")]
    assert anyhow(comp.competition_count_by_category(c, k)) == [("ITF Men", 2), ("itf men ", 1), (None, 2)]
    assert anyhow(comp.competitions_of_type(c)) == [whole["2"], whole["3"]]
    assert anyhow(comp.competitions_in_category(c, k)) == [whole["1"], whole["2"]]
    assert rows(comp.competition_hierarchy(c)) == [("1", "Open", "3", "Cup"), ("1", "Open", "2", "Open")]
    assert rows(comp.type_distribution_by_category(c, k)) == [
        (None, " doubles", 1), (None, "doubles", 1), ("ITF Men", "Doubles", 1), ("ITF Men", "singles", 1), ("itf men ", "mixed_doubles", 1)]
    assert rows(comp.top_level_competitions(c)) == [whole["1"]]


def test_venues(t):
    v, x = t["venues"], t["complexes"]
    whole = {r[0]: r for r in ROWS["venues"]}
    named = {"v1": "Nacional", "v2": "Nacional", "v3": "nacional", "v4": None, "v5": None}
    assert anyhow(ven.venues_with_complex(v, x)) == [(*whole[i][:4], n) for i, n in named.items()]
    assert anyhow(ven.venue_directory(v, x)) == [(*whole[i][:4], n, whole[i][5]) for i, n in named.items()]
    assert anyhow(ven.venue_count_by_complex(v, x)) == [("Nacional", 2), ("nacional", 1), (None, 2)]
    assert anyhow(ven.venues_in_country(v)) == [whole["v1"], whole["v2"], whole["v3"]]
    assert anyhow(ven.venue_timezones(v)) == [(*r[:4], r[5]) for r in ROWS["venues"]]
    assert rows(ven.complexes_with_multiple_venues(v, x)) == [("Nacional", 2)]
    assert rows(ven.venue_count_by_country(v)) == [("Chile", 2), ("", 1), ("CHILE", 1), ("Peru", 1)]
    assert anyhow(ven.venues_by_country(v)) == [("", 1), ("CHILE", 1), ("Chile", 2), ("Peru", 1)]
    assert anyhow(ven.venues_in_complex(v, x)) == [whole["v1"], whole["v2"]]
