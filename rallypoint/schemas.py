"""The six stored tables: schemas, keys, required columns, text limits, references.

The specs are data so that quality checks, creation of empty tables and the
loaders all read the same definition.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T


@dataclass(frozen=True)
class TableSpec:
    name: str
    schema: T.StructType
    key: str
    required: tuple[str, ...]
    # maximum length in code points of each text column
    lengths: dict[str, int] = field(default_factory=dict)
    # foreign key column -> (parent table, parent key)
    references: dict[str, tuple[str, str]] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


def _s(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


S, I, L, D = T.StringType(), T.IntegerType(), T.LongType(), T.DateType()

CATEGORIES = TableSpec(
    "categories",
    _s(("category_id", S), ("category_name", S)),
    key="category_id",
    required=("category_id", "category_name"),
    lengths={"category_id": 50, "category_name": 100},
)

COMPETITIONS = TableSpec(
    "competitions",
    _s(("competition_id", S), ("competition_name", S), ("parent_id", S),
       ("type", S), ("gender", S), ("category_id", S)),
    key="competition_id",
    required=("competition_id", "competition_name", "type", "gender"),
    lengths={"competition_id": 50, "competition_name": 100, "parent_id": 50,
             "type": 20, "gender": 10, "category_id": 50},
    references={"category_id": ("categories", "category_id"),
                "parent_id": ("competitions", "competition_id")},
)

COMPLEXES = TableSpec(
    "complexes",
    _s(("complex_id", S), ("complex_name", S)),
    key="complex_id",
    required=("complex_id", "complex_name"),
    lengths={"complex_id": 50, "complex_name": 100},
)

VENUES = TableSpec(
    "venues",
    _s(("venue_id", S), ("venue_name", S), ("city_name", S), ("country_name", S),
       ("country_code", S), ("timezone", S), ("complex_id", S)),
    key="venue_id",
    required=("venue_id", "venue_name", "city_name", "country_name", "country_code", "timezone"),
    lengths={"venue_id": 50, "venue_name": 100, "city_name": 100, "country_name": 100,
             "country_code": 3, "timezone": 100, "complex_id": 50},
    references={"complex_id": ("complexes", "complex_id")},
)

COMPETITORS = TableSpec(
    "competitors",
    _s(("competitor_id", S), ("name", S), ("country", S), ("country_code", S), ("abbreviation", S)),
    key="competitor_id",
    required=("competitor_id", "name", "country", "country_code", "abbreviation"),
    lengths={"competitor_id": 50, "name": 100, "country": 100, "country_code": 3,
             "abbreviation": 10},
)

COMPETITOR_RANKINGS = TableSpec(
    "competitor_rankings",
    _s(("rank_id", L), ("rank_pos", I), ("movement", I), ("points", I),
       ("competitions_played", I), ("competitor_id", S), ("ranking_date", D)),
    key="rank_id",
    required=("rank_id", "rank_pos", "movement", "points", "competitions_played"),
    lengths={"competitor_id": 50},
    references={"competitor_id": ("competitors", "competitor_id")},
)

TABLES: dict[str, TableSpec] = {
    t.name: t for t in (CATEGORIES, COMPETITIONS, COMPLEXES, VENUES, COMPETITORS, COMPETITOR_RANKINGS)
}

FEED_DOCUMENTS = _s(("document_id", L), ("request_id", L), ("batch_id", L), ("feed", S),
                    ("fetched_at", T.TimestampType()), ("body", S))

FETCH_ATTEMPTS = _s(("attempt_id", L), ("request_id", L), ("batch_id", L), ("feed", S),
                    ("attempt", I), ("requested_at", T.TimestampType()), ("status_code", I),
                    ("error", S), ("elapsed_ms", I))
