"""Connected components against a direct union-find."""

import random

from rallypoint.llm.components import components


def direct(links):
    root = {}

    def find(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {x: find(x) for x in root if find(x) != x}


def test_components_match_union_find(spark):
    draw = random.Random(3)
    chain = [(i, i + 1) for i in range(1000, 1040)]
    star = [(500, i) for i in range(501, 560)]
    links = chain + star + [(draw.randrange(300), draw.randrange(300)) for _ in range(170)] + [(7, 7), (1000, 501)]
    found = components(spark.createDataFrame(links + links[:9], "a long, b long")).collect()
    assert {r["id"]: r["root"] for r in found} == direct(links)
    assert len(found) == len(direct(links))


def test_no_links(spark):
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0
