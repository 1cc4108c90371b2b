"""Page texts, source divergence and vector codes against direct versions, on made-up rows with odd ones."""

import random

import duckdb
import numpy as np
import pytest

from rallypoint.llm import divergence, page_text, vector_codes

MENU = "<nav><a href=/>Home</a> <a href=/n>News</a></nav>"


def page(body, title="t"):
    return f"<!DOCTYPE html><html><head><title>{title}</title><style>p{{}}</style></head><body>{body}</body></html>"


def test_page_lines():
    text = page_text.page_lines
    kinds = lambda html: [(x.text, x.kind) for x in text(html)]
    assert text(None) == text("") == text(" \n") == text("<p") == []
    assert kinds("a &amp; b&nbsp; c<br>d <b>e</b>f") == [("a & b c d ef", page_text.OPEN)]
    assert kinds("<p>1 < 2 <p title='a>b' id=it's>x<script>if (a</b) '</p>'</script>y") == [("1 < 2", page_text.OPEN), ("xy", page_text.OPEN)]
    assert kinds("<article><header><h1>T</h1></header><p>one<span class=ad>buy <span>now</span> !</span> two<footer>by</footer></article>tail") == [
        ("T", page_text.ARTICLE), ("one two", page_text.ARTICLE), ("by", page_text.SURROUNDING), ("tail", page_text.OPEN)]
    assert kinds("<div id=comments><article>me too</article></div><!-- <p>no --><ul><li>i<li>j</ul>") == [
        ("me too", page_text.SEPARATE), ("i", page_text.OPEN), ("j", page_text.OPEN)]


def longest(a, b):
    best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i, x in enumerate(a):
        for j, y in enumerate(b):
            best[i + 1][j + 1] = best[i][j] + 1 if x == y else max(best[i][j + 1], best[i + 1][j])
    return best[-1][-1]


def test_common_lines():
    draw = random.Random(3)
    for _ in range(500):
        a, b = ([draw.randrange(5) for _ in range(draw.randrange(15))] for _ in range(2))
        got = page_text.common_lines(a, b)
        rest = iter(b)
        assert got == sorted(set(got)) and all(a[i] in rest for i in got) and len(got) == longest(a, b)
    assert len(page_text.common_lines([1, 2] * 5000, [2, 1] * 5000)) == 9999


@pytest.fixture(scope="module")
def page_rows():
    """Made-up pages: a site without any markup for articles, one that declares them, and odd rows."""
    top, bottom = "<div>Our site</div><div>Read more of it</div>", "<div>All rights kept</div>"
    rows = [(i, f"https://a.example/news/{i:03d}.html?x=1", page(f"{top}<div>Story {i} is about something that no other page has</div>{bottom}"), "x")
            for i in range(150)]
    article = f"{MENU}<article><h1>Same</h1><p>Two sites print this.</p></article><footer>end</footer>"
    rows += [(200 + i, f"http://b.example/{i}", page(article), "x") for i in range(3)]
    rows += [(300, None, page("<p>alone</p>"), "x"), (301, "no url", None, "x"), (302, "http://c.example", "", None),
             (303, "http://d.example/1", page("<p>copy of a text</p><p>b</p>"), "x"), (304, "http://d.example/2", page("<p>copy of a text</p><p>b</p>"), "x"),
             (303, "http://d.example/1", page("<p>copy of a text</p><p>b</p>"), "x")]
    return rows


def test_main_text(spark, page_rows):
    pages = spark.createDataFrame(page_rows, "page_id long, url string, html string, text string")
    got = page_text.main_text(pages.repartition(5)).collect()
    assert got[0].__fields__ == ["page_id", "url", "text"] and len(got) == len(page_rows)
    text = {r.page_id: r.text for r in got}
    assert all(text[i] == f"Story {i} is about something that no other page has" for i in range(150))
    assert text[200] == text[201] == text[202] == "Same\nTwo sites print this."
    assert (text[300], text[301], text[302]) == ("alone", "", "")
    assert text[303] == text[304] == "copy of a text\nb"
    assert page_text.main_text(pages.limit(0)).count() == 0


@pytest.mark.parametrize("small_tasks", [False, True])
def test_source_divergence(spark, monkeypatch, small_tasks):
    if small_tasks:
        for name, size in (("BLOCK", 2), ("TASK_COUNTS", 50)):
            monkeypatch.setattr(divergence, name, size)
    draw = random.Random(5)
    words = ["".join(draw.choice("abBeéß語") for _ in range(draw.randint(1, 3))) for _ in range(120)]
    text = lambda n: "".join(draw.choice(words) + draw.choice(" 1-\n") for _ in range(n))
    rows = [(text(draw.randint(0, 60)), draw.choice(["en", "fr", None, "tab\tbed"]), draw.choice(["s1", "s1", "s2", "s3", "s4", "s5", None])) for _ in range(300)]
    rows += [(None, "en", "empty"), ("rare words only", "xx", "s1"), ("1 2 3", "xx", "s2"), (text(30_000), "en", "s1")]
    docs = spark.createDataFrame(rows, "text string, lang string, source string")
    got = sorted(map(tuple, divergence.source_divergence(docs.repartition(4)).collect()))
    with duckdb.connect() as db:
        db.register("documents", docs.toPandas())
        assert got == sorted(db.sql(divergence.SOURCE_DIVERGENCE_SQL).fetchall())
    assert {(r[1], r[3], r[4]) for r in got if r[0] == "xx"} == {("s1", "s2", 0), ("s2", "s1", 0)}


def test_source_divergence_of_nothing(spark):
    assert divergence.source_divergence(spark.createDataFrame([], "text string, lang string, source string")).count() == 0


def direct_codes(x, parts, entries, rounds):
    x = x.reshape(len(x), parts, -1)
    books = x[:entries].transpose(1, 0, 2).copy()
    squares = lambda: ((x[:, :, None] - books[None]) ** 2).sum(axis=3)
    for _ in range(rounds):
        at = squares().argmin(axis=2)
        for p in range(parts):
            for e in range(books.shape[1]):
                if (own := x[at[:, p] == e, p]).size:
                    books[p, e] = own.sum(axis=0) // len(own)
    return squares().argmin(axis=2), squares().min(axis=2).sum(axis=1), books


def test_vector_codes(spark):
    draw = np.random.default_rng(2)
    x = np.concatenate([draw.normal(size=(400, 12)), np.repeat(draw.normal(size=(1, 12)), 200, axis=0), draw.integers(-1, 2, (100, 12))]).astype(np.float32)
    rows = [(i, v.tolist(), "x") for i, v in enumerate(x)]
    odd = [(-3, None, "x"), (-2, [1.0] * 11 + [None], "x"), (-1, [float("nan")] * 12, "x"), (900, [float("inf")] * 12, "x")]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, error string").repartition(6)
    coded, books = vector_codes.compress_vectors(frame, parts=4, entries=9, rounds=4)
    at, error, want = direct_codes(np.floor(x.astype(np.float64) * 4096).astype(np.int64), 4, 9, 4)
    got = sorted(map(tuple, coded.collect()))
    assert coded.columns == ["vec_id", "codes", "error"]
    assert got == [(i, a.tolist(), int(e)) for i, (a, e) in enumerate(zip(at, error))] and (books == want).all()


def test_few_vectors(spark):
    schema = "vec_id long, embedding array<double>"
    coded, books = vector_codes.compress_vectors(spark.createDataFrame([], schema))
    assert coded.count() == 0 and books.size == 0
    coded, _ = vector_codes.compress_vectors(spark.createDataFrame([(1, [1e300, 0.5, 2.0]), (2, []), (2, [0.5])], schema), parts=2)
    assert coded.where("error = 0").count() == 3
