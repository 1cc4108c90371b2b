"""Corpus operators against direct versions on made-up texts with odd rows."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from rallypoint.llm import decontamination, languages, mixing, near_duplicates, quality, secrets, sharding, similar, similar_lines, token_counts
from rallypoint.llm.boosting import fit_trees

SCHEMA = "doc_id long, text string, lang string, source string, kept string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_rows():
    draw = random.Random(11)
    words = ["".join(draw.choice("abcdeéß#!") for _ in range(draw.randint(1, 8))) for _ in range(300)]
    text = lambda n: "".join(draw.choice(words) + draw.choice("    \n\t") for _ in range(n))
    texts = [text(draw.randint(1, 200)) for _ in range(40)]
    texts += [texts[0], texts[1] + " end", None, "", " \n ", "one", texts[2] * 3, text(20_000), "a b c " * 40]
    return [(i, t, draw.choice(["en", "fr", None]), draw.choice(["s1", "s1", "s2", None]), "x") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def rows():
    return made_up_rows()


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_quality_counts(rows):
    texts = [t for _, t, *_ in rows]
    got = quality.text_counts(pa.array(texts))
    for i, text in enumerate(t or "" for t in texts):
        words = WORD.findall(text)
        windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        repeated = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(3)} if len(words) < 2000 else None
        lines = [x for x in text.split("\n") if WORD.search(x)]
        assert got["n_words"][i] == len(words)
        assert got["word_chars"][i] == sum(map(len, words))
        assert got["n_symbols"][i] == len(re.findall(r"[#*$%&|<>]", text))
        assert got["n_dup_lines"][i] == len(lines) - len(set(lines))
        assert repeated is None or got["n_repeat_words"][i] == len(repeated)


def test_trees_learn_and_keep_direction():
    draw = np.random.default_rng(1)
    rows = draw.random((4000, 3))
    label = (rows[:, 0] + 0.3 * np.sin(9 * rows[:, 1]) > 0.6) ^ (draw.random(4000) < 0.02)
    trees = fit_trees(rows[:3000], label[:3000], [1, 0, 0])
    assert ((trees.chance(rows[3000:]) > 0.5) == label[3000:]).mean() > 0.93
    ramp = np.column_stack([np.linspace(0, 1, 200), np.full(200, 0.4), np.full(200, 0.5)])
    assert (np.diff(trees.chance(ramp)) >= 0).all()
    assert fit_trees(rows[:0], label[:0], [1, 0, 0]).chance(rows[:2]).min() > 0.5


def test_token_counts(documents, rows):
    vocabulary = [bytes([b]) for b in range(256) if b != ord("!")] + [b" a", b" ab", b"abc", b"bcd", b"bcde", b"dea", b"aa", b" abcdea", b"ee"]

    def greedy(word):
        data, at, count = b" " + word.encode(), 0, 0
        while at < len(data):
            best = max((len(v) for v in vocabulary if data.startswith(v, at)), default=0)
            if not best:
                return 1
            at, count = at + best, count + 1
        return count

    got = {r["doc_id"]: (r["n_words"], r["n_tokens"]) for r in token_counts.count_tokens(documents, vocabulary).collect()}
    cache = {w: greedy(w) for _, t, *_ in rows for w in WORD.findall(t or "")}
    assert got == {i: (len(w), sum(cache[x] for x in w)) for i, t, *_ in rows for w in [WORD.findall(t or "")]}


def test_near_duplicates(documents):
    got = {r["doc_id"]: r["class_id"] for r in near_duplicates.near_duplicates(documents).collect()}
    assert got[40] == 0 and got[41] == got[1] == 1 and got[42] == 42
    assert near_duplicates.near_duplicates(documents.limit(0)).count() == 0


def test_contained_items(spark, documents, rows):
    words = WORD.findall(rows[47][1])
    items = [(1, " ".join(words[500:530])), (2, " ".join(words[900:910]) + " not in any text at all"), (3, None), (4, "")]
    found = decontamination.contained_items(documents, spark.createDataFrame(items, "item_id int, text string")).collect()
    assert [(r["doc_id"], r["item_id"], r["containment"]) for r in found] == [(47, 1, 1.0)]
    assert decontamination.contained_items(documents, spark.createDataFrame([], "item_id int, text string")).count() == 0


def test_shards(documents, rows):
    got = sharding.shard_documents(documents.where("doc_id <> 47"), 4).collect()
    assert len(got) == len(rows) - 1
    sizes = [sum(r["size"] for r in got if r["shard"] == k) for k in range(4)]
    assert max(sizes) - min(sizes) < 2 * max(r["size"] for r in got)
    for k in range(4):
        slots = sorted(r["slot"] for r in got if r["shard"] == k)
        assert slots == list(range(len(slots)))


def test_fitted_rates_meet_marginals():
    lang, source = np.array(["en", "en", "de", "de"]), np.array(["a", "b", "a", "b"])
    tokens = np.array([60.0, 20, 10, 30])
    fitted = tokens * mixing.fit_rates(tokens, [lang, source], [{"en": 0.6, "de": 0.4}, {"a": 0.5, "b": 0.5}], 0.5)
    assert fitted[lang == "en"].sum() == pytest.approx(36, rel=1e-3) and fitted[source == "a"].sum() == pytest.approx(30, rel=1e-3)


def test_lines_of_one_language_share_few_keys():
    # made-up lines of common syllables: alike in their shingles, but never similar
    draw = random.Random(4)
    syllables = ["th", "on", "er", "an", "re", "he", "in", "ed", "nd", "ha", "at", "en", "es", "of ", "the ", "and ", "a ", "is ", "to ", "was "]
    lines = ["".join(draw.choices(syllables, k=120)) for _ in range(3000)]
    _, count = np.unique(similar_lines.band_keys(pa.array(lines)), return_counts=True)
    assert (count * (count - 1) // 2).sum() < len(lines)
    # one changed character in 49 leaves a key in common
    changed = [line[:24] + "#" + line[25:49] for line in lines]
    same = similar_lines.band_keys(pa.array([line[:49] for line in lines])) == similar_lines.band_keys(pa.array(changed))
    assert same.any(1).mean() > 0.995


def test_similar_lines(spark):
    line = "a made-up line that is long enough for one small change to leave it nearly as it was before, whatever it says, and however often it is read again"
    assert similar.jaccard(pa.array([line]), pa.array([line.replace("small", "tiny")]), similar_lines.shingle_sets)[0] > 0.82
    texts = [(1, f"{line}\nfirst"), (2, f"other\n {line.upper()}\n\n"), (3, line.replace("small", "tiny")), (4, None), (5, "")]
    got = {r["doc_id"]: (r["n_lines"], r["removed"]) for r in similar_lines.similar_lines(spark.createDataFrame(texts, "doc_id int, text string")).collect()}
    assert got == {1: (2, []), 2: (4, [1]), 3: (1, [0]), 4: (0, []), 5: (1, [])}


def test_short_lines_with_one_changed_letter():
    lines = ["a short line of sixty characters in which one letter differs", "короткая строка из шестидесяти букв, где одна буква не такая"]
    changed = [line[:30] + "x" + line[31:] for line in lines]
    assert (similar.jaccard(pa.array(lines), pa.array(changed), similar_lines.shingle_sets) >= similar_lines.SIMILARITY).all()


def test_languages(spark):
    samples = spark.createDataFrame([("the cat and the dog " * 5, "en"), ("le chat et le chien " * 5, "fr"), (None, "de")], "text string, lang string")
    pages = [(1, "http://a.example.org/x", "<p>the dog and the cat</p>"), (2, None, '<html lang="fr">'), (3, None, None), (4, "http://b.fr/", "le chien")]
    got = {r["page_id"]: r["lang"] for r in languages.identify_languages(spark.createDataFrame(pages, "page_id int, url string, html string"), samples).collect()}
    assert len(got) == 4 and got[1] == "en" and got[2] == got[4] == "fr" and got[3] in ("en", "fr")


def test_secret_candidates(spark):
    # a made-up key
    frame = spark.createDataFrame([(1, 'x\nkey = "abcdef0123456789" short abcdefghijklmnopq'), (2, None)], "doc_id int, text string")
    got = [(r["doc_id"], r["before"], r["candidate"]) for r in secrets.candidates(frame).collect()]
    assert got == [(1, 'key = "', "abcdef0123456789"), (1, '" short ', "abcdefghijklmnopq")]
