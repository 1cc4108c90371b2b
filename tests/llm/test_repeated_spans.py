"""Repeated byte strings against a direct search over all positions."""

import hashlib
import random

from pyspark.sql.types import LongType, StringType, StructField, StructType

from rallypoint.llm import repeated_spans
from rallypoint.llm.repeated_spans import LENGTH, remove_repeats
from rallypoint.llm.stored import stored

SCHEMA = StructType([StructField("doc_id", LongType()), StructField("text", StringType()), StructField("kept", StringType())])


def direct(rows):
    """Expected values of each document, by a set of all strings seen so far."""
    seen, out = set(), {}
    for doc, text in sorted(rows, key=lambda r: r[0]):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - LENGTH + 1):
            piece = data[i : i + LENGTH]
            if piece in seen:
                gone[i : i + LENGTH] = b"\1" * LENGTH
            seen.add(piece)
        kept = bytes(b for b, g in zip(data, gone, strict=True) if not g)
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out[doc] = (len(data), sum(gone), spans, hashlib.sha256(kept).hexdigest())
    return out


def corpus():
    """Made-up texts with copies, shared passages, edits, loops and odd rows."""
    draw = random.Random(5)
    word = lambda: "".join(draw.choice("abcdeéß") for _ in range(draw.randint(1, 9)))
    text = lambda n: " ".join(word() for _ in range(n))
    base, passage = text(120), text(30)
    rows = [base, base, base[:300] + "X" + base[301:], base[40:], passage + text(9), text(8) + passage, passage[:99], passage[:99]]
    rows += [None, "", "ab", "x" * 500, "x" * 130, "ab" * 200, text(40) + base[100:205] + text(20), base[10:109] + "|", base[10:110] + "|"]
    rows += [base[: draw.randint(150, 500)] + text(3) + base[draw.randint(0, 300) :] for _ in range(25)]
    ids = draw.sample(range(1000), len(rows))
    return list(zip(ids, rows, strict=True))


def test_matches_direct_search(spark):
    rows = corpus()
    found = remove_repeats(spark.createDataFrame([(i, t, "other") for i, t in rows], SCHEMA).repartition(5)).collect()
    got = {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], r["kept_sha256"]) for r in found}
    assert len(found) == len(rows)
    assert got == direct(rows)
    assert all(hashlib.sha256(r["kept"]).hexdigest() == r["kept_sha256"] for r in found)


def test_repeated_rows_keep_one_and_empty_table(spark):
    text = "a made-up text " * 20
    frame = spark.createDataFrame([(1, text, ""), (1, text, ""), (None, text, "")], SCHEMA)
    assert sorted(r["n_removed"] == r["n_bytes"] for r in remove_repeats(frame).collect()) == [False, True, True]
    assert remove_repeats(frame.limit(0)).count() == 0


def test_writes_few_rows_for_edited_copies(spark, monkeypatch):
    """Made-up copies with an edit each: tables on disk hold places and ranges, not each 100-byte string."""
    draw, sizes = random.Random(7), {}
    base = "".join(draw.choice("abcdefgh ") for _ in range(3000))
    rows = [(i, base[: 90 * i] + f"<{i}>" + base[90 * i + 3 :], "") for i in range(1, 30)]

    def noted(df, label):
        out = stored(df, label)
        sizes[label] = out.count()
        return out

    monkeypatch.setattr(repeated_spans, "stored", noted)
    found = {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], r["kept_sha256"]) for r in remove_repeats(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == direct([r[:2] for r in rows])
    places = sizes.pop("repeat-places")
    assert all(n <= places for n in sizes.values()), sizes
