"""Token counts by greedy longest match against a vocabulary, in time linear in the text.

The vocabulary is a trie. When a word leaves the trie at a node, the greedy pieces that end
before the next possible match are always the same, so each node stores how many they are
and where matching goes on. Counting reads every byte once and builds no piece.
"""

from __future__ import annotations

import base64
from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rallypoint.llm.stored import text_session
from rallypoint.llm.words import slices, text_bytes, words

#: Once this few words of a batch are left, each is finished on its own.
FEW = 16


class Automaton(NamedTuple):
    """The trie's edges (node * 256 + byte, child), and for each node what happens on a mismatch.

    ``popped`` pieces are complete and matching continues at ``fail`` (-1: the word cannot be
    split). ``rest`` pieces are complete when the word ends at the node (-1: likewise).
    """

    edges: np.ndarray
    children: np.ndarray
    fail: np.ndarray
    popped: np.ndarray
    rest: np.ndarray
    start: int


def read_ranks(path: str) -> list[bytes]:
    """The tokens of a rank file: a base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return [base64.b64decode(line.split()[0]) for line in lines if line.strip()]


def build_automaton(vocabulary: list[bytes], word_start: bytes = b" ") -> Automaton:
    """The matching automaton of a vocabulary whose word beginnings start with ``word_start``."""
    nodes: list[dict[int, int]] = [{}]
    token = [False]
    for entry in vocabulary:
        node = 0
        for byte in entry:
            if byte not in nodes[node]:
                nodes[node][byte] = len(nodes)
                nodes.append({})
                token.append(False)
            node = nodes[node][byte]
        token[node] = node > 0
    fail, popped = [-1] * len(nodes), [0] * len(nodes)
    queue = deque([0])
    while queue:
        parent = queue.popleft()
        for byte, node in nodes[parent].items():
            queue.append(node)
            if token[node]:
                fail[node], popped[node] = 0, 1
                continue
            at, count = fail[parent], popped[parent]
            while at >= 0 and byte not in nodes[at]:
                at, count = fail[at], count + popped[at]
            fail[node], popped[node] = (nodes[at][byte], count) if at >= 0 else (-1, 0)
    rest = [0] * len(nodes)
    for node in range(1, len(nodes)):
        at, count = node, 0
        while at > 0:
            at, count = fail[at], count + popped[at]
        rest[node] = count if at == 0 else -1
    start = 0
    for byte in word_start:
        start = nodes[start][byte]
    edges = sorted((node * 256 + byte, child) for node, out in enumerate(nodes) for byte, child in out.items())
    keys, children = np.array(edges, np.int64).reshape(-1, 2).T
    return Automaton(keys, children.astype(np.int32), *(np.array(x, np.int32) for x in (fail, popped, rest)), start)


def count_tokens(documents: DataFrame, vocabulary: list[bytes], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The number of words and tokens of every document, one row per input row.

    A word is a run without ASCII white space, and is matched with a space before it. Each piece
    is the longest vocabulary entry that fits where the one before it ends. A word that cannot be
    split into entries counts as one unknown token. A null text has none.
    """
    spark = text_session(documents)
    count = _counter(spark.sparkContext.broadcast(tuple(build_automaton(vocabulary))))
    counted = documents.select(F.col(id_col), count(F.col(text_col)).alias("c"))
    return counted.select(id_col, "c.n_words", "c.n_tokens")


def _counter(shared) -> Callable[[Column], Column]:
    @F.arrow_udf("struct<n_words: bigint, n_tokens: bigint>")
    def count(text: pa.Array) -> pa.Array:
        step = stepper(shared.value)
        parts = [_counts(text.slice(at, to - at), step) for at, to in slices(text, 4 << 20)]
        n_words, n_tokens = (np.concatenate([p[k] for p in parts] or [np.zeros(0, np.int64)]) for k in range(2))
        return pa.StructArray.from_arrays([pa.array(n_words, pa.int64()), pa.array(n_tokens, pa.int64())], ["n_words", "n_tokens"])

    return count.asNondeterministic()


class Stepper(NamedTuple):
    """An automaton with its edges as one dense table, for workers."""

    automaton: Automaton
    table: np.ndarray


_last: list[tuple[tuple, Stepper]] = []


def stepper(parts: tuple) -> Stepper:
    """The dense form of a broadcast automaton; a worker keeps the last one."""
    if not _last or _last[0][0] is not parts:
        automaton = Automaton(*parts)
        table = np.full(len(automaton.fail) * 256, -1, np.int32)
        table[automaton.edges] = automaton.children
        _last[:] = [(parts, Stepper(automaton, table))]
    return _last[0][1]


def _counts(column: pa.Array, step: Stepper) -> tuple[np.ndarray, np.ndarray]:
    text = text_bytes(column)
    found = words(text)
    _, one, which = np.unique(found.hashes, return_index=True, return_inverse=True)
    pieces = word_pieces(text.data, found.starts[one], found.ends[one], step)
    owner = np.repeat(np.arange(len(column)), np.diff(found.first))
    return np.diff(found.first), np.bincount(owner, pieces[which], len(column)).astype(np.int64)


def word_pieces(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, step: Stepper) -> np.ndarray:
    """The number of greedy pieces of each word."""
    (_, _, fail, popped, rest, start), table = step
    pieces = np.zeros(len(starts), np.int64)
    word, at, node = np.arange(len(starts)), starts.copy(), np.full(len(starts), start, np.int64)
    while len(word) > FEW:
        done = at == ends[word]
        if done.any():
            _finish(pieces, word[done], rest[node[done]])
            word, at, node = word[~done], at[~done], node[~done]
        child = table[node * 256 + data[at]]
        hit = child >= 0
        lost = np.flatnonzero(~hit)
        pieces[word[lost]] += popped[node[lost]]
        node = np.where(hit, child, fail[node])
        at += hit
        if (node < 0).any():
            pieces[word[node < 0]] = 1
            word, at, node = word[node >= 0], at[node >= 0], node[node >= 0]
    for w, a, n in zip(word.tolist(), at.tolist(), node.tolist(), strict=True):
        count = 0
        for byte in data[a : ends[w]].tolist():
            while n >= 0 and (child := int(table[n * 256 + byte])) < 0:
                count += int(popped[n])
                n = int(fail[n])
            if n < 0:
                break
            n = child
        pieces[w] += count
        _finish(pieces, np.array([w]), np.array([rest[n] if n >= 0 else -1]))
    return pieces


def _finish(pieces: np.ndarray, word: np.ndarray, rest: np.ndarray) -> None:
    pieces[word] = np.where(rest < 0, 1, pieces[word] + rest)
