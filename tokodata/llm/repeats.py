"""Removal of long passages that occur more than once in a corpus.

A passage of `WINDOW` words is an edge of a de Bruijn graph, from its first
`WINDOW` - 1 words to its last. Writing down every edge would cost many times the
corpus, so paths are compacted before anything is shuffled: windows that follow
each other and share the same anchor (the window's smallest hash of `ANCHOR`
words) form a run, one row of two hashes and its source coordinates.

* An anchor that occurs once has no repeated window.
* Runs that agree in anchor and content are one path without branches: all of
  their windows are repeated.
* Where runs of one anchor differ, the path branches. Only there are single
  windows compared, read from the text at the source coordinates.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tokodata.sources.publish import RunWriter

WINDOW, ANCHOR = 35, 12
WORD = re.compile(r"[^ \t-\r]+")
BASE = 0x9E3779B97F4A7C15
#: Word hashes that a task remembers before it starts anew.
REMEMBERED = 500_000
#: Keys over which the rows of a frequent window are spread.
SALTS = 8


class WordHashes(dict):
    """Hash of each word seen so far."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value


class Passages:
    """Hashes of any span of words of one text, in constant time each."""

    powers = inverse = np.ones(1, dtype=np.uint64)

    def __init__(self, words: list[bytes], known: WordHashes):
        n = len(words)
        if n > len(Passages.powers):
            size = 2 * n
            for name, factor in (("powers", BASE), ("inverse", pow(BASE, -1, 2**64))):
                steps = np.full(size, factor, dtype=np.uint64)
                steps[0] = 1
                setattr(Passages, name, np.multiply.accumulate(steps))
        values = np.fromiter(map(known.__getitem__, words), np.uint64, n)
        self.sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(values * Passages.powers[:n], out=self.sums[1:])

    def spans(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return scrambled((self.sums[end] - self.sums[start]) * Passages.inverse[start])


def scrambled(x: np.ndarray) -> np.ndarray:
    """A one-to-one mixing of 64-bit numbers, so that every digit depends on all."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def runs_of(passages: Passages, n: int) -> tuple[np.ndarray, ...]:
    """(first window, number of windows, anchor, content) for each run of a text of `n` words."""
    at = np.arange(n - ANCHOR + 1)
    grams = passages.spans(at, at + ANCHOR)
    windows = n - WINDOW + 1
    anchor = np.lib.stride_tricks.sliding_window_view(grams, WINDOW - ANCHOR + 1).argmin(axis=1) + np.arange(windows)
    first = np.concatenate(([0], np.flatnonzero(anchor[1:] != anchor[:-1]) + 1))
    count = np.diff(np.append(first, windows))
    anchor = anchor[first]
    content = passages.spans(first, first + count - 1 + WINDOW)
    place = scrambled(((anchor - first) * WINDOW + count).astype(np.uint64))
    return first, count, grams[anchor], scrambled(content ^ place)


def _find_runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    known = WordHashes()
    for batch in batches:
        found: list[tuple] = []
        for key, text in zip(batch["_key"], batch["_text"]):
            words = (text or "").encode().split()
            if len(words) >= WINDOW:
                first, count, anchor, content = runs_of(Passages(words, known), len(words))
                found.append((np.full(len(first), key), first, count, anchor.view(np.int64), content.view(np.int64)))
        if found:
            columns = ("_key", "first", "count", "anchor", "content")
            yield pd.DataFrame({c: np.concatenate(x) for c, x in zip(columns, zip(*found))})


def _find_windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The single windows of the runs in `_wanted` (first window * 2^32 + number of windows)."""
    known = WordHashes()
    for batch in batches:
        found = []
        for key, text, wanted in zip(batch["_key"], batch["_text"], batch["_wanted"]):
            passages = Passages((text or "").encode().split(), known)
            at = np.unique(np.concatenate([np.arange(r >> 32, (r >> 32) + (r & 0xFFFFFFFF)) for r in wanted]))
            gram = passages.spans(at, at + ANCHOR)
            found.append((np.full(len(at), key), at, passages.spans(at, at + WINDOW).view(np.int64), gram.view(np.int64)))
        if found:
            columns = ("_key", "at", "content", "start")
            yield pd.DataFrame({c: np.concatenate(x) for c, x in zip(columns, zip(*found))})


def without(text: str | None, spans: np.ndarray | None) -> tuple[str | None, int, int]:
    """The text without the words in `spans` (first word * 2^32 + end), its number
    of words and how many were removed. White space around kept words stays."""
    if spans is None or not len(spans):
        return text, len((text or "").encode().split()), 0
    words = [m.start() for m in WORD.finditer(text)]
    edges = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(edges, np.asarray(spans) >> 32, 1)
    np.add.at(edges, np.asarray(spans) & 0xFFFFFFFF, -1)
    removed = np.cumsum(edges[:-1]) > 0
    turns = np.flatnonzero(np.diff(removed, prepend=False, append=False))
    kept, at = [], 0
    for first, end in turns.reshape(-1, 2):
        kept.append(text[at : words[first]])
        at = words[end] if end < len(words) else len(text)
    return "".join(kept) + text[at:], len(words), int(removed.sum())


def remove_repeats(docs: DataFrame, writer: RunWriter, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """`docs` without words that lie in a window of 35 words found elsewhere too.

    All occurrences are removed, the first one as well, also within one document;
    windows are judged on the given texts. Adds `n_words` (before) and
    `n_removed`. NULL texts stay NULL with zero words. Documents are told apart
    by id and text, so repeated rows count as occurrences of their own.
    """
    keyed = docs.drop("n_words", "n_removed").withColumns(
        {"_key": F.xxhash64(doc_id, text), "_text": F.col(text)}
    ).drop(text)
    runs = writer.stage("runs", keyed.select("_key", "_text").mapInPandas(
        _find_runs, "_key long, first int, count int, anchor long, content long"
    ))
    # Counts are staged before they are joined, so that Spark can split frequent keys in the joins.
    anchors = writer.stage("anchors", runs.groupBy("anchor").agg(
        F.count("*").alias("n"), F.min("content").alias("least"), F.max("content").alias("most"),
    ).where("n > 1").select("anchor", (F.col("least") != F.col("most")).alias("branches")))
    repeated = writer.stage("repeated", runs.join(anchors, "anchor"))
    whole = F.shiftleft(F.col("first").cast("long"), 32).bitwiseOR(F.col("first") + F.col("count") - 1 + WINDOW)

    # At branches: runs with a twin are paths; one of them stands for all beside the single runs.
    branching = repeated.where("branches")
    twins = writer.stage("twins", branching.groupBy("anchor", "content").agg(
        F.count("*").alias("n"), F.min(F.struct("_key", "first")).alias("stands"),
    ))
    branching = writer.stage("branching", branching.join(twins, ["anchor", "content"]))
    compared = branching.where((F.col("n") == 1) | (F.struct("_key", "first") == F.col("stands")))
    wanted = compared.groupBy("_key").agg(F.collect_list(
        F.shiftleft(F.col("first").cast("long"), 32).bitwiseOR(F.col("count").cast("long"))
    ).alias("_wanted"))
    windows = keyed.join(wanted, "_key").mapInPandas(_find_windows, "_key long, at long, content long, start long")
    # A frequent window is spread over `SALTS` keys: each document asks at one of them.
    windows = windows.withColumn("salt", F.pmod(F.xxhash64("_key"), F.lit(SALTS)))
    found = windows.groupBy("content", "start").agg(F.count("*").alias("n")).where("n > 1").select(
        "content", "start", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SALTS - 1).cast("long"))).alias("salt")
    )
    single = F.shiftleft("at", 32).bitwiseOR(F.col("at") + WINDOW)

    spans = (
        repeated.where("NOT branches").select("_key", whole.alias("span"))
        .unionByName(branching.where("n > 1").select("_key", whole.alias("span")))
        .unionByName(windows.join(found, ["content", "start", "salt"]).select("_key", single.alias("span")))
        .groupBy("_key").agg(F.collect_list("span").alias("_spans"))
    )

    @F.pandas_udf("text string, n_words long, n_removed long")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([without(*x) for x in zip(texts, spans)], columns=["text", "n_words", "n_removed"])

    result = keyed.join(spans, "_key", "left").withColumn("_cut", cut("_text", "_spans"))
    columns = [F.col("_cut.text").alias(text) if c == text else F.col(c) for c in docs.columns if c not in ("n_words", "n_removed")]
    return result.select(*columns, "_cut.n_words", "_cut.n_removed")
