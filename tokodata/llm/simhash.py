"""Near-duplicate documents by SimHash fingerprints.

Fingerprints that differ in few bits are found by the pigeonring principle: cut
both into segments around a ring, and if they differ in at most `d` bits, some
segment starts a chain in which every first `l` segments together differ in at
most `l * d / segments` bits. The join keys come from the first two segments of that
chain, the whole chain prunes pairs, and the full distance decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tokodata.llm.components import components
from tokodata.sources.publish import RunWriter

#: The ring: four segments of 16 bits. Up to three differing bits then leave one
#: segment equal and its successor with at most one differing bit.
SEGMENTS, WIDTH = 4, 16
MOST_DISTANCE = 3
#: Parts of the second segment. One differing bit leaves all but one of them equal.
PARTS = 4


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """The signed 64-bit SimHash of a text's word shingles, repeats included.

    A-Z are lower-cased. Fewer words than a shingle count as one shingle; a text
    without words has fingerprint 0. A bit is set if more than half of the
    shingles' XXH64 hashes (seed 42) have it.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    digest = xxhash.xxh64_intdigest
    if len(words) < shingle:
        return int(np.array(digest(b" ".join(words), 42), dtype=np.uint64).astype(np.int64))
    count = len(words) - shingle + 1
    parts = zip(*[words[i:] for i in range(shingle)])
    hashes = np.fromiter((digest(b" ".join(part), 42) for part in parts), np.uint64, count)
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, count, 4096):
        ones += np.unpackbits(hashes[at : at + 4096].view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count).view(np.int64)[0])


def with_fingerprint(docs: DataFrame, text: str = "text", shingle: int = 3) -> DataFrame:
    """`docs` with the long column `simhash`."""

    @F.pandas_udf("long")
    def simhash(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([fingerprint(x, shingle) for x in batch], dtype="int64")

    return docs.withColumn("simhash", simhash(F.col(text)))


def _turned(value: Column, segments: int) -> Column:
    """The 64-bit ring turned left by so many segments."""
    bits = segments * WIDTH
    return F.shiftleft(value, bits).bitwiseOR(F.shiftrightunsigned(value, 64 - bits)) if bits else value


def _start(value: Column, turn: int, part: int) -> Column:
    """The first two segments of the turned ring, without one part of the second."""
    left_out = (1 << WIDTH // PARTS) - 1 << part * WIDTH // PARTS
    return F.shiftrightunsigned(_turned(value, turn), 64 - 2 * WIDTH).bitwiseAND(F.lit(~left_out))


def links(fingerprints: DataFrame, most: int = MOST_DISTANCE) -> DataFrame:
    """Pairs (`a` < `b`) of the distinct `simhash` values that differ in at most `most` bits."""
    if not 0 <= most <= MOST_DISTANCE:
        raise ValueError(f"the ring's join keys hold for distances up to {MOST_DISTANCE}")
    places = [(turn, part) for turn in range(SEGMENTS) for part in range(PARTS)]
    starts = F.array(*[_start(F.col("simhash"), *place) for place in places])
    keys = fingerprints.select("simhash", F.posexplode(starts).alias("nth", "start"))
    # Both sides are alike, so they share one shuffle. Spark takes exploded rows to be as small
    # as what they are made from, and would broadcast all keys.
    pairs = keys.withColumnRenamed("simhash", "a").join(keys.withColumnRenamed("simhash", "b").hint("merge"), ["start", "nth"])
    differing = F.col("a").bitwiseXOR(F.col("b"))

    def chained(turn: int, part: int) -> Column:
        """Whether the two share this key and the chain that begins there holds."""
        found = _start(differing, turn, part) == 0
        for length in range(2, SEGMENTS):
            bits = F.bit_count(F.shiftrightunsigned(_turned(differing, turn), 64 - length * WIDTH))
            found = found & (bits <= length * most // SEGMENTS)
        return found

    # A pair that meets at several keys counts at the first, so no repeats need to be removed.
    first = F.array_position(F.array(*[chained(*place) for place in places]), True) - 1
    return pairs.where((F.col("a") < F.col("b")) & (F.bit_count(differing) <= most)).where(F.col("nth") == first).select("a", "b")


def near_duplicates(marked: DataFrame, writer: RunWriter, doc_id: str = "doc_id", most: int = MOST_DISTANCE) -> DataFrame:
    """`marked` (documents `with_fingerprint`) with `fingerprint` (16 hex digits),
    `component_id` and `first`.

    `component_id` is the smallest `doc_id` among the documents that links of at
    most `most` differing bits connect, itself included (NULL if all of them are
    NULL). `first` holds for exactly one document of each such group, one with
    that id. Equal fingerprints count once in the search, however many documents
    share them; NULL and blank texts share fingerprint zero.
    """
    rows = writer.stage("marked", marked.withColumn("_row", F.monotonically_increasing_id()))
    leading = F.min(F.struct(F.col(doc_id).isNull().alias("unnamed"), F.col(doc_id).alias("id"), "_row"))
    prints = writer.stage("fingerprints", rows.groupBy("simhash").agg(leading.alias("_lead")))
    roots = components(writer.stage("links", links(prints.select("simhash"), most)), writer)
    # A row for each fingerprint takes several times as much memory as its file, by which Spark would broadcast it.
    placed = prints.join(roots.hint("merge"), prints.simhash == roots.node, "left").select(
        "simhash", "_lead", F.coalesce("root", "simhash").alias("_root")
    )
    leads = placed.groupBy("_root").agg(F.min("_lead").alias("_group"))
    groups = writer.stage("groups", placed.join(leads.hint("merge"), "_root").select("simhash", "_group"))
    return rows.drop("component_id", "fingerprint", "first").join(groups.hint("merge"), "simhash").withColumns({
        "fingerprint": F.lower(F.lpad(F.hex("simhash"), 16, "0")),
        "component_id": F.col("_group.id"),
        "first": F.col("_row") == F.col("_group._row"),
    }).drop("simhash", "_row", "_group")
