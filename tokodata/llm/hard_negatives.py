"""Hard negatives: rows of other labels that score almost as high as an anchor's positives.

Scores are inner products of integer vectors. Every vector keeps its angles to a few
reference directions. Two vectors whose angles to one direction are a and b are
between |a - b| and a + b apart, so rows sorted by label and angle fall into windows
with a known range of cosines to an anchor, which the norms turn into a range of
scores, widened by what rounding may lose. Only windows whose range overlaps what an
anchor still looks for are scored.

Anchors meet all rows in blocks of bounded size. Each block gives an anchor's best rows
in it, and the best of those are the result, so no anchor gathers its rows anywhere.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tokodata.sources.publish import RunWriter

#: Directions, taken from the anchors; any would give right results.
REFERENCES = 16
#: Numbers of all vectors in a block, of rows or of anchors.
BLOCK = 1 << 20
#: Rows of a window, and anchors that are scored with it at once.
WINDOW, ANCHORS = 256, 2048
#: Part of the product of two norms that rounding may add or take.
ROUNDING = 1e-6


def _with_angles(rows: DataFrame, references: list[list[int]]) -> DataFrame:
    """`rows` with the norm of `vector` and its angles to the references of its length."""

    @F.pandas_udf("norm double, angles array<double>")
    def measure(vectors: pd.Series) -> pd.DataFrame:
        found = []
        for vector in vectors:
            x = np.asarray(vector, dtype=np.float64)
            near = [r for r in references if len(r) == len(x)]
            near = np.array(near, dtype=np.float64).reshape(len(near), len(x))
            norm = np.linalg.norm(x)
            scale = np.linalg.norm(near, axis=1) * norm
            found.append((norm, np.arccos(np.clip(near @ x / np.where(scale > 0, scale, 1), -1, 1))))
        return pd.DataFrame(found, columns=["norm", "angles"])

    return rows.withColumn("_m", measure("vector")).select(*rows.columns, "_m.norm", "_m.angles")


def score_ranges(norm: np.ndarray, angles: np.ndarray, norms: tuple, between: tuple) -> tuple[np.ndarray, np.ndarray]:
    """The least and greatest score that each anchor can have with a row of each window.

    `norm` and `angles` are the anchors'; `norms` and `between` hold the windows' least
    and greatest norms and angles.
    """
    a, (low, high) = angles[:, None, :], between
    nearest = np.maximum(a - high, low - a).max(axis=2, initial=0)
    farthest = (a + high).min(axis=2, initial=math.pi)
    least, greatest = np.cos(farthest), np.cos(nearest)
    slack = 1 + ROUNDING * norm[:, None] * norms[1]
    return (
        norm[:, None] * least * np.where(least < 0, norms[1], norms[0]) - slack,
        norm[:, None] * greatest * np.where(greatest < 0, norms[0], norms[1]) + slack,
    )


def _search(wanted: int, same_label: bool) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    """The `wanted` best rows of a block for each request: an anchor and the scores
    from `low` to `high`. They have the anchor's label, or all another one."""

    def search(requests: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        if requests.empty or rows.empty:
            return pd.DataFrame({k: [] for k in ("anchor", "positive", "positive_score", "other", "score")})
        angles = np.stack(rows["angles"])
        near = angles.argmin(axis=1) if angles.shape[1] else np.zeros(len(rows), dtype=int)
        rows = rows.assign(near=near, angle=angles.min(axis=1, initial=math.pi)).sort_values(["label", "near", "angle"])
        n, ids, labels = len(rows), rows["id"].to_numpy(), rows["label"].to_numpy()
        starts = np.arange(0, n, WINDOW)
        ends = np.minimum(starts + WINDOW, n)
        norms, angles = rows["norm"].to_numpy(), np.stack(rows["angles"])
        norms = np.minimum.reduceat(norms, starts), np.maximum.reduceat(norms, starts)
        between = np.minimum.reduceat(angles, starts), np.maximum.reduceat(angles, starts)

        # One number ranks a row for an anchor: the score, and among equals the smaller id.
        by_id = np.sort(ids)[::-1]
        place = n - 1 - np.searchsorted(by_id[::-1], ids)
        most = int(requests["norm"].max() * norms[1].max() * (1 + ROUNDING)) + 2
        exact = most < 2**53 and most * n < 2**62
        number = np.float64 if exact else object
        whole = np.int64 if exact else object
        stored = np.stack(rows["vector"]).astype(number)
        found = []
        for at in range(0, len(requests), ANCHORS):
            part = requests.iloc[at:at + ANCHORS]
            anchor, label = part["id"].to_numpy(), part["label"].to_numpy()
            low, high = (np.array([x if abs(x) < most else math.copysign(most, x) for x in part[k]]).astype(whole) for k in ("low", "high"))
            vectors = np.stack(part["vector"]).astype(number)
            least, greatest = score_ranges(part["norm"].to_numpy(), np.stack(part["angles"]), norms, between)
            best = np.repeat((low * n - 1)[:, None], wanted, axis=1)
            for w, (start, end) in enumerate(zip(starts, ends)):
                first, last = labels[start], labels[end - 1]
                fits = (label >= first) & (label <= last) if same_label else (label != first) | (label != last)
                open_ = np.flatnonzero(fits & (least[:, w] <= high) & (greatest[:, w] >= best.min(axis=1) // n))
                if not len(open_):
                    continue
                scores = (vectors[open_] @ stored[start:end].T).astype(whole)
                ranks = scores * n + place[start:end]
                right = (labels[start:end] == label[open_, None]) == same_label
                right &= (scores <= high[open_, None]) & (ids[start:end] != anchor[open_, None])
                ranks[~right] = -most * n - 1
                better = ranks.max(axis=1) > best[open_].min(axis=1)
                open_, ranks = open_[better], np.concatenate((best[open_[better]], ranks[better]), axis=1)
                best[open_] = (np.partition(ranks, -wanted, axis=1) if exact else np.sort(ranks, axis=1))[:, -wanted:]
            i, j = np.nonzero(best >= (low * n)[:, None])
            ranks = best[i, j]
            found.append(pd.DataFrame({
                "anchor": anchor[i], "positive": part["positive"].to_numpy()[i], "positive_score": part["positive_score"].to_numpy()[i],
                "other": by_id[(ranks % n).astype(np.int64)], "score": np.clip(ranks // n, -(2**63), 2**63 - 1).astype(np.int64),
            }))
        return pd.concat(found)

    return search


def _best(requests: DataFrame, rows: DataFrame, wanted: int, same_label: bool) -> DataFrame:
    """The `wanted` best rows of all for each request, with their `rank`."""
    def blocks(table: DataFrame) -> int:
        return max(1, math.ceil((table.agg(F.sum(F.size("vector"))).first()[0] or 0) / BLOCK))

    def dealt(table: DataFrame, own: str, parts: int, other: str, others: int) -> DataFrame:
        return table.withColumns({"size": F.size("vector"), own: F.pmod(F.xxhash64("id"), F.lit(parts))}).withColumn(
            other, F.explode(F.sequence(F.lit(0), F.lit(others - 1)).cast("array<long>"))
        )

    asked, there = blocks(requests), blocks(rows)
    key = ["size", "asked", "there"]
    found = dealt(requests, "asked", asked, "there", there).groupBy(*key).cogroup(
        dealt(rows, "there", there, "asked", asked).groupBy(*key)
    ).applyInPandas(
        _search(wanted, same_label), "anchor long, positive long, positive_score long, other long, score long"
    )
    order = Window.partitionBy("anchor", "positive").orderBy(F.desc("score"), "other")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= wanted)


def hard_negatives(
    vectors: DataFrame, writer: RunWriter, anchor: Column, vec_id: str = "vec_id", vector: str = "embedding", label: str = "label",
    scale: int = 256, positives: int = 5, negatives: int = 10, lowest: int = 30, highest: int = 90,
) -> DataFrame:
    """For each anchor and positive the best negatives whose score is `lowest` to
    `highest` percent of the positive's, from `rank` 1.

    `anchor` says which rows are anchors. A row's score is the inner product of its
    vector with the anchor's, after each number x became floor(`scale` * x); higher scores
    come first, then smaller ids. An anchor's positives are its `positives` best other
    rows of the same label. Rows with a NULL id or label take no part, nor do those whose
    vector is NULL or holds a NULL or non-finite number. Only vectors of one length are
    compared. Of rows with one id the smallest label and vector count.
    Returns `anchor_id`, `positive_id`, `rank`, `negative_id` and both scores, which
    stop at the limits of a long.
    """
    numbers = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    complete = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(F.col(vec_id).isNotNull() & F.col(label).isNotNull() & complete).select(
        F.col(vec_id).alias("id"), anchor.alias("anchor"), F.struct(F.col(label).alias("label"), numbers.alias("vector")).alias("row")
    ).groupBy("id").agg(F.min("row").alias("row"), F.max("anchor").alias("anchor")).select("id", "anchor", "row.*")
    rows = writer.stage("numbers", rows)
    references = [r.vector for r in rows.where("anchor").orderBy(F.xxhash64("id"), "id").limit(REFERENCES).collect()]
    rows = writer.stage("vectors", _with_angles(rows, references))

    limit = F.lit(2**63 - 1)
    none = F.lit(None).cast("long")
    asked = writer.stage("anchors", rows.where("anchor").drop("anchor"))
    first = writer.stage("positives", _best(asked.withColumns({
        "positive": none, "positive_score": none, "low": -limit, "high": limit
    }), rows.drop("anchor"), positives, True))
    # 100 * score lies between lowest and highest * positive score: whole bounds, without division by floats.
    score = F.col("score").cast("decimal(38,0)")
    windows = first.select(
        F.col("anchor").alias("id"), F.col("other").alias("positive"), F.col("score").alias("positive_score"),
        F.ceil(score * lowest / 100).cast("long").alias("low"), F.floor(score * highest / 100).cast("long").alias("high"),
    ).where("low <= high")
    found = _best(asked.join(windows, "id"), rows.drop("anchor"), negatives, False)
    return found.select(
        F.col("anchor").alias("anchor_id"), F.col("positive").alias("positive_id"), "rank", F.col("other").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"),
    )
