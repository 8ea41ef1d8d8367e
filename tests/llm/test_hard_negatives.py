"""Hard negatives against exact scores of every pair, on made-up vectors."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tokodata.llm import hard_negatives
from tokodata.llm.hard_negatives import score_ranges
from tokodata.sources.publish import RunWriter


def expected(rows, every):
    known = {}
    for i, v, label, *_ in rows:
        if None in (i, v, label) or any(x is None or not math.isfinite(x) for x in v):
            continue
        row = (label, [math.floor(256 * x) for x in v])
        known[i] = min(known.get(i, row), row)
    found = []
    for a, (label, v) in known.items():
        if a % every:
            continue
        scores = {i: sum(x * y for x, y in zip(v, w)) for i, (_, w) in known.items() if i != a and len(w) == len(v)}
        best = sorted(scores, key=lambda i: (-scores[i], i))
        for p in [i for i in best if known[i][0] == label][:5]:
            near = [i for i in best if known[i][0] != label and 30 * scores[p] <= 100 * scores[i] <= 90 * scores[p]]
            found += [(a, p, k, i, scores[p], scores[i]) for k, i in enumerate(near[:10], 1)]
    return sorted(found)


def made_up_vectors():
    rng = np.random.default_rng(4)
    centres = rng.standard_normal((6, 12))
    vectors = [(centres[i % 6] * rng.choice([0.2, 1, 3]) + rng.standard_normal(12) * 0.4).tolist() for i in range(900)]
    vectors[300:500] = [vectors[0]] * 200
    rows = [(i, v, int(rng.integers(3)), 1, "s") for i, v in enumerate(vectors)]
    rows += [rows[10], rows[20], (20, rows[3][1], 0, 1, "s"), (None, vectors[1], 1, 1, "s"), (1000, vectors[1], None, 1, "s"),
             (1010, None, 1, 1, "s"), (1020, [0.5, None] + [0.0] * 10, 1, 1, "s"), (1030, [float("inf")] * 12, 1, 1, "s"),
             (1040, [float("nan")] * 12, 1, 1, "s"), (1050, [0.0] * 12, 1, 1, "s"), (1060, [], 1, 1, "s"), (1061, [], 2, 1, "s"), (1062, [], 1, 1, "s"),
             (1070, [1.0, 2.0], 1, 1, "s"), (1071, [1.0, 1.5], 1, 1, "s"), (1072, [1.0, 0.5], 2, 1, "s")]
    return rows


SCHEMA = "vec_id long, embedding array<double>, label int, rank int, anchor string"


@pytest.mark.parametrize("block", [1 << 20, 2000])
def test_negatives_match_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(hard_negatives, "BLOCK", block)
    rows = made_up_vectors()
    table = spark.createDataFrame(rows, SCHEMA).repartition(4)
    got = hard_negatives.hard_negatives(table, RunWriter(spark, "negatives-tests"), F.col("vec_id") % 10 == 0).collect()
    assert sorted(map(tuple, got)) == expected(rows, 10) and len(got) > 1000


def test_large_numbers_stay_exact(spark):
    rng = np.random.default_rng(5)
    rows = [(i, (rng.standard_normal(3) * 2.0**20).tolist(), i % 2, 1, "s") for i in range(40)]
    rows += [(i, (rng.standard_normal(3) * 2.0**22).tolist(), i % 2, 1, "s") for i in range(40, 60)]
    table = spark.createDataFrame(rows, SCHEMA)
    got = hard_negatives.hard_negatives(table, RunWriter(spark, "negatives-tests"), F.col("vec_id") % 5 == 0).collect()
    assert sorted(map(tuple, got)) == expected(rows, 5)


def test_no_vectors(spark):
    table = spark.createDataFrame([], SCHEMA)
    assert hard_negatives.hard_negatives(table, RunWriter(spark, "negatives-tests"), F.lit(True)).count() == 0


def test_ranges_hold_all_scores():
    rng = np.random.default_rng(6)
    a, b, references = (rng.standard_normal((n, 5)) * 100 for n in (30, 40, 4))
    b[:20] = a[:20] * 2

    def norm(x):
        return np.linalg.norm(x, axis=1)

    def angles(x):
        return np.arccos(np.clip(x @ references.T / norm(x)[:, None] / norm(references), -1, 1))

    # Every row is a window of its own, which makes the ranges as narrow as they get.
    least, greatest = score_ranges(norm(a), angles(a), (norm(b), norm(b)), (angles(b), angles(b)))
    assert (least <= a @ b.T).all() and (a @ b.T <= greatest).all() and (greatest < norm(a)[:, None] * norm(b)).mean() > 0.5
