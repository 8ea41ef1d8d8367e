"""A quality score for documents: kernel ridge regression on random features.

Statistics of a document are mapped to random Fourier features, whose products
approximate a Gaussian kernel. Ridge weights follow from the normal equations,
summed in each partition and then over partitions. An isotonic step, fitted on
rows that the weights did not see, turns the outputs into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What the score sees of a document, over the counts of `quality_rules.measure`.
STATISTICS = {
    "length": "ln(1 + n_words)",
    "word_length": "coalesce(word_chars / nullif(n_words, 0), 0)",
    "symbols": "coalesce(n_symbols / nullif(n_words, 0), 0)",
    "duplicate_lines": "coalesce(n_dup_lines / nullif(n_words, 0), 0)",
    "repetition": "coalesce(n_repeat_words / nullif(n_words, 0), 0)",
}
FEATURES = 256
#: Steps in which outputs are counted for the isotonic fit.
STEPS = 1000


@dataclass
class Model:
    """What scoring needs; its size does not depend on the data."""

    mean: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    outputs: np.ndarray
    chances: np.ndarray

    def features(self, statistics: np.ndarray) -> np.ndarray:
        x = np.clip((statistics - self.mean) / self.scale, -10, 10)
        waves = np.cos(x @ self.directions + self.phases) * np.sqrt(2 / FEATURES)
        return np.column_stack([waves, np.ones(len(x))])

    def raw(self, statistics: np.ndarray) -> np.ndarray:
        return np.clip(self.features(statistics) @ self.weights, -0.5, 1.5)

    def score(self, statistics: np.ndarray) -> np.ndarray:
        return np.interp(self.raw(statistics), self.outputs, self.chances)


def isotonic(positive: Sequence[float], count: Sequence[float]) -> np.ndarray:
    """The rising sequence of rates that fits best (pool adjacent violators)."""
    pools: list[list[float]] = []
    for good, n in zip(positive, count):
        pools.append([good, n, 1])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            good, n, size = pools.pop()
            pools[-1] = [pools[-1][0] + good, pools[-1][1] + n, pools[-1][2] + size]
    return np.concatenate([np.full(int(size), good / n) for good, n, size in pools]) if pools else np.zeros(0)


def _columns(measured: DataFrame) -> Column:
    return F.array(*[F.expr(sql).cast("double") for sql in STATISTICS.values()])


def fit(
    measured: DataFrame, label: str, calibrate: Column, ridge: float = 1e-3, width: float = 2.0, seed: int = 7,
) -> Model:
    """A model of `label` (0 or 1; rows with NULL are left out) from documents with
    the counts of `quality_rules.measure`.

    Rows where `calibrate` holds are kept for the isotonic step. All labelled rows
    are used; the Spark driver gets sums whose size is fixed. Without labelled rows
    every score is 0.5.
    """
    rows = measured.where(F.col(label).isNotNull()).select(
        _columns(measured).alias("x"), F.col(label).cast("double").alias("y"), F.coalesce(calibrate, F.lit(False)).alias("later"),
    )
    size = len(STATISTICS)
    first = rows.where("NOT later")
    moments = first.agg(*[f(F.col("x")[i]) for i in range(size) for f in (F.avg, F.stddev_pop)]).first()
    mean, scale = (np.array([moments[2 * i + k] or 0.0 for i in range(size)]) for k in (0, 1))
    random = np.random.default_rng(seed)
    model = Model(
        mean, np.where(scale > 0, scale, 1.0), random.standard_normal((size, FEATURES)) / width,
        random.uniform(0, 2 * np.pi, FEATURES), np.append(np.zeros(FEATURES), 0.5), np.array([0.0]), np.array([0.5]),
    )

    def normal_equations(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((FEATURES + 1, FEATURES + 2))
        for batch in batches:
            if len(batch):
                z = model.features(np.stack(batch["x"]))
                total += z.T @ np.column_stack([z, batch["y"]])
        yield pd.DataFrame({"line": np.arange(len(total)), "sums": list(total)})

    def add(lines: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"line": lines["line"].iloc[:1], "sums": [np.sum(np.stack(lines["sums"]), axis=0)]})

    schema = "line int, sums array<double>"
    sums = first.select("x", "y").mapInPandas(normal_equations, schema).groupBy("line").applyInPandas(add, schema)
    lines = {r.line: r.sums for r in sums.collect()}
    if not lines or not lines[FEATURES][FEATURES]:
        return model
    table = np.array([lines[i] for i in range(FEATURES + 1)])
    penalty = ridge * table[FEATURES, FEATURES] * np.diag(np.append(np.ones(FEATURES), 0.0))
    model.weights = np.linalg.solve(table[:, :-1] + penalty, table[:, -1])

    @F.pandas_udf("int")
    def step(x: pd.Series) -> pd.Series:
        return pd.Series(np.round(model.raw(np.stack(x)) * STEPS).astype(int)) if len(x) else pd.Series([], dtype=int)

    counted = rows.where("later").select(step("x").alias("step"), "y").groupBy("step").agg(F.sum("y").alias("good"), F.count("*").alias("n"))
    steps = sorted(counted.collect())
    if steps:
        model.outputs = np.array([s.step / STEPS for s in steps])
        model.chances = isotonic([s.good for s in steps], [s.n for s in steps])
    else:
        model.outputs = model.chances = np.array([0.0, 1.0])
    return model


def with_score(measured: DataFrame, model: Model) -> DataFrame:
    """`measured` with `score`, from 0 to 1; higher means label 1 is likelier."""

    @F.pandas_udf("double")
    def score(x: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.stack(x))) if len(x) else pd.Series([], dtype=float)

    # Not deterministic as far as Spark knows, so that a filter on the score uses the column.
    return measured.withColumn("score", score.asNondeterministic()(_columns(measured)))
