"""Global positions and per-key latest rows without single-task bottlenecks."""

from __future__ import annotations

import functools
import operator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Ids that rows of one time are divided by, so that no slice grows with their number.
ID_BLOCK = 1_000_000


def _look_up(rows: DataFrame, table: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """`rows` joined with `table` on `keys`, where NULL equals NULL."""
    there = table.withColumnsRenamed({k: f"{k}_there" for k in keys})
    same = functools.reduce(operator.and_, [F.col(k).eqNullSafe(F.col(f"{k}_there")) for k in keys])
    return rows.join(there, same, how).drop(*[f"{k}_there" for k in keys])


def with_position(
    df: DataFrame, time: str = "created_at", key: str = "id", first: int = 1, last: int | None = None,
) -> DataFrame:
    """Adds `position`, from 1 for the newest row: by `time` descending (NULL last),
    then by `key`. Only rows at positions `first` to `last` are returned.

    Slices come from the values alone, so every pass agrees on them: hours, in
    them the times, and blocks of keys where many rows share one time or have
    none. Counts of slices are added up; rows are only numbered inside one.
    """
    hour, slice_ = ["_day", "_hour"], ["_day", "_hour", "_time", "_block"]
    rows = df.withColumns({
        "_day": F.to_date(time), "_hour": F.hour(time), "_time": F.col(time), "_block": F.floor(F.col(key) / ID_BLOCK),
    })
    before = (Window.unboundedPreceding, -1)
    newest = [F.desc_nulls_last("_day"), F.desc_nulls_last("_hour")]
    hours = rows.groupBy(*hour).agg(F.count("*").alias("_n")).withColumn(
        "_newer", F.coalesce(F.sum("_n").over(Window.orderBy(*newest).rowsBetween(*before)), F.lit(0))
    ).where(F.col("_newer") + F.col("_n") >= first)
    if last is not None:
        hours = hours.where(F.col("_newer") < last)
        rows = _look_up(rows, hours, hour, "left_semi")
    in_hour = Window.partitionBy(*hour).orderBy(F.desc_nulls_last("_time"), "_block").rowsBetween(*before)
    slices = rows.groupBy(*slice_).agg(F.count("*").alias("_size")).withColumn(
        "_above", F.coalesce(F.sum("_size").over(in_hour), F.lit(0))
    )
    slices = _look_up(slices, hours, hour).select(*slice_, (F.col("_newer") + F.col("_above")).alias("_offset"))
    placed = _look_up(rows, slices, slice_)
    inside = F.row_number().over(Window.partitionBy(*slice_).orderBy(key))
    found = placed.withColumn("position", F.col("_offset") + inside).where(F.col("position") >= first)
    if last is not None:
        found = found.where(F.col("position") <= last)
    return found.drop(*slice_, "_offset")


def latest_per_key(df: DataFrame, key: str | list[str], by: str = "seq") -> DataFrame:
    """The row with the highest `by` per key, as a partial-aggregating max_by."""
    keys = [key] if isinstance(key, str) else key
    other = [c for c in df.columns if c not in keys]
    packed = F.struct(*[F.col(c) for c in other])
    return df.groupBy(*keys).agg(F.max_by(packed, F.col(by)).alias("_w")).select(*keys, "_w.*")


def earliest_per_key(df: DataFrame, key: str | list[str], by: str = "seq") -> DataFrame:
    """The row with the lowest `by` per key."""
    keys = [key] if isinstance(key, str) else key
    other = [c for c in df.columns if c not in keys]
    packed = F.struct(*[F.col(c) for c in other])
    return df.groupBy(*keys).agg(F.min_by(packed, F.col(by)).alias("_w")).select(*keys, "_w.*")
