"""Streams against their batch jobs, over several micro-batches and a restart."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.support import data_dir, norm, sort_key
from tokodata.operators import payments
from tokodata.sources.publish import RunWriter
from tokodata.sources.schemas import TABLES
from tokodata.sources.tables import load_shop
from tokodata.streaming import changes
from tokodata.streaming import payments as stream_payments
from tokodata.streaming.feeds import read_feed

SCALE = "sf0.01"


def split_feed(table: str, folder: str, parts: int) -> list[str]:
    """Writes the feed as `parts` files in seq order, oldest file first."""
    t = pq.read_table(f"{data_dir(SCALE)}/{table}.parquet").sort_by("seq")
    step = -(-t.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(t.slice(i * step, step), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
        paths.append(path)
    return paths


def staged(paths: list[str], folder: str, upto: int) -> None:
    for p in paths[:upto]:
        target = os.path.join(folder, os.path.basename(p))
        if not os.path.exists(target):
            os.link(p, target)


def rows(df):
    return sorted((norm(tuple(r)) for r in df.collect()), key=sort_key)


def test_payment_log_stream_survives_restart(spark):
    work = tempfile.mkdtemp(prefix="plog-")
    src, feed_dir = os.path.join(work, "all"), os.path.join(work, "feed")
    os.makedirs(src)
    os.makedirs(feed_dir)
    paths = split_feed("payment_notifications", src, 4)
    sink, ck = os.path.join(work, "log"), os.path.join(work, "ck")
    for upto in (2, 4):
        staged(paths, feed_dir, upto)
        feed = read_feed(spark, feed_dir, "payment_notifications", files_per_batch=1)
        stream_payments.start_payment_log(feed, sink, ck).awaitTermination()
    got = spark.read.parquet(sink)
    shop = load_shop(spark, data_dir(SCALE))
    want = payments.payment_log_rows(shop.payment_notifications)
    assert rows(got.select(*want.columns)) == rows(want)


def test_payment_state_stream_survives_restart(spark):
    work = tempfile.mkdtemp(prefix="pstate-")
    src, feed_dir = os.path.join(work, "all"), os.path.join(work, "feed")
    os.makedirs(src)
    os.makedirs(feed_dir)
    paths = split_feed("payment_notifications", src, 7)
    log, ck = os.path.join(work, "states"), os.path.join(work, "ck")
    assert stream_payments.current_payment_states(spark, log).isEmpty()
    for upto in (1, 3, 4, 7):
        staged(paths, feed_dir, upto)
        feed = read_feed(spark, feed_dir, "payment_notifications", files_per_batch=1)
        stream_payments.start_payment_state(spark, feed, log, ck, snapshot_every=3).awaitTermination()
    want = payments.payment_states(load_shop(spark, data_dir(SCALE)).payment_notifications)
    assert changes.published_batches(spark, log) == 7
    # Whole tables exist after the third and sixth batch; the first four batches are not read any more.
    for batch in range(5):
        os.rename(f"{log}/batch={batch}/states_changes", f"{log}/batch={batch}/unused")
    got = stream_payments.current_payment_states(spark, log, snapshot_every=3)
    assert rows(got.select(*want.columns)) == rows(want)


def test_published_batches_are_counted(spark):
    folder = tempfile.mkdtemp(prefix="batches-")
    for count in range(12):
        assert changes.published_batches(spark, folder) == count
        RunWriter(spark, "batches", changes.batch_folder(folder, count), replace=True).commit()


def test_feed_is_a_file_or_a_folder_of_files(spark):
    """The requests are made up for the test."""
    work = tempfile.mkdtemp(prefix="feeds-")
    requests = spark.createDataFrame([(i,) for i in range(6)], "seq long")
    columns = [F.col(f.name) if f.name == "seq" else F.lit(None).cast(f.dataType).alias(f.name) for f in TABLES["checkouts"]]
    requests.select(*columns).repartition(3).write.parquet(f"{work}/parts/checkouts.parquet")
    os.makedirs(f"{work}/whole")
    pq.write_table(pq.read_table(f"{work}/parts/checkouts.parquet"), f"{work}/whole/checkouts.parquet")
    for kind in ("whole", "parts"):
        pq.write_table(pq.read_table(f"{work}/whole/checkouts.parquet"), f"{work}/{kind}/other.parquet")
        feed = read_feed(spark, f"{work}/{kind}", "checkouts", "checkouts.parquet")
        sink = feed.writeStream.format("parquet").option("checkpointLocation", f"{work}/{kind}-checkpoint")
        sink.trigger(availableNow=True).start(f"{work}/{kind}-out").awaitTermination()
        assert [r.seq for r in spark.read.schema(feed.schema).parquet(f"{work}/{kind}-out").orderBy("seq").collect()] == [*range(6)]
