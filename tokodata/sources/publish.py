"""Writing result tables so readers see all of them or none.

A job writes each table of one run into a fresh folder and writes the
`_published` marker last; readers only use runs that carry the marker. Runs
live under the shared folder the cluster names in `spark.checkpoint.dir`.
"""

from __future__ import annotations

import json
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

from tokodata.sources.months import lines_with_month, with_month
from tokodata.sources.tables import ORDER_KEYS, PARTITION_COLUMN, bucketed_name, table_path
from tokodata.sources.text_index import SEARCHED, write_index

MARKER = "_published"


def work_location(spark: SparkSession) -> str:
    """The cluster's shared work folder (`spark.checkpoint.dir`).

    When it is unset on a local master a private folder is created and set as
    the checkpoint folder; on a cluster an unset folder is an error, since a
    machine-local folder is not visible to other executors.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    if not folder:
        folder = sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        folder = tempfile.mkdtemp(prefix="tokodata-work-")
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_run(spark: SparkSession, job: str) -> str:
    """A fresh, unique run folder for `job` under the work location."""
    return f"{work_location(spark)}/{job}/run-{uuid.uuid4().hex}"


def publish(spark: SparkSession, tables: dict[str, DataFrame], run: str) -> str:
    """Write every table under `run`, then the marker that makes them visible."""
    for name, df in tables.items():
        df.write.mode("errorifexists").parquet(f"{run}/{name}")
    _mark(spark, run, {"tables": sorted(tables)})
    return run


def _mark(spark: SparkSession, run: str, manifest: dict[str, object], mode: str = "errorifexists") -> None:
    spark.createDataFrame([(json.dumps(manifest),)], "value string").coalesce(1).write.mode(mode).text(f"{run}/{MARKER}")


def is_published(spark: SparkSession, run: str) -> bool:
    try:
        return not spark.read.text(f"{run}/{MARKER}").isEmpty()
    except AnalysisException:
        return False


def read_published(spark: SparkSession, run: str, name: str) -> DataFrame:
    """Table `name` of a published run; an unpublished run is an error."""
    if not is_published(spark, run):
        raise FileNotFoundError(f"run {run} was not published")
    return spark.read.parquet(f"{run}/{name}")


def write_shop(spark: SparkSession, tables: dict[str, DataFrame], location: str, buckets: int | None = None,
               searchable: bool = False) -> str:
    """Store shop tables under `location` as `<name>.parquet` folders, together.

    Order headers and lines are divided by the month the order was created (lines take
    their order's month), so period reports read only the months they cover. Within a
    month they are bucketed and sorted by order id, so joining them needs no shuffle;
    there are as many buckets as the session has shuffle partitions unless `buckets`
    says otherwise. Bloom filters let lookups by order number skip most of a file. Other
    tables are written as they are. With `searchable`, searches of orders and accounts skip
    files (see `tokodata.sources.text_index`). Later sessions call `register_shop` to use the buckets.
    """
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    out = dict(tables)
    if "shop_orders" in out:
        out["shop_orders"] = with_month(out["shop_orders"].drop(PARTITION_COLUMN))
        if "order_items" in out:
            out["order_items"] = lines_with_month(out["order_items"].drop(PARTITION_COLUMN), out["shop_orders"])
    for name, df in out.items():
        path = table_path(location, name)
        key = ORDER_KEYS.get(name)
        if key is None or PARTITION_COLUMN not in df.columns:
            df.write.mode("errorifexists").parquet(path)
            continue
        # Dealt by the key into as many parts as buckets, each task writes one file a month.
        writer = df.repartition(buckets, key).write.partitionBy(PARTITION_COLUMN).bucketBy(buckets, key).sortBy(key)
        for column in {"order_number"} & {*df.columns}:
            writer = writer.option(f"parquet.bloom.filter.enabled#{column}", True)
        writer.mode("errorifexists").option("path", path).saveAsTable(bucketed_name(path))
    for name in SEARCHED if searchable else ():
        if name in out:
            write_index(spark.read.parquet(table_path(location, name)), location, name)
    _mark(spark, location, {"tables": sorted(f"{name}.parquet" for name in out), "buckets": buckets})
    return location


def register_shop(spark: SparkSession, location: str) -> None:
    """Tell the session's catalogue about the buckets of a shop that `write_shop` stored."""
    buckets = json.loads(spark.read.text(f"{location}/{MARKER}").first()[0])["buckets"]
    for name, key in ORDER_KEYS.items():
        path = table_path(location, name)
        table = bucketed_name(path)
        if spark.catalog.tableExists(table):
            continue
        stored = spark.read.parquet(path)
        if PARTITION_COLUMN in stored.columns:
            spark.sql(
                f"CREATE TABLE {table} ({stored.schema.toDDL()}) USING parquet PARTITIONED BY ({PARTITION_COLUMN}) "
                f"CLUSTERED BY ({key}) SORTED BY ({key}) INTO {buckets} BUCKETS LOCATION '{path}'"
            )
            spark.catalog.recoverPartitions(table)


class RunWriter:
    """Writes the tables of one job run, each computed once.

    `stage` writes a table into the run folder and returns a frame that reads it
    back, so later tables built from it reuse the written rows instead of
    recomputing them (and long lineages are cut). Nothing is visible to readers
    until `commit` writes the marker.
    """

    def __init__(self, spark: SparkSession, job: str, run: str | None = None, replace: bool = False):
        """`replace` lets a retried run (such as a stream batch, whose folder is
        named by its batch id) overwrite what an earlier attempt wrote."""
        self.spark = spark
        self.run = run or new_run(spark, job)
        self.mode = "overwrite" if replace else "errorifexists"
        self.tables: list[str] = []

    def stage(self, name: str, df: DataFrame, partition_by: str | None = None) -> DataFrame:
        writer = df.write.mode(self.mode)
        if partition_by:
            writer = df.hint("rebalance", partition_by).write.mode(self.mode).partitionBy(partition_by)
        writer.parquet(f"{self.run}/{name}")
        self.tables.append(name)
        return self.spark.read.schema(df.schema).parquet(f"{self.run}/{name}")

    def commit(self) -> str:
        _mark(self.spark, self.run, {"tables": sorted(self.tables)}, self.mode)
        return self.run
