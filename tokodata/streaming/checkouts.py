"""Continuous checkout intake.

Each micro-batch is validated and ingested with the batch operators. Its orders,
lines, rejects, outcomes and the stock of the products it sold are written to a
folder named by the batch id and then marked published, so a retried batch
overwrites its own output and never doubles it. A batch starts from the stock that
all earlier ones left (see `tokodata.streaming.changes`) and from the catalogue for
products not sold yet, so stock carries across batches and restarts. Results equal
the batch intake when batches arrive in seq order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tokodata.operators import intake
from tokodata.sources.publish import MARKER, RunWriter
from tokodata.streaming.changes import SNAPSHOT_EVERY, ChangedTable, batch_folder, published_batches


def _published(spark: SparkSession, folder: str) -> DataFrame:
    """The numbers of the published batches (`batch`)."""
    return spark.read.text(f"{folder}/batch=*/{MARKER}").select(_batch()).distinct()


def _batch() -> Column:
    """The number of the batch whose folder a row is read from."""
    return F.regexp_extract("_metadata.file_path", r"/batch=(\d+)/", 1).cast("int").alias("batch")


def _restocked(products: DataFrame, stock: DataFrame | None) -> DataFrame:
    return products if stock is None else intake.with_stock(products, stock)


def start_checkout_stream(
    spark: SparkSession, checkouts: DataFrame, products: DataFrame, folder: str, checkpoint: str,
    last_id: int = 0, available_now: bool = True, snapshot_every: int = SNAPSHOT_EVERY,
) -> StreamingQuery:
    """Start the intake stream writing under `folder`.

    `last_id` is the largest order id before the stream's first batch. The stock of all
    products sold so far is stored once in `snapshot_every` batches, which stays the same
    for one folder.
    """
    stock = ChangedTable(spark, folder, "stock", "id", snapshot_every)

    def handle(batch: DataFrame, batch_id: int) -> None:
        w = RunWriter(spark, "checkout_stream", batch_folder(folder, batch_id), replace=True)
        lines = intake.ingest_requests(batch, last_id, w.stage)["order_items"]
        stock.write(w, batch_id, intake.sold_stock(_restocked(products, stock.after(batch_id)), lines, w.stage))
        w.commit()

    writer = checkouts.writeStream.option("checkpointLocation", checkpoint).foreachBatch(handle)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def current_products(
    spark: SparkSession, products: DataFrame, folder: str, snapshot_every: int = SNAPSHOT_EVERY
) -> DataFrame:
    """`products` with the stock that the published batches left."""
    stock = ChangedTable(spark, folder, "stock", "id", snapshot_every)
    return _restocked(products, stock.after(published_batches(spark, folder)))


def stream_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Outcomes of every published batch."""
    requests = spark.read.parquet(f"{folder}/batch=*/requests").select("*", _batch())
    return intake.checkout_outcomes(requests.join(_published(spark, folder), "batch", "left_semi"))
