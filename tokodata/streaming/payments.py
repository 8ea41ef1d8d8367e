"""Continuous payment log and payment state from the gateway notification feed.

Both reuse the batch transforms of `tokodata.operators.payments`. Nothing is
dropped for lateness: every arrival is applied, as the shop applies each
notification when it comes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tokodata.functions.status import gateway_state
from tokodata.functions.text import empty_to_null, is_empty
from tokodata.sources.publish import RunWriter
from tokodata.streaming.changes import SNAPSHOT_EVERY, ChangedTable, batch_folder, published_batches


#: What the state of an order number is made from.
NOTIFIED = "order_number string, seq long, ts timestamp_ntz, transaction_status string, fraud_status string, transaction_id string"


def start_payment_log(
    notifications: DataFrame, sink: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Append log rows for notifications with an order number to a Parquet folder.

    The checkpoint makes the sink exactly-once across restarts: no row is lost
    or written twice.
    """
    from tokodata.operators.payments import payment_log_rows

    rows = payment_log_rows(notifications)
    writer = rows.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start(sink)


def start_payment_state(
    spark: SparkSession, notifications: DataFrame, folder: str, checkpoint: str, available_now: bool = True,
    snapshot_every: int = SNAPSHOT_EVERY,
) -> StreamingQuery:
    """Keep the latest notification per order number in the checkpointed state store;
    every micro-batch publishes the states it changed under `folder`, in a folder named
    by the batch id, so a retried batch overwrites its own output. All states are stored
    once in `snapshot_every` batches, which stays the same for one folder."""
    ok = notifications.filter(~is_empty("order_id"))
    latest = ok.groupBy(F.col("order_id").alias("order_number")).agg(
        F.max_by(F.struct("seq", "ts", "transaction_status", "fraud_status", "transaction_id"), "seq").alias("w")
    )
    states = ChangedTable(spark, folder, "states", "order_number", snapshot_every)

    def handle(batch: DataFrame, batch_id: int) -> None:
        w = RunWriter(spark, "payment_state_stream", batch_folder(folder, batch_id), replace=True)
        states.write(w, batch_id, batch.select("order_number", "w.*"))
        w.commit()

    writer = (
        latest.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
        .foreachBatch(handle)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def current_payment_states(spark: SparkSession, folder: str, snapshot_every: int = SNAPSHOT_EVERY) -> DataFrame:
    """Current state per order number after the published batches."""
    states = ChangedTable(spark, folder, "states", "order_number", snapshot_every)
    win = states.after(published_batches(spark, folder))
    if win is None:
        win = spark.createDataFrame([], NOTIFIED)
    status, payment = gateway_state(F.col("transaction_status"), F.col("fraud_status"))
    return win.select(
        "order_number", status.alias("status"), payment.alias("payment_status"),
        empty_to_null("transaction_id").alias("transaction_id"),
        F.col("seq").alias("last_seq"), F.col("ts").alias("last_ts"),
    )
