"""Reading request feeds as streams.

A feed is a folder of Parquet files that grows as requests arrive. Files are
read with the feed's declared schema; `pattern` narrows the folder to one
feed's entries when several feeds share it. An entry is a file or a folder of files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tokodata.sources.schemas import TABLES


def read_feed(
    spark: SparkSession, folder: str, table: str, pattern: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    reader = spark.readStream.format("parquet").schema(TABLES[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # In braces a plain name is a pattern too; a stream cannot be given the path of a single file.
    return reader.load(f"{folder}/{{{pattern}}}" if pattern else folder)
