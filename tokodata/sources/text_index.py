"""An index of short character sequences in stored tables.

A search for a part of a name reads every row. The index says in which files each
sequence of `LENGTH` characters stands, so only files that hold all sequences of the term
are read; the search itself then decides on their rows. `write_shop` writes it with the
tables, which do not change afterwards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from tokodata.functions.text import search_term

#: The columns that searches look at.
SEARCHED = {"shop_orders": ("order_number", "customer_name", "customer_phone"), "accounts": ("name", "email", "phone")}
#: Characters of an indexed sequence, and how many of a term are looked up: Spark hands
#: no more single values to the Parquet reader.
LENGTH, LOOKED_UP = 4, 10
#: A term in more files than this is searched in the whole table.
MOST_FILES = 1000


def index_path(location: str, name: str) -> str:
    return f"{location.rstrip('/')}/{name}.sequences"


def stored_file(name: str) -> Column:
    """The file that a row of a stored table is read from, within the table's folder."""
    return F.regexp_extract("_metadata.file_path", rf"/{name}\.parquet/(.*)$", 1)


def write_index(table: DataFrame, location: str, name: str) -> None:
    """Index the stored `table`, read straight from its files."""
    def sequences(text: Column) -> Column:
        places = F.sequence(F.lit(1), F.char_length(text) - (LENGTH - 1))
        return F.when(F.char_length(text) >= LENGTH, F.transform(places, lambda i: F.substr(text, i, F.lit(LENGTH))))

    held = F.array_distinct(F.flatten(F.array_compact(F.array(*[sequences(F.lower(c)) for c in SEARCHED[name]]))))
    pairs = table.select(stored_file(name).alias("file"), F.explode(held).alias("sequence")).distinct()
    pairs.repartitionByRange("sequence").sortWithinPartitions("sequence").write.parquet(index_path(location, name))


def files_with(spark: SparkSession, location: str, name: str, term: str | None) -> list[str] | None:
    """The files of a table that may hold `term`; None if all have to be read, as without an
    index or for short terms."""
    term = search_term(term)
    sequences = sorted({term[i:i + LENGTH] for i in range(len(term) - LENGTH + 1)}, key=lambda x: (x.isdigit(), x))[:LOOKED_UP]
    if not sequences:
        return None
    try:
        index = spark.read.parquet(index_path(location, name))
    except AnalysisException:
        return None
    found = index.filter(F.col("sequence").isin(sequences)).groupBy("file").agg(F.count("*").alias("n"))
    files = [r.file for r in found.filter(F.col("n") == len(sequences)).limit(MOST_FILES + 1).collect()]
    return files if len(files) <= MOST_FILES else None
