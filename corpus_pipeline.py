"""The training corpus from raw documents, stage by stage.

Each stage takes (spark, documents, location) and returns what it keeps, in the
columns of documents; the last returns packed pieces. Every stage's result is
written and read again before the next one starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tokodata.llm import mixing, packing, quality_rules, queries, repeats, simhash
from tokodata.sources.publish import RunWriter


def drop_low_quality(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Documents that the quality rules keep."""
    judged = quality_rules.judge(quality_rules.measure(docs), RunWriter(spark, "corpus-quality"))
    return judged.where("kept").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """One document of each group of near duplicates. Groups are found without the
    texts, which are read again and shuffled once."""
    keyed = docs.withColumn("_key", F.xxhash64("doc_id", "text"))
    marked = simhash.with_fingerprint(keyed).select("doc_id", "_key", "simhash")
    found = simhash.near_duplicates(marked, RunWriter(spark, "corpus-near-duplicates"))
    firsts = found.where("first").select("_key")
    return keyed.join(firsts, "_key", "left_semi").dropDuplicates(["_key"]).select(*docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Documents without long passages found elsewhere; those with no other words go."""
    cut = repeats.remove_repeats(docs, RunWriter(spark, "corpus-repeats"))
    left = cut.where("n_removed = 0 OR n_removed < n_words")
    return left.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Documents in the target shares; scarce sources come up to four times, so that no
    other has to leave documents out."""
    return mixing.mix(
        docs, RunWriter(spark, "corpus-mix"), queries.tree(), queries.SHARES,
        tokens=F.size(quality_rules.split_words(F.col("text"))), row=["doc_id", "text"], budget=None, epochs=4, seed=1,
    ).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Pieces of documents in training sequences, with their token ids."""
    return packing.pack(docs, queries.tokenizers())


STAGES = [
    ("quality rules", drop_low_quality),
    ("SimHash near-dedup", drop_near_duplicates),
    ("substring dedup", cut_repeats),
    ("mixing sources", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, location: str) -> DataFrame:
    """All stages over the stored documents."""
    writer = RunWriter(spark, "corpus")
    docs = spark.read.parquet(f"{location}/documents.parquet")
    for name, stage in STAGES:
        docs = writer.stage(name.replace(" ", "-").lower(), stage(spark, docs, location))
    return docs
