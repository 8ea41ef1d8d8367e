"""The operators of this package over the stored tables, with production parameters.

Each function takes the Spark session and the folder of the tables.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tokodata.llm import (
    classifier, embeddings, licences, mixing, packing, personal_data, quality_rules, repeats, sharding, simhash,
)
from tokodata.sources.publish import RunWriter

#: Files that one shard set has.
SHARDS = 40
#: Sources whose texts were chosen by hand; the others come from a crawl.
CURATED = [f"src{i}" for i in range(10, 20)]
#: Parts of the mix, from the top of the tree domain, language, source.
SHARES = {("crawl",): 0.6, ("curated",): 0.4, ("crawl", "en"): 0.6, ("curated", "en"): 0.7}


def table(location: str, spark: SparkSession, name: str) -> DataFrame:
    return spark.read.parquet(f"{location}/{name}.parquet")


def tree() -> dict[str, Column]:
    """The levels of the mixing tree for `documents`."""
    domain = F.when(F.col("source").isin(CURATED), "curated").otherwise("crawl")
    return {"domain": domain, "lang": F.col("lang"), "source": F.col("source")}


def tokenizers() -> str:
    """The folder of vocabulary files, which TOKENIZER_DIR names on every machine."""
    return os.environ["TOKENIZER_DIR"]


def document_shards(spark: SparkSession, location: str) -> DataFrame:
    """Documents in shards of near-equal bytes: where each goes, with a checksum of its text."""
    docs = table(location, spark, "documents")
    summed = docs.withColumn("text_crc32", F.crc32(F.coalesce("text", F.lit(""))))
    placed = sharding.shard(
        summed, RunWriter(spark, "shards"), size=F.coalesce(F.octet_length("text"), F.lit(0)) + 16,
        group=F.col("text"), row=F.col("doc_id"), shards=SHARDS,
    )
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"),
    )


def packed_pieces(spark: SparkSession, location: str) -> DataFrame:
    """Pieces of documents in training sequences of 1024 tokens, with checksums of their ids."""
    pieces = packing.pack(table(location, spark, "documents"), tokenizers())
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def quality_verdicts(spark: SparkSession, location: str) -> DataFrame:
    """What the quality rules count in each document, and whether it is kept."""
    writer = RunWriter(spark, "quality")
    measured = quality_rules.measure(table(location, spark, "documents")).drop("text", "n_chars")
    return quality_rules.judge(writer.stage("measured", measured), writer).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


def near_duplicate_groups(spark: SparkSession, location: str) -> DataFrame:
    """Each document's SimHash fingerprint and the group of near duplicates it belongs to."""
    marked = simhash.with_fingerprint(table(location, spark, "documents")).select("doc_id", "simhash")
    return simhash.near_duplicates(marked, RunWriter(spark, "near-duplicates")).select("doc_id", "fingerprint", "component_id")


def repeats_removed(spark: SparkSession, location: str) -> DataFrame:
    """How much of each document is passages found elsewhere, with a checksum of the rest."""
    docs = table(location, spark, "documents").select("doc_id", "text")
    cut = repeats.remove_repeats(docs, RunWriter(spark, "repeats"))
    kept = F.array_join(quality_rules.split_words(F.col("text")), " ")
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"))


def quality_scores(spark: SparkSession, location: str) -> DataFrame:
    """A learned quality score for each document; a quarter of the labels is held out."""
    docs, labels = table(location, spark, "documents"), table(location, spark, "labels")
    measured = RunWriter(spark, "scores").stage("measured", quality_rules.measure(docs).drop("text"))
    part = F.pmod(F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), F.lit(4))
    known = labels.groupBy("doc_id").agg(F.min("quality").alias("quality"))
    model = classifier.fit(measured.join(known, "doc_id").where(part != 2), "quality", calibrate=part == 3)
    return classifier.with_score(measured, model).select(
        "doc_id", (part == 2).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )


def near_duplicate_vectors(spark: SparkSession, location: str) -> DataFrame:
    """Each embedding's links to others of its label and the group they connect."""
    found = embeddings.near_vectors(table(location, spark, "embeddings"), RunWriter(spark, "vectors"))
    return found.select("vec_id", "n_links", "component_id", "kept")


def licence_notices(spark: SparkSession, location: str) -> DataFrame:
    """Licence notices found in documents."""
    return licences.scan(table(location, spark, "documents"))


def source_mix(spark: SparkSession, location: str) -> DataFrame:
    """Documents of a training mix that meets the target shares, at most two epochs of each."""
    return mixing.mix(
        table(location, spark, "documents"), RunWriter(spark, "mix"), tree(), SHARES,
        tokens=F.size(quality_rules.split_words(F.col("text"))), row=["doc_id", "text"], epochs=2, seed=1,
    )


def personal_data_spans(spark: SparkSession, location: str) -> DataFrame:
    """Where each document holds personal data: counts and a checksum of the plain spans, and all spans as text."""
    found = personal_data.with_personal_data(table(location, spark, "documents").select("doc_id", "text"))
    plain = F.filter("spans", lambda x: x.plain)

    def count(kind: str) -> Column:
        return F.size(F.filter(plain, lambda x: x.kind == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x.kind, x.start, x.end)), ",")

    return found.select(
        "doc_id", *[count(kind) for kind in ("email", "ip", "card", "phone")],
        F.sha2(listed(plain), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"),
    )
