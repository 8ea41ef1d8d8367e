"""What each stage of the corpus pipeline keeps, on made-up documents."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def table(spark, texts):
    rows = [(i, t, ["en", "en", None][i % 3], ["src1", "src12"][i % 2], len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def prose():
    rnd = random.Random(9)
    stock = ["".join(rnd.choices("aeioudlnrst", k=rnd.randint(2, 9))) for _ in range(3000)]
    return [" ".join(rnd.choices(stock, k=120)) + "." for _ in range(60)]


def ids(docs):
    return sorted(r.doc_id for r in docs.select("doc_id").collect())


def test_quality_stage_keeps_prose(spark, prose):
    docs = table(spark, [*prose, None, "", "too short", "again and again " * 60])
    kept = corpus_pipeline.drop_low_quality(spark, docs, "")
    assert ids(kept) == list(range(60)) and kept.columns == docs.columns


def test_one_near_duplicate_stays(spark, prose):
    docs = table(spark, [*prose, prose[3], prose[3], prose[4], None, ""])
    kept = corpus_pipeline.drop_near_duplicates(spark, docs.unionByName(docs.where("doc_id = 7")), "")
    # NULL and empty texts count as copies of each other.
    assert ids(kept) == [*range(60), 63]


def test_shared_passages_are_cut(spark, prose):
    docs = table(spark, [*prose[:5], f"{prose[5]} {prose[9]}", f"{prose[6]} {prose[9]}", prose[9], None])
    kept = {r.doc_id: r for r in corpus_pipeline.cut_repeats(spark, docs, "").collect()}
    assert sorted(kept) == [0, 1, 2, 3, 4, 5, 6, 8]
    assert [kept[i].text.split() for i in (0, 5, 6)] == [prose[i].split() for i in (0, 5, 6)]
    assert all(r.n_chars == len(r.text) for r in kept.values() if r.text is not None)


def test_mixing_leaves_no_document_out(spark, prose):
    docs = table(spark, [*prose, *prose[:20]])
    mixed = corpus_pipeline.mix_sources(spark, docs, "")
    assert sorted(set(ids(mixed))) == list(range(80)) and mixed.columns == docs.columns


def test_packing_takes_every_document(spark, prose):
    pieces = corpus_pipeline.pack_sequences(spark, table(spark, [*prose, None, ""]), "")
    assert sorted({r.doc_id for r in pieces.select("doc_id").collect()}) == list(range(62))


def test_stages_take_an_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, "").count() == 0
