"""Each operator against a brute-force version or a round trip, on small made-up rows.

The documents hold NULLs, empty and long texts, exact and near copies, passages
that documents share, repeated rows and columns named like results.
"""

from __future__ import annotations

import collections
import os
import random
import re
import textwrap
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tokodata.llm import (
    classifier, components, embeddings, licences, mixing, packing, quality_rules, quotations, repeats, sharding, simhash,
)
from tokodata.sources.publish import RunWriter

SCHEMA = "doc_id long, text string, lang string, source string, size int, n_words string, first string, whole int, _x int"


def words(text):
    return re.findall(r"[^ \t-\r]+", text or "")


def made_up_documents():
    rnd = random.Random(5)
    stock = ["".join(rnd.choices("abcdeéß", k=rnd.randint(1, 8))) for _ in range(400)]

    def prose(n):
        return " ".join(rnd.choice(stock) + rnd.choice(["", "", "", ",", ".", ".\n"]) for _ in range(n))

    shared = prose(60)
    texts = [prose(rnd.randint(1, 300)) for _ in range(60)]
    texts += [texts[0]] * 12 + [t + " end" for t in texts[1:4]] + [f"{prose(20)} {shared} {prose(20)}" for _ in range(5)]
    texts += [prose(40) + "\n" + shared + "\n" + shared, "la " * 90, prose(8000), "", " \t\n", None, "one", "a  b \n\n c ", "x\t \ty  "]
    rows = [(i, t, rnd.choice(["en", "de", None]), rnd.choice(["s1", "s2", None]), 1, "n", "f", 2, 3) for i, t in enumerate(texts)]
    return rows + [rows[5], rows[5], (None, texts[6], None, None, 1, "n", "f", 2, 3), (None, None, None, None, 1, "n", "f", 2, 3)]


@pytest.fixture(scope="module")
def rows():
    return made_up_documents()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture
def writer(spark):
    return RunWriter(spark, "llm-tests")


def test_measures_match_counting(docs):
    got = quality_rules.measure(docs).collect()
    for r in got:
        w = words(r.text)
        windows = list(zip(w, w[1:], w[2:]))
        count = collections.Counter(windows)
        covered = {i + k for i, g in enumerate(windows) if count[g] > 1 for k in range(3)}
        lines = [x for x in (r.text or "").split("\n") if words(x)]
        want = (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", r.text or "")), len(lines) - len(set(lines)), len(covered))
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want


def test_long_texts_of_different_words_repeat_nothing(spark):
    # Four million different words leave so few bits that some windows share them.
    words = F.transform(F.sequence(F.lit(1), F.lit(2**22)), lambda i: i.cast("string"))
    found = spark.range(1).select(quality_rules.bound(words, quality_rules._repeated_words).alias("n"))
    assert found.first().n == 0


def test_thresholds_follow_their_source(spark, writer):
    # Made-up sources: one where every tenth word is a symbol, one without symbols but for one document.
    plain = [(i, " ".join(f"w{i}x{k}" for k in range(80)), "en", "plain") for i in range(300)]
    code = [(1000 + i, " ".join(f"c{i}x{k} <" if k % 3 else f"c{i}x{k}" for k in range(80)), "en", "code") for i in range(300)]
    odd = [(5000, " ".join(f"z{k} <" for k in range(80)), "en", "plain"), (5001, " ".join(f"y{k} <" for k in range(80)), None, None)]
    docs = spark.createDataFrame(plain + code + odd, "doc_id long, text string, lang string, source string")
    kept = {r.doc_id: r.kept for r in quality_rules.judge(quality_rules.measure(docs), writer).collect()}
    assert len(kept) == 602 and not kept[5000] and all(kept[i] for i in kept if i < 5000)


def test_shards_are_even_and_gapless(docs, rows, writer):
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + 16
    got = sharding.shard(docs, writer, size, F.col("text"), F.col("doc_id"), shards=4).collect()
    assert len(got) == len(rows)
    bytes_, slots = collections.Counter(), collections.defaultdict(list)
    for r in got:
        assert r["size"] == len((r.text or "").encode()) + 16
        bytes_[r.shard] += r["size"]
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and set(slots) <= set(range(4))
    longest = max(r["size"] for r in got)
    assert max(bytes_.values()) <= sum(bytes_.values()) / 4 * 1.04 + longest


def test_shards_split_a_large_group(spark, writer):
    docs = spark.createDataFrame([(i, "same" if i % 3 else f"own {i}") for i in range(3000)], "doc_id long, text string")
    sizes = sharding.shard(docs, writer, F.lit(100), F.col("text"), F.col("doc_id"), 10).groupBy("shard").count().collect()
    assert len(sizes) == 10 and all(abs(r["count"] - 300) <= 12 for r in sizes)


def test_fingerprints_and_groups_match_brute_force(docs, rows, writer):
    def reference(text):
        w = (text or "").encode().lower().split()
        grams = [b" ".join(w[i : i + 3]) for i in range(len(w) - 2)] or ([b" ".join(w)] if w else [])
        hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    got = simhash.near_duplicates(simhash.with_fingerprint(docs), writer).collect()
    assert len(got) == len(rows)
    prints = {r.text: int(r.fingerprint, 16) for r in got}
    assert all(prints[t] == reference(t) for t in prints)
    group = {v: {v} for v in prints.values()}
    for a in group:
        for b in group:
            if bin(a ^ b).count("1") <= 3 and group[a] is not group[b]:
                union = group[a] | group[b]
                for v in union:
                    group[v] = union
    least = {}
    for r in got:
        key = min(group[prints[r.text]])
        least[key] = min(x for x in (least.get(key), r.doc_id, 10**9) if x is not None)
    assert all(r.component_id == least[min(group[prints[r.text]])] for r in got)
    firsts = [r for r in got if r["first"]]
    assert len(firsts) == len(least) and {r.doc_id for r in firsts} == set(least.values())


def test_links_find_every_close_pair(spark):
    rnd = random.Random(3)
    seeds = [rnd.getrandbits(64) for _ in range(40)]
    values = {s ^ sum(1 << b for b in rnd.sample(range(64), rnd.randint(0, 5))) for s in seeds for _ in range(12)}
    signed = [v - 2**64 if v >> 63 else v for v in values]
    found = simhash.links(spark.createDataFrame([(v,) for v in signed], "simhash long")).collect()
    want = {(a, b) for a in signed for b in signed if a < b and bin((a ^ b) & 2**64 - 1).count("1") <= 3}
    assert {(r.a, r.b) for r in found} == want and len(found) == len(want) > 0


def test_links_shuffle_fingerprints_once_and_skip_missing_ones(spark):
    """Both sides of the search read the same shuffled keys."""
    values = [0, 1, 3, 7, 15, -1, -(2**63), 2**63 - 1, 1 << 40, None]
    found = simhash.links(spark.createDataFrame([(v,) for v in values], "simhash long"), 1)
    near = {(0, 1), (1, 3), (3, 7), (7, 15), (0, 1 << 40), (-(2**63), 0), (-1, 2**63 - 1)}
    assert {(r.a, r.b) for r in found.collect()} == near
    assert "ReusedExchange" in found._jdf.queryExecution().executedPlan().toString()


def test_fingerprint_lookups_are_shuffled_not_broadcast(spark):
    """Each fingerprint has 16 keys, more than one machine holds for a large corpus."""
    found = simhash.links(spark.range(1000).select(F.col("id").alias("simhash")))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan
    assert "Broadcast" not in plan


def test_groups_of_documents_are_shuffled_not_broadcast(spark, writer):
    """There are as many fingerprints as different texts, too many for the driver to hold."""
    marked = spark.range(1000).select(F.col("id").alias("doc_id"), F.xxhash64("id").alias("simhash"))
    found = simhash.near_duplicates(marked, writer)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan
    assert "Broadcast" not in plan


def test_components_of_a_long_chain(spark, writer):
    edges = [(i, i + 1) for i in range(1000)] + [(5000, 5001), (5002, 5001), (7, 7)]
    roots = {r.node: r.root for r in components.components(spark.createDataFrame(edges, "a long, b long"), writer).collect()}
    assert roots == {**dict.fromkeys(range(1001), 0), 5000: 5000, 5001: 5000, 5002: 5000}
    assert sum("-moves-" in name for name in writer.tables) <= 15


def test_repeats_match_brute_force(docs, rows, writer):
    count = collections.Counter(tuple(w[i : i + 35]) for w in (words(r[1]) for r in rows) for i in range(len(w) - 34))
    got = repeats.remove_repeats(docs, writer).collect()
    assert len(got) == len(rows)
    removed = 0
    left = {}
    for r in rows:
        w = words(r[1])
        gone = {i + k for i in range(len(w) - 34) if count[tuple(w[i : i + 35])] > 1 for k in range(35)}
        left[(r[0], len(w), len(gone))] = [x for i, x in enumerate(w) if i not in gone]
        removed += len(gone)
    assert all(left[(r.doc_id, r.n_words, r.n_removed)] == words(r.text) for r in got)
    assert sum(r.n_removed for r in got) == removed > 0


def test_pieces_give_back_all_tokens(docs, rows):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    numbered = docs.select(F.xxhash64("doc_id", "text").alias("doc_id"), "text").distinct()
    pieces = packing.pack(numbered, os.environ["TOKENIZER_DIR"]).collect()
    by_doc, by_sequence = collections.defaultdict(list), collections.defaultdict(list)
    for p in pieces:
        by_doc[p.doc_id].append(p)
        by_sequence[p.sequence_id].append(p)
    for r in numbered.collect():
        parts = sorted(by_doc.pop(r.doc_id), key=lambda p: p.start)
        ids = np.frombuffer(b"".join(p.ids for p in parts), dtype="<u4").tolist()
        assert ids == tokenizer.encode(r.text or "", add_special_tokens=False).ids + [0]
        assert all(p.doc_tokens == len(ids) for p in parts)
        assert [p.start for p in parts] == np.cumsum([0] + [p.length for p in parts])[:-1].tolist()
    assert not by_doc
    for parts in by_sequence.values():
        parts.sort(key=lambda p: p.offset)
        assert [p.offset for p in parts] == np.cumsum([0] + [p.length for p in parts])[:-1].tolist()
        assert sum(p.length for p in parts) <= 1024


def test_endless_white_space_is_encoded():
    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    encoder = packing.Encoder(folder)
    for text in ("a" + " " * 1_100_000 + "b c", "\n" * 1_100_000, "a b" + "\t" * 99_990 + " c"):
        assert encoder.encode(text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_cuts_cost_least():
    rnd = random.Random(1)
    for _ in range(50):
        places = sorted(rnd.sample(range(1, 60), 14))
        places = [p for i, p in enumerate(places) if p - (places[i - 1] if i else 0) <= 12]
        if any(b - a > 12 for a, b in zip([0] + places, places)):
            continue
        penalties = [rnd.choice([0, 2, 8]) for _ in places]
        price = dict(zip(places, penalties))

        def cost(cuts):
            return sum(12 - (b - a) + price[b] for a, b in zip([0, *cuts], cuts))

        best = {0: 0}
        for p in places:
            best[p] = min(best[q] + 12 - (p - q) + price[p] for q in best if p - q <= 12)
        cuts = packing.best_cuts(places, penalties, 12)
        assert cuts[-1] == places[-1] and cost(cuts) == best[places[-1]]
        assert all(b - a <= 12 for a, b in zip([0, *cuts], cuts))


def test_mix_meets_shares_and_hands_shortages_to_siblings(spark, writer):
    rows = [(i, "a" if i < 6000 else "b", ["x", "y", None][i % 3], 10, 7) for i in range(8000)]
    docs = spark.createDataFrame(rows, "doc_id long, top string, leaf string, n int, whole int")
    levels = {"top": F.col("top"), "leaf": F.col("leaf")}
    shares = {("a",): 0.5, ("b",): 0.5, ("b", "x"): 0.8}

    def tokens(**how):
        mixed = mixing.mix(docs, writer_for(spark), levels, shares, F.col("n"), ["doc_id"], **how)
        return {(r.top, r.leaf): r.t for r in mixed.groupBy("top", "leaf").agg(F.sum("n").alias("t")).collect()}, mixed

    # b has 20,000 tokens: x cannot fill 80 % of them, its siblings take the rest; a gets what b lacks.
    got, mixed = tokens(budget=0.6, epochs=1)
    assert sum(v for k, v in got.items() if k[0] == "b") == 20_000
    assert abs(sum(v for k, v in got.items() if k[0] == "a") - 28_000) <= 40
    assert "whole" in mixed.columns and mixed.select("doc_id").distinct().count() == mixed.count()
    got, mixed = tokens(budget=0.6, epochs=2)
    assert abs(sum(v for k, v in got.items() if k[0] == "b") - 24_000) <= 40 and mixed.agg(F.max("epoch")).first()[0] == 2


def test_mix_without_a_budget_keeps_every_document(spark):
    # a has 5/6 of the tokens and gets 3/4: b comes more than once instead.
    rows = [(i, "a" if i < 5000 else "b", ["x", None][i % 2], 10) for i in range(6000)]
    docs = spark.createDataFrame(rows, "doc_id long, top string, leaf string, n int")
    levels = {"top": F.col("top"), "leaf": F.col("leaf")}

    def mixed(epochs):
        found = mixing.mix(docs, writer_for(spark), levels, {("a",): 0.75, ("b",): 0.25}, F.col("n"), ["doc_id"], None, epochs)
        row = found.agg(F.count_distinct("doc_id").alias("docs"), F.count("*").alias("n"), F.count_if(F.col("top") == "a").alias("a")).first()
        return row.docs, round(row.a / row.n, 2)

    assert mixed(4) == (6000, 0.75)
    # Once each, b limits the mix to 4,000 documents.
    docs_once, share = mixed(1)
    assert abs(docs_once - 4000) <= 4 and share == 0.75


def writer_for(spark):
    return RunWriter(spark, "llm-tests")


@pytest.mark.parametrize("move, cell, block", [(1000, 100_000, 4096), (1000, 100_000, 7), (0, 0, 4096), (0, 5, 3)])
def test_vectors_match_brute_force(spark, writer, monkeypatch, move, cell, block):
    for name, value in (("MOVE_COST", move), ("CELL_COST", cell), ("BLOCK", block)):
        monkeypatch.setattr(embeddings, name, value)
    rnd = np.random.default_rng(4)
    centres = rnd.standard_normal((6, 24))
    vectors = [(c + rnd.standard_normal(24) * s).tolist() for c in centres for s in (0, 0, 0.05, 0.1, 0.12, 0.15, 0.2) for _ in range(6)]
    rows = [(i, v, None if i % 31 == 0 else i % 2) for i, v in enumerate(vectors)]
    n = len(rows)
    rows += [(n, None, 1), (n + 1, [], 1), (n + 2, [0.0] * 24, 1), (n + 3, [None] + [1.0] * 23, 1), (n + 4, [float("nan")] * 24, 1),
             (n + 5, [float("inf")] + [1.0] * 23, 0), (n + 6, [1.0, 0.0], 1), (n + 7, [2.0, 0.0], 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in embeddings.near_vectors(table, writer).collect()}
    usable = {i: np.array(v) for i, v, x in rows if x is not None and v and None not in v and np.isfinite(v).all() and any(v)}
    label = {i: x for i, _, x in rows}
    links = {i: {j for j in usable if j != i and label[i] == label[j] and len(usable[i]) == len(usable[j])
                 and usable[i] @ usable[j] / np.linalg.norm(usable[i]) / np.linalg.norm(usable[j]) >= 0.98} for i in usable}
    for i, _, _ in rows:
        seen, open_ = {i}, [i]
        while open_:
            new = links.get(open_.pop(), set()) - seen
            seen |= new
            open_ += new
        assert got[i] == (len(links.get(i, ())), min(seen), i == min(seen))


def test_classifier_on_held_out_rows(spark):
    # Made-up texts: the good ones are prose, the others full of symbols.
    rnd = random.Random(2)
    rows = []
    for i in range(600):
        good = rnd.random() < 0.7
        rows.append((i, " ".join(f"w{rnd.random():.4f}" + ("" if good else " #$") for _ in range(rnd.randint(20, 90))), int(good)))
    measured = quality_rules.measure(spark.createDataFrame(rows, "doc_id long, text string, label int"))
    model = classifier.fit(measured.where("doc_id % 4 <> 2"), "label", F.col("doc_id") % 4 == 3)
    scored = classifier.with_score(measured, model).where("doc_id % 4 = 2").collect()
    assert all(0 <= r.score <= 1 for r in scored)
    assert sum((r.score >= 0.7) == bool(r.label) for r in scored) >= 0.97 * len(scored)
    assert classifier.isotonic([0, 3, 1, 4], [2, 4, 4, 4]).tolist() == [0, 0.5, 0.5, 1]


def test_licence_notices(spark):
    rows = [(1, "Some text.\nreleased under the mit license\nMore."), (2, "Licensed under CC BY-NC 4.0."), (3, None), (4, ""),
            (5, "This program is about licences, which it does not name."), (None, "Licensed under CC BY-NC 4.0.")]
    got = {(r.doc_id, r.line, r.licence) for r in licences.scan(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {(1, 1, "MIT"), (2, 0, "CC-BY-NC-4.0"), (None, 0, "CC-BY-NC-4.0")}


def test_related_licences_are_told_apart(spark):
    gnu = ("This {0} is free software{1} you can redistribute it and/or modify it under the terms of the GNU {2} as published by "
           "the Free Software Foundation{3} either version {4} of the License, or (at your option) any later version.")
    notices = {
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.": "CC-BY-SA-4.0",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.": "CC-BY-NC-4.0",
        "Creative Commons Attribution-NoDerivatives 4.0 International Public License": "CC-BY-ND-4.0",
        "Licensed under CC BY-NC-SA 4.0.": "CC-BY-NC-SA-4.0",
        gnu.format("program", ":", "Affero General Public License", ",", "3"): "AGPL-3.0",
        gnu.format("library", ";", "Lesser General Public License", ";", "2.1"): "LGPL-2.1",
        gnu.format("program", ":", "Lesser General Public License", ",", "3"): "LGPL-3.0",
        gnu.format("program", ":", "General Public License", ",", "3"): "GPL-3.0",
        gnu.format("program", ";", "General Public License", ";", "2"): "GPL-2.0",
    }
    rows = [(i, f"Some words before.\n{notice}\nAnd after.") for i, notice in enumerate(notices)]
    found = licences.scan(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.licence) for r in found} == set(enumerate(notices.values()))


def test_licence_notices_across_and_inside_lines(spark):
    # Made-up files around the wording of real licences.
    grant = next(t for name, t in licences.TEMPLATES if name == "MIT" and t.startswith("Permission"))
    wrapped = textwrap.fill(grant, 78)
    full = (f"MIT License\n\nCopyright (c) 2020 Example Ltd\n\n{wrapped}\n\nThe above copyright notice and this permission notice "
            "shall be included in all\ncopies or substantial portions of the Software.\n\nTHE SOFTWARE IS PROVIDED \"AS IS\", "
            "WITHOUT WARRANTY OF ANY KIND, EXPRESS OR\nIMPLIED.\n")
    clauses = textwrap.fill(f'{licences.BSD_CONDITIONS} THIS SOFTWARE IS PROVIDED BY THE AUTHOR "AS IS".', 70)
    rows = [
        (1, "x = 1\n" + textwrap.indent(wrapped, "# ")), (2, full), (3, clauses),
        (4, "Copyright 2020 Example Ltd. Released under the MIT License. See LICENSE for details."),
        (5, "Released under the MIT License. Some parts: licensed under CC BY 4.0.\nMore."),
        (6, "Licensed under the Apache License, Version 1.1. It is an older one."),
    ]
    got = sorted((r.doc_id, r.line, r.licence) for r in licences.scan(spark.createDataFrame(rows, "doc_id long, text string")).collect())
    assert got == [(1, 1, "MIT"), (2, 4, "MIT"), (3, 0, "BSD-2-Clause"), (4, 0, "MIT"), (5, 0, "CC-BY-4.0"), (5, 0, "MIT")]


def test_quotes_lead_to_their_messages(spark, writer):
    # Made-up mails: 3 and 4 answer 2, 2 answers 1, 5 quotes nobody's words.
    rows = [("t", 1, 1, "Shall we meet?\nAt noon."), ("t", 2, 2, "> shall we MEET?\n> At noon\n\nYes, where?"),
            ("t", 3, 3, ">> Shall we meet?\n>> At noon.\n>\n> Yes, where?\n\nHere."), ("t", 4, 4, "> Yes, where?\nThere."),
            ("t", 5, 5, "> Never said.\nWhat?"), ("t", 6, None, None), (None, 7, 7, "> Yes, where?\nLost.")]
    messages = spark.createDataFrame(rows, "thread string, id int, sent int, text string")
    got = {r.id: (r.reply_to, r.depth, r.text) for r in quotations.link_quotes(messages, writer, "thread", "id", "sent").collect()}
    assert got == {
        1: (None, 0, "Shall we meet?\nAt noon."), 2: (1, 1, "Yes, where?"), 3: (2, 2, "Here."), 4: (2, 2, "There."),
        5: (None, 0, "What?"), 6: (None, 0, None), 7: (None, 0, "Lost."),
    }


def test_quotes_of_repeated_and_missing_words(spark, writer):
    # Made-up mails: "Yes." and "Thanks." are written again and again; 10 answers a mail that is missing.
    texts = ["Ready?", "> Ready?\nYes.", "Sure?", "> Sure?\nYes.\n\nThanks.", "> Yes.\n>\n> Thanks.\nGood.", "Thanks.", "Yes.",
             "> Yes.\nFine.", "> Yes.\n>\n> Thanks.\nGreat.", "> Lost words.\n>\n>> Fine.\n>>> Yes.\nIndeed."]
    messages = spark.createDataFrame([("t", i, t) for i, t in enumerate(texts, 1)], "thread string, id int, text string")
    got = {r.id: (r.reply_to, r.depth) for r in quotations.link_quotes(messages, writer, "thread", "id", "id").collect()}
    assert got == {1: (None, 0), 2: (1, 1), 3: (None, 0), 4: (3, 1), 5: (4, 2), 6: (None, 0), 7: (None, 0), 8: (7, 1), 9: (4, 2), 10: (8, 2)}


def test_quotes_match_trying_every_message(spark, writer):
    # Made-up mails of few different passages, some sent at the same time.
    rnd = random.Random(3)
    mails = []
    for i in range(300):
        own, near, far = (rnd.choices("abcdefgh", k=rnd.randint(0, 3)) for _ in range(3))
        mails.append((i % 3, i, i // 6, own, near, far))
    rows = [(t, i, at, "\n\n".join([*own, *(f"> {p}" for p in near), *(f">> {p}" for p in far)])) for t, i, at, own, near, far in mails]

    def original(t, at, *levels):
        for quoted in levels:
            tried = [(len(set(quoted) & set(own)), sent, i) for u, i, sent, own, *_ in mails if u == t and sent < at]
            if tried and max(tried)[0]:
                return max(tried)[2]

    messages = spark.createDataFrame(rows, "thread int, id int, sent int, text string").repartition(5)
    got = {r.id: r for r in quotations.link_quotes(messages, writer, "thread", "id", "sent").collect()}
    assert {i: r.reply_to for i, r in got.items()} == {i: original(t, at, near, far) for t, i, at, _, near, far in mails}

    def walk(i, start, depth):
        order.append((i, start, depth))
        for r in sorted((r for r in got.values() if r.reply_to == i), key=lambda r: (r.sent, r.id)):
            walk(r.id, start, depth + 1)

    for first in [i for i, r in got.items() if r.reply_to is None]:
        order = []
        walk(first, first, 0)
        assert [(got[i].position, got[i].conversation, got[i].depth) for i, _, _ in order] == [(n, *x[1:]) for n, x in enumerate(order)]


def test_names_sent_twice_do_not_reply_in_circles(spark, writer):
    # Made-up mails: "a" is sent again as an answer to the answer to itself.
    rows = [("t", "a", 1, "First."), ("t", "b", 2, "> First.\nSecond."), ("t", "b", 2, "> First.\nSecond."),
            ("t", "a", 3, "> Second.\nThird."), ("t", "c", 4, "> Third.\nFourth.")]
    messages = spark.createDataFrame(rows, "thread string, id string, sent int, text string")
    got = sorted((r.sent, r.id, r.reply_to, r.depth) for r in
                 quotations.link_quotes(messages, writer, "thread", "id", "sent").select("sent", "id", "reply_to", "depth").collect())
    assert got == [(1, "a", None, 0), (2, "b", "a", 1), (2, "b", "a", 1), (3, "a", "b", 2), (4, "c", "a", 3)]


def test_depth_of_long_threads(spark, writer):
    # Made-up mails: each answers the one before it.
    rows = [(t, i, (f"> Line {i - 1}.\n" if i else "") + f"Line {i}.") for t, n in (("a", 1), ("b", 4), ("c", 21)) for i in range(n)]
    messages = spark.createDataFrame(rows, "thread string, id int, text string")
    got = quotations.link_quotes(messages, writer, "thread", "id", "id").collect()
    assert len(got) == len(rows)
    assert all(r.depth == r.position == r.id and r.conversation == 0 and r.reply_to == (r.id - 1 if r.id else None) for r in got)


def test_empty_tables(spark, docs, writer):
    none = docs.limit(0)
    measured = quality_rules.measure(none)
    assert quality_rules.judge(measured, writer_for(spark)).count() == 0
    assert sharding.shard(none, writer_for(spark), F.length("text"), F.col("text"), F.col("doc_id"), 4).count() == 0
    assert simhash.near_duplicates(simhash.with_fingerprint(none), writer_for(spark)).count() == 0
    assert repeats.remove_repeats(none, writer_for(spark)).count() == 0
    assert packing.pack(none, os.environ["TOKENIZER_DIR"]).count() == 0
    assert mixing.mix(none, writer_for(spark), {"lang": F.col("lang")}, {}, F.lit(1), ["doc_id"]).count() == 0
    assert licences.scan(none).count() == 0
    model = classifier.fit(measured.withColumn("label", F.lit(1)), "label", F.lit(False))
    assert classifier.with_score(quality_rules.measure(docs), model).where("score <> 0.5").count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert embeddings.near_vectors(vectors, writer_for(spark)).count() == 0
    messages = spark.createDataFrame([], "thread string, id int, sent int, text string")
    assert quotations.link_quotes(messages, writer_for(spark), "thread", "id", "sent").count() == 0


def test_checksum_of_piece_ids(spark):
    pieces = packing.pack(spark.createDataFrame([(1, "Good day.")], "doc_id long, text string"), os.environ["TOKENIZER_DIR"])
    row = pieces.select("ids", F.crc32("ids").alias("crc")).first()
    assert row.crc == zlib.crc32(bytes(row.ids))
