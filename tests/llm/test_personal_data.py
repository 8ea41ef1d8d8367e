"""Personal data spans against the patterns as written down, on made-up texts.

All addresses and numbers here are made up for the tests.
"""

from __future__ import annotations

import random
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from tokodata.llm import personal_data
from tokodata.llm.personal_data import find_spans, masked, passes_luhn, passes_mod97

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def expected_plain(text):
    """Leftmost matches of each pattern, without those that break its rule."""
    def holds(kind, found):
        digits = re.sub("[^0-9]", "", found)
        if kind == "ip":
            return all(int(x) <= 255 for x in found.split("."))
        if kind == "card":
            double = [sum(divmod(int(x) * (1 + i % 2), 10)) for i, x in enumerate(reversed(digits))]
            return 14 <= len(digits) <= 19 and sum(double) % 10 == 0
        return kind == "email" or 10 <= len(digits) <= 15

    return {(kind, *m.span()) for kind, p in PLAIN.items() for m in re.finditer(p, text) if holds(kind, m[0])}


def plain(text):
    return {x[:3] for x in find_spans(text) if x.plain}


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.sampled_from([
    "a", "é", "😀", "b.c", "@", "x@y.zz", ".", "-", "+", "_", "%", " ", "  ", "(", ")", "1", "25", "256", "0001", "10.0.0.1",
    "4111 1111 1111 1111", "4111111111111111", "+1 (509) 555-6973", "call", "\n",
]), max_size=14).map("".join))
def test_plain_spans_match_the_patterns(text):
    assert plain(text) == expected_plain(text)


def test_checksums():
    assert passes_luhn("4111 1111 1111 1111") and not passes_luhn("4111 1111 1111 1112")
    assert passes_mod97("DE89 3704 0044 0532 0130 00") and not passes_mod97("DE88 3704 0044 0532 0130 00")


def kinds(text):
    return [(x.kind, text[x.start:x.end]) for x in find_spans(text)]


def test_found_spans():
    assert kinds("ring +1 (509) 555-6973 190.137.2.5 now") == [("phone", "+1 (509) 555-6973"), ("ip", "190.137.2.5")]
    assert kinds("4111111111111111 0953013749") == [("card", "4111111111111111")]
    assert kinds("IBAN DE89 3704 0044 0532 0130 00 AND MORE") == [("iban", "DE89 3704 0044 0532 0130 00")]
    assert kinds("token GB82WEST12345698765432 x") == [] and kinds("pay GB82WEST12345698765432 x") == [("iban", "GB82WEST12345698765432")]
    # Words decide on numbers without a country code.
    assert kinds("call 509-555-6973") == [("phone", "509-555-6973")]
    assert kinds("item 509-555-6973") == kinds("call about order 509-555-6973") == []


def test_scores_follow_context():
    near, plain_, against = (find_spans(f"{word} 1.2.3.4")[0].score for word in ("server", "thing", "version"))
    assert near > plain_ > against


def test_long_texts_take_linear_time():
    for piece in ("a", "1", "1 ", "1.", "+1", "a@", "@a.", "a.b@c ", "-", "+1 (509) 555-6973 "):
        text = piece * (1_500_000 // len(piece))
        masked(text, find_spans(text))


def test_rows(spark):
    rnd = random.Random(3)
    stock = ["word", "a@b.example", "10.1.2.3", "+1 (509) 555-6973", "4111111111111111", "é😀", "\n"]
    texts = [" ".join(rnd.choices(stock, k=rnd.randint(0, 30))) for _ in range(60)] + ["", None, None, "x " * 50_000 + "a@b.example"]
    rows = [(i, x, "clash", "s") for i, x in enumerate(texts)] + [(None, texts[0], "clash", "s")] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string, masked_text string").repartition(3)
    got = personal_data.with_personal_data(docs).collect()
    assert sorted((r.doc_id or -1, r.text or "") for r in got) == sorted((r[0] or -1, r[1] or "") for r in rows)
    for r in got:
        spans = find_spans(r.text)
        assert [tuple(x) for x in r.spans] == spans and r.masked_text == masked(r.text, spans)
        assert "@" not in (r.masked_text or "")
    assert personal_data.with_personal_data(docs.limit(0)).count() == 0
