"""Quality rules whose thresholds adapt to each language and source.

`measure` counts what the rules look at, over whole texts. `judge` turns the
counts into verdicts: a KLL quantile sketch per (language, source) describes how
each ratio is spread there, and a document is rejected when a ratio lies far
outside that spread. Sketches merge, so a source with few documents borrows the
sketch of its language, and a small language that of the whole corpus.

Everything runs as Spark SQL expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tokodata.sources.publish import RunWriter

#: The characters that separate words.
SPACES = " \t\n\x0b\f\r"
#: Characters that count as symbols.
SYMBOLS = "[#*$%&|<>]"
#: Ratios that are judged, as SQL over the measured counts.
RATIOS = {
    "symbol_ratio": "n_symbols / n_words",
    "word_length": "word_chars / n_words",
    "duplicate_lines": "n_dup_lines / n_words",
    "repetition": "n_repeat_words / n_words",
}
#: A ratio's fence never lies closer to its upper quartile than this.
LEAST_MARGIN = {"symbol_ratio": 0.3, "word_length": 1.2, "duplicate_lines": 0.2, "repetition": 0.3}


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)` with `value` computed once, however often `use` mentions it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def split_words(text: Column) -> Column:
    """The words of a text; NULL and blank texts have none."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACES))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[ \t-\r]+"))


def _repeated_words(words: Column) -> Column:
    """How many words lie in a three-word window that occurs twice or more.

    Every window becomes one number: its hash, with the lowest bits replaced by
    its position. Sorted, equal windows are neighbours. In very long texts few bits
    of the hash are left, so the words of windows with equal bits are compared too.
    """

    def count(words: Column, mask: Column) -> Column:
        windows = F.transform(
            F.sequence(F.lit(0), F.size(words) - 3),
            lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2))
            .bitwiseAND(F.bitwise_not(mask)).bitwiseOR(i.cast("long")),
        )
        return bound(F.sort_array(windows), lambda ordered: covered(words, ordered, mask))

    def covered(words: Column, ordered: Column, mask: Column) -> Column:
        def same(a: Column, b: Column) -> Column:
            return F.coalesce(a.bitwiseXOR(b) <= mask, F.lit(False)) & (a.bitwiseXOR(b) >= 0)

        def equal(a: Column, b: Column) -> Column:
            i, j = (x.bitwiseAND(mask).cast("int") for x in (a, b))
            alike = same(a, b)
            for k in range(3):
                alike = alike & (F.get(words, i + k) == F.get(words, j + k))
            return F.coalesce(alike, F.lit(False))

        def twice(x: Column, k: Column) -> Column:
            after, before = F.get(ordered, k + 1), F.get(ordered, k - 1)
            # Only where different windows share their bits can the equal one lie further away.
            return F.when(~(same(x, after) | same(x, before)), False).when(equal(x, after) | equal(x, before), True).otherwise(
                F.exists(ordered, lambda y: (x != y) & equal(x, y))
            )

        repeated = F.filter(ordered, twice)
        places = F.sort_array(F.transform(repeated, lambda x: x.bitwiseAND(mask)))
        return bound(places, lambda at: F.aggregate(
            F.transform(at, lambda p, k: F.least(F.lit(3).cast("long"), F.coalesce(F.get(at, k + 1) - p, F.lit(3).cast("long")))),
            F.lit(0).cast("long"), lambda total, step: total + step,
        ))

    # The mask covers every position: 2^(binary digits of the word count) - 1.
    mask = F.call_function("shiftleft", F.lit(1).cast("long"), F.length(F.bin(F.size(words)))) - 1
    return F.when(F.size(words) < 4, F.lit(0).cast("long")).otherwise(bound(mask, lambda m: count(words, m)))


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """`docs` with the counts the rules use, each over the whole text.

    `n_words`, `word_chars` (characters in words), `n_symbols`, `n_dup_lines`
    (lines with a word that equal an earlier line) and `n_repeat_words` (words in
    three-word windows that the text holds more than once). A NULL or blank text
    has zeros. Columns of these names already in `docs` are replaced.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")
    counts = bound(split_words(F.col(text)), lambda words: F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        _repeated_words(words).alias("n_repeat_words"),
    ))
    return docs.withColumn("_counts", counts).withColumns({
        "n_words": F.col("_counts.n_words"),
        "word_chars": F.col("_counts.word_chars"),
        "n_symbols": (F.length(body) - F.length(F.regexp_replace(body, SYMBOLS, ""))).cast("long"),
        "n_dup_lines": bound(lines, lambda x: (F.size(x) - F.size(F.array_distinct(x))).cast("long")),
        "n_repeat_words": F.col("_counts.n_repeat_words"),
    }).drop("_counts")


def judge(
    measured: DataFrame, writer: RunWriter, lang: str = "lang", source: str = "source",
    least_words: int = 50, most_repeated: float = 0.5, spread: float = 6.0, least_group: int = 200,
) -> DataFrame:
    """`measured` with `base_failed` and `kept`.

    `base_failed`: fewer than `least_words` words, or more than `most_repeated`
    of the words repeated. Other documents are kept unless a ratio exceeds the
    upper quartile of their (language, source) by `spread` times the distance
    between the quartiles. Groups below `least_group` documents use the merged
    sketch of their language, then of the corpus. NULL languages and sources are
    groups like any other.
    """
    base = (F.col("n_words") < least_words) | (F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    rows = measured.withColumn("base_failed", base)
    ratios = {name: F.expr(f"CAST({sql} AS DOUBLE)") for name, sql in RATIOS.items()}
    group = [F.col(lang).alias("_lang"), F.col(source).alias("_source")]
    sketches = writer.stage("sketches", rows.where(~F.col("base_failed")).groupBy(*group).agg(
        F.count("*").alias("n"), *[F.kll_sketch_agg_double(r).alias(name) for name, r in ratios.items()],
    ))

    def merged(*by: str) -> DataFrame:
        return sketches.groupBy(*by).agg(
            F.sum("n").alias("n"), *[F.kll_merge_agg_double(name).alias(name) for name in RATIOS]
        )

    def fences(frame: DataFrame, name: str, least: int) -> DataFrame:
        def fence(ratio: str) -> Column:
            low, high = (F.kll_sketch_get_quantile_double(ratio, F.lit(q)) for q in (0.25, 0.75))
            return (high + F.greatest(spread * (high - low), F.lit(LEAST_MARGIN[ratio]))).alias(ratio)

        keys = [c for c in ("_lang", "_source") if c in frame.columns]
        return frame.select(*keys, F.when(F.col("n") >= least, F.struct(*map(fence, RATIOS))).alias(name))

    # Staged, so that Spark knows the size of the thresholds and picks the join by it.
    thresholds = writer.stage("thresholds", fences(sketches, "by_source", least_group).alias("s").join(
        fences(merged("_lang"), "by_lang", least_group).alias("l"),
        F.col("s._lang").eqNullSafe(F.col("l._lang")), "left",
    ).crossJoin(fences(merged(), "by_corpus", 1)).select(
        "s._lang", "s._source", F.coalesce("by_source", "by_lang", "by_corpus").alias("_limits"),
    ))
    outlying = F.lit(False)
    for name, ratio in ratios.items():
        outlying = outlying | F.coalesce(ratio > F.col(f"_limits.{name}"), F.lit(False))
    joined = rows.join(
        thresholds,
        F.col(lang).eqNullSafe(thresholds._lang) & F.col(source).eqNullSafe(thresholds._source), "left",
    )
    return joined.withColumn("kept", F.when(F.col("base_failed"), False).otherwise(~outlying)).drop(
        "_lang", "_source", "_limits"
    )
