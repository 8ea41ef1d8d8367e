"""Spelling variants: words one character apart, and the common form of each.

A word is marked with a terminator and turned through all its rotations. A turned
word ends in the character before its start, so words that differ in that character
alone share the rest: a replacement leaves two rotations equal but for their last
character, and an insertion or deletion makes one word's whole rotation the start of
the other's. Rotations are dealt and sorted by what they share and scanned once.
Since the rest and one character make up the word, no such range holds more words
than the alphabet has characters, plus one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tokodata.sources.publish import RunWriter

#: Latin letters with their accents.
LETTERS = "[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Ends a word within its rotations; words do not hold it.
TERMINATOR = "\0"


def count_words(docs: DataFrame, text: str = "text") -> DataFrame:
    """Each `word` of the texts and how often it occurs (`n`). Words are the longest
    runs of `LETTERS` with A-Z in lower case; NULL texts have none."""
    runs = docs.select(F.explode(F.regexp_extract_all(F.col(text), F.lit(LETTERS), F.lit(0))).alias("run"))
    counts = runs.groupBy("run").agg(F.count("*").alias("n"))
    return counts.groupBy(F.translate("run", UPPER, LOWER).alias("word")).agg(F.sum("n").alias("n"))


def _rotations(word: Column) -> Column:
    """All ranges a word stands in: `rest` of a rotation; `whole` if nothing is left
    out; `first` if what is left out begins a run of equal characters, any of which
    would leave the same word."""
    def rest(start: Column, end: Column) -> Column:
        return F.concat(F.substr(word, start), F.lit(TERMINATOR), F.substr(word, F.lit(1), end))

    def character(at: Column) -> Column:
        return F.substr(word, at, F.lit(1))

    length = F.char_length(word)
    whole = F.transform(F.sequence(F.lit(0), length), lambda i: F.struct(
        rest(i + 1, i).alias("rest"), F.lit(True).alias("whole"), F.lit(False).alias("first")
    ))
    edited = F.transform(F.sequence(F.lit(0), length - 1), lambda i: F.struct(
        rest(i + 2, i).alias("rest"), F.lit(False).alias("whole"), ((i == 0) | (character(i) != character(i + 1))).alias("first")
    ))
    return F.concat(whole, edited)


def _neighbours(words: DataFrame) -> DataFrame:
    """For each word with neighbours their number (`near`) and the `best` of them, as
    (-n, word): the most frequent, then the smallest."""
    turned = words.select("word", F.struct((-F.col("n")).alias("less"), "word").alias("own"), F.explode(_rotations(F.col("word"))).alias("r"))
    turned = turned.select("word", "own", "r.rest", "r.whole", "r.first")
    shared = Window.partitionBy("rest").orderBy("own").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)

    def ranked(which: Column, rank: int) -> Column:
        return F.nth_value(F.when(which, F.col("own")), rank, ignoreNulls=True).over(shared)

    whole, first = F.col("whole"), F.col("first")
    scanned = turned.withColumns({
        "_edited": F.count_if(~whole).over(shared), "_first": F.count_if(first).over(shared), "_shorter": ranked(whole, 1),
        "_best": ranked(~whole, 1), "_second": ranked(~whole, 2), "_longer": ranked(first, 1),
    })
    shorter = F.when(first, F.col("_shorter"))
    replaced = F.when(F.col("_best") != F.col("own"), F.col("_best")).otherwise(F.col("_second"))
    return scanned.select(
        "word",
        F.when(whole, F.col("_first")).otherwise(F.col("_edited") - 1 + shorter.isNotNull().cast("int")).alias("near"),
        F.when(whole, F.col("_longer")).otherwise(F.least(replaced, shorter)).alias("best"),
    ).where("near > 0").groupBy("word").agg(F.sum("near").alias("near"), F.min("best").alias("best"))


def _roots(forms: DataFrame, writer: RunWriter) -> DataFrame:
    """(`word`, `root`): where the steps from word to form end. A form is more frequent
    than its word, so there are no circles; each pass doubles the steps taken."""
    step = writer.stage("roots-0", forms.select("word", F.col("form").alias("root")))
    done = 0
    while True:
        further = step.select(F.col("word").alias("root"), F.col("root").alias("next"))
        done += 1
        step = writer.stage(f"roots-{done}", step.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")
        ))
        if step.where("moved").isEmpty():
            return step.select("word", "root")
        step = step.drop("moved")


def variants(counts: DataFrame, writer: RunWriter, shortest: int = 6, fewest: int = 5, times: int = 5) -> DataFrame:
    """The words of `counts` (`word`, `n`) with their neighbours and common forms.

    Words have at least `shortest` characters and `fewest` occurrences; counts of
    repeated words add up, and NULL words are left out. Two words are near if one
    inserted, deleted or replaced character makes one the other: `n_near` counts a
    word's near ones. `form` is the most frequent of them (of equals the smallest) if
    it occurs at least `times` (2 or more) as often, `form_n` its count, and `root` the last word
    that steps from form to form reach, the word itself if it has no form.
    """
    if times < 2:
        raise ValueError("a form must be more frequent than its word")
    words = writer.stage("words", counts.where(F.char_length("word") >= max(1, shortest)).groupBy("word").agg(
        F.sum("n").cast("long").alias("n")
    ).where(F.col("n") >= fewest))
    common = -F.col("best.less") >= times * F.col("n")
    found = writer.stage("near", words.join(_neighbours(words), "word", "left").select(
        "word", F.when(common, F.col("best.word")).alias("form"), "n", F.coalesce("near", F.lit(0)).cast("long").alias("n_near"),
        F.when(common, -F.col("best.less")).alias("form_n"),
    ))
    roots = _roots(found.where("form IS NOT NULL"), writer)
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
