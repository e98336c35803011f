"""Remove lines that nearly repeat an earlier line: an exact set-similarity join.

A line is the set of its lower-cased words. Words are put in order of rarity; two sets
with a Jaccard similarity of at least ``least`` then share a word among the first few of
each (prefix filter), at places that leave enough words after them (positional filter),
and have sizes close to each other (length filter). A 128-bit summary of each set drops
most pairs that share little else. What is left is verified on all words. A line goes if an
earlier one is similar; order is document id, then line.

Similar lines come in large groups, which have far more pairs than lines. So no pair is a row:
a first join only finds which sets meet a likely partner, and at which word. These sets come
together in one row for each word (for large groups, one for every two blocks of it), where
each set's similar ones are counted. A pair counts at the first word it shares.

Rarity is counted for all words in COUNTERS shared counters; of words as rare as each
other, longer ones come first. Any fixed order gives the same pairs, so shared counters
cost no exactness. Lines with equal sets are one entry, however often they repeat, so
copies add no pairs.

Both steps are done in PARTS parts of the words, one after the other, and each part's
shuffles are freed.

Rows: null texts have no lines; lines without words stay and match nothing. Null ids sort
first. Rows that share an id and text are told apart by nothing: their lines stay or go
together.
"""

from __future__ import annotations

import math
from functools import reduce
from statistics import median

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabspark.llm.tables import Stored, saved

COUNTERS = 1 << 16
HASH_BITS = 50
PARTS = 4
BLOCK = 1000  # entries; a row holds two blocks


def split_words(text: Column) -> Column:
    """The lower-cased words of a text, with empty ones where spaces follow each other."""
    for space in "\t\n\x0b\f\r":
        text = F.replace(text, F.lit(space), F.lit(" "))
    return F.split(F.lower(text), " ")  # much faster than by a pattern


def words_of(line: Column) -> Column:
    """The set of words of a line, as numbers: a word's hash and, above it, how short the word is."""

    def number(w: Column) -> Column:
        short = F.greatest(F.lit(63) - F.octet_length(w), F.lit(0))
        return F.shiftleft(short.cast("long"), HASH_BITS).bitwiseOR(F.xxhash64(w).bitwiseAND(F.lit((1 << HASH_BITS) - 1)))

    return F.array_distinct(F.transform(F.array_remove(split_words(line), ""), number))


def counter_of(word: Column) -> Column:
    return word.bitwiseAND(F.lit(COUNTERS - 1)).cast("int")


def rarity(docs: DataFrame) -> list[int]:
    """A class from 1 (rare) to 120 for each counter, by the logarithm of its count."""
    words = docs.select(F.explode(split_words(F.col("text"))).alias("w")).where("w != ''")
    counts = words.groupBy(counter_of(F.xxhash64("w")).alias("c")).count()
    counts = dict(counts.toLocalIterator())
    usual = max(1, median(counts.get(c, 0) for c in range(COUNTERS)))  # rare words that share a counter
    return [min(120, 1 + int(8 * math.log2(max(1, counts.get(c, 0) / usual)))) for c in range(COUNTERS)]


def by_rarity(words: Column, classes: list[int]) -> Column:
    """The set in order of rarity; a word's number now starts with its class."""
    table = F.split(F.lit(",".join(map(str, classes))), ",").cast("array<long>")  # folded into a constant

    def ranked(w: Column) -> Column:
        rank = F.coalesce(F.get(table, counter_of(w)), F.lit(0).cast("long"))
        return F.shiftleft(rank, HASH_BITS + 6).bitwiseOR(w)

    return F.sort_array(F.transform(words, ranked))


def summary(words: Column, half: int) -> Column:
    """One half of 128 bits, each telling whether an odd number of words falls on it.

    Two summaries differ in no more bits than their sets differ in words.
    """
    here = lambda w: F.shiftright(w, 22).bitwiseAND(F.lit(1)).bitwiseXOR(F.lit(1 - half)).cast("long")
    bit = lambda w: F.call_function("shiftleft", here(w), F.shiftright(w, 16).bitwiseAND(F.lit(63)).cast("int"))
    return F.aggregate(words, F.lit(0).cast("long"), lambda bits, w: bits.bitwiseXOR(bit(w)))


def needed(a: Column, b: Column, least: float) -> Column:
    """Words that two similar sets share at least, by their sizes' sum."""
    return F.ceil(F.lit(least / (1 + least)) * (a + b) - 1e-9)


def meetings(sets: DataFrame, least: float, part: int) -> DataFrame:
    """Where entries may first meet a similar one, for one of PARTS parts of the words: a row for each entry and word, not for each pair."""
    at = F.col("at")
    words = sets.select("set_id", "n", "bits", "more_bits", "prefix", F.posexplode("prefix").alias("at", "word")).where(F.pmod("word", F.lit(PARTS)) == part)
    words = words.select("word", "set_id", "n", "bits", "more_bits", "at", F.when(at > 0, F.get("prefix", at - 1)).otherwise(-1).alias("before"))
    a, b = words.alias("a"), words.alias("b")
    shared = needed(F.col("a.n"), F.col("b.n"), least)
    after = F.least(F.col("a.n") - F.col("a.at"), F.col("b.n") - F.col("b.at"))
    close = (F.col("a.n") >= F.col("b.n") * least - 1e-9) & (F.col("b.n") >= F.col("a.n") * least - 1e-9)
    differ = reduce(Column.__add__, (F.bit_count(F.col(f"a.{bits}").bitwiseXOR(F.col(f"b.{bits}"))) for bits in ("bits", "more_bits")))
    alike = differ <= F.col("a.n") + F.col("b.n") - 2 * shared
    first = F.col("a.before") != F.col("b.before")  # else they have met at the word before
    met = (F.col("a.word") == F.col("b.word")) & (F.col("a.set_id") != F.col("b.set_id"))
    return a.join(b, met & (first | (F.col("a.at") == 0)) & close & (after >= shared) & alike, "left_semi")


def together(met: DataFrame, full: DataFrame) -> DataFrame:
    """The entries that meet at a word in one row; if they are more than BLOCK, a row for every two blocks of them."""
    many = met.groupBy("word").agg(F.ceil(F.count("*") / BLOCK).alias("blocks")).where("blocks > 1")
    met = met.join(many, "word", "left")
    mine = F.pmod(F.xxhash64("set_id"), F.col("blocks"))
    others = F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)
    row = lambda i, j: F.struct(i.alias("i"), j.alias("j"), (i == mine).alias("left"), (j == mine).alias("right"))
    rows = F.array_union(F.transform(others, lambda j: row(mine, j)), F.transform(others, lambda i: row(i, mine)))
    zero, yes = F.lit(0).cast("long"), F.lit(True)
    alone = F.array(F.struct(zero.alias("i"), zero.alias("j"), yes.alias("left"), yes.alias("right")))
    met = met.select("word", "set_id", "n", "bits", "more_bits", "at", F.explode(F.coalesce(rows, alone)).alias("row"))
    before = F.slice("words", F.lit(1), F.col("at"))
    entry = F.struct("row.left", "row.right", "set_id", "first", "n", "bits", "more_bits", before.alias("before"), "words")
    return met.join(full, "set_id").groupBy("word", "row.i", "row.j").agg(F.collect_list(entry).alias("entries"))


def counted(met: DataFrame, full: DataFrame, least: float) -> DataFrame:
    """For entries that meet, how many they are similar to, and whether one of those is earlier; each pair counts at its first shared word."""

    def similar(x: Column, y: Column) -> Column:
        shared = needed(x["n"], y["n"], least)
        differ = reduce(Column.__add__, (F.bit_count(x[bits].bitwiseXOR(y[bits])) for bits in ("bits", "more_bits")))
        alike = differ <= x["n"] + y["n"] - 2 * shared
        first = ~F.arrays_overlap(x["before"], y["before"])
        return alike & (x["set_id"] != y["set_id"]) & first & (F.size(F.array_intersect(x["words"], y["words"])) >= shared)

    def found(x: Column) -> Column:
        earlier = F.transform(F.filter("right", lambda y: similar(x, y)), lambda y: y["first"] < x["first"])
        return F.struct(x["set_id"].alias("set_id"), earlier.alias("earlier"))

    left, right = F.filter("entries", lambda e: e["left"]), F.filter("entries", lambda e: e["right"])
    sides = together(met, full).select(left.alias("left"), right.alias("right"))
    each = sides.select(F.inline(F.transform("left", found))).where(F.size("earlier") > 0)
    return each.groupBy("set_id").agg(F.sum(F.size("earlier")).alias("links"), F.max(F.array_contains("earlier", True)).alias("later"))


def similar_lines(docs: DataFrame, least: float = 0.8) -> DataFrame:
    """Every line with the place its set is first seen at, links to other sets, and whether it stays."""
    docs = docs.select("doc_id", "text")
    classes = rarity(docs)
    lines = docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
    ordered = lines.select("doc_id", "line_no", by_rarity(words_of(F.col("line")), classes).alias("words"))
    n = F.size("words")
    prefix = F.slice("words", F.lit(1), (n - F.ceil(n * least - 1e-9) + 1).cast("int"))
    rows = ordered.select(
        "doc_id",
        "line_no",
        n.alias("n"),
        F.when(n > 0, F.xxhash64("words")).alias("set_id"),
        summary(F.col("words"), 0).alias("bits"),
        summary(F.col("words"), 1).alias("more_bits"),
        prefix.alias("prefix"),
    )
    rows = saved(rows, "lines")
    place = F.struct("doc_id", "line_no")
    sets = rows.where("n > 0").groupBy("set_id").agg(F.min(F.struct(place.alias("first"), "n", "bits", "more_bits", "prefix")).alias("s"))
    sets = saved(sets.select("set_id", "s.*"), "line-sets")

    met = [Stored(meetings(sets, least, part), "meetings") for part in range(PARTS)]
    wanted = reduce(DataFrame.unionAll, [m.table for m in met]).select("set_id").distinct().join(sets, "set_id")
    # Per document, the lines to read again; no more than it has.
    wanted = wanted.groupBy("first.doc_id").agg(F.collect_list(F.struct("first.line_no", "set_id", "first")).alias("wanted"))
    again = Stored(wanted.withColumnRenamed("doc_id", "of"), "wanted-lines")
    found = docs.join(again.table, F.col("doc_id").eqNullSafe(F.col("of"))).select(F.split("text", "\n").alias("lines"), F.explode("wanted").alias("w"))
    words = by_rarity(words_of(F.get("lines", F.col("w.line_no"))), classes)
    full = found.select("w.set_id", "w.first", F.explode(F.array(words)).alias("words"))  # exploded, so that it is made once
    # Another document of the same id may hold other words at that place.
    full = Stored(full.where(F.xxhash64("words") == F.col("set_id")).dropDuplicates(["set_id"]), "similar-words")
    again.remove()
    linked = [saved(counted(m.table, full.table, least), "line-links") for m in met]
    for used in (*met, full):
        used.remove()

    degree = reduce(DataFrame.unionAll, linked).groupBy("set_id").agg(F.sum("links").alias("links"), F.max("later").alias("later"))
    known = sets.select("set_id", "first").join(degree, "set_id", "left")
    stays = F.col("set_id").isNull() | (place.eqNullSafe(F.col("first")) & ~F.coalesce("later", F.lit(False)))
    return rows.select("doc_id", "line_no", "set_id").join(known, "set_id", "left").select(
        "doc_id",
        "line_no",
        F.col("first.doc_id").alias("class_doc_id"),
        F.col("first.line_no").alias("class_line_no"),
        F.coalesce("links", F.lit(0)).alias("n_links"),
        stays.alias("kept"),
    )


def without_repeated_lines(docs: DataFrame, least: float = 0.8) -> DataFrame:
    """The documents with all their columns, their text without the lines that go."""
    gone = similar_lines(docs, least).where("not kept").groupBy(F.col("doc_id").alias("of")).agg(F.collect_set("line_no").alias("gone"))
    rows = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("d")).join(gone, F.col("d.doc_id").eqNullSafe(F.col("of")), "left")
    stay = F.filter(F.split("d.text", "\n"), lambda _, i: ~F.array_contains("gone", i))
    text = F.when(F.col("gone").isNull(), F.col("d.text")).otherwise(F.array_join(stay, "\n"))
    return rows.select(*(text.alias(c) if c == "text" else F.col("d")[c].alias(c) for c in docs.columns))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line of every document, with its class and whether it stays."""
    return similar_lines(spark.read.parquet(f"{data_dir}/documents.parquet"))
