"""Removal of repeated multi-line chunks, in DataFrame functions only.

A hash rolls over the lines of each text, two at a time: every line that is
not blank, the next such line, and blank ones between them. So a passage
copied into another document gives the same pairs there, whatever stands
around it, and each run of two or more repeated lines is covered by its pairs
from end to end.

Pairs that occur more than once in the whole table are found by their 64-bit
hash, then compared byte for byte with the earliest occurrence (smallest
doc_id, then line). Equal ones go, and those that meet or overlap go as one
chunk. Of every line, the first place in the table stays.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from . import tables


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once per row, however often it is used."""
    return F.transform(F.array(value), body)[0]


def line_pairs(text: Column) -> Column:
    """Array of each two neighbouring lines that are not blank: first line (from 0), number of lines with blank ones between, and hash."""

    def pairs(lines: Column, at: Column) -> Column:
        def pair(first: Column, k: Column) -> Column:
            count = F.get(at, k + 1) - first + 1
            return F.struct(first.alias("line"), count.alias("lines"), F.xxhash64(F.slice(lines, first + 1, count)).alias("key"))

        return F.filter(F.transform(at, pair), lambda p: p["lines"].isNotNull())

    filled = lambda lines: F.filter(F.sequence(F.lit(0), F.size(lines) - 1), lambda i: F.get(lines, i).rlike(r"\S"))
    return _let(F.split(F.coalesce(text, F.lit("")), "\n", -1), lambda lines: _let(filled(lines), lambda at: pairs(lines, at)))


def repeated_pairs(docs: DataFrame) -> DataFrame:
    """(doc_id, line, lines) of every pair of lines that repeats an earlier one byte for byte, without sharing a line with it."""
    places = docs.select("doc_id", F.explode(line_pairs(F.col("text"))).alias("p")).select("doc_id", "p.*")
    lead = places.groupBy("key").agg(F.min(F.struct("doc_id", "line")).alias("lead"), F.count("*").alias("n")).where("n > 1").select("key", "lead")
    marks = places.join(lead, "key").where(F.col("lead") != F.struct("doc_id", F.col("line") - F.col("lines") + 1))
    marks = marks.select("doc_id", F.struct("line", "lines", "key", (F.col("lead") == F.struct("doc_id", "line")).alias("leads")).alias("mark"))
    marks = marks.groupBy("doc_id").agg(F.collect_set("mark").alias("marks"))

    def with_text(lines: Column) -> Column:
        return F.transform("marks", lambda m: F.struct(m.alias("m"), F.array_join(F.slice(lines, m["line"] + 1, m["lines"]), "\n").alias("chunk")))

    found = docs.select("doc_id", "text").join(marks, "doc_id").select("doc_id", F.explode(_let(F.split("text", "\n", -1), with_text)).alias("c"))
    found = tables.stored(found.select("doc_id", "c.m.*", "c.chunk"), "repeated-chunks")
    firsts = found.where("leads").select("key", F.col("chunk").alias("first_chunk")).distinct()
    others = found.where("not leads").select("doc_id", "line", "lines", "chunk", "key")
    return others.join(firsts, "key").where("chunk = first_chunk").select("doc_id", "line", "lines")


def repeated_chunks(docs: DataFrame) -> DataFrame:
    """(doc_id, removed): sorted (line, lines) of the chunks that repeated pairs of lines make up."""

    def runs(gone: Column) -> Column:
        firsts = F.filter(gone, lambda x, i: (i == 0) | (F.get(gone, i - 1) != x - 1))
        lasts = F.filter(gone, lambda x, i: (i == F.size(gone) - 1) | (F.get(gone, i + 1) != x + 1))
        return F.zip_with(firsts, lasts, lambda a, b: F.struct(a.alias("line"), (b - a + 1).alias("lines")))

    gone = repeated_pairs(docs).select("doc_id", F.explode(F.sequence("line", F.col("line") + F.col("lines") - 1)).alias("gone"))
    gone = gone.groupBy("doc_id").agg(F.sort_array(F.collect_set("gone")).alias("gone"))
    return gone.select("doc_id", _let(F.col("gone"), runs).alias("removed"))


def drop_repeated_chunks(docs: DataFrame) -> DataFrame:
    """The documents with all their columns, ``text`` without its repeated chunks, plus ``removed``.

    ``removed`` lists the first line and the number of lines of each chunk
    taken out, in the numbering of the original text; it is empty where nothing
    was. A null text stays null, a text of repeated chunks only becomes empty.
    Rows with equal doc_id are one document; a null doc_id keeps its text.
    A column of the input named ``removed`` is replaced.
    """
    docs = docs.drop("removed")
    cuts = repeated_chunks(docs.where("doc_id is not null"))
    kept = F.filter(F.split("text", "\n", -1), lambda line, i: ~F.exists("removed", lambda r: (i >= r["line"]) & (i < r["line"] + r["lines"])))
    text = F.when(F.size("removed") > 0, F.array_join(kept, "\n")).otherwise(F.col("text"))
    joined = docs.join(cuts, "doc_id", "left").withColumn("removed", F.coalesce("removed", F.expr("array()").cast("array<struct<line:int,lines:int>>")))
    return joined.select(*[text.alias("text") if c == "text" else F.col(c) for c in docs.columns], "removed")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its repeated multi-line chunks removed, and where they were."""
    return drop_repeated_chunks(tables.read(spark, folder, "documents").select("doc_id", "text"))


def with_clean_text(docs: DataFrame) -> DataFrame:
    """The documents with the columns they had: repeated chunks are gone from ``text``, and ``n_chars`` counts what is left."""
    clean = drop_repeated_chunks(docs).select(docs.columns)
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else clean
