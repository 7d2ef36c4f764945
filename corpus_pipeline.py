"""A corpus pipeline: from raw documents to deduplicated, decontaminated token ids.

Each stage takes (spark, docs, folder) and returns a table that is written
before the next stage reads it. All stages but the last keep the columns of
``documents``:

- language ID drops texts in no recognised language
- line dedup takes repeated multi-line chunks out of the texts
- near-duplicate removal keeps one document of each group of similar ones
- decontamination drops documents that hold a benchmark item
- tokenization returns doc_id, the token ids, their number, and whether decoding them gives the text again
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from servoscope.llm import bpe, decontamination, jaccard_join, language_id, line_dedup, tables


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    tables.prepare(spark)
    return language_id.keep_identified(docs)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    tables.prepare(spark)
    return line_dedup.with_clean_text(docs)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    tables.prepare(spark)
    return jaccard_join.keep_first_of_similar(docs)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    tables.prepare(spark)
    return decontamination.drop_contaminated(docs, tables.read(spark, folder, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    tables.prepare(spark)
    return bpe.tokenized(docs, bpe.tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("language ID", identify_language),
    ("line dedup", remove_repeated_lines),
    ("n-gram Jaccard join", remove_near_duplicates),
    ("benchmark decontamination", remove_benchmark_leaks),
    ("BPE encoding and decoding", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table of ``folder``; each result is written to shared storage."""
    docs = tables.read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = tables.stored(stage(spark, docs, folder), f"pipeline-{name.replace(' ', '-').lower()}")
    return docs
