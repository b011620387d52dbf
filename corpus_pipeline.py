"""Cleans a corpus for training, step by step.

Each stage takes all documents that the one before kept, written as Parquet. The
first four return the columns of ``documents``; the last adds the token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewyield.llm.bpe import default_tokenizer, encode_and_decode, read_spec, token_digests
from viewyield.llm.common import read_table, stored
from viewyield.llm.decontaminate import find_items
from viewyield.llm.language import fit_languages, identify
from viewyield.llm.near_duplicates import group_near_duplicates
from viewyield.llm.repeated_passages import find_repeated, remove_passages


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are like no language of the corpus: texts without letters, or of an unknown script."""
    model = fit_languages(docs)
    if model.languages == ("und",):  # no language to learn, so none is unknown
        return docs
    rows = docs.select(F.struct(*docs.columns).alias("row"), "text")
    return identify(rows, model).where("not rejected").select("row.*")


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates."""
    return docs.join(group_near_duplicates(docs).where("not kept").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document has; the documents stay."""
    return remove_passages(docs, find_repeated(docs)).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def without_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    leaks = find_items(docs, read_table(spark, sf_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every text; digests of the ids and of the decoded text let a reader check a copy."""
    encoded = encode_and_decode(docs, read_spec(default_tokenizer()))
    return encoded.select("doc_id", "lang", "source", "n_chars", "token_ids", *token_digests(encoded))


STAGES = [
    ("language identification", known_language),
    ("near-duplicate removal", one_of_each_group),
    ("repeated passage removal", without_repeated_passages),
    ("benchmark decontamination", without_benchmark_items),
    ("token encoding", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the whole ``documents`` table."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), "documents")
    return STAGES[-1][1](spark, docs, sf_dir)
