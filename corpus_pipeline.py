"""From raw documents to training sequences: the stages of a corpus, each stored before the next reads it."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.decontamination import benchmark_leaks
from sluice.llm.exact_dedup import exact_duplicates
from sluice.llm.language_id import has_letter, language, language_model
from sluice.llm.near_duplicates import near_duplicate_groups
from sluice.llm.packing import pack_documents
from sluice.llm.tables import read_table, stored

# A document's language counts as told from this score on, or from so many times an even share if there
# are many languages. Of 2138 labelled documents in four languages that the network had not learned
# from, the lowest score was 0.37, for a text of two characters; random letters and digits got 0.29 to 0.65.
MIN_SCORE, MIN_OVER_CHANCE = 0.35, 1.4


def keep_known_languages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents whose language the identifier can tell; those without any letter go, and those that
    resemble no language more than the others. Without labels to learn from, all with a letter stay."""
    model = language_model(docs)
    if not model.languages:
        return docs.filter(has_letter(F.col("text")))
    least = min(MIN_SCORE, MIN_OVER_CHANCE / len(model.languages))
    return docs.filter(language(F.col("text"), model)["score"] >= least)  # without a letter, the score is 0


def keep_one_exact_copy(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group with the same text up to white space; of a repeated row, one."""
    return exact_duplicates(docs, carry=[F.struct("*").alias("document")]).filter("kept").select("document.*")


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The first document of each group of near copies. Rows that share an id stay together, as long as
    one of them is to stay, and so do rows without an id."""
    groups = near_duplicate_groups(docs)
    first = groups.filter("doc_id <=> component_id").select("doc_id").distinct()
    return _without(docs, groups.filter("doc_id != component_id").select("doc_id").join(first, "doc_id", "left_anti"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that contain no item of the benchmark. Rows without an id can't be told apart and stay."""
    return _without(docs, benchmark_leaks(docs, read_table(spark, base_dir, "benchmark")).select("doc_id"))


def pack_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Token pieces with their places in training sequences."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    return docs.join(stored(dropped.distinct(), "dropped-ids"), "doc_id", "left_anti").select(docs.columns)


STAGES = [
    ("language", keep_known_languages),
    ("exact copies", keep_one_exact_copy),
    ("near copies", keep_one_near_copy),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return docs
