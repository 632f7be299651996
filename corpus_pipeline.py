"""From raw documents to packed training sequences, one stage after another.

Every stage reads what the one before it kept.  The filtering stages return
the columns of `documents`, further ones included; the last one returns token
pieces with their place in the training sequences.  A document whose text is
NULL, empty or has no letter goes in the first stage.  Rows that repeat a doc_id
are expected to repeat its text, and share its fate; equal texts under several
ids are near copies, of which the smallest id stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgate.llm import decontamination, groups, jobs, language, near_duplicates, packing, quality, texts
from tollgate.session import read_table, scratch_dir


def identify_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents in no recognisable language; labels those that had no `lang`."""
    model = language.train(docs.where(~jobs.held_out()))
    found, score = texts.free_names(docs, "found", "certainty")
    judged = language.identify(docs, model, names=(found, score)).where(F.col(found) != language.UNKNOWN)
    return judged.withColumn("lang", F.coalesce("lang", found)).select(docs.columns)


def apply_quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops short, repetitive and depleted documents, and removes boilerplate lines from the rest."""
    return quality.cleaned(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    copies = groups.stored(near_duplicates.near_duplicates(docs).where(~F.col("kept")).select("doc_id"), "copies")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that repeat too much of the benchmark."""
    index = decontamination.build_index(docs)
    found = decontamination.contamination(index, decontamination.search(index, read_table(spark, tables_dir, "benchmark")))
    contaminated = groups.stored(found.where(jobs.is_contaminated()).select("doc_id"), "contaminated")
    return docs.join(contaminated, "doc_id", "left_anti").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of all documents, placed in training sequences."""
    # workers are shared with the other stages, so they remember fewer words
    return packing.token_pieces(docs, jobs.tokenizer_file(), open_sequences=packing.OPEN_SEQUENCES, remembered_words=200_000)


STAGES = [
    ("language", identify_language),
    ("quality", apply_quality_rules),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents of a folder of tables; each result is stored in the shared folder."""
    docs = read_table(spark, tables_dir, "documents")
    with texts.caller_settings(spark):
        for name, stage in STAGES:
            path = scratch_dir(spark, f"corpus-{name}")
            stage(spark, docs, tables_dir).write.mode("append").parquet(path)
            docs = spark.read.parquet(path)
    return docs
