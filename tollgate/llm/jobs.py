"""The corpus jobs over a folder of tables (`documents`, `pages`, `benchmark`).

Each function applies one operator to a whole table with production settings
and returns one row per input row (or per piece of it).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgate.llm import collocations, decontamination, extraction, language, licenses, near_duplicates, packing, quality, search, sharding, simhash, url_filter, warc
from tollgate.session import read_table, scratch_dir

SHARDS = 16
URL_RULES = [
    url_filter.Rule("com/", "allow"),
    url_filter.Rule("example.com/en/", "block"),
    url_filter.Rule("www.example.com/en/", "allow"),
    url_filter.Rule("net/es/", "block"),
    url_filter.Rule("net/fr/", "block"),
]
CONTAMINATED_SHARE = 20  # one word in so many inside benchmark passages marks a document


def tokenizer_file() -> str:
    """The word-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def held_out() -> F.Column:
    """A quarter of the documents, by a checksum of their id, that no model learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def language_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from the labelled documents that aren't held out."""
    docs = read_table(spark, tables_dir, "documents")
    model = language.train(docs.where(~held_out()))
    return language.identify(docs, model, keep=["doc_id"]).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of every document lies in the training sequences, with a checksum of its token ids."""
    docs = read_table(spark, tables_dir, "documents")
    pieces = packing.token_pieces(docs, tokenizer_file(), with_ids=False)
    return packing.pack(packing.mixed(pieces))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats benchmark items, and which ones."""
    index = decontamination.build_index(read_table(spark, tables_dir, "documents"))
    found = decontamination.contamination(index, decontamination.search(index, read_table(spark, tables_dir, "benchmark")))
    names = F.array_sort(F.col("item_ids").cast("array<string>"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join(names, ",").cast("binary"), 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"),
    )


def is_contaminated() -> F.Column:
    return (F.col("n_hit") > 0) & (CONTAMINATED_SHARE * F.col("n_hit") >= F.col("n_words"))


def quality_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures of every document, and whether it is good enough to keep."""
    verdicts = quality.judge(quality.measure(read_table(spark, tables_dir, "documents")))
    return verdicts.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies that every document belongs to, and the one document of it to keep."""
    return near_duplicates.near_duplicates(read_table(spark, tables_dir, "documents"))


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The SimHash of every document and the group of documents that differ from each other in few bits."""
    return simhash.near_duplicates(read_table(spark, tables_dir, "documents"))


def documents_for_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that rank highest for each benchmark item."""
    index = search.build_index(read_table(spark, tables_dir, "documents"))
    return search.search(index, read_table(spark, tables_dir, "benchmark"))


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strongest phrases of two or three words in each language."""
    return collocations.collocations(read_table(spark, tables_dir, "documents"))


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A stable shard and a place there for every document, and where it would go with one shard more."""
    docs = read_table(spark, tables_dir, "documents")
    text = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    placed = docs.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
        sharding.rendezvous_shard("doc_id", [1.0] * SHARDS).alias("shard"),
        sharding.rendezvous_shard("doc_id", [1.0] * (SHARDS + 1)).alias("grown_shard"),
    )
    return sharding.with_slots(placed)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archives every page, reads the archives back and lists their records."""
    pages = read_table(spark, tables_dir, "pages")
    folder = scratch_dir(spark, "archives")
    warc.write_archives(warc.with_revisits(pages), folder)
    key = pages.schema["page_id"].dataType
    digest = F.when(F.col("payload").isNotNull(), F.sha2("payload", 256)).otherwise(F.col("digest"))
    return warc.read_archives(spark, folder).select(
        F.col("record_id").cast(key).alias("page_id"),
        F.coalesce(F.octet_length("payload").cast("long"), "payload_bytes").alias("payload_bytes"),
        digest.alias("payload_digest"),
        "record_type",
        F.col("refers_to").cast(key).alias("refers_to"),
    )


def judged_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the crawl may use each page's URL, and which rule says so."""
    return url_filter.judge_urls(read_table(spark, tables_dir, "pages"), URL_RULES, keep=["page_id"])


def main_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article of every page."""
    texts = extraction.extract(read_table(spark, tables_dir, "pages"), keep=["page_id", "url"])
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licenses that documents are published under, by the notices in their text."""
    templates = spark.createDataFrame(licenses.TEMPLATES, "license string, text string")
    return licenses.scan(read_table(spark, tables_dir, "documents"), templates)
