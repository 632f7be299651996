"""Near-duplicate documents by SimHash and covering locality-sensitive hashing.

A document's fingerprint has 64 bits, each the majority vote of its three-word
shingles.  Documents are linked when their fingerprints differ in at most two
bits.

The search keeps seven tables.  Every bit position has a number from 1 to 7, and
table t sees the positions whose number shares an odd count of binary digits
with t.  Whatever two positions differ, some t shares an even count with both of
their numbers.  So every pair within the radius agrees in all that some table
sees, and meets there for certain.

Fingerprints that meet others are then linked through common neighbours: two of
them are at most two bits apart exactly when turning one bit or none in each
gives the same value.  Such a value has few fingerprints around it however large
a group of copies is, so no group is ever compared pair by pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tollgate.llm.groups import linked_groups, look_up, stored
from tollgate.llm.texts import batches, column_bytes, map_texts

BITS = 64
SHINGLE_WORDS = 3
SEED = 42
TABLES = range(1, 8)


def fingerprint(text: bytes | None) -> int:
    """The SimHash of a UTF-8 text as an unsigned number; 0 without words."""
    words = (text or b"").lower().split()
    size = min(SHINGLE_WORDS, len(words))
    if not size:
        return 0
    total = len(words) - size + 1
    shingles = map(b" ".join, zip(*(words[k : k + total] for k in range(size)), strict=True))
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in shingles), np.uint64, total)
    votes = np.zeros(BITS, dtype=np.int64)
    for start in range(0, total, 1 << 16):
        rows = hashes[start : start + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(rows, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return sum(1 << int(bit) for bit in np.flatnonzero(2 * votes > total))


def fingerprints(docs: DataFrame) -> DataFrame:
    """doc_id and fingerprint (as a signed long) of every document (doc_id, text)."""
    fields = T.StructType([T.StructField("doc_id", docs.schema["doc_id"].dataType), T.StructField("fingerprint", T.LongType())])

    def marked(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches(rows, 1000):
            marks = np.array([fingerprint(text) for text in column_bytes(batch, "text")], dtype=np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(marks)], names=fields.names)

    return map_texts(docs.select("doc_id", "text"), marked, fields)


def seen_bits(table: int) -> int:
    """The positions that a table compares, as a mask."""
    return sum(1 << bit for bit in range(BITS) if (table & (1 + bit % 7)).bit_count() % 2)


def _long(mask: int) -> Column:
    return F.lit(mask - (1 << BITS) if mask >> (BITS - 1) else mask).cast("long")


def close_pairs(marks: DataFrame) -> DataFrame:
    """Links (a, b) that join all ids whose fingerprints differ in at most two bits; `marks` has one id per fingerprint."""
    places = F.array(*(F.struct(F.lit(t).alias("table"), F.col("fingerprint").bitwiseAND(_long(seen_bits(t))).alias("seen")) for t in TABLES))
    places = marks.select("id", "fingerprint", F.explode(places).alias("place"))
    shared = places.groupBy("place").agg(F.count("*").alias("n")).where("n > 1").select("place")
    unseen = F.create_map(*(v for t in TABLES for v in (F.lit(t), _long(~seen_bits(t) & (1 << BITS) - 1))))
    met = look_up(places, "place", shared, "inner").groupBy("id", "fingerprint").agg(F.bit_or(F.element_at(unseen, F.col("place.table"))).alias("free"))
    bits = F.filter(F.array(*(_long(1 << bit) for bit in range(BITS))), lambda bit: bit.bitwiseAND(F.col("free")) != 0)
    around = met.select("id", "fingerprint", F.explode(F.concat(F.array(F.lit(0).cast("long")), bits)).alias("turned"))
    # a value has at most 65 fingerprints that differ from it in one bit or none
    common = around.groupBy(F.col("fingerprint").bitwiseXOR(F.col("turned")).alias("value")).agg(F.collect_list("id").alias("ids")).where(F.size("ids") > 1)
    return common.select(F.explode("ids").alias("a"), F.array_min("ids").alias("b")).where("a != b").distinct()


def near_duplicates(docs: DataFrame) -> DataFrame:
    """doc_id, fingerprint (16 hexadecimal digits) and component_id for every document (doc_id, text).

    component_id is the smallest doc_id reachable over links between fingerprints
    that differ in at most two bits.  Texts without words, NULL and empty ones
    included, have fingerprint zero and are linked like any other.  Rows that
    repeat a doc_id each get a row; a document without doc_id gets no component
    of its own.
    """
    marked = stored(fingerprints(docs), "fingerprints")
    marks = stored(marked.where("doc_id is not null").groupBy("fingerprint").agg(F.min("doc_id").alias("id")), "fingerprint-owners")
    groups = linked_groups(close_pairs(marks))
    owners = marks.join(groups, "id", "left").select("fingerprint", F.coalesce("component", "id").alias("component_id"))
    text = F.lower(F.lpad(F.hex("fingerprint"), BITS // 4, "0"))
    return marked.join(owners, "fingerprint", "left").select("doc_id", text.alias("fingerprint"), "component_id")
