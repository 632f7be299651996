"""Ranked lexical search with impact-sorted lists, read without random access.

The index is a table of segments of some thousand documents.  For every term, a
segment lists its documents by impact, highest first; the impact says how much
one occurrence more or less of the term matters in that document.

A query reads the lists of its terms in parallel, block by block from the top.
What has been read of a document is the lower limit of its score; the next
impacts of the lists in which it hasn't turned up yet are what it can still
gain.  Reading stops when every document that can be among the best has its full
score, so the ranking is exact, ties included.  The best scores so far carry
over to the task's next segment and often end its reading early.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from tollgate.llm.decontamination import words_of
from tollgate.llm.groups import stored
from tollgate.llm.texts import SEGMENT_FILES, WordHashes, batches, column_bytes, map_texts
from tollgate.session import scratch_dir

RESULTS = 50
SEGMENT_WORDS = 1 << 20

# Postings read from each list before the limits are compared again.
BLOCK = 256

# Terms of queries that are sent to the tasks at once; more queries take several passes.
QUERY_TERMS = 200_000


@dataclass
class Index:
    """Segments of impact-sorted lists, and the sizes of the collection that the impacts depend on."""

    segments: DataFrame
    documents: int
    words: int


def collection_size(docs: DataFrame) -> tuple[int, int]:
    """(documents with at least one term, terms with repeats) of `docs` (text)."""

    def counted(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents = words = 0
        for batch in rows:
            for text in column_bytes(batch, "text"):
                own = len(words_of(text))
                documents, words = documents + (own > 0), words + own
        yield pa.RecordBatch.from_arrays([pa.array([documents], pa.int64()), pa.array([words], pa.int64())], names=["documents", "words"])

    total = map_texts(docs.select("text"), counted, "documents long, words long").agg(F.sum("documents"), F.sum("words")).first()
    return total[0] or 0, total[1] or 0


def impacts(tf: np.ndarray, n: np.ndarray, documents: int, words: int) -> np.ndarray:
    """What a term adds to a document's score for each unit of its weight, for tf occurrences in n words."""
    length = 50 + 50 * n * documents // words
    return 1_000_000_000 * tf // (1000 * tf + 20 * length)


def build_index(docs: DataFrame, path: str | None = None) -> Index:
    """Indexes `docs` (doc_id, text); `path` is a new folder, by default one in the shared storage.

    NULL and empty texts have no terms and are never found.  Rows that repeat a
    doc_id are documents of their own.
    """
    documents, words = collection_size(docs)
    fields = T.StructType(
        [
            T.StructField("doc_ids", T.ArrayType(docs.schema["doc_id"].dataType)),
            T.StructField("terms", T.ArrayType(T.LongType())),
            T.StructField("term_starts", T.ArrayType(T.IntegerType())),
            T.StructField("documents", T.ArrayType(T.IntegerType())),
            T.StructField("impacts", T.ArrayType(T.IntegerType())),
        ]
    )

    def segment(keys: pa.Array, parts: list[np.ndarray]) -> pa.RecordBatch:
        sizes = np.array([len(p) for p in parts], dtype=np.int64)
        terms, codes = np.unique(np.concatenate(parts).view(np.int64), return_inverse=True)
        places, tf = np.unique(codes * len(parts) + np.repeat(np.arange(len(parts)), sizes), return_counts=True)
        term, document = places // len(parts), places % len(parts)
        impact = impacts(tf, sizes[document], documents, words)
        order = np.lexsort((document, -impact, term))
        starts = np.searchsorted(term, np.arange(len(terms) + 1))
        lists = [(terms, pa.int64()), (starts, pa.int32()), (document[order], pa.int32()), (impact[order], pa.int32())]
        columns = [pa.ListArray.from_arrays(pa.array([0, len(v)], pa.int32()), pa.array(v).cast(t)) for v, t in lists]
        return pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(pa.array([0, len(keys)], pa.int32()), keys), *columns], names=fields.names)

    def segments(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        keys: list = []
        parts: list[np.ndarray] = []
        held = 0
        for batch in batches(rows, 500):
            kind = batch.column("doc_id").type
            for key, text in zip(batch.column("doc_id").to_pylist(), column_bytes(batch, "text"), strict=True):
                own = hashes.of(words_of(text))
                if len(own):
                    keys.append(key)
                    parts.append(own)
                    held += len(own)
                if held >= SEGMENT_WORDS:
                    yield segment(pa.array(keys, kind), parts)
                    keys, parts, held = [], [], 0
        if keys:
            yield segment(pa.array(keys, kind), parts)

    path = path or scratch_dir(docs.sparkSession, "impact-index")
    map_texts(docs.select("doc_id", "text"), segments, fields).write.mode("append").options(**SEGMENT_FILES).parquet(path)
    return Index(docs.sparkSession.read.schema(fields).parquet(path), documents, words)


def best_documents(lists: list[tuple[int, np.ndarray, np.ndarray]], size: int, wanted: int, floor: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """(documents, scores) of all documents of a segment that may be among the best `wanted`, with their full scores.

    `lists` holds each term's weight, documents and impacts, sorted by impact.
    Documents below `floor` aren't needed.
    """
    weights = np.array([w for w, _, _ in lists], dtype=np.int64)
    ends = np.array([len(d) for _, d, _ in lists])
    score = np.zeros(size, dtype=np.int64)
    unread = np.ones((len(lists), size), dtype=bool)
    candidates = np.arange(size)
    at = 0
    while True:
        ahead = np.zeros(len(lists), dtype=np.int64)  # the most that a list can still add to one document
        for k, (_, documents, gains) in enumerate(lists):
            if at < ends[k]:
                read = slice(at, at + BLOCK)
                score[documents[read]] += weights[k] * gains[read]
                unread[k, documents[read]] = False
                if at + BLOCK < ends[k]:
                    ahead[k] = weights[k] * gains[at + BLOCK]
        at += BLOCK
        low = score[candidates]
        if len(low) > wanted:
            floor = max(floor, int(np.partition(low, len(low) - wanted)[len(low) - wanted]))
        open_lists = np.flatnonzero(ahead)
        gain = ahead[open_lists] @ unread[np.ix_(open_lists, candidates)]
        possible = low + gain >= floor
        candidates, gain = candidates[possible], gain[possible]
        if not gain.any():
            return candidates, score[candidates]


def _queries(items: DataFrame) -> DataFrame:
    """(item_id, terms): the distinct terms of each item, as hashes."""
    fields = T.StructType([T.StructField("item_id", items.schema["item_id"].dataType), T.StructField("terms", T.ArrayType(T.LongType()))])

    def read(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in rows:
            terms = [np.unique(hashes.of(words_of(text))).view(np.int64).tolist() for text in column_bytes(batch, "text")]
            yield pa.RecordBatch.from_arrays([batch.column("item_id"), pa.array(terms, pa.list_(pa.int64()))], names=fields.names)

    terms = items.select("item_id", "text").mapInArrow(read, fields)
    return terms.groupBy("item_id").agg(F.array_distinct(F.flatten(F.collect_list("terms"))).alias("terms")).where(F.size("terms") > 0)


def _document_counts(segments: DataFrame, wanted: np.ndarray) -> dict[int, int]:
    """How many documents hold each of the wanted terms (sorted hashes)."""
    shared = segments.sparkSession.sparkContext.broadcast(wanted)

    def counted(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(shared.value), dtype=np.int64)
        for batch in rows:
            for i in range(batch.num_rows):
                terms, starts = (batch.column(n)[i].values.to_numpy() for n in ("terms", "term_starts"))
                at = np.minimum(np.searchsorted(terms, shared.value), len(terms) - 1)
                total += np.where(terms[at] == shared.value, starts[at + 1] - starts[at], 0)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(shared.value[found]), pa.array(total[found])], names=["term", "n"])

    counts = segments.select("terms", "term_starts").mapInArrow(counted, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect()
    shared.destroy()
    return {r["term"]: r["n"] for r in counts}


def search(index: Index, items: DataFrame, results: int = RESULTS) -> DataFrame:
    """The best documents for each item (item_id, text): item_id, rank (from 1), doc_id and score.

    Scores above 0 count; equal ones are ranked by doc_id.  Items without terms,
    or whose terms occur nowhere, have no rows.  Rows that repeat an item_id are
    one item with the terms of all of them.
    """
    spark = items.sparkSession
    doc_type = index.segments.schema["doc_ids"].dataType.elementType
    fields = T.StructType([T.StructField("item_id", items.schema["item_id"].dataType), T.StructField("doc_id", doc_type), T.StructField("score", T.LongType())])
    queries = stored(_queries(items), "queries")
    terms = queries.agg(F.sum(F.size("terms"))).first()[0] or 0
    passes = -(-terms // QUERY_TERMS)
    path = scratch_dir(spark, "ranked-documents")
    for number in range(passes):
        block = [(r["item_id"], np.array(r["terms"])) for r in queries.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == number).toLocalIterator()]
        if not block:
            continue
        wanted = np.unique(np.concatenate([t for _, t in block]))
        holders = _document_counts(index.segments, wanted)
        weights = np.array([math.floor(1000 * math.log((2 * index.documents + 2) / (2 * holders[t] + 1))) if t in holders else 0 for t in wanted.tolist()], dtype=np.int64)
        shared = spark.sparkContext.broadcast(([key for key, _ in block], [np.searchsorted(wanted, t) for _, t in block], wanted, weights))
        index.segments.mapInArrow(_searcher(shared, results, fields), fields).write.mode("append").parquet(path)
        shared.destroy()
    if not passes:
        return spark.createDataFrame([], fields).select("item_id", F.lit(0).alias("rank"), "doc_id", "score")
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return spark.read.schema(fields).parquet(path).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= results).select("item_id", "rank", "doc_id", "score")


def _searcher(shared, results: int, fields: T.StructType):
    def ranked(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, queries, wanted, weights = shared.value
        best: list[list[tuple]] = [[] for _ in queries]  # (-score, doc_id) of the best so far
        key_type = None
        for batch in rows:
            for i in range(batch.num_rows):
                keys, terms, starts, documents, gains = (batch.column(n)[i].values for n in batch.schema.names)
                key_type = keys.type
                terms, starts, documents, gains = (v.to_numpy() for v in (terms, starts, documents, gains))
                at = np.minimum(np.searchsorted(terms, wanted), len(terms) - 1)
                known = (terms[at] == wanted) & (weights > 0)
                for q, query in enumerate(queries):
                    lists = [(int(weights[t]), documents[starts[at[t]] : starts[at[t] + 1]], gains[starts[at[t]] : starts[at[t] + 1]]) for t in query if known[t]]
                    if lists:
                        floor = -best[q][-1][0] if len(best[q]) == results else 1
                        found, scores = best_documents(lists, len(keys), results, floor)
                        if len(found) > results:
                            least = np.partition(scores, len(scores) - results)[len(scores) - results]
                            found, scores = found[scores >= least], scores[scores >= least]
                        ids = keys.take(pa.array(found)).to_pylist()
                        best[q] = sorted(best[q] + [(-s, d is not None, d) for s, d in zip(scores.tolist(), ids, strict=True)])[:results]
        found = [(names[q], d, -s) for q, own in enumerate(best) for s, _, d in own]
        if found:
            types = (to_arrow_type(fields["item_id"].dataType), key_type, pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(zip(*found, strict=True), types, strict=True)], names=fields.names)

    return ranked
