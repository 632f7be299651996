"""Benchmark decontamination with a distributed positional inverted index.

The index is a table of segments.  Each segment covers some hundred thousand
words of consecutive documents and stores, for every term in them, the sorted
positions where it occurs.  A search sends the test phrases to all segments and
intersects position lists, shifted by each term's place in the phrase, from the
phrase's rarest term in that segment to its most frequent one.  The index can be
kept and searched again for other benchmarks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tollgate.llm.texts import SEGMENT_FILES, WordHashes, batches, column_bytes, map_texts
from tollgate.session import scratch_dir

WINDOW_WORDS = 13
SEGMENT_WORDS = 1 << 18

# Words of test items that are sent to the tasks at once; a larger benchmark is searched in several passes.
PHRASE_WORDS = 500_000

# Letters, digits and all non-ASCII characters make words; A-Z are lower-cased.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def words_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(_WORD_BYTES).split()


def build_index(docs: DataFrame, path: str | None = None, segment_words: int = SEGMENT_WORDS) -> DataFrame:
    """Stores the positional index of `docs` (doc_id, text) and returns it, one row per segment.

    `path` is a new folder for the index; by default one in the cluster's
    shared folder.  Positions count words through the segment; one place is left free after
    each document, so that no phrase runs from one into the next.  Documents
    without words are listed, with no postings.
    """

    def segments(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, number = WordHashes(), TaskContext.get().partitionId() << 32
        keys: list = []
        parts: list[np.ndarray] = []
        held = 0

        def segment() -> pa.RecordBatch:
            sizes = np.array([len(p) for p in parts], dtype=np.int64)
            starts = np.concatenate([[0], np.cumsum(sizes + 1)])
            tokens = np.concatenate(parts).view(np.int64)
            places = np.arange(len(tokens)) + np.repeat(np.arange(len(parts)), sizes)
            order = np.argsort(tokens, kind="stable")
            terms, firsts = np.unique(tokens[order], return_index=True)
            lists = [(keys, key_type), (starts, pa.int32()), (terms, pa.int64()), (np.append(firsts, len(tokens)), pa.int32()), (places[order], pa.int32())]
            columns = [pa.array([number], pa.int64())] + [pa.ListArray.from_arrays(pa.array([0, len(v)], pa.int32()), pa.array(v).cast(t)) for v, t in lists]
            return pa.RecordBatch.from_arrays(columns, names=fields.names)

        for batch in batches(rows, 500):
            key_type = batch.column("doc_id").type
            for key, text in zip(batch.column("doc_id").to_pylist(), column_bytes(batch, "text"), strict=True):
                keys.append(key)
                parts.append(hashes.of(words_of(text)))
                held += len(parts[-1]) + 1
                if held >= segment_words:
                    yield segment()
                    keys, parts, held, number = [], [], 0, number + 1
        if keys:
            yield segment()

    fields = T.StructType(
        [
            T.StructField("segment", T.LongType()),
            T.StructField("doc_ids", T.ArrayType(docs.schema["doc_id"].dataType)),
            T.StructField("doc_starts", T.ArrayType(T.IntegerType())),
            T.StructField("terms", T.ArrayType(T.LongType())),
            T.StructField("term_starts", T.ArrayType(T.IntegerType())),
            T.StructField("positions", T.ArrayType(T.IntegerType())),
        ]
    )
    path = path or scratch_dir(docs.sparkSession, "positional-index")
    map_texts(docs.select("doc_id", "text"), segments, fields).write.mode("append").options(**SEGMENT_FILES).parquet(path)
    return docs.sparkSession.read.schema(fields).parquet(path)


class Phrases:
    """The word windows of a set of test items, as rows of term numbers."""

    def __init__(self, items: list[tuple[object, list[bytes]]], window: int):
        hashes = WordHashes()
        owners, rows, sizes = [], [], []
        for key, words in items:
            size = min(window, len(words))
            tokens = hashes.of(words)
            for k in range(len(words) - size + 1 if size else 0):
                owners.append(key)
                sizes.append(size)
                rows.append(np.pad(tokens[k : k + size], (0, window - size), mode="edge"))
        self.owners, self.sizes = owners, np.array(sizes, dtype=np.int64)
        table = np.array(rows, dtype=np.uint64).reshape(-1, window).view(np.int64)
        self.terms, numbers = np.unique(table, return_inverse=True)
        self.windows = numbers.reshape(table.shape)


def find(phrases: Phrases, starts: np.ndarray, terms: np.ndarray, firsts: np.ndarray, places: np.ndarray, slack: int = 0) -> Iterator[tuple[int, np.ndarray]]:
    """(window number, positions) for every window that occurs in a segment.

    With `slack`, a window matches where all its terms lie, in any order, in
    the same document and at most its length plus `slack` words away from its
    rarest term; the positions are then those of the rarest term.
    """
    if not len(terms) or not len(phrases.terms):
        return
    at = np.minimum(np.searchsorted(terms, phrases.terms), len(terms) - 1)
    counts = np.where(terms[at] == phrases.terms, firsts[at + 1] - firsts[at], 0)
    per_window = counts[phrases.windows]
    for w in np.flatnonzero((per_window > 0).all(axis=1)):
        size = phrases.sizes[w]
        order = np.argsort(per_window[w, :size], kind="stable")
        lists = [places[firsts[k] : firsts[k + 1]] for k in at[phrases.windows[w, order]]]
        if slack:
            found = lists[0]
            for other in lists[1:]:
                document = np.searchsorted(starts, found, side="right") - 1
                first = np.maximum(found - size - slack, starts[document])
                last = np.minimum(found + size + slack, starts[document + 1] - 2)
                nearest = np.searchsorted(other, first)
                found = found[(nearest < len(other)) & (other[np.minimum(nearest, len(other) - 1)] <= last)]
        else:
            found = lists[0] - order[0]
            for offset, other in zip(order[1:], lists[1:], strict=True):
                wanted = found + offset
                found = found[other[np.minimum(np.searchsorted(other, wanted), len(other) - 1)] == wanted]
                if not len(found):
                    break
        if len(found):
            yield int(w), found


def search(index: DataFrame, items: DataFrame, window: int = WINDOW_WORDS, slack: int = 0) -> DataFrame:
    """Passages of indexed documents that match test items (item_id, text).

    Every run of `window` words of an item is a phrase; a shorter item is one
    phrase, and an item without words has none.  Returns segment, document
    (its number in the segment), doc_id, item_id, and start and length in words
    of each passage; overlapping matches of one item are joined.  `slack`
    above 0 finds proximity matches instead of exact phrases.
    """
    spark = index.sparkSession
    item_type = items.schema["item_id"].dataType
    fields = T.StructType(
        [
            T.StructField("segment", T.LongType()),
            T.StructField("document", T.IntegerType()),
            T.StructField("doc_id", index.schema["doc_ids"].dataType.elementType),
            T.StructField("item_id", item_type),
            T.StructField("start", T.IntegerType()),
            T.StructField("length", T.IntegerType()),
        ]
    )

    def searcher(shared):
        def matches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            phrases = shared.value
            for batch in rows:
                for i in range(batch.num_rows):
                    row = {n: batch.column(n)[i].values for n in batch.schema.names[1:]}
                    starts, terms, firsts, places = (row[n].to_numpy(zero_copy_only=False).astype(np.int64) for n in ("doc_starts", "terms", "term_starts", "positions"))
                    ends: dict[tuple[int, object], list[list[int]]] = {}
                    hits = [(int(p), phrases.sizes[w], phrases.owners[w]) for w, found in find(phrases, starts, terms, firsts, places, slack) for p in found]
                    for position, size, owner in sorted(hits, key=lambda h: h[0]):
                        document = int(np.searchsorted(starts, position, side="right")) - 1
                        if slack:  # the passage is the searched neighbourhood of the rarest term
                            position = max(position - size - slack, int(starts[document]))
                            size = min(2 * (size + slack) + 1, int(starts[document + 1]) - 1 - position)
                        passages = ends.setdefault((document, owner), [])
                        if passages and position <= passages[-1][1]:
                            passages[-1][1] = max(passages[-1][1], position + int(size))
                        else:
                            passages.append([position, position + int(size)])
                    out = [(d, row["doc_ids"][d].as_py(), owner, a - int(starts[d]), b - a) for (d, owner), passages in ends.items() for a, b in passages]
                    columns = list(zip(*out, strict=True)) or [()] * 5
                    arrays = [pa.array(v, t) for v, t in zip(columns, (pa.int32(), row["doc_ids"].type, owner_type(phrases), pa.int32(), pa.int32()), strict=True)]
                    yield pa.RecordBatch.from_arrays([pa.array([batch.column("segment")[i].as_py()] * len(out), pa.int64()), *arrays], names=fields.names)

        return matches

    def owner_type(phrases: Phrases) -> pa.DataType:
        from pyspark.sql.pandas.types import to_arrow_type

        return to_arrow_type(item_type)

    found = None
    for block in _blocks(items):
        part = index.mapInArrow(searcher(spark.sparkContext.broadcast(Phrases(block, window))), fields)
        found = part if found is None else found.unionAll(part)
    return found if found is not None else spark.createDataFrame([], fields)


def _blocks(items: DataFrame) -> Iterator[list[tuple[object, list[bytes]]]]:
    """Test items in blocks of about PHRASE_WORDS words, read one partition at a time."""
    block, held = [], 0
    for row in items.select("item_id", "text").toLocalIterator():
        words = words_of((row["text"] or "").encode("utf-8"))
        if words:
            block.append((row["item_id"], words))
            held += len(words)
        if held >= PHRASE_WORDS:
            yield block
            block, held = [], 0
    if block:
        yield block


def contamination(index: DataFrame, matches: DataFrame) -> DataFrame:
    """One row per indexed document: doc_id, n_words, n_hit (words inside any match) and the matching item_ids.

    Repeated documents keep a row each; a document without matches has n_hit 0
    and an empty list.
    """
    place = ["segment", "document"]
    documents = index.select("segment", F.posexplode("doc_ids").alias("document", "doc_id"), "doc_starts").select(
        *place, "doc_id", (F.get("doc_starts", F.col("document") + 1) - F.get("doc_starts", "document") - 1).cast("long").alias("n_words")
    )
    end = F.col("start") + F.col("length")
    covered = F.coalesce(F.max(end).over(Window.partitionBy(*place).orderBy("start", end).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    hits = (
        matches.select(*place, "item_id", F.greatest(F.lit(0), end - F.greatest("start", covered)).alias("new"))
        .groupBy(*place)
        .agg(F.sum("new").alias("n_hit"), F.collect_set("item_id").alias("item_ids"))
    )
    empty = F.array().cast(T.ArrayType(matches.schema["item_id"].dataType))
    return documents.join(hits, place, "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"), F.coalesce("item_ids", empty).alias("item_ids")
    )
