"""Quality rules for documents, with line frequencies across the documents of a host.

Plain measures of each text find the broken ones.  Lines that many different
documents of a host share (menus, notices, slogans) are removed, and documents
that consist mostly of such lines are rejected.

Near copies of one text share most lines too, but are no evidence of boilerplate.
What tells them apart is the text around the shared lines.  In a copy it is made
of variants of lines that the others have; in another document it is new.  A line
and its variant mostly have one of three min-hashes of their word triples in
common.  Only documents with new text of their own count towards a line's limit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tollgate.llm.groups import stored
from tollgate.llm.texts import WordHashes, batches, column_bytes, free_names, map_texts, window_hashes
from tollgate.session import scratch_dir

SYMBOLS = b"#*$%&|<>"
MIN_WORDS = 50
REPEATED_PERCENT = 50

# A line is boilerplate of its host from this many different documents on, however large the host is.
LINE_DOCUMENTS = 20
# ... which have so many words of their own (a date or a signature doesn't make another document),
OWN_WORDS = 10
# ... and not as large a share of them in variants of lines that others have, as near copies do.
COPIED_SHARE = 0.5
# Some copies vary too much to be recognised; in a large group of them, those alone don't make its lines boilerplate.
DIFFERENT_SHARE = 0.1
# Documents lose more than this share of their words with their boilerplate lines, or stay.
DEPLETED_SHARE = 0.5

# Letters are lower-cased, digits count as equal and punctuation as white space.
_NORMAL_BYTES = bytes(b + 32 if 65 <= b <= 90 else 48 if 48 <= b <= 57 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def _line_hash(line: bytes) -> int:
    """A hash of a line's normalised words; 0 if it has none."""
    normal = b" ".join(line.translate(_NORMAL_BYTES).split())
    return xxhash.xxh3_64_intdigest(normal) - (1 << 63) if normal else 0


_MARK_STEPS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], dtype=np.uint64)
_NO_MARK = np.iinfo(np.int64).max
MARKS = [f"mark_{k}" for k in range(len(_MARK_STEPS))]


def line_marks(words: np.ndarray, sizes: list[int]) -> np.ndarray:
    """Min-hashes of the word triples within each line, one row per hash function; _NO_MARK for lines under three words.

    `words` are the hashes of all words, `sizes` the number of words of each line (at least one).
    """
    triples = np.full(len(words), _NO_MARK)
    ends = np.cumsum(sizes)
    out = []
    for step in _MARK_STEPS:
        if len(words) >= 3:
            triples[:-2] = (window_hashes(words, 3) * step >> np.uint64(1)).view(np.int64)
        triples[ends - 1] = triples[np.maximum(ends - 2, 0)] = _NO_MARK  # these would run into the next line
        out.append(np.minimum.reduceat(triples, ends - sizes))
    return np.array(out)


def repeated_words(words: np.ndarray, size: int = 3) -> int:
    """How many words lie in runs of `size` words that occur more than once in the text."""
    if len(words) < size:
        return 0
    _, which, counts = np.unique(window_hashes(words, size), return_inverse=True, return_counts=True)
    inside = np.zeros(len(words), dtype=bool)
    starts = np.flatnonzero(counts[which] > 1)
    for k in range(size):
        inside[starts + k] = True
    return int(inside.sum())


def measure(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Stores and returns the measures of every document (doc_id, text, source).

    One row per document: row (a number of its own), doc_id, text_hash, source,
    n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, and for each
    different normalised line its hash, number of words and min-hashes.  NULL and
    empty texts count 0 everywhere.
    """
    fields = T.StructType(
        [
            T.StructField("row", T.LongType()),
            T.StructField("doc_id", docs.schema["doc_id"].dataType),
            T.StructField("text_hash", T.LongType()),
            T.StructField("source", docs.schema["source"].dataType),
            *(T.StructField(n, T.LongType()) for n in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")),
            *(T.StructField(n, T.ArrayType(T.LongType())) for n in ("lines", "line_words", *MARKS)),
        ]
    )

    def measured(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, number = WordHashes(), TaskContext.get().partitionId() << 33
        for batch in batches(rows, 1000):
            out = []
            for text in column_bytes(batch, "text"):
                text = text or b""
                words = text.split()
                tokens = hashes.of(words)
                full = [line for line in text.split(b"\n") if line.split()]
                sizes = [len(line.split()) for line in full]
                by_line: dict[int, int] = {}
                places: dict[int, int] = {}
                for place, line in enumerate(full):
                    key = _line_hash(line)
                    if key:
                        by_line[key] = by_line.get(key, 0) + sizes[place]
                        places.setdefault(key, place)
                marks = line_marks(tokens, sizes)[:, list(places.values())] if places else np.zeros((len(MARKS), 0), dtype=np.int64)
                out.append(
                    (
                        len(words),
                        len(b"".join(words).decode("utf-8")),
                        len(text) - len(text.translate(None, SYMBOLS)),
                        len(full) - len(set(full)),
                        repeated_words(tokens),
                        list(by_line),
                        list(by_line.values()),
                        *marks,
                    )
                )
            columns = [pa.array(v, t) for v, t in zip(zip(*out, strict=True), [pa.int64()] * 5 + [pa.list_(pa.int64())] * (2 + len(MARKS)), strict=True)]
            own = [pa.array(np.arange(number, number + batch.num_rows)), *(batch.column(n) for n in ("doc_id", "text_hash", "source"))]
            number += batch.num_rows
            yield pa.RecordBatch.from_arrays([*own, *columns], names=fields.names)

    path = path or scratch_dir(docs.sparkSession, "document-measures")
    given = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "source", "text")
    map_texts(given, measured, fields).write.mode("append").parquet(path)
    return docs.sparkSession.read.schema(fields).parquet(path)


def _of_host(*columns: str) -> Column:
    """One number for a value within a host; rows without source are a host of their own."""
    return F.xxhash64(F.col("source").isNull(), "source", *columns)


def shared_lines(measures: DataFrame) -> DataFrame:
    """Stores and returns every occurrence of the lines that at least LINE_DOCUMENTS different texts of a host hold.

    One row per document and line: row, text_hash, place (host and line), hash
    and words.
    """
    lines = measures.select("row", "text_hash", "source", F.explode(F.arrays_zip("lines", "line_words")).alias("l")).select(
        _of_host("l.lines").alias("place"), "row", "text_hash", F.col("l.lines").alias("hash"), F.col("l.line_words").alias("words")
    )
    frequent = lines.groupBy("place").agg(F.count_distinct("text_hash").alias("texts")).where(F.col("texts") >= LINE_DOCUMENTS)
    return stored(lines.join(stored(frequent.select("place"), "frequent-lines"), "place"), "shared-lines")


def different_documents(measures: DataFrame, shared: DataFrame) -> DataFrame:
    """(row) of the documents that have new text beside any shared lines.

    Lines stay in their tasks while the shared ones and their min-hashes are few;
    only sums per document are shuffled.
    """
    places = stored(shared.select("place").distinct().withColumn("is_shared", F.lit(True)), "shared-places")
    lines = measures.select("row", "source", F.explode(F.arrays_zip("lines", "line_words", *MARKS)).alias("l"))
    lines = lines.withColumn("place", _of_host("l.lines")).join(places, "place", "left")
    marks = F.explode(F.filter(F.array(*(F.col(f"l.{m}") for m in MARKS)), lambda m: m != _NO_MARK)).alias("mark")
    known = stored(lines.where("is_shared").select("source", marks).select(_of_host("mark").alias("mark")).distinct(), "known-marks")
    own = lines.where("is_shared is null").select("row", F.col("l.line_words").alias("words"), *(_of_host(f"l.{m}").alias(m) for m in MARKS))
    for mark in MARKS:
        own = own.join(known.select(F.col("mark").alias(mark), F.lit(True).alias(f"known_{mark}")), mark, "left")
    copied = F.coalesce(*(f"known_{m}" for m in MARKS)).isNotNull()
    rest = own.groupBy("row").agg(F.sum("words").alias("own_words"), F.sum(F.when(copied, F.col("words")).otherwise(0)).alias("copied_words"))
    return rest.where((F.col("own_words") - F.col("copied_words") >= OWN_WORDS) & (F.col("copied_words") < COPIED_SHARE * F.col("own_words"))).select("row")


def boilerplate_lines(measures: DataFrame) -> DataFrame:
    """The occurrences of shared lines (as in `shared_lines`) that too many different documents of a host hold."""
    shared = shared_lines(measures)
    votes = shared.join(different_documents(measures, shared), "row", "left_semi")
    different = votes.groupBy("place").agg(F.count_distinct("text_hash").alias("different")).where(F.col("different") >= LINE_DOCUMENTS)
    texts = shared.groupBy("place").agg(F.count_distinct("text_hash").alias("texts"))
    common = different.join(texts, "place").where(F.col("different") >= DIFFERENT_SHARE * F.col("texts"))
    return shared.join(common.select("place"), "place")


def judge(measures: DataFrame) -> DataFrame:
    """Adds base_failed, boilerplate (the line hashes to remove, NULL if none) and kept to the measures."""
    lost = boilerplate_lines(measures).groupBy("row").agg(F.sum("words").alias("lost_words"), F.collect_list("hash").alias("boilerplate"))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > REPEATED_PERCENT * F.col("n_words"))
    lost = stored(lost, "lost-lines")
    depleted = F.coalesce(F.col("lost_words") > DEPLETED_SHARE * F.col("n_words"), F.lit(False))
    return measures.join(lost, "row", "left").withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & ~depleted)


def cleaned(docs: DataFrame) -> DataFrame:
    """The documents that pass, without their boilerplate lines; same columns, with n_chars recounted if present.

    Rows that repeat another one share its verdict.
    """
    key, text_hash, passed, lines = free_names(docs, "id", "hash", "passed", "lines")
    verdicts = judge(measure(docs)).where(~F.col("kept") | F.col("boilerplate").isNotNull())
    verdicts = verdicts.groupBy(F.col("doc_id").alias(key), F.col("text_hash").alias(text_hash)).agg(F.bool_and("kept").alias(passed), F.first("boilerplate").alias(lines))
    verdicts = stored(verdicts, "verdicts")  # a small table whose size is known spares the texts a shuffle
    same = F.col("doc_id").eqNullSafe(F.col(key)) & (F.xxhash64("text") == F.col(text_hash))
    judged = docs.join(verdicts, same, "left").where(F.coalesce(passed, F.lit(True)))

    names = docs.columns

    def shortened(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            texts = batch.column("text").to_pylist()
            for i, gone in enumerate(batch.column(lines).to_pylist()):
                if gone:
                    texts[i] = "\n".join(line for line in texts[i].split("\n") if _line_hash(line.encode("utf-8")) not in gone)
            columns = [pa.array(texts, f.type) if f.name == "text" else batch.column(f.name) for f in batch.schema if f.name != lines]
            yield pa.RecordBatch.from_arrays(columns, names=names)

    out = map_texts(judged.select(*docs.columns, lines), shortened, docs.schema)
    return out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else out
