"""Word and shingle hashing shared by the corpus operators.

Texts are handled as UTF-8 bytes inside Arrow-batched tasks: lower-casing and
splitting `bytes` touches ASCII letters and ASCII white space only, which is
what the operators define as a word.  Hashes are 64 bits wide and stable
across Python processes.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

SHINGLE_WORDS = 5

# Words a worker remembers before it starts over; bounds its memory, not the text.
REMEMBERED_WORDS = 200_000

BATCH_LIMITS = {"spark.sql.execution.arrow.maxRecordsPerBatch": 1000, "spark.sql.execution.arrow.maxBytesPerBatch": 8 << 20}

# Writer options for tables whose rows are segments of an index, some megabytes each.  Spark decodes the arrays
# of a whole row group at once, and Parquet would put 100 rows or more into one.
SEGMENT_FILES = {"parquet.block.row.count.limit": 1}

_MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F], dtype=np.uint64)


class WordHashes(dict):
    """word (bytes) -> 64-bit hash, computed on first sight."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def column_bytes(batch: pa.RecordBatch, name: str) -> list[bytes | None]:
    """A string column of an Arrow batch as UTF-8 bytes."""
    column = batch.column(name)
    return column.cast(pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary()).to_pylist()


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """One hash per run of `size` consecutive word hashes, in text order.

    A text of fewer words (but at least one) gives a single hash of all of them.
    """
    if not len(words):
        return words
    size = min(size, len(words))
    n = len(words) - size + 1
    out = np.full(n, size, dtype=np.uint64)
    for k in range(size):
        out += words[k : k + n]
        out *= _MIX[k % len(_MIX)]
        out ^= out >> np.uint64(29)
    return out


def shingle_set(text: bytes | None, hashes: WordHashes, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct hashes of a text's word shingles; empty without words."""
    return np.unique(window_hashes(hashes.of((text or b"").lower().split()), size))


def free_names(rows: DataFrame, *names: str) -> tuple[str, ...]:
    """The names, each with as many underscores in front as it takes to differ from all columns of `rows`."""
    taken = {c.lower() for c in rows.columns}
    out = []
    for name in names:
        while name.lower() in taken:
            name = f"_{name}"
        out.append(name)
    return tuple(out)


@contextmanager
def caller_settings(spark: SparkSession) -> Iterator[None]:
    """Puts the session's limits on Arrow batches back to what they were, after jobs that ran inside."""
    before = {key: spark.conf.get(key, None) for key in BATCH_LIMITS}
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def map_texts(rows: DataFrame, function, fields: StructType | str) -> DataFrame:
    """`mapInArrow` for rows that hold whole texts.

    Lowers the session's limits on Arrow batches where they are higher, since
    each task holds a few batches outside Spark's own memory.  They count when
    the rows are computed, so only the caller knows when to put them back (see
    `caller_settings`).
    """
    conf = rows.sparkSession.conf
    for key, most in BATCH_LIMITS.items():
        now = conf.get(key, None)
        if now is None or not now.isdigit() or not 0 < int(now) <= most:
            conf.set(key, str(most))

    def with_memory_returned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from function(batches)
        pa.default_memory_pool().release_unused()  # workers live on, idle, beside those of other jobs

    return rows.mapInArrow(with_memory_returned, fields)


def batches(rows: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    """The same rows in slices of at most `most`, so that work arrays stay small."""
    for batch in rows:
        for start in range(0, batch.num_rows, most):
            yield batch.slice(start, most)
