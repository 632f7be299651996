"""Packing tokenised documents into fixed-length training sequences.

`token_pieces` turns each document into token ids and cuts only documents that
are longer than a sequence.  `pack` then places every piece into a sequence by
bounded-space online best-fit: each task keeps a fixed number of unfinished
sequences in a bitset keyed by free space, puts the next piece where the least
space would remain, and finishes the fullest one when it needs a new one and
has no room to keep it open.
"""

from __future__ import annotations

import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tollgate.llm.texts import batches, column_bytes, map_texts

SEQUENCE_TOKENS = 2048
OPEN_SEQUENCES = 4096

# Distinct words whose ids a worker keeps at hand; older half is dropped beyond it.
REMEMBERED_WORDS = 500_000


def _is_latin(text: str) -> bool:
    """Whether a text is made of Latin letters that lower-case one to one."""
    return text.isalpha() and max(text) < "\u0180" and "\u0130" not in text


class ByteLetters(dict):
    """Code point -> the characters by which the tokenizer's vocabulary spells its bytes."""

    def __init__(self, splitter):
        super().__init__()
        self.splitter = splitter

    def __missing__(self, point: int) -> str:
        spelt = self[point] = "".join(part for part, _ in self.splitter.pre_tokenize_str(chr(point)))
        return spelt


class WordIds(dict):
    """Word (bytes between white space) -> its token ids as little-endian uint32 bytes.

    The tokenizer drops white space and never merges across it, so a text's ids
    are those of its words in order.
    """

    def __init__(self, tokenizer, remembered: int):
        super().__init__()
        self.tokenizer, self.remembered, self.older = tokenizer, remembered, {}
        self.letters = ByteLetters(tokenizer.pre_tokenizer)
        self.marks = {mark: self.encode(mark) for mark in ".,"}

    def encode(self, word: str) -> bytes:
        return array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()

    def __missing__(self, word: bytes) -> bytes:
        ids = self.older.get(word)
        if ids is None:
            text = word.decode("utf-8")
            if text[-1] in self.marks and _is_latin(text[-2:-1]):
                ids = self[word[:-1]] + self.marks[text[-1]]
            elif _is_latin(text):  # one piece of the tokenizer's own splitting, already in composed form
                ids = array("I", [t.id for t in self.tokenizer.model.tokenize(text.lower().translate(self.letters))]).tobytes()
            else:
                ids = self.encode(text)
        if len(self) >= self.remembered:
            self.older = dict(self)
            self.clear()
        self[word] = ids
        return ids

    def of(self, text: bytes) -> bytes:
        return b"".join(map(self.__getitem__, text.split()))


@lru_cache(maxsize=1)
def word_ids(definition: str, remembered: int) -> WordIds:
    """The worker's remembered words, shared by the tasks that it runs one after another."""
    from tokenizers import Tokenizer

    return WordIds(Tokenizer.from_str(definition), remembered)


def token_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = 0,
    with_ids: bool = True,
    open_sequences: int = 0,
    remembered_words: int = REMEMBERED_WORDS,
) -> DataFrame:
    """One row per piece of each document: doc_id, piece, start, length, ids_crc32 and, if asked for, ids.

    A document's ids are those of its whole text followed by `end_id`; NULL and
    empty texts hold only `end_id`.  Pieces are `capacity` ids long, the last
    one may be shorter.  Repeated rows give repeated pieces.  `tokenizer_file`
    is read on the driver and sent to the tasks.  With `open_sequences`, the
    same tasks also pack the pieces, as `pack` does.  Fewer `remembered_words`
    save memory and take more time; the result is the same.
    """
    with open(tokenizer_file, encoding="utf-8") as fh:
        definition = docs.sparkSession.sparkContext.broadcast(fh.read())
    end = array("I", [end_id]).tobytes()
    piece_bytes = 4 * capacity

    def pieces(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_ids(definition.value, remembered_words)
        for batch in batches(rows, 1000):
            out: list[tuple] = []
            for key, text in zip(batch.column("doc_id").to_pylist(), column_bytes(batch, "text"), strict=True):
                ids = words.of(text or b"") + end
                for k, at in enumerate(range(0, len(ids), piece_bytes)):
                    out.append((key, k, k * capacity, ids[at : at + piece_bytes]))
            keys, numbers, starts, parts = zip(*out, strict=True)
            ends = np.cumsum([0] + [len(p) // 4 for p in parts])
            columns = [
                pa.array(keys, batch.column("doc_id").type),
                pa.array(numbers, pa.int32()),
                pa.array(starts, pa.int64()),
                pa.array(np.diff(ends), pa.int64()),
                pa.array([zlib.crc32(p) for p in parts], pa.int64()),
            ]
            if with_ids:
                values = pa.array(np.frombuffer(b"".join(parts), dtype="<i4"), pa.int32())
                columns.append(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values))
            yield pa.RecordBatch.from_arrays(columns, names=fields.names)

    fields = T.StructType(
        [
            T.StructField("doc_id", docs.schema["doc_id"].dataType),
            T.StructField("piece", T.IntegerType()),
            T.StructField("start", T.LongType()),
            T.StructField("length", T.LongType()),
            T.StructField("ids_crc32", T.LongType()),
        ]
        + [T.StructField("ids", T.ArrayType(T.IntegerType()))] * with_ids
    )
    if open_sequences:
        return map_texts(docs.select("doc_id", "text"), lambda rows: placed(pieces(rows), capacity, open_sequences), T.StructType([*fields, *PLACE]))
    return map_texts(docs.select("doc_id", "text"), pieces, fields)


class OpenSequences:
    """At most `limit` unfinished sequences; bit f of `spaces` is set while one has f places free."""

    def __init__(self, capacity: int, limit: int):
        self.capacity, self.limit = capacity, limit
        self.spaces, self.count, self.started = 0, 0, 0
        self.by_space: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _take(self, at_least: int) -> tuple[int, int]:
        fits = self.spaces >> at_least
        space = at_least + (fits & -fits).bit_length() - 1
        number = self.by_space[space].pop()
        if not self.by_space[space]:
            self.spaces ^= 1 << space
        self.count -= 1
        return number, space

    def place(self, length: int) -> tuple[int, int]:
        """The sequence that takes a piece of this length, and the piece's offset there."""
        if self.spaces >> length:
            number, space = self._take(length)
        else:
            if self.count >= self.limit and length < self.capacity:
                self._take(0)  # the fullest is finished as it is
            number, space = self.started, self.capacity
            self.started += 1
        left = space - length
        if left:
            self.by_space[left].append(number)
            self.spaces |= 1 << left
            self.count += 1
        return number, self.capacity - space


PLACE = [T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())]


def placed(rows: Iterator[pa.RecordBatch], capacity: int, open_sequences: int) -> Iterator[pa.RecordBatch]:
    """Places the pieces of one task, in their order."""
    first = TaskContext.get().partitionId() << 33
    sequences = OpenSequences(capacity, open_sequences)
    for batch in rows:
        places = [sequences.place(n) for n in batch.column("length").to_pylist()]
        numbers, offsets = np.array(places, dtype=np.int64).reshape(-1, 2).T
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array(numbers + first), pa.array(np.ascontiguousarray(offsets))],
            names=[*batch.schema.names, "sequence_id", "offset"],
        )


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, open_sequences: int = OPEN_SEQUENCES) -> DataFrame:
    """Adds sequence_id and offset to rows with a `length` of 1 to `capacity`; all other columns pass through.

    Each task packs the rows of its own partition, and no sequence spans two
    tasks.  Columns already called sequence_id or offset are replaced.
    """
    pieces = pieces.drop("sequence_id", "offset")
    return pieces.mapInArrow(lambda rows: placed(rows, capacity, open_sequences), T.StructType([*pieces.schema.fields, *PLACE]))


def mixed(pieces: DataFrame) -> DataFrame:
    """Pieces dealt evenly and in a repeatable order, so that each task sees all lengths."""
    key = F.xxhash64("doc_id", "piece", "ids_crc32")
    return pieces.repartition(key).sortWithinPartitions(key)
