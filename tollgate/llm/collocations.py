"""Phrase collocations, mined with stripes.

A stripe belongs to a prefix of one or two words and counts the words that
follow it.  The end of a piece of text counts as a word, so a stripe's counts
add up to how often its prefix occurs.  Tasks build stripes for their own texts
and merge those of equal prefixes element by element.  Merged stripes hold all
that the scores need: the frequent extensions of a prefix, its total, and the
largest extension that may replace it.

A three-word phrase can only be frequent if both word pairs in it are.  The
second pass over the texts looks the pairs up in a bit table of fixed size.  A
table too small for the corpus lets more rare phrases through to the merge,
where they are dropped; results stay the same.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tollgate.llm.groups import stored
from tollgate.llm.texts import WordHashes, batches, column_bytes, map_texts

MIN_COUNT = 10
PER_LANGUAGE = 2000
SUBSUMED_PERCENT = 50
UNKNOWN = "und"

# Stripes are dealt to this many parts by the following word, so that very common prefixes spread over many tasks.
PARTS = 16

# Words that a task counts together before it hands its stripes on.
HELD_WORDS = 1 << 21

PAIR_BITS = 1 << 26

# Punctuation and line breaks that end a piece; a full stop then stands for all of them.
_PIECES = bytes(46 if chr(b) in ".,;:!?\n\v\f\r" else b for b in range(256))
_END = b"."

STRIPE = "lang string, first long, prefix long, part int, spelling string, next array<long>, counts array<long>"


def pieces_of(text: bytes | None) -> list[bytes]:
    """Lower-cased words with a full stop after each piece of text."""
    return ((text or b"").lower().translate(_PIECES).replace(b".", b" . ") + b" .").split()


def pair_places(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """The places of word pairs (as hashes) in the bit table."""
    mixed = (first.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) ^ second.view(np.uint64)
    mixed *= np.uint64(0xD6E8FEB86659FD93)
    return (mixed >> np.uint64(32)).astype(np.int64) % PAIR_BITS


def _runs(*columns: np.ndarray) -> np.ndarray:
    """Where the rows of sorted columns differ from the row before, the first row included."""
    if not len(columns[0]):
        return np.zeros(0, dtype=np.int64)
    new = np.ones(len(columns[0]), dtype=bool)
    new[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
    return np.flatnonzero(new)


def _lists(values: np.ndarray, starts: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.append(starts, len(values)), pa.int32()), pa.array(values, pa.int64()))


def local_stripes(lang: str, tokens: np.ndarray, words: set[bytes], hashes: WordHashes, pairs: np.ndarray | None) -> pa.RecordBatch:
    """Stripes over a run of word hashes: of single words, or of the pairs in a bit table."""
    terms, codes = np.unique(tokens, return_inverse=True)
    inside, size = tokens != hashes[_END], len(terms)
    if pairs is None:
        at = np.flatnonzero(inside)  # never the last word, since every text ends with the end of a piece
        owner = codes[at]
    else:
        at = np.flatnonzero(inside[:-2] & inside[1:-1] & inside[2:])
        at = at[pairs[pair_places(tokens[at], tokens[at + 1])]]
        at = at[pairs[pair_places(tokens[at + 1], tokens[at + 2])]]
        known, owner = np.unique(codes[at] * size + codes[at + 1], return_inverse=True)
        at = at + 1
    found, counts = np.unique(owner * size + codes[at + 1], return_counts=True)
    owner, following = found // size, terms[found % size]
    part = following % np.uint64(PARTS)
    order = np.lexsort((part, owner))
    owner, part, following, counts = owner[order], part[order], following[order], counts[order]
    starts = _runs(owner, part)
    if pairs is None:
        spelled = dict(zip(hashes.of(list(words)).tolist(), words, strict=True))
        first, prefix = np.zeros(len(starts), dtype=np.uint64), terms[owner[starts]]
        spelling = pa.array([spelled[h] for h in prefix.tolist()], pa.binary()).cast(pa.string())
    else:
        first, prefix = terms[known[owner[starts]] // size], terms[known[owner[starts]] % size]
        spelling = pa.nulls(len(starts), pa.string())
    columns = [pa.array([lang] * len(starts), pa.string()), *(pa.array(v.view(np.int64)) for v in (first, prefix)), pa.array(part[starts].astype(np.int32)), spelling]
    return pa.RecordBatch.from_arrays([*columns, _lists(following.view(np.int64), starts), _lists(counts, starts)], names=["lang", "first", "prefix", "part", "spelling", "next", "counts"])


def merge_stripes(stripes: pa.RecordBatch) -> pa.RecordBatch:
    """Adds up neighbouring stripes of one language, prefix and part, element by element."""
    lang = stripes.column("lang").dictionary_encode().indices.to_numpy()
    starts = _runs(lang, *(stripes.column(n).to_numpy() for n in ("first", "prefix", "part")))
    group = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, stripes.num_rows)))
    owner = np.repeat(group, pc.list_value_length(stripes.column("next")).to_numpy())
    following, counts = (stripes.column(n).flatten().to_numpy() for n in ("next", "counts"))
    order = np.lexsort((following, owner))
    owner, following, counts = owner[order], following[order], counts[order]
    runs = _runs(owner, following)
    sums = np.add.reduceat(counts, runs) if len(runs) else counts
    offsets = np.searchsorted(owner[runs], np.arange(len(starts)))
    kept = [stripes.column(n).take(pa.array(starts)) for n in ("lang", "first", "prefix", "part", "spelling")]
    return pa.RecordBatch.from_arrays([*kept, _lists(following[runs], offsets), _lists(sums, offsets)], names=stripes.schema.names)


def stripes(docs: DataFrame, pairs: np.ndarray | None = None, min_count: int = MIN_COUNT) -> DataFrame:
    """Merged stripes of `docs` (text, lang), of single words or of the word pairs in a bit table.

    Returns lang, first (0 for single words), prefix, spelling, total, and the
    following words `next` with `counts` of at least `min_count`.  Prefixes are
    word hashes.  A prefix has a row for each part of its stripe.
    """
    shared = docs.sparkSession.sparkContext.broadcast(pairs)

    def built(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, table = WordHashes(), shared.value
        held: dict[str, tuple[list[np.ndarray], set[bytes]]] = {}
        size = 0
        for batch in batches(rows, 500):
            for lang, text in zip(batch.column("lang").to_pylist(), column_bytes(batch, "text"), strict=True):
                words = pieces_of(text)
                tokens, known = held.setdefault(lang, ([], set()))
                tokens.append(hashes.of(words))
                if table is None:
                    known.update(words)
                size += len(words)
                if size >= HELD_WORDS:
                    yield from (local_stripes(name, np.concatenate(t), k, hashes, table) for name, (t, k) in held.items())
                    held, size = {}, 0
        yield from (local_stripes(name, np.concatenate(t), k, hashes, table) for name, (t, k) in held.items())

    def merged(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end = np.uint64(WordHashes()[_END]).view(np.int64)
        held = None
        for batch in rows:
            table = pa.Table.from_batches([batch] if held is None else [held, batch]).combine_chunks()
            whole = merge_stripes(table.to_batches()[0]) if table.num_rows else batch
            # the last stripe may go on in the next batch
            yield finished(whole.slice(0, max(0, whole.num_rows - 1)), end)
            held = whole.slice(max(0, whole.num_rows - 1))
        if held is not None:
            yield finished(held, end)

    def finished(whole: pa.RecordBatch, end: np.int64) -> pa.RecordBatch:
        sizes = pc.list_value_length(whole.column("next")).to_numpy()
        owner = np.repeat(np.arange(whole.num_rows), sizes)
        following, counts = (whole.column(n).flatten().to_numpy() for n in ("next", "counts"))
        totals = np.add.reduceat(counts, np.cumsum(sizes) - sizes) if len(sizes) else counts  # no stripe is empty
        often = (counts >= min_count) & (following != end)
        starts = np.searchsorted(owner[often], np.arange(whole.num_rows))
        own = [whole.column(n) for n in ("lang", "first", "prefix", "spelling")]
        return pa.RecordBatch.from_arrays([*own, pa.array(totals, pa.int64()), _lists(following[often], starts), _lists(counts[often], starts)], names=["lang", "first", "prefix", "spelling", "total", "next", "counts"])

    key = ["lang", "first", "prefix", "part"]
    local = map_texts(docs.select(F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), "text"), built, STRIPE)
    together = local.repartition(*key).sortWithinPartitions(*key).mapInArrow(merged, "lang string, first long, prefix long, spelling string, total long, next array<long>, counts array<long>")
    return stored(together, "stripes")


def extensions(merged: DataFrame) -> DataFrame:
    """(lang, first, prefix, next, a) of every frequent extension."""
    return merged.select("lang", "first", "prefix", F.explode(F.arrays_zip("next", "counts")).alias("e")).select("lang", "first", "prefix", "e.next", F.col("e.counts").alias("a"))


def pair_table(pairs: DataFrame) -> np.ndarray:
    """A bit for each word pair (prefix, next); its size doesn't depend on the number of pairs."""

    def placed(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            at = np.unique(pair_places(batch.column("prefix").to_numpy(), batch.column("next").to_numpy()))
            yield pa.RecordBatch.from_arrays([pa.array(at >> 6), pa.array(np.left_shift(np.int64(1), at & 63))], names=["word", "bits"])

    words = pairs.select("prefix", "next").mapInArrow(placed, "word long, bits long").groupBy("word").agg(F.bit_or("bits").alias("bits"))
    table = np.zeros(PAIR_BITS >> 6, dtype=np.int64)
    found = words.toArrow()
    table[found.column("word").to_numpy()] = found.column("bits").to_numpy()
    return np.unpackbits(table.view(np.uint8), bitorder="little").view(bool)


def _score(a: str, left: str, right: str) -> Column:
    """floor(1000000 * a * a / (left * right)) in exact arithmetic, for counts below 10^15."""
    exact = lambda name: f"cast({name} as decimal(15,0))"
    return F.expr(f"(1000000 * ({exact(a)} * {exact(a)})) div ({exact(left)} * {exact(right)})")


def collocations(docs: DataFrame, min_count: int = MIN_COUNT, per_language: int = PER_LANGUAGE) -> DataFrame:
    """The strongest phrases of two or three words of each language, for documents with text and lang.

    Phrases lie within pieces of text between punctuation and line breaks, and
    occur at least `min_count` times.  Returns lang (`und` for NULL), rank,
    phrase, a (its count), l and r (those of the two parts at its weakest cut),
    n (all words of the language) and score, 1000000 * a * a / (l * r).  A pair
    is dropped if one longer frequent phrase around it makes up at least half of
    its occurrences.  Ties go to more frequent phrases, then to the alphabet.
    NULL and empty texts have no words, and repeated rows count again.
    """
    singles = stripes(docs, None, min_count)
    pairs = stored(extensions(singles).select("lang", "prefix", "next", "a"), "word-pairs")
    triples = stored(extensions(stripes(docs, pair_table(pairs), min_count)), "word-triples")

    totals = singles.groupBy("lang", "prefix").agg(F.sum("total").alias("total"), F.first("spelling").alias("spelling"))
    corpus = singles.groupBy("lang").agg(F.sum("total").alias("n"))
    words = stored(totals.where(F.col("total") >= min_count), "frequent-words")
    word = lambda name: words.select("lang", F.col("prefix").alias(name), F.col("total").alias(f"{name}_n"), F.col("spelling").alias(f"{name}_text"))
    pair = lambda one, other: pairs.select("lang", F.col("prefix").alias(one), F.col("next").alias(other), F.col("a").alias(f"{one}{other}_n"))

    # the largest phrase that goes on after a pair, or that starts a word earlier
    longer = triples.select("lang", F.explode(F.array(F.struct(F.col("first").alias("x"), F.col("prefix").alias("y"), "a"), F.struct(F.col("prefix").alias("x"), F.col("next").alias("y"), "a"))).alias("e"))
    longer = longer.groupBy("lang", "e.x", "e.y").agg(F.max("e.a").alias("longest"))
    two = pairs.select("lang", F.col("prefix").alias("x"), F.col("next").alias("y"), "a").join(longer, ["lang", "x", "y"], "left")
    two = two.where(100 * F.coalesce("longest", F.lit(0)) < SUBSUMED_PERCENT * F.col("a")).join(word("x"), ["lang", "x"]).join(word("y"), ["lang", "y"])
    two = two.select("lang", F.concat_ws(" ", "x_text", "y_text").alias("phrase"), "a", F.col("x_n").alias("l"), F.col("y_n").alias("r"), _score("a", "x_n", "y_n").alias("score"))

    three = triples.select("lang", F.col("first").alias("x"), F.col("prefix").alias("y"), F.col("next").alias("z"), "a")
    three = three.join(pair("x", "y"), ["lang", "x", "y"]).join(pair("y", "z"), ["lang", "y", "z"])
    for name in "xyz":
        three = three.join(word(name), ["lang", name])
    cuts = [F.struct(_score("a", left, right).alias("score"), F.lit(k).alias("k"), F.col(left).alias("l"), F.col(right).alias("r")) for k, (left, right) in enumerate((("x_n", "yz_n"), ("xy_n", "z_n")))]
    three = three.select("lang", F.concat_ws(" ", "x_text", "y_text", "z_text").alias("phrase"), "a", F.least(*cuts).alias("cut")).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")

    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = two.unionByName(three).withColumn("rank", F.row_number().over(best).cast("long")).where(F.col("rank") <= per_language)
    return ranked.join(F.broadcast(corpus), "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
