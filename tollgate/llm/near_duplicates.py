"""Near-duplicate documents through an LSH forest.

Each document's set of word shingles gets a min-hash signature, and the forest
keeps several sorted orders of those signatures, each over other positions.  In
a sorted order the documents with the longest common prefix are neighbours, so
the depth at which two documents meet adapts to how crowded their region is.
Neighbours whose sketches look alike become candidates, and a candidate pair is
a link only after its full shingle sets have been compared.

Documents with equal sets are one class from the start.  The forest is read
twice.  First each class is compared in full with the most alike of its close
neighbours in every tree, which joins most of a large group with few pairs.
The second reading looks further along each order, but lists only pairs that lie
across two groups.

A text may have more near copies than the second reading reaches, and these may
resemble nothing else.  So in regions (the classes with a common prefix in some
tree) that are larger and hold several groups, the best connected classes are
compared with everything that is still apart from them, in rounds until one adds
no link.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tollgate.llm.groups import SALTS, linked_groups, look_up, stored
from tollgate.llm.texts import WordHashes, batches, column_bytes, map_texts, shingle_set
from tollgate.session import scratch_dir

SIMILAR_PERCENT = 75
TREES = 16
DEPTH = 8
LEAST_COMMON_PREFIX = 2

# How many places before and after a class the two readings of the forest look.
CLOSE = 8
FAR = 16

# Sketches of pairs at the limit agree on 0.8125 of their places on average, with a standard deviation of 0.034.
SKETCH_AGREEMENT = 0.66

# A region's classes are dealt to this many parts, and the best connected class of each part is compared with the region in a round.
PARTS = 4

_VALUES = TREES * DEPTH
_draw = np.random.default_rng(20240301)
_FACTORS = _draw.integers(0, 1 << 32, _VALUES, dtype=np.uint32) | np.uint32(1)
_SHIFTS = _draw.integers(0, 1 << 32, _VALUES, dtype=np.uint32)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest of each of the hash functions over a set of shingle hashes."""
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(_VALUES, 0xFFFFFFFF, dtype=np.uint32)
    for start in range(0, len(values), 512):
        hashed = values[start : start + 512, None] * _FACTORS
        hashed += _SHIFTS
        np.minimum(least, hashed.min(axis=0), out=least)
    return least


def sketch(signatures: np.ndarray) -> np.ndarray:
    """Two well-mixed bits of every signature value, as 64-bit words."""
    mixed = signatures * np.uint32(0x9E3779B1)
    bits = np.concatenate([(mixed >> np.uint32(31)) & np.uint32(1), (mixed >> np.uint32(30)) & np.uint32(1)], axis=-1).astype(np.uint8)
    return np.packbits(bits, axis=-1).view(np.uint64)


def agreement(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The share of signature values whose two bits agree; equal values always do, others one time in four."""
    half = a.shape[-1] // 2
    differ = a ^ b
    return 1 - np.bitwise_count(differ[..., :half] | differ[..., half:]).sum(axis=-1) / _VALUES


def shingle_classes(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Stores and returns doc_id, n_shingles, set_id (equal for equal sets; NULL if empty) and signature."""
    fields = T.StructType(
        [
            T.StructField("doc_id", docs.schema["doc_id"].dataType),
            T.StructField("n_shingles", T.LongType()),
            T.StructField("set_id", T.BinaryType()),
            T.StructField("signature", T.BinaryType()),
        ]
    )

    def signed(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import xxhash

        hashes = WordHashes()
        for batch in batches(rows, 1000):
            sets = [shingle_set(text, hashes) for text in column_bytes(batch, "text")]
            columns = [
                batch.column("doc_id"),
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array([xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets], pa.binary()),
                pa.array([signature(s).tobytes() if len(s) else None for s in sets], pa.binary()),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=fields.names)

    path = path or scratch_dir(docs.sparkSession, "signatures")
    map_texts(docs.select("doc_id", "text"), signed, fields).write.mode("append").parquet(path)
    return docs.sparkSession.read.schema(fields).parquet(path)


class Places:
    """A run of neighbouring rows of the forest."""

    def __init__(self, rows: pa.Table):
        self.rows = rows.combine_chunks()
        self.ids, self.components = (self.rows.column(n).combine_chunks() for n in ("id", "component"))
        self.groups = self.components.dictionary_encode().indices.to_numpy()
        prefix = np.frombuffer(b"".join(self.rows.column("key").to_pylist()), dtype=">u4").reshape(-1, DEPTH)[:, :LEAST_COMMON_PREFIX]
        trees = self.rows.column("tree").to_numpy()
        new = np.ones(len(trees), dtype=bool)
        new[1:] = (trees[1:] != trees[:-1]) | (prefix[1:] != prefix[:-1]).any(axis=1)
        self.regions = np.cumsum(new)
        self.marks = np.frombuffer(b"".join(self.rows.column("sketch").to_pylist()), dtype=np.uint64).reshape(len(trees), -1)

    def alike(self, step: int, first: int, last: int) -> tuple[np.ndarray, np.ndarray]:
        """Places from `first` to `last` whose class resembles the one `step` places before in another group, and how much."""
        at = np.arange(max(first, step), last)
        at = at[(self.regions[at] == self.regions[at - step]) & (self.groups[at] != self.groups[at - step])]
        likeness = agreement(self.marks[at], self.marks[at - step])
        near = likeness >= SKETCH_AGREEMENT
        return at[near], likeness[near]

    def pairs(self, one: np.ndarray, other: np.ndarray) -> pa.RecordBatch:
        one, other = pa.array(one), pa.array(other)
        return pa.RecordBatch.from_arrays([self.ids.take(one), self.ids.take(other), self.components.take(one), self.components.take(other)], names=["a", "b", "a_component", "b_component"])

    def closest(self, first: int, last: int, reach: int) -> Iterator[pa.RecordBatch]:
        """Each place with the most alike one before or after it."""
        best, partner = np.zeros(len(self.groups)), np.full(len(self.groups), -1)
        for step in range(1, reach + 1):
            at, likeness = self.alike(step, 0, len(self.groups))
            for own, other in ((at, at - step), (at - step, at)):
                better = likeness > best[own]
                best[own[better]], partner[own[better]] = likeness[better], other[better]
        own = first + np.flatnonzero(partner[first:last] >= 0)
        yield self.pairs(own, partner[own])

    def across(self, first: int, last: int, reach: int) -> Iterator[pa.RecordBatch]:
        """Each place with all alike ones before it."""
        for step in range(1, reach + 1):
            at = np.arange(max(first, step), last)
            if not (self.regions[at] == self.regions[at - step]).any():
                return
            at, _ = self.alike(step, first, last)
            if len(at):
                yield self.pairs(at, at - step)


def candidate_pairs(classes: DataFrame, closest: bool = False) -> DataFrame:
    """Pairs of classes (id, component, signature) in different groups that are neighbours in some tree and have similar sketches.

    Returns a, b and their groups, a_component and b_component, all pairs up to
    FAR places apart, or with `closest` only the most alike one up to CLOSE
    places apart for each class and tree.  Rows are dealt to tasks by ranges of
    the sorted order, so a crowded region is spread over many tasks.  Neighbours
    on two sides of a range limit meet in the other trees.
    """
    reach = CLOSE if closest else FAR
    kind = classes.schema["id"].dataType
    row = T.StructType([T.StructField("tree", T.IntegerType()), T.StructField("key", T.BinaryType()), *(T.StructField(n, kind) for n in ("id", "component")), T.StructField("sketch", T.BinaryType())])

    def planted(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches(rows, 2000):
            values = np.frombuffer(b"".join(batch.column("signature").to_pylist()), dtype=np.uint32).reshape(-1, _VALUES)
            keys = values.astype(">u4").reshape(-1, TREES, DEPTH)
            sketches = pa.array([s.tobytes() for s in sketch(values)], pa.binary())
            for tree in range(TREES):
                order = pa.array([k.tobytes() for k in np.ascontiguousarray(keys[:, tree])], pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(values), tree, dtype=np.int32)), order, batch.column("id"), batch.column("component"), sketches], names=row.names)

    def neighbours(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, done = None, 0  # rows of the batch before, and how many of them are finished
        for batch in rows:
            places = Places(pa.Table.from_batches([batch]) if held is None else pa.concat_tables([held, pa.Table.from_batches([batch])]))
            size = len(places.groups)
            last = max(done, size - reach)  # the rest may have neighbours in the next batch
            yield from (places.closest if closest else places.across)(done, last, reach)
            kept = max(0, last - reach)
            held, done = places.rows.slice(kept), last - kept
        if held is not None:
            places = Places(held)
            yield from (places.closest if closest else places.across)(done, len(places.groups), reach)

    forest = classes.select("id", "component", "signature").mapInArrow(planted, row)
    found = forest.repartitionByRange("tree", "key", "id").sortWithinPartitions("tree", "key", "id").mapInArrow(neighbours, _pair_fields(kind))
    return _ordered(found).distinct()


def _pair_fields(kind: T.DataType) -> T.StructType:
    return T.StructType([T.StructField(n, kind) for n in ("a", "b", "a_component", "b_component")])


def _ordered(pairs: DataFrame) -> DataFrame:
    """The same pairs with the smaller id first."""
    turned = F.col("a") > F.col("b")
    swap = lambda one, other: F.when(turned, F.col(other)).otherwise(F.col(one)).alias(one)
    return pairs.select(swap("a", "b"), swap("b", "a"), swap("a_component", "b_component"), swap("b_component", "a_component"))


def shingle_sets(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Stores and returns the full shingle sets of some documents: id and shingles (sorted 64-bit hashes).

    Rows that repeat a doc_id are all returned; their pairs are merely compared again.
    """
    fields = T.StructType([T.StructField("id", docs.schema["doc_id"].dataType), T.StructField("shingles", T.BinaryType())])

    def sets(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches(rows, 1000):
            own = [shingle_set(text, hashes).tobytes() for text in column_bytes(batch, "text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(own, pa.binary())], names=fields.names)

    wanted = docs.select("doc_id", "text").join(ids.select(F.col("id").alias("doc_id")), "doc_id", "left_semi")
    return stored(map_texts(wanted, sets, fields), "shingle-sets")


def confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Stores and returns the pairs whose full shingle sets are similar enough."""

    def similar(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches(rows, 1000):
            keep = []
            for one, other in zip(batch.column("one").to_pylist(), batch.column("other").to_pylist(), strict=True):
                both = np.concatenate([np.frombuffer(one, dtype=np.uint64), np.frombuffer(other, dtype=np.uint64)])
                both.sort()
                common = int(np.count_nonzero(both[1:] == both[:-1]))
                keep.append(100 * common >= SIMILAR_PERCENT * (len(both) - common))
            yield pa.RecordBatch.from_arrays(batch.columns[:4], names=names).filter(pa.array(keep, pa.bool_()))

    names = ["a", "b", "a_component", "b_component"]
    full = pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("one")), "a")
    full = full.join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("other")), "b").select(*names, "one", "other")
    return stored(full.mapInArrow(similar, _pair_fields(sets.schema["id"].dataType)), "links")


def merged(classes: DataFrame, links: DataFrame) -> DataFrame:
    """The classes (id, component) after their groups have been joined along new links."""
    moved = linked_groups(links.select(F.col("a_component").alias("a"), F.col("b_component").alias("b")))
    moved = look_up(classes, "component", moved.select(F.col("id").alias("component"), F.col("component").alias("_to")))
    return stored(moved.select("id", F.coalesce("_to", "component").alias("component")), "groups")


def crowded_regions(classes: DataFrame) -> DataFrame:
    """(region, salt, id, sketch) of the classes (id, component, signature) in regions that hold several groups and more classes than the forest compares."""

    def placed(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches(rows, 2000):
            values = np.frombuffer(b"".join(batch.column("signature").to_pylist()), dtype=np.uint32).reshape(-1, _VALUES)
            prefixes = np.ascontiguousarray(values.reshape(-1, TREES, DEPTH)[:, :, :LEAST_COMMON_PREFIX]).view(np.int64)
            sketches = pa.array(sketch(values).view(np.int64).tolist(), pa.list_(pa.int64()))
            for tree in range(TREES):
                yield pa.RecordBatch.from_arrays([pa.array(prefixes[:, tree, 0]), batch.column("id"), batch.column("component"), sketches], names=row.names)

    kind = classes.schema["id"].dataType
    row = T.StructType([T.StructField("region", T.LongType()), T.StructField("id", kind), T.StructField("component", kind), T.StructField("sketch", T.ArrayType(T.LongType()))])
    places = classes.select("id", "component", "signature").mapInArrow(placed, row)
    crowded = places.groupBy("region").agg(F.count("*").alias("n"), F.min("component").alias("one"), F.max("component").alias("other")).where((F.col("n") > FAR + 1) & (F.col("one") != F.col("other")))
    return look_up(places, "region", crowded.select("region"), "inner").select("region", F.pmod(F.xxhash64("id"), F.lit(SALTS)).alias("salt"), "id", "sketch")


def hubs(regions: DataFrame, links: DataFrame) -> DataFrame:
    """(region, hub, hub_sketch): the class with the most links in each part of each region."""
    degrees = links.select(F.explode(F.array("a", "b")).alias("id")).groupBy("id").agg(F.count("*").alias("degree"))
    known = regions.join(degrees, "id", "left").withColumn("part", F.pmod(F.xxhash64("id", F.lit(1)), F.lit(PARTS)))
    best = known.groupBy("region", "part").agg(F.max(F.struct(F.coalesce("degree", F.lit(0)).alias("degree"), "id", "sketch")).alias("best"))
    return best.select("region", F.col("best.id").alias("hub"), F.col("best.sketch").alias("hub_sketch"))


def pairs_with_hubs(regions: DataFrame, chosen: DataFrame, groups: DataFrame) -> DataFrame:
    """Pairs of a region's hub and a class of the region in another group, if their sketches are alike."""
    members = regions.join(groups, "id")
    every_salt = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SALTS - 1).cast("long"))).alias("salt")
    centres = chosen.join(groups.select(F.col("id").alias("hub"), F.col("component").alias("hub_component")), "hub").select("*", every_salt)
    differ = [F.get("sketch", F.lit(k)).bitwiseXOR(F.get("hub_sketch", F.lit(k))) for k in range(4)]
    unlike = F.bit_count(differ[0].bitwiseOR(differ[2])) + F.bit_count(differ[1].bitwiseOR(differ[3]))
    near = members.join(centres, ["region", "salt"]).where((F.col("component") != F.col("hub_component")) & (unlike <= (1 - SKETCH_AGREEMENT) * _VALUES))
    return _ordered(near.select(F.col("id").alias("a"), F.col("hub").alias("b"), F.col("component").alias("a_component"), F.col("hub_component").alias("b_component"))).distinct()


def near_duplicates(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, component_id and kept for every document (doc_id, text).

    Documents are linked when their sets of five-word shingles have a Jaccard
    similarity of at least SIMILAR_PERCENT; component_id is the smallest doc_id
    reachable over links, and that document is kept.  NULL, empty and wordless
    texts have no shingles and stay alone.  Rows that repeat a doc_id are
    expected to repeat its text.
    """
    signed = shingle_classes(docs)
    classes = signed.where("set_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("id"), F.first("signature").alias("signature"))
    classes = stored(classes, "shingle-classes")

    pairs = stored(candidate_pairs(classes.withColumn("component", F.col("id")), closest=True), "closest-pairs")
    alike = stored(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct().withColumn("component", F.col("id")), "alike-classes")
    sets = shingle_sets(docs, alike)
    links = confirmed(pairs, sets)
    groups = merged(alike, links)

    # all others resemble nothing
    known = classes.select("id", "signature")
    more = confirmed(stored(candidate_pairs(known.join(groups, "id")), "pairs-across-groups"), sets)
    links, groups = links.unionAll(more), merged(groups, more)

    regions = stored(crowded_regions(known.join(groups, "id")), "regions")
    left = regions  # places whose class hasn't been compared with its region yet
    while not left.isEmpty():
        chosen = stored(hubs(left, links), "hubs")
        more = confirmed(stored(pairs_with_hubs(regions, chosen, groups), "hub-pairs"), sets)
        if more.isEmpty():
            break
        links, groups = links.unionAll(more), merged(groups, more)
        left = left.join(chosen.select("region", F.col("hub").alias("id")), ["region", "id"], "left_anti")

    members = classes.select("set_id", "id").join(groups, "id", "left").select("set_id", F.coalesce("component", "id").alias("component"))
    return signed.join(members, "set_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"), (F.coalesce("component", "doc_id") == F.col("doc_id")).alias("kept")
    )
