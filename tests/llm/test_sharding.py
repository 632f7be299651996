import math
import os
import struct
import zlib
from collections import Counter

import xxhash
from pyspark.sql import functions as F
from tollgate.llm import jobs, sharding


def test_a_new_shard_takes_rows_only_into_itself_and_shares_follow_weights(spark):
    keys = spark.range(20_000).select(F.col("id").alias("key"))
    rows = keys.select("key", sharding.rendezvous_shard("key", [1, 1, 2]).alias("a"), sharding.rendezvous_shard("key", [1, 1, 2, 1]).alias("b")).collect()
    assert all(r["a"] == r["b"] or r["b"] == 3 for r in rows)
    counts = Counter(r["a"] for r in rows)
    assert abs(counts[2] / 20_000 - 0.5) < 0.02 and abs(counts[0] / 20_000 - 0.25) < 0.02


def test_slots_have_no_gaps_even_with_null_and_repeated_keys(spark):
    rows = spark.createDataFrame([(None,), (None,), (7,), (7,), *((i,) for i in range(500))], "key long").repartition(7)
    placed = sharding.with_slots(rows.select("key", sharding.rendezvous_shard("key", [1] * 3).alias("shard"))).collect()
    assert len(placed) == 504
    for shard in range(3):
        slots = sorted(r["slot"] for r in placed if r["shard"] == shard)
        assert slots == list(range(len(slots)))
    assert len({r["shard"] for r in placed if r["key"] is None}) == 1
    assert sharding.with_slots(rows.limit(0).withColumn("shard", F.lit(0))).count() == 0


def test_shards_are_written_to_folders_of_their_own(spark, tmp_path):
    sharding.write_shards(spark.range(100).select("id", sharding.rendezvous_shard("id", [1] * 4).alias("shard")), str(tmp_path / "out"))
    assert spark.read.parquet(str(tmp_path / "out")).groupBy("shard").count().agg(F.sum("count")).first()[0] == 100


def test_whole_table(spark, tables):
    found = jobs.sharded_documents(spark, tables)
    assert found.where("grown_shard != shard and grown_shard != 16").count() == 0
    assert found.where("size = 1 and text_crc32 != 0").count() == 0
    assert found.groupBy("shard").agg((F.count("*") != F.max("slot") + 1).alias("gap"), (F.countDistinct("slot") != F.count("*")).alias("twice")).where("gap or twice").count() == 0


def drawn_shard(key, weights):
    """The shard with the smallest draw, each draw computed from the key's text by itself."""
    base = xxhash.xxh64_intdigest(str(key).encode(), seed=42)
    draws = []
    for shard, weight in enumerate(weights):
        own = xxhash.xxh64_intdigest(struct.pack("<i", shard), seed=xxhash.xxh64_intdigest(struct.pack("<Q", base), seed=42))
        draws.append((-math.log(((own >> 11) + 0.5) / 2**53) / weight, shard))
    return min(draws)[1]


def test_whole_tables_agree_with_drawing_shard_by_shard(spark, tables):
    docs = {r["doc_id"]: (r["text"] or "").encode() for r in spark.read.parquet(os.path.join(tables, "documents.parquet")).select("doc_id", "text").collect()}
    found = jobs.sharded_documents(spark, tables).collect()
    assert sorted(r["doc_id"] for r in found) == sorted(docs)
    for r in found:
        text = docs[r["doc_id"]]
        assert (r["size"], r["text_crc32"], r["shard"], r["grown_shard"]) == (len(text) + 1, zlib.crc32(text), drawn_shard(r["doc_id"], [1] * 16), drawn_shard(r["doc_id"], [1] * 17))
    for shard in range(16):
        slots = sorted(r["slot"] for r in found if r["shard"] == shard)
        assert slots == list(range(len(slots)))
