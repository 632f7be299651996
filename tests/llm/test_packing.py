import os
import zlib
from collections import defaultdict
from random import Random

import numpy as np
from corpus import ODD_TEXTS, documents, prose
from tokenizers import Tokenizer
from tollgate.llm import packing
from tollgate.llm.jobs import packed_documents, tokenizer_file


def test_pieces_hold_the_tokenizer_s_ids_and_fill_sequences_without_gaps(spark):
    texts = [*ODD_TEXTS, *(prose("es", 40 * i, i) for i in range(40)), "It's 12.5% of, e.g., U.S.A.'s Été́ 中文 x y a\u0085b <|endoftext|> <|ENDOFTEXT|> don't.", "StraßeΣ À."]
    pieces = packing.token_pieces(documents(spark, texts), tokenizer_file(), capacity=256)
    rows = packing.pack(packing.mixed(pieces), capacity=256, open_sequences=5).collect()
    tokenizer = Tokenizer.from_file(tokenizer_file())
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r["doc_id"]].append(r)
        by_sequence[r["sequence_id"]].append(r)
    for i, text in enumerate(texts):
        own = sorted(by_doc[i], key=lambda r: r["piece"])
        ids = [t for r in own for t in r["ids"]]
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        assert [r["start"] for r in own] == list(range(0, len(ids), 256))
        assert all(r["length"] == len(r["ids"]) and r["ids_crc32"] == zlib.crc32(np.array(r["ids"], "<u4").tobytes()) for r in own)
    for own in by_sequence.values():
        own.sort(key=lambda r: r["offset"])
        assert [r["offset"] for r in own] == list(np.cumsum([0] + [r["length"] for r in own])[:-1])
        assert sum(r["length"] for r in own) <= 256


def test_best_fit_takes_the_tightest_place_and_closes_the_fullest(spark):
    open_bins = packing.OpenSequences(10, 2)
    assert [open_bins.place(n) for n in (6, 7, 3, 8, 4, 2)] == [(0, 0), (1, 0), (1, 7), (2, 0), (0, 6), (2, 8)]
    open_bins = packing.OpenSequences(10, 2)
    assert [open_bins.place(n) for n in (6, 7, 8, 3, 2)] == [(0, 0), (1, 0), (2, 0), (0, 6), (2, 8)]  # 1 was closed with 3 free


def test_sequences_are_nearly_full():
    draw = Random(1)
    lengths = [draw.randint(1, 2048) for _ in range(20_000)]
    bins = packing.OpenSequences(2048, packing.OPEN_SEQUENCES)
    for n in lengths:
        bins.place(n)
    assert bins.started <= 1.03 * sum(lengths) / 2048


def test_empty_input_packs_to_nothing(spark):
    assert packing.pack(packing.token_pieces(documents(spark, ["x"]).limit(0), tokenizer_file())).count() == 0


def test_whole_tables(spark, tables):
    docs = spark.read.parquet(os.path.join(tables, "documents.parquet")).select("doc_id", "text").collect()
    tokenizer = Tokenizer.from_file(tokenizer_file())
    ids = {r["doc_id"]: tokenizer.encode(r["text"] or "", add_special_tokens=False).ids + [0] for r in docs}
    wanted = {(d, k, at, len(part), zlib.crc32(np.array(part, "<u4").tobytes())) for d, own in ids.items() for k, at in enumerate(range(0, len(own), 2048)) for part in [own[at : at + 2048]]}
    rows = packed_documents(spark, tables).collect()
    assert {tuple(r[n] for n in ("doc_id", "piece", "start", "length", "ids_crc32")) for r in rows} == wanted and len(rows) == len(wanted)
    places = defaultdict(list)
    for r in rows:
        places[r["sequence_id"]].append((r["offset"], r["length"]))
    for own in places.values():
        own.sort()
        assert [at for at, _ in own] == [sum(n for _, n in own[:k]) for k in range(len(own))] and sum(n for _, n in own) <= 2048
