"""Jobs that replace days of the flat log table: erasure, repair, and recovery from runs that died."""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid
from collections import Counter

import pytest
from helpers import envelope, message, write_raw
from pyspark.sql import functions as F

from tollgate.plans import erasure, maintenance, repair, replacement
from tollgate.plans.ingest import ingest_flat, parsed_events

DAYS = [20240301, 20240302, 20240303]
PERSON, APP = "123456789", "App-Client-0001"  # made-up client ids


class Flat:
    """A flat table over three landing days, one file per day and client."""

    def __init__(self, spark):
        self.spark = spark
        self.base = tempfile.mkdtemp(prefix="landing-")
        self.root = f"{self.base}/landing"
        self.path = tempfile.mkdtemp(prefix="flat-")
        self.table = f"t_{uuid.uuid4().hex[:10]}"
        for day in DAYS:
            clients = [APP, "app-client-0002", None, "-"] + ([PERSON, PERSON, f" {PERSON}"] if day != DAYS[2] else [])
            for i, client in enumerate(clients):
                requests = [message(authorizer__identity__client_id=client, transaction__response__status=str(200 + k), repository_name=f"r{i}") for k in range(3)]
                write_raw(f"{self.root}/2024/03/{day % 100:02d}/10/file-{i}", [envelope(requests)])
        self.ingest(DAYS)

    def ingest(self, days):
        ingest_flat(self.spark, self.root, self.table, self.path, days, self.base)

    def rows(self) -> Counter:
        return Counter(map(tuple, self.spark.read.parquet(self.path).collect()))

    def clients(self) -> Counter:
        return Counter(r[0] for r in self.spark.read.parquet(self.path).select(erasure.CLIENT).collect())

    def files(self, day) -> list[str]:
        return sorted(os.listdir(f"{self.path}/ano_mes_dia={day}"))


@pytest.fixture
def flat(spark):
    return Flat(spark)


def test_erased_clients_stay_out(spark, flat):
    before, untouched = flat.clients(), flat.files(DAYS[2])
    assert before[PERSON] == 12
    assert erasure.erase_clients(spark, flat.table, flat.path, [PERSON, None]) == DAYS[:2]
    assert flat.clients() == before - Counter({PERSON: 12})  # the id with a space in front is another one
    assert flat.files(DAYS[2]) == untouched
    files = flat.files(DAYS[0])
    assert erasure.erase_clients(spark, flat.table, flat.path, [PERSON]) == [] and flat.files(DAYS[0]) == files
    flat.ingest(DAYS)
    assert flat.clients() == before - Counter({PERSON: 12})
    assert erasure.erase_clients(spark, flat.table, flat.path, [APP.upper()]) == DAYS  # letters of any case
    assert set(flat.clients()) == set(before) - {PERSON, APP}
    assert spark.table(flat.table).count() == sum(flat.clients().values())
    erasure.erase_clients(spark, flat.table, flat.path, ["app-client-0002", "-", f" {PERSON}"])
    assert set(flat.clients()) == {None}


def test_an_erasure_that_died_is_completed_by_the_next(spark, flat, monkeypatch):
    with monkeypatch.context() as patch:
        patch.setattr(erasure, "replace_days", lambda *a, **k: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError):
            erasure.erase_clients(spark, flat.table, flat.path, [PERSON])
    assert flat.clients()[PERSON] == 12
    assert erasure.erase_clients(spark, flat.table, flat.path, []) == DAYS[:2]
    assert flat.clients()[PERSON] == 0


@pytest.mark.parametrize("after", ["removal", "copy", "nothing"])
def test_a_compaction_that_dies_loses_no_day(spark, flat, monkeypatch, after):
    before = flat.rows()

    def dies(spark, rows, table, table_path, days, key, **options):
        if after == "removal":  # the old day is gone and the new one isn't there yet
            shutil.rmtree(f"{table_path}/ano_mes_dia={days[0]}")
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(replacement, "_write", dies)
        with pytest.raises(RuntimeError):
            maintenance.compact_partitions(spark, flat.table, flat.path, DAYS[:1])
    if after == "nothing":  # the copy itself was cut short
        for copy in os.listdir(f"{flat.path}/{replacement.COPIES}"):
            os.remove(f"{flat.path}/{replacement.COPIES}/{copy}/_SUCCESS")
    assert replacement.finish_replacements(spark, flat.table, flat.path) == ([] if after == "nothing" else DAYS[:1])
    assert flat.rows() == before
    assert replacement.finish_replacements(spark, flat.table, flat.path) == []
    assert spark.table(flat.table).count() == before.total()
    with pytest.warns(UserWarning, match="may hold erased rows"):
        erasure.erase_clients(spark, flat.table, flat.path, [PERSON])


def test_damaged_days_are_found_and_rebuilt(spark, flat):
    before = flat.rows()
    rows = spark.read.parquet(flat.path)
    day = rows.where(F.col("ano_mes_dia") == DAYS[0]).checkpoint()
    twice = day.where("nom_rpst_api_gtwy = 'r0'").limit(1)  # one row in place of another
    other = day.where("nom_rpst_api_gtwy = 'r1'")
    changed = day.where("nom_rpst_api_gtwy != 'r1'").unionAll(other.limit(2)).unionAll(twice)
    replacement.replace_days(spark, changed, flat.table, flat.path, DAYS[:1])
    shutil.rmtree(f"{flat.path}/ano_mes_dia={DAYS[1]}")
    sound = flat.files(DAYS[2])
    found = repair.repair_flat_table(spark, flat.root, flat.table, flat.path, flat.base).orderBy("ano_mes_dia").collect()
    assert [tuple(r) for r in found] == [(DAYS[0], 21, 21, True, 21), (DAYS[1], 21, 0, True, 21), (DAYS[2], 12, 12, False, 12)]
    assert flat.rows() == before and flat.files(DAYS[2]) == sound
    assert repair.repair_flat_table(spark, flat.root, flat.table, flat.path, flat.base).where("repaired").count() == 0
    erasure.erase_clients(spark, flat.table, flat.path, [PERSON])
    assert repair.repair_flat_table(spark, flat.root, flat.table, flat.path, flat.base).where("repaired").count() == 0


def test_landing_files_get_parquet_files_of_their_own(spark):
    """Without rebalancing; a task takes one file of each day, so there are no more tasks than files in a day."""
    flat = Flat(spark)
    rows = flat.rows()
    write_raw(f"{flat.root}/2024/03/02/11/empty", [], compress=True)
    own = tempfile.mkdtemp(prefix="flat-apart-")
    ingest_flat(spark, flat.root, f"t_{uuid.uuid4().hex[:10]}", own, DAYS, flat.base, rebalance=False)
    assert {r[0]: r[1] for r in maintenance.files_per_day(spark, own).collect()} == {DAYS[0]: 7, DAYS[1]: 7, DAYS[2]: 4}
    assert Counter(map(tuple, spark.read.parquet(own).collect())) == rows
    assert parsed_events(spark, flat.root, DAYS, flat.base, apart=True).rdd.getNumPartitions() == 8
    no_days = tempfile.mkdtemp(prefix="flat-apart-")
    assert ingest_flat(spark, flat.root, f"t_{uuid.uuid4().hex[:10]}", no_days, [20240401], flat.base, rebalance=False).count() == 0


def test_compaction_copies_days_as_few_files(spark, monkeypatch):
    """The copy that guards the rows is merged already, not one small file per task and day."""
    flat = Flat(spark)
    own = tempfile.mkdtemp(prefix="flat-apart-")
    ingest_flat(spark, flat.root, f"t_{uuid.uuid4().hex[:10]}", own, DAYS, flat.base, rebalance=False)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")  # small files are read by tasks of their own
    copied, write = [], replacement._write
    monkeypatch.setattr(replacement, "_write", lambda spark, rows, *args, **options: (copied.extend(rows.inputFiles()), write(spark, rows, *args, **options)))
    try:
        rows = maintenance.compact_partitions(spark, "", own, DAYS)
        assert Counter(map(tuple, rows.collect())) == flat.rows()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(copied) == len(DAYS)
    assert [r["files"] for r in maintenance.files_per_day(spark, own).collect()] == [1, 1, 1]
