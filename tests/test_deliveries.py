"""Overlapping deliveries of log files: every row is stored once, whatever the order."""

import itertools

import pytest

from wattframe.sources import deliveries
from wattframe.sources.meter_log import RAW_SCHEMA

TEXT = ("1.5",) * 7


def _file(seq, *days, power="1.5"):
    """Made-up readings of one meter; 31/11 is no date."""
    return [(seq % 2, day, "10:00:00", power, *TEXT[1:], "r", seq) for day in days]


FILES = {1: _file(1, "7/3/2024", "7/3/2024", "31/11/2024"), 2: _file(2, "8/3/2024", "7/3/2024"), 3: _file(3, "31/11/2024")}


def _deliver(spark, table, *files):
    deliveries.ingest(spark, spark.createDataFrame([r for f in files for r in FILES[f]], RAW_SCHEMA), table)


@pytest.mark.parametrize("order", [*itertools.permutations([(1, 2), (1, 2, 3), (1, 3)], 3)][::2])
def test_overlapping_deliveries_store_each_row_once(spark, tmp_path, order):
    table = str(tmp_path / "log")
    for files in order:
        _deliver(spark, table, *files)
    rows = deliveries.stored_log(spark, table).collect()
    assert sorted((r.file_seq, str(r.read_day)) for r in rows) == [
        (1, "2024-03-07"), (1, "2024-03-07"), (2, "2024-03-07"), (2, "2024-03-08")]
    assert sorted(map(tuple, deliveries.quarantine(spark, table).collect())) == [FILES[1][2], FILES[3][0]]
    lines = {r.file_seq: r[1:5] for r in deliveries.ledger(spark, table).collect()}
    assert lines == {1: (3, 2, 1, 1), 2: (2, 2, 0, 1), 3: (1, 0, 1, 0)}


def test_corrected_file_leaves_nothing_of_the_old_one(spark, tmp_path):
    table = str(tmp_path / "log")
    _deliver(spark, table, 1, 2)
    deliveries.ingest(spark, spark.createDataFrame(_file(1, "9/3/2024", power="?"), RAW_SCHEMA), table)
    rows = deliveries.stored_log(spark, table).where("file_seq = 1").collect()
    assert [(str(r.read_day), r.global_active_power) for r in rows] == [("2024-03-09", None)]
    assert deliveries.quarantine(spark, table).count() == 0
    assert deliveries.replaced_batches(spark, table).count() == 0
    _deliver(spark, table, 1, 2)
    assert deliveries.replaced_batches(spark, table).count() == 2


def test_broken_run_is_not_seen(spark, tmp_path, monkeypatch):
    table = str(tmp_path / "log")
    _deliver(spark, table, 1)
    before = deliveries.stored_log(spark, table).collect()

    def fail(*columns):
        raise RuntimeError("executor lost")  # made up, after the rows are written
    monkeypatch.setattr(deliveries.F, "count_distinct", fail)
    with pytest.raises(RuntimeError):
        _deliver(spark, table, 1, 2)
    monkeypatch.undo()
    assert deliveries.stored_log(spark, table).collect() == before
    _deliver(spark, table, 2)
    assert deliveries.stored_log(spark, table).count() == 4


def test_a_large_part_of_a_delivery_is_written_by_several_tasks(spark, tmp_path):
    days = [(1, f"{d}/1/2024", "00:00:00", *["1.0"] * 7, "North", 1) for d in range(1, 29)]
    raw = spark.createDataFrame(days, RAW_SCHEMA).coalesce(1)
    sizes = [f"spark.sql.adaptive.{name}" for name in ("advisoryPartitionSizeInBytes", "coalescePartitions.minPartitionSize")]
    before = {name: spark.conf.get(name) for name in sizes}
    for name in sizes:
        spark.conf.set(name, "1b")
    try:
        deliveries.ingest(spark, raw, str(tmp_path / "log"))
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert len({f.name.split("-")[1] for f in tmp_path.glob("log/rows/*/*/*.parquet")}) > 1
    assert deliveries.stored_log(spark, str(tmp_path / "log")).count() == 28
