"""The table of hourly sums that the stream keeps."""

import datetime as dt

from wattframe.sources.meter_log import RAW_SCHEMA
from wattframe.streaming.hourly_load import power_readings, read_hourly_table, update_table


def test_one_current_row_per_meter_and_hour_also_after_a_failure(spark, tmp_path):
    out = str(tmp_path)

    def change(*rows):
        return spark.createDataFrame([(m, dt.datetime(2024, month, 1, 5), y, n) for m, month, y, n in rows],
                                     "meter_id long, hour timestamp_ntz, y double, n_rows int")

    def table():
        return sorted((r.meter_id, r.hour.month, r.y, r.n_rows) for r in read_hourly_table(spark, out).collect())

    update_table(change((1, 1, 1.0, 1), (2, 1, 2.0, 1), (1, 2, 3.0, 1)), 0, out)
    later = change((1, 1, 1.5, 2), (3, 3, 4.0, 1))
    expected = [(1, 1, 1.5, 2), (1, 2, 3.0, 1), (2, 1, 2.0, 1), (3, 3, 4.0, 1)]
    update_table(later, 1, out)
    assert table() == expected
    # A failure while the month was being replaced, then the same batch again.
    for file in (tmp_path / "hourly" / "month=202401").glob("*.parquet"):
        file.unlink()
    update_table(later, 1, out)
    assert table() == expected
    update_table(change(), 2, out)
    assert table() == expected


def test_readings_are_parsed_once_and_only_usable_ones_stay(spark, tmp_path):
    rest = [None] * 7 + [1]
    rows = [[1, "1/2/2024", "00:30:00", "1.5", *rest], [2, "31/11/2024", "00:30:00", "1.5", *rest], [3, "1/2/2024", "00:30:00", "?", *rest]]
    spark.createDataFrame(rows, RAW_SCHEMA).write.parquet(f"{tmp_path}/log")
    found = power_readings(spark.read.schema(RAW_SCHEMA).parquet(f"{tmp_path}/log"))
    assert [(r.meter_id, r.p) for r in found.collect()] == [(1, 1.5)]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert not [line for line in plan.splitlines() if "Filter" in line and "read_date" in line]
