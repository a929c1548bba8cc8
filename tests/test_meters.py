"""Meter-log parsing, imputation, hourly grids, day profiles, labels and provinces on hand-built rows."""

import json

import pytest
from pyspark.sql import functions as F

from wattframe.functions.labels import intensity_label, peak_hour_label
from wattframe.functions.scalars import peak_hour
from wattframe.operators import meters as mt
from wattframe.plans import meters
from wattframe.session import output_root
from wattframe.sources import meter_log as ml

RAW = ml.RAW_SCHEMA


def raw_rows(rows):
    """rows: (meter, date, time, power, sub1, sub2, sub3, region, file_seq)."""
    out = []
    for m, d, t, p, s1, s2, s3, reg, f in rows:
        out.append((m, d, t, p, "0.1", "240.0", "1.0", s1, s2, s3, reg, f))
    return out


def test_parse_drops_bad_times_and_nulls_missing_measures(spark):
    rows = raw_rows([
        (1, "7/3/2024", "00:10:00", "1.5", "1", "2", "3", "A", 1),
        (1, "31/11/2023", "00:10:00", "1.0", "1", "2", "3", "A", 1),   # impossible date
        (1, "2023-13-01", "00:10:00", "1.0", "1", "2", "3", "A", 1),   # wrong format
        (1, "", "00:10:00", "1.0", "1", "2", "3", "A", 1),
        (1, "7/3/2024", "24:00:00", "1.0", "1", "2", "3", "A", 1),
        (1, "7/3/2024", "00:20:00", "?", "?", "NaN", None, None, 2),
        (1, "7/3/2024", "00:30:00", "NaN", "1e3", "-2.5", ".5", "A", 2),
    ])
    raw = spark.createDataFrame(rows, RAW)
    got = sorted(ml.parse_readings(raw).collect(), key=lambda r: r.ts)
    assert len(got) == 3
    assert str(got[0].ts) == "2024-03-07 00:10:00" and got[0].global_active_power == 1.5
    assert got[1].global_active_power is None and got[1].sub_metering_1 is None and got[1].sub_metering_2 is None
    assert got[2].sub_metering_1 is None and got[2].sub_metering_2 == -2.5 and got[2].sub_metering_3 == 0.5
    assert ml.quarantined(raw).count() == 4


def fixture_readings(spark):
    # readings 00:10 -> 1, 00:40 -> missing, 02:05 -> 5 on one meter and day
    rows = raw_rows([
        (7, "1/1/2024", "00:10:00", "1", "1", "1", "1", "R1", 1),
        (7, "1/1/2024", "00:40:00", "?", "?", "?", "?", None, 1),
        (7, "1/1/2024", "02:05:00", "5", "5", "5", "5", "R2", 1),
    ])
    return ml.parse_readings(spark.createDataFrame(rows, RAW), drop_unparsed=False)


def test_impute_and_hourly_sums(spark):
    r = fixture_readings(spark)
    imp = sorted(mt.impute_with_meter_mean(r, ml.POWER).collect(), key=lambda x: x.ts)
    assert [x.global_active_power for x in imp] == [1.0, 3.0, 5.0]
    assert [x.was_missing for x in imp] == [False, True, False]
    sums = sorted(mt.hourly_imputed_sums(r, ml.POWER).collect(), key=lambda x: x.hour)
    assert [(x.y, x.n_rows) for x in sums] == [(4.0, 2), (0.0, 0), (5.0, 1)]
    assert mt.day_profiles_complete(mt.hourly_imputed_sums(r, ml.POWER)).count() == 0


def test_hourly_means_profiles_and_rollup(spark):
    r = fixture_readings(spark)
    hourly = sorted(mt.hourly_imputed_means(r, ml.SUBMETERS).collect(), key=lambda x: x.hour)
    assert [x.m1 for x in hourly] == [2.0, None, 5.0]
    assert [x.region for x in hourly] == ["R1", "Jawa", "R2"]
    days = mt.submeter_days(mt.hourly_imputed_means(r, ml.SUBMETERS)).collect()
    assert len(days) == 1
    assert days[0].profile[:4] == [2.0, 0.0, 5.0, 0.0] and len(days[0].profile) == 72
    assert days[0].s1 == 7.0
    # hourly regions R1, Jawa, R2: each once, so the smallest text wins
    assert days[0].region == "Jawa"


@pytest.mark.parametrize("peak,label", [(5, "peak midnight"), (6, "Morning Users"), (12, "Morning Users"),
                                        (13, "Daytime Users"), (17, "Daytime Users"), (18, "Evening Peak Users")])
def test_peak_hour_labels(spark, peak, label):
    prof = [0.0] * 24
    prof[peak] = 1.0
    df = spark.createDataFrame([(prof,)], "p array<double>")
    row = df.select(peak_hour("p").alias("h"), peak_hour_label(peak_hour("p")).alias("l")).collect()[0]
    assert (row.h, row.l) == (peak, label)


def test_flat_profile_peaks_at_midnight(spark):
    df = spark.createDataFrame([([2.0] * 24,)], "p array<double>")
    assert df.select(peak_hour_label(peak_hour("p"))).collect()[0][0] == "peak midnight"


@pytest.mark.parametrize("total,peak,label", [
    (49.0, 20, "Low Overall Consumption"), (50.0, 20, "Evening/Night Peak"), (200.0, 12, "Daytime Peak"),
    (201.0, 12, "High Overall Consumption"), (100.0, 6, "Evening/Night Peak"), (100.0, 7, "Daytime Peak"),
    (100.0, 17, "Daytime Peak"), (100.0, 18, "Evening/Night Peak")])
def test_intensity_label_boundaries(spark, total, peak, label):
    prof = [0.0] * 72
    prof[48 + peak] = 1.0
    prof[0] = total - 1.0
    df = spark.createDataFrame([(prof,)], "p array<double>")
    assert df.select(intensity_label("p")).collect()[0][0] == label


def test_clock_hours_ignore_the_session_time_zone(spark):
    df = spark.sql("SELECT explode(array(timestamp_ntz'2024-03-31 02:30:00', timestamp_ntz'2024-03-31 03:10:00')) AS ts")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Paris")
    try:
        hours = sorted(r.h.hour for r in df.select(mt.clock_hour().alias("h")).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert hours == [2, 3]


def test_current_readings_do_not_depend_on_the_order_of_deliveries(spark, tmp_path):
    # Made-up readings of one meter: re-sent, late, tied and repeated rows, and an impossible date.
    def rows(seq, *cells):
        return spark.createDataFrame([(1, day, "10:00:00", power, *["2.5"] * 6, region, seq)
                                      for day, power, region in cells], ml.RAW_SCHEMA)
    deliveries = [rows(1, ("7/3/2024", "1.5", "r"), ("8/3/2024", "1.0", "r"), ("31/11/2024", "1.0", "r")),
                  rows(2, ("7/3/2024", "?", "r"), ("9/4/2024", "9.0", "a"), ("9/4/2024", "10.0", None), ("9/4/2024", "10.0", None))]
    want = [("2024-03-07", None, 2), ("2024-03-08", 1.0, 1), ("2024-04-09", 10.0, 2)]
    for i, order in enumerate([(0, 1), (1, 0), (0, 1, 0, 1)]):
        table = str(tmp_path / f"current{i}")
        for d in order:
            ml.apply_delivery(spark, deliveries[d], table)
        got = ml.current_readings(spark, table).orderBy("ts").collect()
        assert [(str(r.ts)[:10], r.global_active_power, r.file_seq) for r in got] == want
        assert [r.read_date for r in spark.read.parquet(f"{table}_quarantine").collect()] == ["31/11/2024"]


def test_new_days_are_scored_with_the_stored_model(spark, data_root, tmp_path):
    args = (spark, f"{data_root}/sf0.001")
    first = meters.load_shape_day_scoring(*args, cutoff="2024-01-01", model_dir=str(tmp_path / "m")).collect()
    assert meters.load_shape_day_scoring(*args, cutoff="2024-01-01", model_dir=str(tmp_path / "m")).collect() == first
    later = meters.load_shape_day_scoring(*args, cutoff="2024-06-01", model_dir=str(tmp_path / "m")).collect()
    assert {(r.meter_id, r.day): r for r in later}.items() <= {(r.meter_id, r.day): r for r in first}.items()
    assert meters.load_shape_day_scoring(*args, cutoff="1990-01-01").collect() == []


def test_meter_without_power_readings_passes_through(spark, table_dir):
    # Made-up readings: meter 9 sends its times but never a power value.
    rows = [(m, f"{d}/1/2024", f"{h:02}:00:00", "?" if m == 9 else str(1 + (h + 5 * m + d) % 7), *["1"] * 6, "r", d)
            for m in (1, 2, 9) for d in (1, 2, 3) for h in range(24)]
    d = table_dir(meter_readings=spark.createDataFrame(rows, ml.RAW_SCHEMA))
    for job, column in ((meters.load_shape_segmentation, "cluster"), (meters.load_shape_projection, "pc")):
        got = job(spark, d).collect()
        assert len(got) == 9 and all((r[column] is None) == (r.meter_id == 9) for r in got)
    assert sum(r.n_days for r in meters.load_shape_cluster_profiles(spark, d).collect()) == 6
    assert None not in [r.cluster for r in meters.load_shape_labels(spark, d).collect()]
