"""Synthetic readings: reproducible under any partitioning and inside the stated ranges."""

from wattframe.operators import synth

REGIONS = [("North", [], 1.0, 2.0, 100.0, 101.0), ("South", [], -3.0, -2.0, 110.0, 112.0)]
REGION_SCHEMA = "region string, provinces array<string>, lat_min double, lat_max double, lon_min double, lon_max double"


def test_same_rows_under_any_partitioning(spark):
    regions = spark.createDataFrame(REGIONS, REGION_SCHEMA)
    meters = spark.range(1, 7).withColumnRenamed("id", "meter_id")
    a = synth.synthetic_readings(meters.repartition(1), regions, days=2, seed=7)
    b = synth.synthetic_readings(meters.repartition(5), regions, days=2, seed=7)
    assert sorted(a.collect()) == sorted(b.collect())
    c = synth.synthetic_readings(meters, regions, days=2, seed=8)
    assert sorted(a.collect()) != sorted(c.collect())


def test_ranges_and_counts(spark):
    regions = spark.createDataFrame(REGIONS, REGION_SCHEMA)
    meters = spark.range(1, 21).withColumnRenamed("id", "meter_id")
    rows = synth.synthetic_readings(meters, regions).collect()
    assert len(rows) == 20 * 720
    boxes = {r[0]: r[2:] for r in REGIONS}
    for r in rows:
        lo, hi = synth.INCOME_RANGES[r.income_category]
        assert lo <= r.income < hi
        assert r.global_active_power >= 10.0
        la0, la1, lo0, lo1 = boxes[r.region]
        assert la0 <= r.lat <= la1 and lo0 <= r.lon <= lo1
    first = min((r.date, r.time) for r in rows)
    assert first == ("2006-12-16", "00:00:00")
    stats = {(r.grouping, r.group_value): r.n for r in synth.group_stats(
        synth.synthetic_readings(meters, regions)).collect()}
    assert sum(v for (g, _), v in stats.items() if g == "region") == 20 * 720


def test_demographics_follow_the_regional_weights(spark, data_root):
    weights = {"Northmere": (0.1, 0.1, 0.8)}
    regions = spark.read.parquet(f"{data_root}/sf0.001/region_provinces.parquet")
    ids = spark.range(40_000).union(spark.range(100))
    rows = synth.demographics(ids, "id", regions, 7, weights).join(regions, "region").collect()
    assert len(rows) == 40_000
    for name, share in (("Northmere", 0.8), ("Highcrest", 0.2)):
        mine = [r for r in rows if r.region == name]
        assert abs(len(mine) / 40_000 - 1 / regions.count()) < 0.01
        assert abs(sum(r.income_category == "High" for r in mine) / len(mine) - share) < 0.04
    for r in rows:
        low, high = synth.INCOME_RANGES[r.income_category]
        assert low <= r.income < high and r.lat_min <= r.lat <= r.lat_max and r.lon_min <= r.lon <= r.lon_max
