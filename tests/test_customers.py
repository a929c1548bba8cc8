"""Customer preparation and segmentation on hand-derived rows."""

import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from wattframe.operators.customers import encode_labels
from wattframe.operators import customers as cu
from wattframe.operators.ranking import dense_codes
from wattframe.plans import customers as plans

SCHEMA = ("user_id long, average_daily_consumption double, area double, "
          "average_days_to_bill_payment double, customer_since timestamp_ntz, age int, "
          "marital_status string, tariff_plan string, notes string")

SIX = [
    (1, 2.0, 30.0, -1.0, None, 30, "Single", "A", None),
    (2, 4.0, 90.0, 0.0, None, 40, "Married", "A", None),
    (3, 10.0, 60.0, 5.0, None, 50, "Married", "B", None),
    (4, 12.0, 40.0, None, None, 60, "Divorced", "B", None),
    (5, 30.0, 120.0, -7.0, None, 70, "Single", "A", None),
    (6, None, 60.0, 3.0, None, None, None, "A", None),
]


def six(spark):
    return spark.createDataFrame(SIX, SCHEMA)


def test_six_customer_quadrants_and_reports(spark):
    seg = {r.user_id: r for r in cu.quadrant_segments(six(spark)).collect()}
    assert seg[1].median_consumption == 10.0 and seg[1].median_area == 60.0
    got = {k: int(v.cluster_label.split(":")[0][-1]) for k, v in seg.items()}
    assert got == {1: 1, 2: 3, 3: 1, 4: 2, 5: 4, 6: 4}


def test_six_customer_preprocess(spark):
    out = {r.user_id: r for r in plans.prepare(six(spark)).collect()}
    assert [out[i].payment_status for i in range(1, 7)] == ["Late", "OnTime", "OnTime", "OnTime", "Late", "OnTime"]
    assert [out[i].marital_status_encoded for i in range(1, 7)] == [2, 1, 1, 0, 2, 3]
    assert out[6].average_daily_consumption_imputed == 10.0
    assert out[4].average_days_to_bill_payment_imputed == 0.0
    assert out[6].age_imputed == 50.0
    assert out[1].customer_year is None and out[1].days_as_customer is None


def test_six_customer_tiers(spark):
    out = {r.user_id: r.cluster_label for r in plans.tiers(six(spark)).collect()}
    assert out == {1: "Low Consumption", 2: "Low Consumption", 3: "Middle Consumption",
                   4: "Middle Consumption", 5: "High Consumption", 6: "Middle Consumption"}
    sizes = {r.segment: r.n for r in cu.segment_size(
        plans.tiers(six(spark)).withColumnRenamed("cluster_label", "seg"), "seg").collect()}
    assert sizes == {"Low Consumption": 2, "Middle Consumption": 3, "High Consumption": 1}


def _best_1d(values, k):
    """Brute-force optimal within-cluster sum of squares for sorted 1-D values."""
    xs = sorted(values)
    best = float("inf")
    for cuts in itertools.combinations(range(1, len(xs)), k - 1):
        parts = np.split(np.array(xs), cuts)
        best = min(best, sum(((p - p.mean()) ** 2).sum() for p in parts))
    return best


def test_tiers_reach_the_optimum(spark):
    rng = np.random.default_rng(7)
    vals = list(np.round(np.concatenate([rng.normal(3, 1, 6), rng.normal(12, 1, 6), rng.normal(30, 2, 5)]), 3))
    vals += [vals[0], vals[0]]  # repeated values must share a cluster
    rows = [(i, float(v), 50.0, 1.0, None, 30, "Single", "A", None) for i, v in enumerate(vals)]
    out = plans.tiers(spark.createDataFrame(rows, SCHEMA)).collect()
    x = np.array(vals)
    z = (x - x.mean()) / x.std()
    groups = {}
    for r in out:
        groups.setdefault(r.cluster, []).append(z[r.user_id])
    cost = sum(((np.array(g) - np.mean(g)) ** 2).sum() for g in groups.values())
    assert cost <= _best_1d(list(z), 3) * 1.001 + 1e-12
    assert len({r.cluster for r in out if vals[r.user_id] == vals[0]}) == 1


def test_label_codes_are_code_point_ordered(spark):
    rows = [(i, 1.0, 1.0, 1.0, None, 1, m, "A", None)
            for i, m in enumerate(["Single", " Single", "SINGLE", "single", None, "Single"])]
    codes = {(r.column_name, r.value): r.code for r in plans.cu.label_codes(
        spark.createDataFrame(rows, SCHEMA), ["marital_status"]).collect()}
    assert codes == {("marital_status", " Single"): 0, ("marital_status", "SINGLE"): 1,
                     ("marital_status", "Single"): 2, ("marital_status", "single"): 3,
                     ("marital_status", None): 4}


def test_approx_medians_within_rank_error(spark, data_root):
    import os
    d = os.path.join(data_root, "sf0.01")
    got = plans.approx_quadrant_medians(spark, d).collect()[0]
    raw = plans.customers(spark, d).select("average_daily_consumption").toPandas()
    vals = np.sort(raw.average_daily_consumption.dropna().to_numpy())
    n = len(vals)
    assert got.n_consumption == n
    lo = np.searchsorted(vals, got.median_consumption, "left")
    hi = np.searchsorted(vals, got.median_consumption, "right")
    assert lo <= n / 2 + 0.005 * n and hi >= n / 2 - 0.005 * n


def test_upload_must_be_csv(spark, tmp_path):
    with pytest.raises(ValueError):
        plans.load_upload(spark, str(tmp_path / "customers.xlsx"))


def test_tier_summary_on_six_customers(spark, table_dir):
    d = table_dir(customer_profiles=six(spark))
    got = {r.cluster_label: r for r in plans.tier_segment_summary(spark, d).collect()}
    assert {k: v.n for k, v in got.items()} == {"Low Consumption": 2, "Middle Consumption": 3, "High Consumption": 1}
    assert got["Low Consumption"].mean_consumption == 3.0
    assert got["Middle Consumption"].mean_consumption == 11.0
    assert got["Low Consumption"].late_percentage == 50.0
    assert got["Middle Consumption"].late_percentage == 0.0
    assert got["High Consumption"].late_percentage == 100.0


def test_approx_describe_within_rank_error(spark, data_root):
    import os
    d = os.path.join(data_root, "sf0.01")
    got = {r.column_name: r for r in plans.approx_customer_describe(spark, d).collect()}
    raw = plans.customers(spark, d).select(*plans.DESCRIBE_COLUMNS).toPandas()
    for col in plans.DESCRIBE_COLUMNS:
        vals = np.sort(raw[col].dropna().to_numpy(dtype=float))
        n = len(vals)
        r = got[col]
        assert r["count"] == n and r["min"] == vals[0] and r["max"] == vals[-1]
        assert r.mean == pytest.approx(vals.mean(), rel=1e-9)
        for p, q in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            lo = np.searchsorted(vals, q, "left")
            hi = np.searchsorted(vals, q, "right")
            exact = p * (n - 1)
            assert lo - 0.01 * n <= exact <= hi + 0.01 * n


def test_segment_csv_upload(spark, tmp_path):
    path = str(tmp_path / "customers.csv")
    six(spark).drop("customer_since").coalesce(1).write.option("header", True).csv(path)
    out = plans.segment_upload(spark, path)
    tiers = {r.user_id: r.cluster_label for r in out["tiers"].collect()}
    assert tiers[5] == "High Consumption" and tiers[1] == "Low Consumption"
    quads = {r.user_id: r.cluster_label[:9] for r in out["quadrants"].collect()}
    assert quads == {1: "Cluster 1", 2: "Cluster 3", 3: "Cluster 1", 4: "Cluster 2", 5: "Cluster 4", 6: "Cluster 4"}
    with pytest.raises(ValueError):
        plans.segment_upload(spark, str(tmp_path / "customers.txt"))


def test_codes_are_joined_alike_by_broadcast_and_by_shuffle(spark):
    df = six(spark)
    want = {1: 2, 2: 1, 3: 1, 4: 0, 5: 2, 6: 3}
    for size in ("10MB", "-1"):
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", size)
        try:
            got = {r.user_id: r.marital_status_encoded for r in cu.encode_labels(df, ["marital_status"]).collect()}
        finally:
            spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        assert got == want


def test_codes_do_not_depend_on_exchange_reuse(spark):
    # Enough distinct values for range partitioning to sample them.
    df = spark.range(20_000).selectExpr("sha2(cast(id AS string), 256) AS v")
    want = {v: i for i, v in enumerate(sorted(r.v for r in df.collect()))}
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        assert {r.v: r.code for r in dense_codes(df, "v").collect()} == want
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")


# Made-up customers with texts that CSV files easily spoil.
ODD_TEXTS = ["a,b", ' "quoted" ', "back\\slash\\", "two\r\nlines\nmore", "\u00e9t\u00e9", "", None]


def upload(spark, path, *without):
    rows = [(i, 1.5 + i, 60.25, -3.0, 40, "Single", "T1", t) for i, t in enumerate(ODD_TEXTS)]
    df = spark.createDataFrame(rows, "user_id long, average_daily_consumption double, area double, "
                               "average_days_to_bill_payment double, age int, marital_status string, tariff_plan string, notes string")
    df = df.withColumn("customer_since", F.expr("timestamp_ntz'2020-05-01 10:11:12.123456'")).drop(*without)
    df.write.options(header=True, quoteAll=True, escape='"', ignoreLeadingWhiteSpace=False,
                     ignoreTrailingWhiteSpace=False, timestampNTZFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSS").csv(path)
    return df


def test_upload_keeps_texts_numbers_and_times(spark, tmp_path):
    path = str(tmp_path / "odd.csv")
    sent = upload(spark, path).replace("", None)
    got = plans.load_upload(spark, path).select(*sent.columns)
    assert sorted(map(repr, got.collect())) == sorted(map(repr, sent.collect()))
    features = plans.upload_features(spark, path)
    assert features.columns == plans.prepare(sent).columns
    assert sorted(map(repr, features.collect())) == sorted(map(repr, plans.prepare(sent).collect()))
    report = plans.upload_report(spark, path, 2)
    assert [r.user_id for r in report["preview"].collect()] == [0, 1]
    assert {r.column_name: r["count"] for r in report["summary"].collect()}["area"] == len(ODD_TEXTS)


def test_upload_columns_are_checked(spark, tmp_path):
    upload(spark, str(tmp_path / "short.csv"), "customer_since", "average_days_to_bill_payment")
    columns = plans.upload_features(spark, str(tmp_path / "short.csv")).columns
    assert not [c for c in columns if "payment" in c or "customer" in c]
    upload(spark, str(tmp_path / "bad.csv"), "notes", "age")
    with pytest.raises(ValueError, match="age.*notes"):
        plans.upload_features(spark, str(tmp_path / "bad.csv"))
    with pytest.raises(ValueError):
        plans.load_upload(spark, str(tmp_path / "short.CSV"))


def test_a_short_dictionary_is_broadcast_beside_a_long_one(spark):
    rng = np.random.default_rng(0)
    rows = [(i, "ab"[i % 2], rng.bytes(100).hex()) for i in range(3000)]
    df = spark.createDataFrame(rows, "user_id long, tariff_plan string, notes string")
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "100kb")
    try:
        out = encode_labels(df, ["tariff_plan", "notes"])
        plan = out._jdf.queryExecution().sparkPlan().toString()
        assert plan.count("BroadcastHashJoin") == 1 and plan.count("SortMergeJoin") == 1
        assert out.where("tariff_plan_encoded = 1").count() == 1500
    finally:
        spark.conf.set(limit, before)
