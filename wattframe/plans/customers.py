"""Customer segmentation jobs: preparation, statistics, tiers and median quadrants.

Every job reads ``customer_profiles`` and keeps one output row per input row
(repeated rows and ids included).  Medians and quartiles are exact and
distributed (see ``wattframe.operators.quantiles``); the approximate variants
use mergeable sketches with a stated rank error for very large uploads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattframe.functions.labels import TIER_LABELS
from wattframe.operators import customers as cu
from wattframe.operators.basic import preview
from wattframe.operators.histograms import three_groups
from wattframe.operators.kmeans import fit_kmeans
from wattframe.operators.quantiles import approx_percentiles, column_summary
from wattframe.session import checkpoint_root, materialize
from wattframe.sources.csv_io import check_csv_name
from wattframe.sources.tables import read_table, require_columns, write_result

AS_OF = "2025-01-01 00:00:00"
TEXT_COLUMNS = ["marital_status", "tariff_plan", "notes"]
DESCRIBE_COLUMNS = ["user_id", "average_daily_consumption", "area", "average_days_to_bill_payment", "age"]
FEATURES = ["average_daily_consumption", "area", "average_days_to_bill_payment", "age",
            "customer_year", "days_as_customer"]
# Columns of an uploaded CSV file and their types.
UPLOAD_TYPES = {"user_id": "long", "average_daily_consumption": "double", "area": "double",
                "average_days_to_bill_payment": "double", "customer_since": "timestamp_ntz", "age": "int",
                "marital_status": "string", "tariff_plan": "string", "notes": "string"}
OPTIONAL = ("average_days_to_bill_payment", "customer_since")
REQUIRED = ["user_id", "average_daily_consumption", "area", "average_days_to_bill_payment", "age"]


def customers(spark: SparkSession, data_dir: str) -> DataFrame:
    df = read_table(spark, data_dir, "customer_profiles")
    require_columns(df, REQUIRED, "customer_profiles")
    return df


def load_upload(spark: SparkSession, path: str) -> DataFrame:
    """A customer upload with exact texts: named ``*.csv`` (lower case), key and features present.

    Empty fields, quoted or not, are missing.  ``customer_since`` and the days to payment may be
    absent.  Other columns are ignored.
    """
    check_csv_name(path)
    raw = (spark.read.options(header=True, multiLine=True, quote='"', escape='"', nullValue="", emptyValue="",
                              ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(path))
    require_columns(raw, [c for c in UPLOAD_TYPES if c not in OPTIONAL], path)
    return raw.select(*[F.when(F.col(c) != "", F.col(c)).try_cast(t).alias(c)
                        for c, t in UPLOAD_TYPES.items() if c in raw.columns])


def upload_report(spark: SparkSession, path: str, n: int = 5) -> dict[str, DataFrame]:
    """The first rows of an upload by customer, and summary statistics of its numeric columns."""
    df = load_upload(spark, path)
    return {"preview": preview(df, "user_id", n),
            "summary": cu.describe(df, [c for c in DESCRIBE_COLUMNS if c in df.columns])}


def upload_features(spark: SparkSession, path: str, as_of: str = AS_OF) -> DataFrame:
    """Model-ready features of every row of a customer upload; see :func:`prepare`."""
    # Parsed once: files with line breaks inside texts are read whole, one task a file.
    checkpoint_root(spark)
    return prepare(materialize(load_upload(spark, path), "customer_upload"), as_of)


def prepare(df: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """Tenure, payment status, text codes and median-imputed features of a customer table.

    Columns derived from an absent ``customer_since`` or days to payment are left out.
    """
    out = cu.preprocess(df, as_of)
    types = {"user_id": "long", "customer_year": "int", "days_as_customer": "long", "payment_status": "string"}
    types |= {f"{c}_encoded": "int" for c in [*TEXT_COLUMNS, "payment_status"]}
    types |= {f"{c}_imputed": "double" for c in FEATURES}
    return out.select(*[F.col(c).cast(t).alias(c) for c, t in types.items() if c in out.columns])


def tiers(df: DataFrame, as_of: str = AS_OF, k: int = 3, n_init: int = 10, seed: int = 42,
          keep: tuple[str, ...] = ()) -> DataFrame:
    """Cluster imputed daily consumption (standardized) into ``k`` tiers, numbered by centre.

    Three tiers are the partition with the least sum of squares of all, found by counting.  For other
    numbers, distinct values are clustered by k-means from several starts.
    """
    col = cu.CONSUMPTION
    imputed = cu.median_impute(df.select("user_id", col, *keep), [col])
    x = F.col(f"{col}_imputed")
    st = imputed.agg(F.avg(x).alias("m"), F.stddev_pop(x).alias("s")).collect()[0]
    m, s = st["m"] or 0.0, st["s"] or 0.0
    z = F.when(F.lit(s) > 0, (x - F.lit(m)) / F.lit(s)).otherwise(F.lit(0.0))
    scaled = materialize(imputed.withColumn("_x", z), "scaled_consumption")
    if k == len(TIER_LABELS):
        cuts = three_groups(scaled, "_x")
    else:
        weighted = scaled.groupBy(F.array("_x").alias("_f")).agg(F.count(F.lit(1)).alias("_w"))
        ordered = sorted(c[0] for c in fit_kmeans(weighted, "_f", k, n_init=n_init, seed=seed, weight="_w")[0])
        cuts = [(a + b) / 2.0 for a, b in zip(ordered, ordered[1:])]
    cluster = sum((F.when(F.col("_x") > F.lit(cut), 1).otherwise(0) for cut in cuts), F.lit(0))
    names = F.array(*[F.lit(n) for n in TIER_LABELS]) if k == len(TIER_LABELS) else None
    out = scaled.withColumn("cluster", cluster.cast("int"))
    label = F.element_at(names, F.col("cluster") + 1) if names is not None else F.concat(
        F.lit("Tier "), F.col("cluster").cast("string"))
    return out.select("user_id", col, *keep, "cluster", label.alias("cluster_label"))


# ---------------------------------------------------------------- queries


def preprocess_customers(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Customer features: tenure, payment status, label codes and median-imputed numbers."""
    return prepare(customers(spark, data_dir), as_of)


def customer_label_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted-order integer codes of every text column's values; null gets the last code."""
    return cu.label_codes(customers(spark, data_dir), TEXT_COLUMNS)


def customer_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """count, mean, std, min, exact quartiles and max of every numeric column."""
    return cu.describe(customers(spark, data_dir), DESCRIBE_COLUMNS)


def approx_customer_describe(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """As customer_describe with sketch quartiles (rank error below count / accuracy)."""
    df = customers(spark, data_dir)
    q = approx_percentiles(df, DESCRIBE_COLUMNS, [0.25, 0.5, 0.75], accuracy)
    summ = column_summary(df, DESCRIBE_COLUMNS)
    return summ.join(q, "column_name").select(
        "column_name", F.col("count").cast("long"), "mean", "min",
        F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p75"), "max")


def customer_quadrant_segmentation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four segments split at the exact medians of consumption and area; written as a table."""
    seg = cu.quadrant_segments(customers(spark, data_dir))
    out = seg.select("user_id", cu.CONSUMPTION, cu.AREA, "median_consumption", "median_area", "cluster_label")
    return write_result(out, data_dir, "customer_quadrant_segmentation")


def approx_quadrant_medians(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Sketch medians of consumption and area with exact non-null counts."""
    df = customers(spark, data_dir)
    x, y = F.col(cu.CONSUMPTION), F.col(cu.AREA)
    ok_x = x.isNotNull() & ~F.isnan(x)
    ok_y = y.isNotNull() & ~F.isnan(y)
    return df.agg(
        F.percentile_approx(F.when(ok_x, x), 0.5, accuracy).alias("median_consumption"),
        F.percentile_approx(F.when(ok_y, y), 0.5, accuracy).alias("median_area"),
        F.count(F.when(ok_x, 1)).alias("n_consumption"),
        F.count(F.when(ok_y, 1)).alias("n_area"))


def customer_tier_segmentation(spark: SparkSession, data_dir: str, k: int = 3, n_init: int = 10) -> DataFrame:
    """Low, Middle and High consumption tiers by k-means; written as a table."""
    out = tiers(customers(spark, data_dir), k=k, n_init=n_init)
    return write_result(out, data_dir, "customer_tier_segmentation")


def segmented(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers with their median-quadrant label as ``segment`` and payment status."""
    seg = cu.quadrant_segments(customers(spark, data_dir))
    return cu.add_payment_status(seg).withColumn("segment", F.col("cluster_label"))


def segment_mean_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean raw daily consumption per segment."""
    return cu.segment_mean(segmented(spark, data_dir), "segment", cu.CONSUMPTION)


def segment_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers per segment, repeated ids counted each time."""
    return cu.segment_size(segmented(spark, data_dir), "segment")


def segment_payment_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of late and on-time payers within each segment."""
    return cu.segment_share(segmented(spark, data_dir), "segment", "payment_status")


def segment_age_histogram(spark: SparkSession, data_dir: str, width: int = 10) -> DataFrame:
    """Ages per segment in bins of ``width`` years."""
    return cu.segment_histogram(segmented(spark, data_dir), "segment", "age", width)


def segment_marital_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of each exact marital status text per segment."""
    return cu.segment_crosstab(segmented(spark, data_dir), "segment", "marital_status")



def tier_segment_summary(spark: SparkSession, data_dir: str, k: int = 3, n_init: int = 10) -> DataFrame:
    """Per consumption tier: customers, mean raw consumption and share of late payers.

    The tier reports of the segmentation job, with the k-means tiers as the
    segment: size counts rows (repeated ids included), the mean uses the raw
    consumption, and late payers have negative days to payment.
    """
    t = tiers(customers(spark, data_dir), k=k, n_init=n_init, keep=(cu.PAYMENT_DAYS,))
    t = cu.add_payment_status(t)
    return t.groupBy("cluster", "cluster_label").agg(
        F.count("user_id").alias("n"), F.avg(cu.CONSUMPTION).alias("mean_consumption"),
        F.try_divide(F.lit(100.0) * F.count(F.when(F.col("payment_status") == "Late", 1)), F.count("user_id"))
        .alias("late_percentage"))


def segment_upload(spark: SparkSession, path: str, k: int = 3, n_init: int = 10) -> dict[str, DataFrame]:
    """Segment an uploaded customer CSV: tiers and median quadrants, each written as a table.

    Uploads not named ``*.csv`` are rejected and the key and feature columns
    are checked before any job runs.
    """
    df = load_upload(spark, path)
    tiered = write_result(tiers(df, k=k, n_init=n_init), path, "upload_tier_segmentation")
    seg = cu.quadrant_segments(df).select("user_id", cu.CONSUMPTION, cu.AREA, "median_consumption",
                                          "median_area", "cluster_label")
    quadrants = write_result(seg, path, "upload_quadrant_segmentation")
    return {"tiers": tiered, "quadrants": quadrants}
