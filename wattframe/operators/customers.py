"""Customer feature preparation, statistics and rule-based segments.

The customer table keeps one row per uploaded row (repeated ids included).
Statistics that the rules need -- medians, label dictionaries, means -- are
computed once as small tables or driver-side constants and applied back as
column expressions, so the table itself is scanned a fixed number of times.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from wattframe.functions.labels import quadrant_label
from wattframe.functions.scalars import customer_tenure, payment_status
from wattframe.operators.quantiles import column_summary, exact_percentiles
from wattframe.operators.ranking import dense_codes
from wattframe.session import checkpoint_root, materialize

ID = "user_id"
CONSUMPTION = "average_daily_consumption"
AREA = "area"
PAYMENT_DAYS = "average_days_to_bill_payment"
SINCE = "customer_since"


def string_columns(df: DataFrame, exclude=(ID,)) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, StringType) and f.name not in exclude]


def numeric_columns(df: DataFrame, exclude=(ID,)) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType) and f.name not in exclude]


def add_tenure(df: DataFrame, as_of: str) -> DataFrame:
    """customer_year and days_as_customer from customer_since; the source column is dropped."""
    if SINCE not in df.columns:
        return df
    year, days = customer_tenure(SINCE, as_of)
    return df.withColumn("customer_year", year).withColumn("days_as_customer", days).drop(SINCE)


def add_payment_status(df: DataFrame) -> DataFrame:
    if PAYMENT_DAYS not in df.columns:
        return df
    return df.withColumn("payment_status", payment_status(PAYMENT_DAYS))


def label_codes(df: DataFrame, cols: list[str]) -> DataFrame:
    """(column_name, value, code): sorted-order codes per text column, null last."""
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in cols])
    long = df.select(F.explode(cells).alias("_e")).select("_e.*")
    return dense_codes(long, "value", groups=["column_name"])


def encode_labels(df: DataFrame, cols: list[str], codes: DataFrame | None = None) -> DataFrame:
    """Add ``<col>_encoded`` for each text column by joining its dictionary back.

    Each dictionary is a table of its own, so that Spark knows its size: a small
    one is broadcast, and the rows of a common value stay where they are; a larger
    one (free text) is shuffle-joined.  Null, typically the commonest
    value of such a column, takes its code directly; its rows join on numbers
    that match nothing, so they do not meet in one task.
    """
    if codes is None:
        checkpoint_root(df.sparkSession)
        # Read once per text column below: materialized once.
        codes = materialize(label_codes(df, cols), "label_codes")
    null_codes = {r["column_name"]: r["code"] for r in codes.where(F.col("value").isNull()).collect()}
    out = df
    for c in cols:
        d = materialize(codes.where((F.col("column_name") == c) & F.col("value").isNotNull()).select(
            F.lit(0).alias(f"_s_{c}"), F.col("value").alias(f"_v_{c}"), F.col("code").alias(f"_code_{c}")), f"codes-{c}")
        spread = F.when(F.col(c).isNull(), F.xxhash64(*[F.col(x) for x in df.columns]) % 4096 + 5000).otherwise(F.lit(0))
        out = out.withColumn(f"_n_{c}", spread.cast("int"))
        out = out.join(d, (F.col(f"_n_{c}") == F.col(f"_s_{c}")) & (F.col(c) == F.col(f"_v_{c}")), "left")
        code = F.when(F.col(c).isNull(), F.lit(null_codes.get(c))).otherwise(F.col(f"_code_{c}")).cast("int")
        out = out.withColumn(f"{c}_encoded", code).drop(f"_v_{c}", f"_code_{c}", f"_n_{c}", f"_s_{c}")
    return out


def median_impute(df: DataFrame, cols: list[str], suffix: str = "_imputed",
                  stats_from: DataFrame | None = None) -> DataFrame:
    """``<col>_imputed``: the value, or the exact column median where it is null.

    Medians come from ``stats_from`` when given (the same rows before joins
    that do not change them), else from ``df``.
    """
    checkpoint_root(df.sparkSession)
    med = exact_percentiles(stats_from if stats_from is not None else df, cols, [0.5])
    return df.withColumns({
        f"{c}{suffix}": F.coalesce(F.col(c).cast("double"), F.lit(med[c][0.5]).cast("double")) for c in cols})


def preprocess(df: DataFrame, as_of: str, with_payment: bool = True) -> DataFrame:
    """Tenure, payment status, label codes of text columns, median-imputed numeric features."""
    base = add_tenure(df, as_of)
    if with_payment:
        base = add_payment_status(base)
    text = string_columns(base)
    feats = numeric_columns(base)
    return median_impute(encode_labels(base, text), feats, stats_from=base)


def describe(df: DataFrame, cols: list[str]) -> DataFrame:
    """count, mean, sample std, min, quartiles (exact, interpolated) and max per column."""
    checkpoint_root(df.sparkSession)
    q = exact_percentiles(df, cols, [0.25, 0.5, 0.75])
    spark = df.sparkSession
    qdf = spark.createDataFrame(
        [(c, q[c][0.25], q[c][0.5], q[c][0.75]) for c in cols],
        "column_name string, p25 double, p50 double, p75 double")
    summ = column_summary(df, cols)
    return (summ.join(F.broadcast(qdf), "column_name", "right")
            .select("column_name", F.coalesce("count", F.lit(0)).cast("long").alias("count"),
                    "mean", "std", "min", "p25", "p50", "p75", "max"))


def quadrant_segments(df: DataFrame, x: str = CONSUMPTION, y: str = AREA) -> DataFrame:
    """Median quadrants of consumption and area, with both medians as columns."""
    checkpoint_root(df.sparkSession)
    med = exact_percentiles(df, [x, y], [0.5])
    mx, my = F.lit(med[x][0.5]).cast("double"), F.lit(med[y][0.5]).cast("double")
    return (df.withColumn("median_consumption", mx).withColumn("median_area", my)
            .withColumn("cluster_label", quadrant_label(x, y, F.col("median_consumption"), F.col("median_area"))))


def segment_mean(df: DataFrame, segment: str, value: str) -> DataFrame:
    return df.groupBy(F.col(segment).alias("segment")).agg(F.avg(value).alias("mean_consumption"))


def segment_size(df: DataFrame, segment: str, id_col: str = ID) -> DataFrame:
    return df.groupBy(F.col(segment).alias("segment")).agg(F.count(id_col).alias("n"))


def segment_share(df: DataFrame, segment: str, category: str, id_col: str = ID) -> DataFrame:
    """(segment, category, n, total, percentage); pairs that never occur give no row."""
    pairs = df.groupBy(F.col(segment).alias("segment"), F.col(category).alias(category)).agg(
        F.count(id_col).alias("n"))
    # The window runs over the aggregated pairs only (segments x categories).
    total = F.sum("n").over(Window.partitionBy("segment"))
    return (pairs.withColumn("total", total)
            .withColumn("percentage", F.try_divide(F.lit(100.0) * F.col("n"), F.col("total"))))


def segment_histogram(df: DataFrame, segment: str, col: str, width: int = 10) -> DataFrame:
    bin_start = (F.floor(F.col(col) / width) * width).cast("int")
    return (df.where(F.col(col).isNotNull())
            .groupBy(F.col(segment).alias("segment"), bin_start.alias("bin_start")).agg(F.count(F.lit(1)).alias("n")))


def segment_crosstab(df: DataFrame, segment: str, col: str) -> DataFrame:
    return df.groupBy(F.col(segment).alias("segment"), F.col(col).alias(col)).agg(F.count(F.lit(1)).alias("n"))
