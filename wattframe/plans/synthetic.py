"""Synthetic meter readings generated for every registered meter, and their summary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattframe.operators import synth
from wattframe.session import output_root
from wattframe.sources.csv_io import csv_sink
from wattframe.sources.tables import read_table

SEED = 42


def generated(spark: SparkSession, data_dir: str, days: int = 30, start: str = "2006-12-16 00:00:00",
              seed: int = SEED) -> DataFrame:
    meters = read_table(spark, data_dir, "meters", ["meter_id"])
    regions = read_table(spark, data_dir, "region_provinces")
    return synth.synthetic_readings(meters, regions, days, start, seed)


def synthetic_meter_readings(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Hourly stand-in readings for every meter, written as CSV with a header."""
    rows = generated(spark, data_dir, seed=seed)
    path = f"{output_root(spark)}/synthetic_meter_readings_csv"
    csv_sink(rows, path)
    return rows


def synthetic_group_stats(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Power statistics per income class and per region over the generated readings."""
    return synth.group_stats(generated(spark, data_dir, seed=seed))


def synthetic_customer_demographics(spark: SparkSession, data_dir: str, seed: int = SEED,
                                    developed=("Northmere", "Eastvale", "Coral Isles"),
                                    remote=("Highcrest", "Far Atolls")) -> DataFrame:
    """An invented region, position, income and daily-use profile for every customer.

    Developed regions have more high incomes, remote ones more low incomes.  Draws depend only on
    the seed and the customer.
    """
    weights = dict.fromkeys(developed, synth.DEVELOPED_INCOME_WEIGHTS) | dict.fromkeys(remote, synth.REMOTE_INCOME_WEIGHTS)
    return synth.demographics(read_table(spark, data_dir, "customer_profiles", ["user_id"]), "user_id",
                              read_table(spark, data_dir, "region_provinces"), seed, weights)
