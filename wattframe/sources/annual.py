"""Annual consumption panels: column resolution and schema checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Candidate column names, in order of preference, for the series key and the value.
KEY_CANDIDATES = ("country", "Country", "entity", "Entity")
VALUE_CANDIDATES = ("electricity_consumption", "Electricity_Consumption",
                    "energy_consumption", "Energy_Consumption")
YEAR_CANDIDATES = ("year", "Year")


def resolve_annual_columns(df: DataFrame, key: str | None = None, value: str | None = None,
                           year: str | None = None) -> tuple[str, str, str]:
    """Pick (key, year, value) columns of an annual panel.

    The value is electricity consumption if present, else energy consumption,
    else the last column; the key is country, else entity.  Raises before any
    job runs if a year or value column cannot be found.
    """
    cols = df.columns
    year = year or next((c for c in YEAR_CANDIDATES if c in cols), None)
    if year is None or year not in cols:
        raise ValueError(f"annual panel has no year column: {cols}")
    key = key or next((c for c in KEY_CANDIDATES if c in cols), None)
    if key is None or key not in cols:
        raise ValueError(f"annual panel has no country/entity column: {cols}")
    if value is None:
        value = next((c for c in VALUE_CANDIDATES if c in cols), None)
        if value is None:
            value = cols[-1]
    if value not in cols or value in (key, year):
        raise ValueError(f"annual panel has no value column: {cols}")
    return key, year, value


def annual_panel(df: DataFrame, key: str | None = None, value: str | None = None) -> DataFrame:
    """(country, year, value) with resolved names; only these columns are read."""
    k, y, v = resolve_annual_columns(df, key, value)
    return df.select(F.col(k).alias("country"), F.col(y).cast("int").alias("year"),
                     F.col(v).cast("double").alias("value"))
