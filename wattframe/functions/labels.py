"""Rule-based segment names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wattframe.functions.scalars import peak_hour

# Load-shape names by the hour of the mean profile's peak, in hour order.
PEAK_MIDNIGHT = "peak midnight"        # hours 0-5
MORNING_USERS = "Morning Users"        # hours 6-12
DAYTIME_USERS = "Daytime Users"        # hours 13-17
EVENING_PEAK_USERS = "Evening Peak Users"  # hours 18-23
BALANCED_USERS = "Balanced Users"      # any other hour (unreachable with 24 slots)

# Sub-meter cluster names by total load and the heating/cooling peak.
LOW_OVERALL = "Low Overall Consumption"
HIGH_OVERALL = "High Overall Consumption"
EVENING_NIGHT_PEAK = "Evening/Night Peak"
DAYTIME_PEAK = "Daytime Peak"

# Median-quadrant segment names (house size by consumption).
QUADRANT_LABELS = (
    "Cluster 1: Small house, low consumption",
    "Cluster 2: Small house, high consumption",
    "Cluster 3: Large house, low consumption",
    "Cluster 4: Large house, high consumption",
)

# Consumption tiers, by ascending cluster centre.
TIER_LABELS = ("Low Consumption", "Middle Consumption", "High Consumption")


def peak_hour_label(hour_col) -> Column:
    """Name a 24-value load shape by its peak hour."""
    h = F.col(hour_col) if isinstance(hour_col, str) else hour_col
    return (F.when(h.between(0, 5), F.lit(PEAK_MIDNIGHT))
            .when(h.between(6, 12), F.lit(MORNING_USERS))
            .when(h.between(13, 17), F.lit(DAYTIME_USERS))
            .when(h.between(18, 23), F.lit(EVENING_PEAK_USERS))
            .otherwise(F.lit(BALANCED_USERS)))


def peak_hour_group(hour_col) -> Column:
    """0..3 for peaks in 0-5, 6-12, 13-17, 18-23: a rule-based day cluster; null without a peak."""
    h = F.col(hour_col) if isinstance(hour_col, str) else hour_col
    return (F.when(h.between(0, 5), 0).when(h.between(6, 12), 1)
            .when(h.between(13, 17), 2).when(h.isNotNull(), 3)).cast("int")


def intensity_label(profile_col, low: float = 50.0, high: float = 200.0,
                    channel_start: int = 48, channel_length: int = 24) -> Column:
    """Name a 72-value sub-meter profile by total load, then channel-3 peak timing.

    A total below ``low`` or above ``high`` decides alone; totals on either
    bound fall through to the peak rule, where a peak at or after 18:00 or at or
    before 06:00 (or a missing channel, -1) is an evening/night peak.
    """
    p = F.col(profile_col) if isinstance(profile_col, str) else profile_col
    total = F.aggregate(p, F.lit(0.0), lambda acc, x: acc + x)
    ph = peak_hour(p, channel_start, channel_length)
    return (F.when(total < low, F.lit(LOW_OVERALL))
            .when(total > high, F.lit(HIGH_OVERALL))
            .when((ph >= 18) | (ph <= 6), F.lit(EVENING_NIGHT_PEAK))
            .otherwise(F.lit(DAYTIME_PEAK)))


def quadrant_label(x_col, y_col, x_median, y_median) -> Column:
    """Median quadrants: consumption <= median is low, area <= median is small.

    Rows where either comparison is unknown (a null value) fall to the last
    segment, as the row rule of the original job does.
    """
    x = F.col(x_col) if isinstance(x_col, str) else x_col
    y = F.col(y_col) if isinstance(y_col, str) else y_col
    low = x <= x_median
    small = y <= y_median
    return (F.when(small & low, F.lit(QUADRANT_LABELS[0]))
            .when(small & ~low, F.lit(QUADRANT_LABELS[1]))
            .when(~small & low, F.lit(QUADRANT_LABELS[2]))
            .otherwise(F.lit(QUADRANT_LABELS[3])))
