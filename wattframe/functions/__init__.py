"""Column-expression helpers (all JVM-side, no Python UDFs)."""

from wattframe.functions.scalars import (
    calendar_labels,
    customer_tenure,
    iso_week_label,
    month_year_label,
    parse_date_time,
    payment_status,
    peak_hour,
    round_half_even,
    to_measure,
    weekday_name,
    year_to_date,
)
from wattframe.functions.labels import (
    intensity_label,
    peak_hour_label,
    quadrant_label,
)
