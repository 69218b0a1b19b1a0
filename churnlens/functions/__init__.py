"""Column expressions shared by the jobs; all are native Catalyst expressions."""

from churnlens.functions.dates import (
    DAY_US, HALF_DAY_US, date_text_class, day_of_month_slot, floor_div, micros_between,
    nearest_days, parse_exact_timestamp, time_of_day,
)
from churnlens.functions.text import DEVICE_MARKER, clean_device
