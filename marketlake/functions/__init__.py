"""Column expressions shared by the jobs: dates, exact means and typed JSON access."""

from marketlake.functions.dates import (
    leading_day,
    month_key,
    month_label,
    month_start,
    padded_month,
    utc_date,
)
from marketlake.functions.json import (
    json_bool,
    json_double,
    json_int,
    json_long,
    json_string,
    json_type,
)

__all__ = [
    "leading_day",
    "month_key",
    "month_label",
    "month_start",
    "padded_month",
    "utc_date",
    "json_bool",
    "json_double",
    "json_int",
    "json_long",
    "json_string",
    "json_type",
]
