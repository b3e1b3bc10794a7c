"""Column expressions: dates, flags, row means and p-values, all JVM-side."""

from covary.functions.columns import encode_flag, nan_to_null, row_mean
from covary.functions.dates import compose_date, format_day, format_timestamp, parse_mdy
from covary.functions.distributions import normal_two_sided_p, t_two_sided_p

__all__ = [
    "compose_date",
    "encode_flag",
    "format_day",
    "format_timestamp",
    "nan_to_null",
    "normal_two_sided_p",
    "parse_mdy",
    "row_mean",
    "t_two_sided_p",
]
