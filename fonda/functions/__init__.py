"""Column expressions shared by the operators: text folding, ids, time, JSON."""

from fonda.functions.text import (
    fold_key,
    join_labels,
    join_nonempty,
    strip_unicode,
    row_id,
)
from fonda.functions.time import parse_ntz, utc_date, utc_hour, utc_time_text, utc_wall
from fonda.functions.stats import exact_mean

__all__ = [
    "exact_mean",
    "fold_key",
    "join_labels",
    "join_nonempty",
    "parse_ntz",
    "row_id",
    "strip_unicode",
    "utc_date",
    "utc_hour",
    "utc_time_text",
    "utc_wall",
]
