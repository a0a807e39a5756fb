"""Column expressions: number parsing, ratios, text splitting and dates."""

from tablewright.functions.dates import calendar_date, date_parts, in_year, week_start
from tablewright.functions.numbers import (
    DECIMAL_NUMBER_PATTERN,
    WHOLE_NUMBER_PATTERN,
    decimal_number,
    is_decimal_number_text,
    is_whole_number_text,
    money,
    money_sum,
    round_whole,
    safe_ratio,
    share_to_count,
    strict_cast,
    whole_number,
)
from tablewright.functions.text import (
    contains_ignore_case,
    plain_spelling,
    split_chained,
    split_first,
    split_from_right,
)

__all__ = [
    "DECIMAL_NUMBER_PATTERN",
    "WHOLE_NUMBER_PATTERN",
    "calendar_date",
    "contains_ignore_case",
    "date_parts",
    "decimal_number",
    "in_year",
    "is_decimal_number_text",
    "is_whole_number_text",
    "money",
    "money_sum",
    "plain_spelling",
    "round_whole",
    "safe_ratio",
    "share_to_count",
    "split_chained",
    "split_first",
    "split_from_right",
    "strict_cast",
    "week_start",
    "whole_number",
]
