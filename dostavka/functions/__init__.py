"""Column expressions shared by the reports. All are built-in Spark expressions (no UDFs)."""

from dostavka.functions.expressions import (
    calendar_year_age,
    completed_years_age,
    contains_lower,
    count_of_char,
    folded_text,
    full_name,
    integer_divide,
    line_value,
    month_name_padded,
    month_start,
    money,
    percent_text,
    round_money,
    round_to_whole,
    rounded_mean_of_money,
    year_text,
)

__all__ = [
    "calendar_year_age",
    "completed_years_age",
    "contains_lower",
    "count_of_char",
    "folded_text",
    "full_name",
    "integer_divide",
    "line_value",
    "month_name_padded",
    "month_start",
    "money",
    "percent_text",
    "round_money",
    "round_to_whole",
    "rounded_mean_of_money",
    "year_text",
]
