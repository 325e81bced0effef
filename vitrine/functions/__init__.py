"""Column expressions shared by the jobs: money, whole numbers, dates and text."""

from vitrine.functions.columns import (
    MONEY,
    MONEY_SUM,
    blank_if_null,
    month_index,
    month_text,
    money,
    money_text,
    normalised_name,
    normalised_text,
    strict_date,
    thousands_half_even,
    thousands_half_up,
    whole,
    whole_text,
)

__all__ = [
    "MONEY",
    "MONEY_SUM",
    "blank_if_null",
    "month_index",
    "month_text",
    "money",
    "money_text",
    "normalised_name",
    "normalised_text",
    "strict_date",
    "thousands_half_even",
    "thousands_half_up",
    "whole",
    "whole_text",
]
