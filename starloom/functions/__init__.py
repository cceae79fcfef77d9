"""Scalar column functions: calendar parts, landed-text fields and geography."""

from starloom.functions.dates import (
    calendar_columns,
    date_key,
    month_text,
    purchase_date,
    purchase_moment,
)
from starloom.functions.text import double_field, is_blank, non_blank, text_field

__all__ = [
    "calendar_columns",
    "date_key",
    "double_field",
    "is_blank",
    "month_text",
    "non_blank",
    "purchase_date",
    "purchase_moment",
    "text_field",
]
