"""Column expressions shared by the operators."""

from wavefold.functions.csvline import csv_fields, csv_line, csv_quote, strip_line
from wavefold.functions.text import blank_to_null, clean_cell, surrogate_key, unicode_trim

__all__ = [
    "blank_to_null",
    "clean_cell",
    "csv_fields",
    "csv_line",
    "csv_quote",
    "strip_line",
    "surrogate_key",
    "unicode_trim",
]
