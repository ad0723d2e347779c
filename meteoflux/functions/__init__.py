"""Column expressions: calendar keys, number text, JSON codec and rounding."""

from meteoflux.functions.calendar import calendar_year, month_label, utc_date, utc_timestamp_text
from meteoflux.functions.codec import decode_frame, encode_reading, parse_utc_timestamp_text
from meteoflux.functions.numbers import (
    decimal_cell_value,
    is_decimal_text,
    normalize_zero,
    round_half_even_tenths,
    strict_number,
    text_to_report_value,
)

__all__ = [
    "calendar_year",
    "month_label",
    "utc_date",
    "utc_timestamp_text",
    "decode_frame",
    "encode_reading",
    "parse_utc_timestamp_text",
    "decimal_cell_value",
    "is_decimal_text",
    "normalize_zero",
    "round_half_even_tenths",
    "strict_number",
    "text_to_report_value",
]
