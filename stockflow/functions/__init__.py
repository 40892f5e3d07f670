"""Column expressions shared by the operators; all run inside the JVM."""

from stockflow.functions.dates import parse_month_first
from stockflow.functions.flags import encode_flag, is_known_flag
from stockflow.functions.headers import normalize_header, normalize_header_text
from stockflow.functions.ids import canonical_id
from stockflow.functions.numbers import clean_double, round_to, whole_ceil, whole_floor

__all__ = [
    "canonical_id", "clean_double", "encode_flag", "is_known_flag", "normalize_header",
    "normalize_header_text", "parse_month_first", "round_to", "whole_ceil", "whole_floor",
]
