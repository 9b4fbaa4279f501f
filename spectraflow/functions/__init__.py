"""Column expressions shared by the sources and operators."""

from .grammars import (FILE_TIME_PATTERN, FIRST_NUMBER_PATTERN, HEADER_KEYWORDS,
                       POTENTIAL_PATTERN, TRAILING_NUMBER_PATTERN, file_stem,
                       has_header_keyword, parse_file_time, parse_first_number,
                       parse_potential, parse_trailing_number)
from .numeric import (bin_wavenumber, decimal_bin_key, float_bin_key, format_fixed,
                      is_decimal_or_nan, label_value, parse_decimal, parse_number,
                      python_mod, round_half_even)
from .sweep import cv_valid, lv_valid, start_inside
from .text import csv_fields, drop_trailing_cr, natural_key, trim_line, unquote

__all__ = [
    "FILE_TIME_PATTERN", "FIRST_NUMBER_PATTERN", "HEADER_KEYWORDS", "POTENTIAL_PATTERN",
    "TRAILING_NUMBER_PATTERN", "bin_wavenumber", "csv_fields", "cv_valid",
    "decimal_bin_key", "drop_trailing_cr", "file_stem", "float_bin_key", "format_fixed",
    "has_header_keyword", "is_decimal_or_nan", "label_value", "lv_valid",
    "natural_key", "parse_decimal", "parse_file_time", "parse_first_number", "parse_number",
    "parse_potential", "parse_trailing_number", "python_mod", "round_half_even",
    "start_inside", "trim_line", "unquote",
]
