"""Scalar column expressions: request rules, time, arithmetic and text rendering."""

from readership.functions.ip import VALID_IP_PATTERN, is_invalid_ip, is_valid_ip
from readership.functions.requests import (
    above_error_rate,
    clock_slot,
    error_bp,
    int_div,
    is_error,
    is_view,
    local_day,
    slug_of,
)
from readership.functions.text import (
    EM_DASH,
    article_line,
    author_line,
    compat_day_label,
    compat_error_day_line,
    error_day_line,
    format_count,
    format_day,
    format_percent,
)

__all__ = [
    "EM_DASH",
    "VALID_IP_PATTERN",
    "above_error_rate",
    "article_line",
    "author_line",
    "clock_slot",
    "compat_day_label",
    "compat_error_day_line",
    "error_bp",
    "error_day_line",
    "format_count",
    "format_day",
    "format_percent",
    "int_div",
    "is_error",
    "is_invalid_ip",
    "is_valid_ip",
    "is_view",
    "local_day",
    "slug_of",
]
