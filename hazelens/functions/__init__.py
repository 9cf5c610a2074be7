"""Column functions: pure expressions, evaluated inside whole-stage codegen."""

from hazelens.functions.columns import (
    ALL_PROVINCES,
    GOOD_THRESHOLD,
    UNICODE_SPACE_CLASS,
    aqi_color,
    calendar_parts,
    display_number,
    display_signed_number,
    json_integer,
    parse_decimal,
    province_of,
    reading_timestamp,
    strip_unicode_space,
)

__all__ = [
    "ALL_PROVINCES", "GOOD_THRESHOLD", "UNICODE_SPACE_CLASS", "aqi_color", "calendar_parts",
    "display_number", "display_signed_number", "json_integer", "parse_decimal", "province_of",
    "reading_timestamp", "strip_unicode_space",
]
