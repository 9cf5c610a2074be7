"""Scalar column expressions shared by the operators.

All of them are built from ``pyspark.sql.functions`` so they stay on the JVM
and inside whole-stage code generation; none evaluates Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The dashboard's "all provinces" option.  A selection that lists it covers
# every province that is known (never the readings without a province).
ALL_PROVINCES = "Select All"

# A reading is "good" when its index is strictly below this value.
GOOD_THRESHOLD = 25

# Unicode white space (the White_Space property): tab to carriage return,
# space, next line, no-break space, ogham space mark, en quad to hair space,
# line and paragraph separators, narrow no-break space, medium mathematical
# space and ideographic space.  Written for Java regular expressions.
UNICODE_SPACE_CLASS = (
    r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)

# Severity colours of the dashboard, by inclusive upper bound of the index.
# A missing value is grey; anything above the last bound is the last colour.
MISSING_COLOR = "#d3d3d3"
COLOR_BANDS = [
    (25, "#a8e05f"),
    (50, "#fdd74b"),
    (100, "#fe9b57"),
    (200, "#fe6a69"),
    (300, "#a97abc"),
]
ABOVE_BANDS_COLOR = "#a87383"

# Unit printed after values on the dashboard.
UNIT = " µg/m³"

_DECIMAL_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_ASCII_INTEGER = r"\A *-?[0-9]+ *\z"

# Stands before every JSON number once numbers are kept as text.
NUMBER_MARK = "\u0001"
# What lies before a number outside strings (other characters and whole strings), then the number.
_BARE_NUMBER = r'''\G((?:[^"\-0-9]++|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)(-?[0-9][0-9.eE+\-]*+)'''


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_unicode_space(text: Column | str) -> Column:
    """Remove leading and trailing Unicode white space (``trim`` only removes spaces)."""
    pattern = f"^{UNICODE_SPACE_CLASS}+|{UNICODE_SPACE_CLASS}+$"
    return F.regexp_replace(_col(text), pattern, "")


def province_of(area: Column | str) -> Column:
    """Province named at the end of an English address.

    The text after the last comma, stripped of Unicode white space, when the
    address has a comma followed by at least one character; NULL otherwise.
    ``"x, South "`` gives ``"South"``, ``"x,"`` NULL and ``"x, "`` the empty string.
    """
    area = _col(area)
    tail = F.substring_index(area, ",", -1)
    return F.when((F.instr(area, ",") > 0) & (F.length(tail) > 0), strip_unicode_space(tail))


def aqi_color(aqi: Column | str) -> Column:
    """Severity colour of an index value; the feed's own colour id is ignored."""
    aqi = _col(aqi)
    expr = F.when(aqi.isNull(), F.lit(MISSING_COLOR))
    for bound, color in COLOR_BANDS:
        expr = expr.when(aqi <= bound, F.lit(color))
    return expr.otherwise(F.lit(ABOVE_BANDS_COLOR))


def parse_decimal(text: Column | str) -> Column:
    """Lenient number parse: surrounding white space ignored, anything else NULL.

    ``"n/a"``, ``""``, ``"-"``, ``"NaN"`` and ``"Infinity"`` all give NULL.
    """
    text = _col(text)
    trimmed = strip_unicode_space(text)
    # Fast path: a plain number with no surrounding space needs no stripping.
    return (F.when(text.rlike(_DECIMAL_NUMBER), text.try_cast("double"))
            .when(trimmed.rlike(_DECIMAL_NUMBER), trimmed.try_cast("double")))


def reading_timestamp(date: Column | str, time: Column | str) -> Column:
    """A poll stamp from the feed's separate date and ``HH:MM`` time texts."""
    return F.concat(_col(date), F.lit(" "), _col(time)).try_cast("timestamp_ntz")


def mark_numbers(body: Column | str) -> Column:
    """A JSON document whose numbers are marked strings, so that parsing keeps their spelling."""
    return F.regexp_replace(_col(body), _BARE_NUMBER, r'$1"\\u0001$2"')


def _is_number(value: Column) -> Column:
    return value.startswith(NUMBER_MARK)


def json_text(value: Column | str) -> Column:
    """The text of a leaf as it was sent, be it a string or a number."""
    value = _col(value)
    return F.when(_is_number(value), F.substring(value, 2, 2**31 - 1)).otherwise(value)


def json_integer(value: Column | str) -> Column:
    """Integer of a leaf parsed from a marked document, or NULL when it is not one.

    A JSON number counts, truncated toward zero; so does a string of ASCII
    digits with an optional leading minus and padding spaces.  ``"N/A"``,
    ``"12.0"``, booleans, objects and JSON null give NULL.
    """
    value = _col(value)
    return (F.when(_is_number(value), json_text(value).try_cast("double").try_cast("int"))
            .when(value.rlike(_ASCII_INTEGER), F.trim(value).try_cast("int")))


def calendar_parts(ts: Column | str) -> dict[str, Column]:
    """Year, month, day and hour of a stamp: the lake's directory keys."""
    ts = _col(ts)
    return {
        "year": F.year(ts),
        "month": F.month(ts),
        "day": F.dayofmonth(ts),
        "hour": F.hour(ts),
    }


def display_number(value: Column | str, unit: str = UNIT) -> Column:
    """A value to one decimal followed by its unit, NULL for NULL."""
    value = _col(value)
    return F.when(value.isNotNull(), F.concat(F.format_string("%.1f", value.cast("double")), F.lit(unit)))


def display_signed_number(value: Column | str, unit: str = UNIT) -> Column:
    """A change to one decimal with an explicit sign, NULL for NULL.

    The sign is that of the unrounded value, so -0.04 prints as ``-0.0``.
    """
    value = _col(value).cast("double")
    magnitude = F.format_string("%.1f", F.abs(value))
    sign = F.when(value < 0, F.lit("-")).otherwise(F.lit("+"))
    return F.when(value.isNotNull(), F.concat(sign, magnitude, F.lit(unit)))
