"""Strict parsing of strings into typed values, and formatting of values as strings."""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import and_, or_
from string import Formatter

from pyspark.sql import Column
from pyspark.sql import functions as F

_ISO_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"


def _parse(text: Column, pattern: str, data_type: str) -> Column:
    """Validate the format before casting, as Spark accepts whitespace, signs and short forms."""
    return F.when(text.rlike(rf"\A{pattern}\z"), text.try_cast(data_type))


def parse_integer(text: Column, data_type: str) -> Column:
    """Parse an optional minus and ASCII digits as ``data_type``; null if invalid or on overflow."""
    return _parse(text, "-?[0-9]+", data_type)


def parse_count(text: Column) -> Column:
    """Parse one to nine ASCII digits as an int; null if invalid."""
    return _parse(text, "[0-9]{1,9}", "int")


def parse_date(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd`` date; null if invalid."""
    return _parse(text, _ISO_DATE_PATTERN, "date")


def parse_time(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd HH:mm:ss`` timestamp; null if invalid."""
    return _parse(
        text, _ISO_DATE_PATTERN + " [0-9]{2}:[0-9]{2}:[0-9]{2}", "timestamp_ntz"
    )


def parse_clock_seconds(text: Column) -> Column:
    """Parse a playing time such as ``36:19`` into seconds; null if invalid."""
    minutes, seconds = (
        F.substring_index(text, ":", count).try_cast("int") for count in (1, -1)
    )
    return F.when(text.rlike(r"\A[0-9]{1,3}:[0-9]{2}\z"), minutes * 60 + seconds)


def contains_all(text: Column, substrings: Iterable[object]) -> Column:
    """Check whether the text contains all of the substrings (case-sensitive)."""
    return reduce(
        and_, (text.contains(str(sub)) for sub in substrings), text.isNotNull()
    )


def contains_any(text: Column, substrings: Iterable[object]) -> Column:
    """Check whether the text contains any of the substrings (case-sensitive)."""
    return reduce(or_, (text.contains(str(sub)) for sub in substrings), F.lit(False))


def format_percent(numerator: Column, denominator: Column) -> Column:
    """Format a ratio of counts as ``12.3456%``, or ``n/a`` if the denominator is 0.

    Rounds half to even. Uses decimal division because floating-point error can round an exact
    half the wrong way.
    """
    percent = F.try_divide(
        (numerator * 100).cast("decimal(18,0)"), denominator.cast("decimal(18,0)")
    )
    return F.coalesce(
        F.concat(F.bround(percent, 4).cast("string"), F.lit("%")), F.lit("n/a")
    )


def render_template(template: str, values: Mapping[str, Column]) -> Column:
    """Fill the ``{name}`` fields of a template with the given columns."""
    parts = []
    for literal, name, format_spec, conversion in Formatter().parse(template):
        parts.append(F.lit(literal))
        if name is None:
            continue
        if name not in values or format_spec or conversion:
            raise ValueError(
                f"template fields must be plain names among {sorted(values)}: {name!r}"
            )
        parts.append(values[name].cast("string"))
    return F.concat(*parts)
