"""Helpers for page URLs, storage keys and file names."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_EMPTY_NAME_PLACEHOLDER = "%"


def page_key(url: Column | str) -> Column:
    """Return a page's storage key: the text after the URL's last slash, query string included."""
    return F.substring_index(url, "/", -1)


def absolute_url(href: Column, prefix: str) -> Column:
    """Prepend the site prefix to ``href`` unless it is already an http or https URL."""
    is_absolute = href.startswith("http://") | href.startswith("https://")
    return F.when(is_absolute, href).otherwise(F.concat(F.lit(prefix), href))


def to_file_name(text: Column) -> Column:
    """Percent-encode any text into a portable file name that is neither empty nor hidden."""
    name = F.replace(F.url_encode(text), F.lit("+"), F.lit("%20"))
    for pattern, escape in ((r"\*", "%2A"), (r"\A\.", "%2E"), (r"\A_", "%5F")):
        name = F.regexp_replace(name, pattern, escape)
    return F.when(text == "", _EMPTY_NAME_PLACEHOLDER).otherwise(name)


def from_file_name(name: Column) -> Column:
    """Reverse ``to_file_name``. Names with invalid percent-encoding are returned unchanged."""
    text = F.try_url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))
    return F.when(name == _EMPTY_NAME_PLACEHOLDER, "").otherwise(F.coalesce(text, name))
