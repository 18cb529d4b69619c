"""Extract page links as rows. Pages are parsed map-side, so only links are passed downstream."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.functions import html
from tallyline.functions.urls import absolute_url, page_key


def _explode_links(pages: DataFrame, anchors: Column) -> DataFrame:
    exploded_hrefs = F.posexplode(html.hrefs(anchors)).alias("link_no", "href")
    links = pages.select(*pages.drop("html").columns, exploded_hrefs)
    return links.withColumn("link_no", F.col("link_no") + 1)


def all_links(pages: DataFrame) -> DataFrame:
    """Return one row per anchor, replacing ``html`` with a 1-based ``link_no`` and the ``href``.

    The ``href`` is neither trimmed nor resolved, and is null for an anchor without one.
    """
    return _explode_links(pages, html.opening_tags(F.col("html"), "a"))


def scoped_links(pages: DataFrame, tag: str, css_class: str) -> DataFrame:
    """Like ``all_links``, but only for anchors inside elements with the given tag and CSS class."""
    return _explode_links(pages, html.anchors_within(F.col("html"), tag, css_class))


def resolve_links(links: DataFrame, prefix: str) -> DataFrame:
    """Drop links with a null or empty ``href`` and add the target's ``url`` and ``page_key``."""
    url = absolute_url(F.col("href"), prefix)
    return links.filter(F.col("href") != "").withColumns(
        {"url": url, "page_key": page_key(url)}
    )
