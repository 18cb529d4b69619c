"""Configuration for the target site's structure and the crawl scope."""

import re
from dataclasses import dataclass
from string import Formatter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.functions.text import contains_all, contains_any, render_template

SCHEDULES_COLLECTION = "standings"
BOX_SCORES_COLLECTION = "scores"

HTML_EXTENSION = ".html"
HTML_END_TAG = "</html>"


@dataclass(frozen=True)
class SiteConfig:
    """URL patterns, selectors and crawl scope for a site.

    Season indexes link to monthly schedules through a menu, and schedules link to box scores.
    Schedules are collected for all ``seasons``, and box scores only for ``years``.
    ``index_path`` must contain ``{league}`` and ``{season}`` exactly once each.
    """

    prefix: str
    index_path: str = "/leagues/{league}_{season}_games.html"
    seasons: range = range(1994, 2024)
    years: tuple[int, ...] = (1994, 1995, 2008, 2009, 2014, 2017)
    menu_tag: str = "div"
    menu_class: str = "filter"
    box_score_mark: str = "boxscore"

    def seed_urls(self, leagues: DataFrame) -> DataFrame:
        """Build the index ``url`` for every league and season, whether or not the page exists."""
        seasons = F.explode(F.lit(list(self.seasons)).cast("array<int>"))
        path = render_template(
            self.index_path, {"league": F.col("league"), "season": F.col("season")}
        )
        league_seasons = leagues.select("league", seasons.alias("season"))
        return league_seasons.withColumn("url", F.concat(F.lit(self.prefix), path))

    def indexed_league(self, url: Column) -> Column:
        """Extract the league code from a configured season's index URL; null for any other URL."""
        field_patterns = {
            "league": "(.*)",
            "season": f"(?:{'|'.join(map(str, self.seasons))})",
            None: "",
        }
        template_parts = Formatter().parse(self.index_path)
        path_pattern = "".join(
            re.escape(literal) + field_patterns[name]
            for literal, name, *_ in template_parts
        )
        url_pattern = rf"(?s)\A{re.escape(self.prefix)}{path_pattern}\z"
        return F.get(F.regexp_extract_all(url, F.lit(url_pattern)), 0)

    def is_wanted_schedule(self, page_key: Column) -> Column:
        """Check whether a schedule's box scores should be collected."""
        return page_key.contains(HTML_EXTENSION) & contains_any(page_key, self.years)

    def is_box_score_link(self, href: Column) -> Column:
        """Check whether an href or URL points to a box score."""
        return contains_all(href, (self.box_score_mark, HTML_EXTENSION))
