"""Spark product analytics for a feed-and-messaging app, plus a basketball page scraper."""

__version__ = "0.1.0"
