"""Page collector: crawl planning, page storage and game data extraction.

Fetching is handled by a polite, rate-limited client outside Spark. This package reads the
client's fetch log and outputs the list of pages that still need to be fetched.
"""
