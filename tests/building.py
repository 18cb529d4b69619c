"""Builders for small hand-written input tables. All users, pages and games are synthetic."""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyline import schemas

SITE_PREFIX = "https://site.example"

_EVENT_DEFAULTS = {
    "gender": 1,
    "age": 20,
    "os": "Android",
    "loaded_at": datetime(2024, 1, 1),
}


def make_timestamp(text: str | None) -> datetime | None:
    """Parse ``MM-DD`` and an optional time of day as a timestamp in 2023."""
    return text and datetime.fromisoformat(f"2023-{text}")


def make_date(text: str) -> date:
    """Parse ``MM-DD`` as a date in 2023."""
    return make_timestamp(text).date()


def view(user: int | None, post: int | None, time: str | None, **other) -> dict:
    row = {
        "user_id": user,
        "post_id": post,
        "action": "view",
        "time": make_timestamp(time),
        "source": "ads",
    }
    return {**_EVENT_DEFAULTS, **row, **other}


def like(user: int | None, post: int | None, time: str | None, **other) -> dict:
    return view(user, post, time, action="like", **other)


def make_message(
    sender: int | None, receiver: int | None, time: str | None, **other
) -> dict:
    return {
        **_EVENT_DEFAULTS,
        "user_id": sender,
        "receiver_id": receiver,
        "time": make_timestamp(time),
        **other,
    }


def make_fetch(
    fetch_id: int, path: str, html: str | None, status: int | None = 200, **other
) -> dict:
    """Build a fetch log row. By default, ``fetched_at`` increases with ``fetch_id``."""
    row = {
        "fetch_id": fetch_id,
        "url": SITE_PREFIX + path,
        "status": status,
        "html": html,
    }
    return {
        **row,
        "fetched_at": make_timestamp("12-01") + timedelta(minutes=fetch_id),
        **other,
    }


def make_game(game_id: int, day: str, team_ids: tuple, points: tuple, **other) -> dict:
    """Build a game result row. ``team_ids`` and ``points`` are (home, away) pairs."""
    return {
        "game_id": game_id,
        "league": "AAAA",
        "season": 2024,
        "game_date": make_date(day),
        "home_team_id": team_ids[0],
        "away_team_id": team_ids[1],
        "home": {"pts": points[0]},
        "away": {"pts": points[1]},
        **other,
    }


def make_anchors(*hrefs: str) -> str:
    return "".join(f'<a href="{href}">link</a>' for href in hrefs)


class DataFrameBuilder:
    """Build DataFrames from rows given as dicts or tuples."""

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark

    def table(
        self, schema: StructType | str, rows: Iterable[dict | tuple]
    ) -> DataFrame:
        schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        records = [
            row if isinstance(row, dict) else dict(zip(schema.names, row))
            for row in rows
        ]
        return self.spark.createDataFrame(
            pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
        )

    def feed(self, *rows: dict) -> DataFrame:
        return self.table(schemas.FEED_ACTIONS_SCHEMA, rows)

    def messages(self, *rows: dict) -> DataFrame:
        return self.table(schemas.MESSAGE_ACTIONS_SCHEMA, rows)

    def fetches(self, *rows: dict) -> DataFrame:
        return self.table(schemas.CRAWL_PAGES_SCHEMA, rows)

    def pages(self, *rows: tuple) -> DataFrame:
        return self.table(schemas.PAGE_STORE_SCHEMA, rows)

    def leagues(self, *codes: str) -> DataFrame:
        return self.table(schemas.LEAGUES_SCHEMA, zip(codes))

    def games(self, *rows: dict) -> DataFrame:
        return self.table(schemas.GAME_RESULTS_SCHEMA, rows)

    def evaluate(self, data_type: str, values: Iterable, column_fn) -> list:
        """Apply a column function to each value and return the results in input order."""
        df = self.table(f"place int, value {data_type}", enumerate(values))
        return [
            result
            for _, result in sorted(df.select("place", column_fn(df.value)).collect())
        ]


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopping_at(owner: type, method: str, call: int = 1) -> Iterator[None]:
    """Inject a crash just before the nth call to ``method`` and assert that the block hits it."""
    original, calls = getattr(owner, method), []

    def crash_on_nth_call(*args, **kwargs):
        calls.append(method)
        if len(calls) == call:
            raise SimulatedCrash("stopped for the test")
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped for the test"
    ):
        patch.setattr(owner, method, crash_on_nth_call)
        yield


def list_data_files(table_dir: str, subdir_glob: str = "[!_]*") -> set[Path]:
    """Return a table's Parquet files under the subdirectories matching ``subdir_glob``."""
    return set(Path(table_dir).glob(f"{subdir_glob}/**/*.parquet"))
