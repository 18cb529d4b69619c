"""Per-game Elo ratings for teams.

A rating depends on every earlier game of the team's opponents, so games must be processed in
order. Spark sorts them by league, and each task streams through its leagues, keeping one rating
per team as state. A league too large for one task is split into chunks processed in parallel.
"""

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyline.operators.graphs import connected_components
from tallyline.operators.joins import HotKeys, salted_lookup_join
from tallyline.operators.ranking import add_global_row_number
from tallyline.plans.lineage import Workspace, materialize_to_parquet
from tallyline.schemas import DOUBLE, extend_schema

INITIAL_RATING = 1500.0
K_FACTOR = 20.0
# A rating advantage of this many points makes a team ten times as likely to win as to lose.
ELO_SCALE = 400.0
GAMES_PER_TASK = 1_000_000

_GAME_COLUMNS = [
    "game_id",
    "league",
    "game_date",
    "home_team_id",
    "away_team_id",
    "home_won",
]
_RATING_COLUMNS = ["home_rating", "away_rating"]
_CHUNK_KEYS = ["league", "stretch"]
# Deltas are multiples of this, so floating-point sums are exact and a league's total never drifts.
_MIN_RATING_DELTA = 2.0**-40


def compute_elo_ratings(
    results: DataFrame, k_factor: float = K_FACTOR, games_per_task: int = GAMES_PER_TASK
) -> DataFrame:
    """Compute both pre-game ratings and the home team's expected result and rating delta per game.

    Games are processed by date, then ID. Teams are keyed by league and team ID, and ratings carry
    over between seasons. Games in which a team plays itself are excluded.
    """
    games = results.filter(F.col("home_team_id") != F.col("away_team_id"))
    games = games.select(
        *_GAME_COLUMNS, *(F.lit(INITIAL_RATING).alias(name) for name in _RATING_COLUMNS)
    )
    large_leagues = HotKeys.measure(games, "league", games_per_task)
    small_league_games, large_league_games = large_leagues.split(games)
    rated_games = _follow(small_league_games, ["league"], k_factor)
    if not large_leagues.count:
        return rated_games
    chunked_games = _split_into_chunks(large_league_games, games_per_task)
    return rated_games.union(
        _rate_chunks_until_converged(chunked_games, k_factor).select(
            *rated_games.columns
        )
    )


def get_start_of_day_ratings(results: DataFrame) -> DataFrame:
    """Return each team's ``rating`` at the start of every date on which it plays."""
    team_days = _unpivot_team_ratings(compute_elo_ratings(results)).groupBy(
        "league", "team_id", "game_date"
    )
    return team_days.agg(F.min_by("before", "game_id").alias("rating"))


def _follow(games: DataFrame, group: list[str], k_factor: float) -> DataFrame:
    """Apply Elo updates in order per group, seeding each team's rating from its first row."""
    output_columns = [*_RATING_COLUMNS, "home_expected", "home_gain"]
    input_columns = [
        *group,
        "home_team_id",
        "away_team_id",
        *_RATING_COLUMNS,
        "home_won",
    ]

    def rate_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_key, ratings = None, {}
        for batch in batches:
            output_rows = []
            columns = [
                batch[name].to_numpy(zero_copy_only=False).tolist()
                for name in input_columns
            ]
            for *key, home_id, away_id, home_rating, away_rating, home_won in zip(
                *columns
            ):
                if key != current_key:
                    current_key, ratings = key, {}
                home_rating = ratings.get(home_id, home_rating)
                away_rating = ratings.get(away_id, away_rating)
                expected = 1 / (1 + 10 ** ((away_rating - home_rating) / ELO_SCALE))
                delta = 0.0 if home_won is None else k_factor * (home_won - expected)
                delta = round(delta / _MIN_RATING_DELTA) * _MIN_RATING_DELTA
                ratings[home_id], ratings[away_id] = (
                    home_rating + delta,
                    away_rating - delta,
                )
                output_rows.append((home_rating, away_rating, expected, delta))
            output_batch = batch.drop_columns(_RATING_COLUMNS)
            for name, values in zip(output_columns, zip(*output_rows)):
                output_batch = output_batch.append_column(name, pa.array(values))
            yield output_batch

    schema = extend_schema(
        games.drop(*_RATING_COLUMNS).schema, **dict.fromkeys(output_columns, DOUBLE)
    )
    sorted_games = games.repartition(*group).sortWithinPartitions(
        *group, "game_date", "game_id"
    )
    return sorted_games.mapInArrow(rate_partition, schema)


def _unpivot_team_ratings(rated_games: DataFrame) -> DataFrame:
    """Unpivot each game to one row per ``team_id``, with its ``before`` and ``after`` ratings."""
    side_structs = [
        F.struct(
            F.col(f"{side}_team_id").alias("team_id"),
            F.col(f"{side}_rating").alias("before"),
            (F.col(f"{side}_rating") + sign * F.col("home_gain")).alias("after"),
        )
        for side, sign in (("home", 1), ("away", -1))
    ]
    return rated_games.select("*", F.inline(F.array(*side_structs)))


def _split_into_chunks(games: DataFrame, length: int) -> DataFrame:
    """Add a global row number (``place``) and split games into equal-size chunks (``stretch``).

    Teams in different connected components of the matchup graph cannot affect each other, so
    games are ordered by component to minimize the number of teams that span a chunk boundary.
    """
    edges = games.select("home_team_id", "away_team_id").toDF("src", "dst")
    components = connected_components(edges).withColumnRenamed("node", "home_team_id")
    sort_keys = [
        F.col(name) for name in ("league", "component_id", "game_date", "game_id")
    ]
    numbered_games = add_global_row_number(
        salted_lookup_join(games, components, "home_team_id"), sort_keys, "place"
    )
    chunk_id = F.ceil(F.col("place") / length).alias("stretch")
    return materialize_to_parquet(
        numbered_games.select(*_GAME_COLUMNS, *_RATING_COLUMNS, "place", chunk_id),
        "stretches",
    )


def _rate_chunks_until_converged(games: DataFrame, k_factor: float) -> DataFrame:
    """Rate chunks in parallel until their opening ratings equal the preceding closing ratings.

    Each pass recomputes only the chunks whose opening ratings changed, and at least one more chunk
    converges. The effect of a team's initial rating vanishes after a few thousand games, so large
    chunks all converge in the second or third pass.
    """
    team_window = Window.partitionBy("league", "team_id").orderBy("stretch")
    previous_close = F.lag("close", default=INITIAL_RATING).over(team_window)
    pass_outputs = []
    pending_games = games
    unchanged_boundaries = []
    with Workspace() as pass_workspace, Workspace() as boundary_workspace:
        while True:
            rated_games = _follow(pending_games, _CHUNK_KEYS, k_factor).withColumn(
                "pass_no", F.lit(len(pass_outputs))
            )
            pass_outputs.append(pass_workspace.stage(rated_games))
            merged_boundaries = reduce(
                DataFrame.unionByName,
                unchanged_boundaries,
                _get_boundary_ratings(pass_outputs[-1]),
            )
            boundaries = boundary_workspace.advance(
                merged_boundaries.withColumn("due", previous_close)
            )
            stale_chunks = (
                boundaries.filter(F.col("due") != F.col("open"))
                .select(*_CHUNK_KEYS)
                .distinct()
            )
            if stale_chunks.isEmpty():
                rated_games = reduce(DataFrame.unionByName, pass_outputs)
                final_ratings = rated_games.join(
                    boundaries, [*_CHUNK_KEYS, "pass_no"], "left_semi"
                )
                return materialize_to_parquet(final_ratings, "ratings")
            pending_games = _attach_opening_ratings(
                games.join(stale_chunks, _CHUNK_KEYS, "left_semi"), boundaries
            )
            unchanged_boundaries = [
                boundaries.drop("due").join(stale_chunks, _CHUNK_KEYS, "left_anti")
            ]


def _get_boundary_ratings(rated_games: DataFrame) -> DataFrame:
    """Return each team's opening and closing rating in each chunk."""
    team_chunks = _unpivot_team_ratings(rated_games).groupBy(
        *_CHUNK_KEYS, "pass_no", "team_id"
    )
    return team_chunks.agg(
        F.min_by("before", "place").alias("open"),
        F.max_by("after", "place").alias("close"),
    )


def _attach_opening_ratings(games: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Join each game to the ratings its teams should have at the start of the chunk."""
    games = games.select(*_GAME_COLUMNS, "stretch", "place")
    opening_ratings = boundaries.select(*_CHUNK_KEYS, "team_id", "due")
    for side in ("home", "away"):
        join_keys = [*_CHUNK_KEYS, f"{side}_team_id"]
        games = games.join(
            opening_ratings.toDF(*join_keys, f"{side}_rating"), join_keys
        )
    return games
