"""Input table schemas and schema validation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIME = TimestampNTZType()


class SchemaError(ValueError):
    """Raised when a required column is missing or has an incompatible type."""


def make_schema(**fields: DataType) -> StructType:
    """Build a schema with the given nullable columns, in order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def extend_schema(schema: StructType, **fields: DataType) -> StructType:
    """Return ``schema`` with the given columns added; existing columns keep their position."""
    return make_schema(**{**{field.name: field.dataType for field in schema}, **fields})


FEED_EVENT_SCHEMA = make_schema(
    user_id=LONG,
    post_id=LONG,
    action=STRING,
    time=TIME,
    gender=INT,
    age=INT,
    os=STRING,
    source=STRING,
)
FEED_ACTIONS_SCHEMA = extend_schema(FEED_EVENT_SCHEMA, loaded_at=TIME)
MESSAGE_ACTIONS_SCHEMA = make_schema(
    user_id=LONG,
    receiver_id=LONG,
    time=TIME,
    gender=INT,
    age=INT,
    os=STRING,
    loaded_at=TIME,
)
FEED_EXPORT_SCHEMA = make_schema(file_name=STRING, line_no=LONG, line=STRING)

LEAGUES_SCHEMA = make_schema(league=STRING)
CRAWL_PAGES_SCHEMA = make_schema(
    fetch_id=LONG, url=STRING, status=INT, html=STRING, fetched_at=TIME
)
PAGE_STORE_SCHEMA = make_schema(
    collection=STRING, page_key=STRING, url=STRING, html=STRING
)
BOX_SCORE_ARCHIVE_SCHEMA = make_schema(page_id=LONG, page_key=STRING, html=STRING)

# One team's totals in a game: points; field goals, three-pointers and free throws made and
# attempted; offensive and defensive rebounds; assists, steals, blocks, turnovers and fouls.
TEAM_STATISTICS = tuple("pts fg fga fg3 fg3a ft fta orb drb ast stl blk tov pf".split())
TEAM_TOTALS_SCHEMA = make_schema(**dict.fromkeys(TEAM_STATISTICS, INT))
UPCOMING_GAMES_SCHEMA = make_schema(
    game_id=LONG,
    league=STRING,
    season=INT,
    game_date=DATE,
    home_team_id=LONG,
    away_team_id=LONG,
)
GAME_RESULTS_SCHEMA = extend_schema(
    UPCOMING_GAMES_SCHEMA, home=TEAM_TOTALS_SCHEMA, away=TEAM_TOTALS_SCHEMA
)

# Types that may be cast to each declared type. Zoned timestamps convert in the session time zone.
_COMPATIBLE_TYPES = {
    "bigint": {"tinyint", "smallint", "int"},
    "int": {"tinyint", "smallint"},
    "double": {"float"},
    "timestamp_ntz": {"timestamp"},
}


def conform_to_schema(
    df: DataFrame, schema: StructType, table_name: str, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Validate ``df`` and select the schema's columns in order, casting compatible types.

    Other columns are dropped unless listed in ``keep``. A single ``SchemaError``, prefixed with
    ``table_name``, reports every missing or mistyped column before any data is read.
    """
    actual_types = dict(df.dtypes)
    errors = []
    for field in schema:
        expected_type = field.dataType.simpleString()
        if field.name not in actual_types:
            errors.append(f"column {field.name} is missing")
        elif actual_types[field.name] not in {
            expected_type,
            *_COMPATIBLE_TYPES.get(expected_type, ()),
        }:
            errors.append(
                f"column {field.name} is {actual_types[field.name]}, not {expected_type}"
            )
    if errors:
        raise SchemaError(f"{table_name}: {'; '.join(errors)}")
    columns = [
        (
            field.name
            if actual_types[field.name] == field.dataType.simpleString()
            else F.col(field.name).cast(field.dataType)
        )
        for field in schema
    ]
    return df.select(*columns, *(column for column in keep if column in actual_types))
