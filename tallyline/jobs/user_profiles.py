"""User profile table: first and last activity and latest attributes, upserted batch by batch."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.functions import measures
from tallyline.functions.profiles import max_columns
from tallyline.operators.filters import filter_not_null
from tallyline.schemas import FEED_ACTIONS_SCHEMA, LONG, TIME, make_schema
from tallyline.sources.inputs import enforce_input_schema
from tallyline.sources.tables import DEFAULT_BUCKETS, BatchLog, HashPartitioner

ATTRIBUTES = ("gender", "age", "os", "source")
USER_PROFILE_SCHEMA = make_schema(
    user_id=LONG,
    first_seen=TIME,
    last_seen=TIME,
    events=LONG,
    **{
        name: make_schema(seen=TIME, value=FEED_ACTIONS_SCHEMA[name].dataType)
        for name in ATTRIBUTES
    },
)


def _combine(users: DataFrame) -> DataFrame:
    return users.groupBy("user_id").agg(
        F.min("first_seen").alias("first_seen"),
        *measures.sum_columns("events"),
        *max_columns("last_seen", *ATTRIBUTES),
    )


class UserProfiles:
    """Merge-on-read user profile table at ``path``, created if it does not exist.

    Each attribute is stored with its event time, so a late-arriving row never overwrites a newer
    value and batch order does not matter. A batch therefore only appends rows for its own users,
    and ``read`` merges them with earlier batches.
    """

    def __init__(
        self, spark: SparkSession, path: str, buckets: int = DEFAULT_BUCKETS
    ) -> None:
        self._table = BatchLog(
            spark,
            path,
            USER_PROFILE_SCHEMA,
            HashPartitioner("user_id", buckets),
            combine=_combine,
        )

    def merge(self, batch_id: str, feed: DataFrame) -> None:
        """Upsert the users in a batch, unless ``batch_id`` has already been applied."""
        valid_events = filter_not_null(
            enforce_input_schema(feed, "feed_actions"), "user_id", "time"
        )
        if self._table.has_applied(batch_id):
            return
        profiles = valid_events.groupBy("user_id", *ATTRIBUTES).agg(
            F.min("time").alias("first_seen"),
            F.max("time").alias("last_seen"),
            F.count("*").alias("events"),
        )
        seen_at = F.col("last_seen").alias("seen")
        timestamped_attributes = {
            name: F.when(
                F.isnotnull(name), F.struct(seen_at, F.col(name).alias("value"))
            )
            for name in ATTRIBUTES
        }
        affected_partitions = self._table.sizes_of(valid_events)
        self._table.add(
            batch_id,
            _combine(profiles.withColumns(timestamped_attributes)),
            affected_partitions,
        )
        self._table.mark_applied(batch_id)
        self._table.compact(affected_partitions, is_final=self._table.has_applied)

    def read(self) -> DataFrame:
        """Return one row per user with each attribute's latest non-null value (largest on ties)."""
        values = {name: F.col(f"{name}.value") for name in ATTRIBUTES}
        return self._table.current().withColumns(values)
