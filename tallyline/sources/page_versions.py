"""Resolve current versions in a page store, which keeps repairs alongside the damaged pages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PAGE_KEY_COLUMNS = ["collection", "page_key"]
# Values of the ``page_state`` partition column.
INTACT = "intact"
DAMAGED = "damaged"
REPAIR = "repair"


def get_current_pages(stored_df: DataFrame) -> DataFrame:
    """Return one row per collection and key. Intact pages bypass the join to avoid a shuffle."""
    # Spark reads the partition value of an empty collection name back as null.
    pages_df = stored_df.fillna({"collection": ""})
    state = F.col("page_state")
    repairs_df = pages_df.filter(state == REPAIR)
    unrepaired_df = pages_df.filter(state == DAMAGED).join(
        repairs_df, PAGE_KEY_COLUMNS, "left_anti"
    )
    return (
        pages_df.filter(state != DAMAGED).unionByName(unrepaired_df).drop("page_state")
    )
