"""Crawl frontier of box scores to fetch, updated incrementally from the fetch log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.collector import links
from tallyline.collector.fetches import filter_usable_fetches
from tallyline.collector.frontier import exclude_stored_pages
from tallyline.collector.site import BOX_SCORES_COLLECTION, SiteConfig
from tallyline.plans.lineage import staged
from tallyline.schemas import BOOLEAN, INT, LONG, STRING, TIME, make_schema
from tallyline.sources.tables import DEFAULT_BUCKETS, BatchLog, HashPartitioner
from tallyline.streaming.arrivals import StreamJob, append_batch_to_log

# Column order after the key sets deduplication priority: fetches first, then the oldest link.
QUEUE_SCHEMA = make_schema(
    page_key=STRING,
    wanted=BOOLEAN,
    found_at=TIME,
    fetch_id=LONG,
    link_no=INT,
    url=STRING,
)


def _deduplicate_queue(queue: DataFrame) -> DataFrame:
    first_entry = F.min(F.struct(*QUEUE_SCHEMA.names[1:])).alias("first")
    return queue.groupBy("page_key").agg(first_entry).select("page_key", "first.*")


class BoxScoreQueue(StreamJob):
    """Enqueue box scores linked from fetched schedules and dequeue them once fetched.

    Keys already in ``store`` when the job starts are never enqueued. Batches are append-only.
    A fetch entry takes precedence over all link entries for its key, including late arrivals.
    """

    def __init__(
        self,
        spark: SparkSession,
        target: str,
        store: DataFrame,
        site: SiteConfig,
        buckets: int = DEFAULT_BUCKETS,
    ) -> None:
        partitioner = HashPartitioner("page_key", buckets)
        super().__init__(
            BatchLog(
                spark, target, QUEUE_SCHEMA, partitioner, combine=_deduplicate_queue
            )
        )
        self._store, self._site = store, site

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return filter_usable_fetches(stream_df)

    def absorb(self, batch_df: DataFrame, batch_id: str) -> None:
        is_box_score = F.col("url").contains(self._site.box_score_mark)
        fetched_df = batch_df.filter(is_box_score).select(
            "page_key", F.lit(False).alias("wanted")
        )
        linked_df = self._linked_keys(batch_df.filter(~is_box_score))
        with staged(
            linked_df.unionByName(fetched_df.distinct(), allowMissingColumns=True)
        ) as entries_df:
            append_batch_to_log(self.table, batch_id, entries_df)

    def result(self) -> DataFrame:
        return (
            self.table.current().filter("wanted").select("page_key", "url", "found_at")
        )

    def _linked_keys(self, pages_df: DataFrame) -> DataFrame:
        schedules_df = pages_df.filter(self._site.is_wanted_schedule(F.col("page_key")))
        links_df = links.all_links(
            schedules_df.select(
                F.col("fetched_at").alias("found_at"), "fetch_id", "html"
            )
        )
        links_df = links_df.filter(self._site.is_box_score_link(F.col("href")))
        resolved_df = links.resolve_links(links_df, self._site.prefix).filter(
            F.col("page_key") != ""
        )
        first_links_df = _deduplicate_queue(
            resolved_df.withColumn("wanted", F.lit(True))
        )
        return exclude_stored_pages(first_links_df, self._store, BOX_SCORES_COLLECTION)
