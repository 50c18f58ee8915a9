"""Read a feed with Structured Streaming and process it in micro-batches."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from careloop.sources.files import Location
from careloop.sources.schemas import TABLE_SCHEMAS
from careloop.sources.scratch import scratch_scope
from careloop.sources.store import Store
from careloop.sources.tracker import Tracker


@dataclass(frozen=True)
class StreamOptions:
    """Source, checkpoint and trigger settings for a stream.

    ``feed`` is a directory into which complete Parquet files are moved; it defaults to the source's feed table.
    ``progress`` is the checkpoint root and defaults to ``<output>/_progress``. Without a trigger ``interval``
    such as ``"1 minute"``, the stream processes all available data and stops. ``files_per_batch`` limits
    the number of files per micro-batch.
    """

    feed: str | None = None
    progress: str | None = None
    interval: str | None = None
    files_per_batch: int | None = None


CATCH_UP = StreamOptions()


@dataclass(frozen=True)
class FeedConsumer:
    """Consumes a tracker's feed and writes to a store. ``name`` isolates its checkpoint from other streams."""

    name: str
    tracker: Tracker
    store: Store
    options: StreamOptions

    def read(self, table: str = "event_changes") -> DataFrame:
        """Return the feed as a streaming DataFrame with its declared schema."""
        spark = self.tracker.spark
        table_schema = TABLE_SCHEMAS[table]
        feed = (
            Location(spark, self.options.feed)
            if self.options.feed
            else self.tracker.files(table)
        )
        reader = spark.readStream.schema(table_schema.ddl)
        if self.options.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.options.files_per_batch)
        # The file source requires a directory or glob, so pass a single file as a glob that matches only that file.
        parent_dir, _, file_name = feed.path.rpartition("/")
        return table_schema.from_stored(
            reader.parquet(
                f"{parent_dir or '.'}/{{{file_name}}}" if feed.is_file() else feed.path
            )
        )

    def run(
        self, stream_df: DataFrame, process_batch: Callable[[DataFrame], object]
    ) -> None:
        """Run ``process_batch`` on each micro-batch and publish its writes to the store as one release."""

        def publish_batch(batch: DataFrame, batch_id: int | None) -> None:
            self.publish(lambda: process_batch(batch), batch_id)

        trigger = (
            {"processingTime": self.options.interval}
            if self.options.interval
            else {"availableNow": True}
        )
        writer = stream_df.writeStream.foreachBatch(publish_batch).trigger(**trigger)
        query = writer.option("checkpointLocation", self._checkpoint().path).start()
        try:
            query.awaitTermination()
        finally:
            query.stop()
        if self.name not in self.store.facts:
            # No data has arrived yet. Publish an empty batch so readers find empty tables instead of missing ones.
            publish_batch(self.store.spark.createDataFrame([], stream_df.schema), None)

    def publish(
        self, write_fn: Callable[[], object], batch_id: int | None = None
    ) -> None:
        """Run ``write_fn`` on the latest release and publish the result, retrying if another job publishes first."""

        def attempt_publish() -> None:
            self.tracker.reload()
            with scratch_scope(self.store.spark):
                write_fn()
            self.store.publish(**{self.name: {"batch": batch_id}})

        self.store.on_newest(attempt_publish)

    def _checkpoint(self) -> Location:
        output = self.store.location
        checkpoint_root = (
            Location(output.spark, self.options.progress)
            if self.options.progress
            else output / "_progress"
        )
        # Resuming from a checkpoint into an output that lacks the committed batches would silently skip their changes.
        if (
            self.name not in self.store.facts
            and (checkpoint_root / self.name / "commits").names()
        ):
            raise RuntimeError(
                f"the progress in {checkpoint_root.path} was made for another output than {output.path}"
            )
        return checkpoint_root / self.name
