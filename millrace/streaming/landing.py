"""Ingest a topic into a JSON Lines landing directory registered as an external table."""

import hashlib
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from millrace.sources import files
from millrace.sources.catalog import refreshed_table, register_json_table
from millrace.sources.payloads import PARSERS
from millrace.sources.topics import Topic
from millrace.streaming.runtime import append_to_folder, await_termination


@dataclass(frozen=True)
class Landing:
    """The landing directory, checkpoint directory and table name for a feed in ``PARSERS``."""

    feed: str
    folder: str
    progress: str
    table: str

    @classmethod
    def below(cls, root: str, feed: str) -> "Landing":
        """Create a ``Landing`` under ``root``, with a table name unique to that root."""
        suffix = hashlib.sha256(root.encode()).hexdigest()[:12]
        return cls(
            feed, f"{root}/{feed}", f"{root}/progress/{feed}", f"{feed}_{suffix}"
        )

    def start(
        self, spark: SparkSession, topic: Topic, every: str | None = None
    ) -> StreamingQuery:
        """Register the table and start appending one parsed row per message."""
        parsed_df = PARSERS[self.feed](topic.subscribe(spark, self.progress))
        files.make_dirs(spark, self.folder)
        register_json_table(spark, self.table, self.folder, parsed_df.schema)
        return append_to_folder(
            parsed_df, self.folder, self.progress, every, file_format="json"
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Return all rows ingested so far."""
        return refreshed_table(spark, self.table)

    def run(
        self, spark: SparkSession, topic: Topic, every: str | None = None
    ) -> DataFrame:
        """Ingest the messages and return the table once the query terminates."""
        await_termination(self.start(spark, topic, every))
        return self.read(spark)


def run_landing(
    spark: SparkSession,
    feed: str,
    topic: Topic,
    folder: str,
    progress: str,
    table: str,
    every: str | None = None,
) -> DataFrame:
    """Ingest a feed's topic into ``folder`` and return its table once the query terminates."""
    return Landing(feed, folder, progress, table).run(spark, topic, every)
