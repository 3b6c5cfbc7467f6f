"""Record a topic's raw messages to a folder that can be replayed as a ``FolderTopic``.

Each message is tagged with the recorder run that consumed it. This shows where a new consumer
started and what backlog it processed after each restart.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from millrace.sources import files
from millrace.sources.topics import Topic
from millrace.streaming.runtime import append_to_folder


def start_recording(
    spark: SparkSession,
    topic: Topic,
    folder: str,
    progress: str,
    every: str | None = None,
) -> StreamingQuery:
    """Append raw messages to a folder, tagging each with the current ``run_no``."""
    messages = topic.subscribe(spark, progress)
    run_no = len(files.glob_paths(spark, f"{progress}/runs/*.started")) + 1
    files.create_text(spark, f"{progress}/runs/{run_no}.started", "")
    return append_to_folder(
        messages.withColumn("run_no", F.lit(run_no)), folder, progress, every
    )


def read_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the message count and offset range for each run and partition."""
    messages = spark.read.schema(
        "run_no int, msg_partition long, msg_offset long"
    ).parquet(folder)
    return messages.groupBy("run_no", "msg_partition").agg(
        F.count("*").alias("message_count"),
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
    )
