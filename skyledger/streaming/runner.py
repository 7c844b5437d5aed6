"""Run the Structured Streaming queries that update streaming views."""

from collections.abc import Sequence
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from skyledger.folders import Folder
from skyledger.functions import utc
from skyledger.session import create_scratch_folder, write_parquet


class StreamingView(Protocol):
    """A materialized view whose tables are updated incrementally from a stream."""

    columns: Sequence[str]
    """The input columns required by the view."""

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch. Must be idempotent, even after a partial failure."""

    def read(self) -> DataFrame:
        """Return the current contents of the view."""


def read_inbox(
    spark: SparkSession,
    inbox: str,
    schema: StructType,
    max_batch_bytes: int | None = None,
) -> DataFrame:
    """Read the Parquet files arriving in `inbox` as a stream."""
    reader = spark.readStream.schema(schema)
    if max_batch_bytes:
        reader = reader.option("maxBytesPerTrigger", max_batch_bytes)
    return reader.parquet(inbox)


def start_view_query(
    stream: DataFrame,
    view: StreamingView,
    checkpoint_path: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start or resume a view's query. Without a `trigger_interval`, it stops once caught up."""
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = stream.select(*view.columns).writeStream.foreachBatch(view.apply)
    return (
        writer.option("checkpointLocation", checkpoint_path).trigger(**trigger).start()
    )


def replay_archive(
    archive: DataFrame, arrival_column: str, view: StreamingView, num_batches: int = 3
) -> DataFrame:
    """Replay a stored table into a streaming view and return the view's contents.

    The table is split into batches by `arrival_column`. The query stops after each batch and
    resumes from its checkpoint, simulating scheduled runs.
    """
    spark = archive.sparkSession
    arrival_seconds = F.unix_seconds(utc.to_instant(F.col(arrival_column)))
    start, end = (
        archive.select(arrival_column)
        .distinct()
        .agg(F.min(arrival_seconds), F.max(arrival_seconds))
        .first()
    )
    if start is None:
        return view.read()
    boundaries = [
        start + (end - start) * index // num_batches for index in range(num_batches)
    ]
    batch_number = sum(
        (
            F.col(arrival_column)
            >= utc.to_timestamp_ntz(F.timestamp_seconds(F.lit(boundary)))
        ).cast("int")
        for boundary in boundaries
    )

    folder = create_scratch_folder(spark)
    outbox = Folder(spark, f"{folder}/outbox")
    inbox = f"{folder}/inbox"
    batched = archive.select(*view.columns, batch_number.alias("delivery"))
    write_parquet(spark, batched, outbox.path, "delivery")
    for partition in outbox.names("delivery=*"):
        if not outbox.publish(partition, f"{inbox}/{partition}"):
            raise OSError(f"could not deliver {partition} to {inbox}")
        stream = read_inbox(spark, inbox, batched.schema)
        start_view_query(stream, view, f"{folder}/checkpoint").awaitTermination()
    return view.read()
