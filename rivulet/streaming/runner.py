"""Starting a streaming job and waiting until it has consumed everything available."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def start(writer: DataStreamWriter, checkpoint: str, once: bool = True, path: str | None = None) -> StreamingQuery:
    """Start ``writer`` with its checkpoint. ``once`` processes what is available now, in as many
    micro-batches as the source's rate limits give, then stops; otherwise it runs until stopped."""
    w = writer.option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if once else w.trigger(processingTime="3 seconds")
    return w.start(path) if path else w.start()


def drain(writer: DataStreamWriter, checkpoint: str, path: str | None = None) -> None:
    """Run ``writer`` over all available input and wait for it; a failed query raises."""
    q = start(writer, checkpoint, once=True, path=path)
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(f"streaming query failed: {q.exception()}")


def read_parquet_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The parquet table at ``path``, or an empty one of ``schema`` before the first write."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if "PATH_NOT_FOUND" not in str(e):
            raise
        return spark.createDataFrame([], schema)
