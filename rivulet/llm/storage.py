"""Tables that cut a plan's lineage: written once to the folder the cluster shares, then reread."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from rivulet.session import shared_dir


def shared_path(spark: SparkSession, label: str) -> str:
    """A fresh path in the shared checkpoint folder, with its file system's scheme if it has one."""
    return f"{shared_dir(spark).rstrip('/')}/rivulet-llm/{label}-{uuid.uuid4().hex}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written as parquet to the shared folder and read back, so that a lost executor costs
    no more than the tasks it was running and no later stage computes ``df`` again."""
    path = shared_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
