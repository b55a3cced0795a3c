"""Text files read line by line with their path and 1-based line number.

Spark's text reader gives lines but not their numbers, and a large file is split across tasks.
Each split's lines are numbered locally in read order (``monotonically_increasing_id`` counts rows
within a task, and a split's rows are contiguous in its task); the per-split line counts, a
table of one row per split, give each split's first line number within its file. Nothing is
sorted and no file is read by a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_text_lines(spark: SparkSession, paths: str | list[str], line_sep: str = "\n") -> DataFrame:
    """``(file, line_no, log)`` for every line of the UTF-8 text files at ``paths``.

    Lines end at ``line_sep`` only, so a CR before it stays in the line. A missing path fails at
    once. The numbering is reproducible: a recomputed split reads the same lines in the same
    order."""
    raw = spark.read.option("lineSep", line_sep).text(paths)
    x = raw.select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.col("value").alias("log"),
        F.monotonically_increasing_id().alias("_row"),
    )
    splits = x.groupBy("file", "_block").agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_lines"))
    before = F.sum("_lines").over(
        Window.partitionBy("file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    )
    splits = splits.withColumn("_before", F.coalesce(before, F.lit(0)))
    numbered = x.join(splits, ["file", "_block"])
    return numbered.select(
        "file", (F.col("_row") - F.col("_first") + F.col("_before") + F.lit(1)).alias("line_no"), "log"
    )
