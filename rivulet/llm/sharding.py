"""Global shuffle of a table into shards of equal row counts, in two passes over the data.

The first pass scatters records by a seeded hash into buckets that fit a task's memory, one to each
shuffle partition. The second permutes each bucket (Fisher-Yates, by Spark's ``shuffle``) and writes it. As
the buckets are uniform samples, their concatenation is a uniform order of the whole table; shards
are equal cuts of that order, so their row counts differ by at most one and each bucket goes to one
or two shards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rivulet.llm.storage import shared_path

BUCKET_BYTES = 16 << 20
LARGEST_BUCKET = 256 << 20
BUCKETS = 10_000  # beyond this number of buckets they grow with the table, up to LARGEST_BUCKET


def _bytes(df: DataFrame) -> Column:
    """Approximate bytes of a record: its text and binary columns, and 16 for the rest."""
    sizes = [F.coalesce(F.octet_length(df[f"`{c}`"]), F.lit(0)) for c, kind in df.dtypes if kind in ("string", "binary")]
    return sum(sizes, F.lit(16)).cast("long")


def write_shards(records: DataFrame, key: str, path: str, shards: int, seed: int = 0, bucket_bytes: int = BUCKET_BYTES) -> None:
    """Write ``records`` to ``path`` as ``shard=<0..shards-1>`` folders of rows ``(slot, record)``:
    ``record`` holds all columns unchanged and ``slot`` counts from 0 without gaps in each shard.

    Equal texts under different keys scatter like any others, and so do different texts under one key or
    none. Rows that repeat both share a bucket, and all stay. With fewer rows than shards some shards are empty; an empty table
    writes none. The same rows, shards, seed and bucket size give the same order again."""
    rows, total = records.agg(F.count(F.lit(1)), F.sum(_bytes(records))).first()
    total = total or 0
    buckets = max(1, -(-total // max(bucket_bytes, min(total // BUCKETS, LARGEST_BUCKET))))
    texts = [F.col(f"`{c}`") for c, kind in records.dtypes if kind in ("string", "binary")]
    bucket = F.pmod(F.xxhash64(F.lit(seed), F.col(key), *texts), F.lit(buckets)).cast("int")
    # One row of 12 bytes per bucket: 100 TB in buckets of 256 MB are 5 MB to broadcast.
    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    first = records.groupBy(bucket.alias("bucket")).count().select(
        "bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first")
    )
    scattered = records.select(bucket.alias("bucket"), F.struct(F.col(key).alias("key"), F.struct("*").alias("record")).alias("r"))
    permuted = (
        scattered.repartitionById(buckets, "bucket")
        .groupBy("bucket")
        .agg(F.sort_array(F.collect_list("r")).alias("r"))
        .sortWithinPartitions("bucket")
        .select("bucket", F.posexplode(F.shuffle("r", seed)).alias("at", "r"))
    )
    place = permuted.join(F.broadcast(first), "bucket").withColumn("at", F.col("at") + F.col("first"))
    shard = F.expr(f"(at * {shards}L) div {max(rows, 1)}L")
    start = F.expr(f"(shard * {rows}L + {shards - 1}L) div {shards}L")
    (
        place.withColumn("shard", shard.cast("int"))
        .select("shard", (F.col("at") - start).alias("slot"), "r.record")
        .sortWithinPartitions("shard", "slot")
        .write.partitionBy("shard")
        .parquet(path)
    )


def read_shards(spark: SparkSession, path: str, record: str) -> DataFrame:
    """The rows ``(slot, record, shard)`` written to ``path``; ``record`` is the records' schema."""
    return spark.read.schema(f"slot BIGINT, record {record}, shard INT").parquet(path)


def document_shards(spark: SparkSession, root: str, shards: int = 40) -> DataFrame:
    """All ``documents`` shuffled into ``shards`` shards, as read back from the shard files: where
    each document lies, with its size and checksum."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    path = shared_path(spark, "shards")
    write_shards(docs, "doc_id", path, shards)
    text = F.coalesce(F.col("record.text"), F.lit(""))
    return read_shards(spark, path, docs.schema.simpleString()).select(
        "record.doc_id",
        (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        F.col("slot").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )
