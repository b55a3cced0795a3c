"""A Merkle manifest of a table: one hash per row, hashed upwards to a root per group and one over
all groups, with a proof for every row.

Rows are numbered within their group. The digits of that number, base 16, say where a row hangs in
the tree, so the tree is built by grouping the digits away one after the other, each time nesting
the children's structs in their parent. This happens within blocks of 4096 rows, whatever the size
of a group; the hashes of the blocks are the rows of the next round. On the way back the nested
structs are exploded again, and every child takes the hashes of its run along. What lies above a
block reaches it as one more row of the block's own group, not by a join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.llm.storage import stored

FAN = 16
LEVELS = 3  # digits grouped away within one block
BLOCK = FAN**LEVELS

PATH = "array<struct<run:array<string>,at:int>>"


def digest(*parts: Column) -> Column:
    """Lower-case hex SHA-256 of the parts' text, one after the other."""
    return F.sha2(F.concat(*parts), 256)


def field(value: Column) -> Column:
    """A value as it enters a row's hash: ``-`` for null, else its length in bytes, ``:`` and itself."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def numbered(rows: DataFrame, group: str, *order: str) -> DataFrame:
    """``rows`` with ``rank``, their place from 0 within ``group`` by ``order``, and ``n``, the rows of
    the group. Rows are sorted by range over many tasks; what a task found before a row is added up
    per task and group. Ties are broken by the place where a row is stored."""
    rows = stored(rows.withColumn("tie", F.monotonically_increasing_id()), "unsorted")
    at = F.monotonically_increasing_id()
    rows = stored(rows.repartitionByRange(group, *order, "tie").sortWithinPartitions(group, *order, "tie").withColumn("at", at).drop("tie"), "sorted")
    rows = rows.withColumn("task", F.shiftright("at", 33))
    pieces = rows.groupBy(F.col(group).alias("of"), F.col("task").alias("in")).agg(F.min("at").alias("from"), F.count(F.lit(1)).alias("rows"))
    all_of = Window.partitionBy("of")
    before = F.sum("rows").over(all_of.orderBy("in")) - F.col("rows")
    pieces = pieces.select("of", "in", (before - F.col("from")).alias("shift"), F.sum("rows").over(all_of).alias("n"))
    placed = rows.join(pieces, F.col(group).eqNullSafe(F.col("of")) & (F.col("task") == F.col("in")))
    return placed.withColumn("rank", F.col("at") + F.col("shift")).drop("of", "in", "shift", "at", "task")


def rolled_up(nodes: DataFrame) -> DataFrame:
    """Blocks ``(group, block, n, hash, kids)`` of ``nodes(group, rank, n, hash, of)``: the children
    nested up to three levels deep, and the hash over them. ``n`` counts the group's nodes."""
    digits = [F.expr(f"cast(rank div {FAN**level} % {FAN} as int)").alias(f"d{level}") for level in range(LEVELS)]
    out = nodes.select("group", "n", F.expr(f"rank div {BLOCK}").alias("block"), *digits, "hash", F.col("of").alias("kids"))
    out = out.repartition("group", "block")
    for level in range(LEVELS):
        above = [f"d{k}" for k in range(level + 1, LEVELS)]
        kid = F.struct(F.col(f"d{level}").alias("at"), "hash", "kids")
        out = out.groupBy("group", "n", "block", *above).agg(F.sort_array(F.collect_list(kid)).alias("kids"))
        over = F.sha2(F.array_join("kids.hash", ""), 256)
        # A group that is down to one node is finished: higher levels pass its hash on.
        out = out.withColumn("hash", F.when(F.col("n") > FAN**level, over).otherwise(F.col("kids")[0]["hash"]))
    return out


def unrolled(blocks: DataFrame, *carried: str) -> DataFrame:
    """The nodes ``(group, of, hash, path, *carried)`` of ``blocks(group, n, kids, path, *carried)``.
    ``path`` has, from the node's own run upwards, the hashes of each run and the place in it."""
    for level in reversed(range(LEVELS)):
        run = F.transform("kids", lambda k: k["hash"]).alias("run")
        kids = blocks.select("group", "n", "path", *carried, run, F.posexplode("kids").alias("at", "kid"))
        step = F.concat(F.array(F.struct("run", "at")), F.col("path")).cast(PATH)
        path = F.when(F.col("n") > FAN**level, step).otherwise(F.col("path"))
        blocks = kids.select("group", "n", path.alias("path"), *carried, F.col("kid.hash").alias("hash"), F.col("kid.kids").alias("kids"))
    return blocks.select("group", F.col("kids").alias("of"), "hash", "path", *carried)


def _layers(nodes: DataFrame) -> list[DataFrame]:
    """Blocks of ``nodes``, blocks of those, and so on until every group has one."""
    layers = [stored(rolled_up(nodes), "blocks")]
    while not layers[-1].where(F.col("n") > BLOCK).isEmpty():
        up = layers[-1].select("group", F.col("block").alias("rank"), F.expr(f"(n + {BLOCK - 1}) div {BLOCK}").alias("n"), "hash", F.col("block").alias("of"))
        layers.append(stored(rolled_up(up), "blocks"))
    return layers


def _opened(layers: list[DataFrame], top: DataFrame, *carried: str) -> DataFrame:
    """The nodes that ``layers`` were built from, with their paths; ``top(group, path, *carried)`` has
    what lies above each group."""
    above = top.withColumn("block", F.lit(0).cast("long"))
    for layer in reversed(layers):
        rows = layer.select("group", "block", "n", "kids").unionByName(above, allowMissingColumns=True)
        both = rows.groupBy("group", "block").agg(*(F.first(c, ignorenulls=True).alias(c) for c in ("n", "kids", "path", *carried)))
        nodes = unrolled(both, *carried)
        above = nodes.select("group", F.col("of").alias("block"), "path", *carried) if layer is not layers[0] else nodes
    return above


def manifest(leaves: DataFrame) -> DataFrame:
    """``(row, leaf, subroot, root, path)`` for every row of ``leaves(group, key, leaf, row)``.

    Within a group, leaves stand in the order of ``key``. While several nodes remain, every 16 in a row
    become their hash, the last run being shorter; the one that remains is the group's ``subroot``. The
    subroots, by group, become the ``root`` in the same way. ``path`` leads from the leaf to the root:
    for each run that is hashed, all its hashes and the leaf's own place, from 0.

    ``row`` is passed through. A null group is one group and the first, null keys come first, and rows
    that repeat a key stand by ``leaf``. A single leaf is the subroot, and a single subroot the root. An
    empty table gives no rows."""
    by_key = numbered(leaves.select("group", "key", "leaf", "row"), "group", "key", "leaf")
    nodes = by_key.select("group", "rank", "n", F.col("leaf").alias("hash"), F.struct("row").alias("of"))
    trees = _layers(nodes)
    # The last layer has one block per group. Its groups are the leaves of the tree above.
    tops = trees[-1].select(F.lit(0).alias("all"), "group", "hash")
    tops = numbered(tops, "all", "group").select(F.col("all").alias("group"), "rank", "n", "hash", F.struct("group").alias("of"))
    over = _layers(tops)
    root = over[-1].select("group", F.array().cast(PATH).alias("path"), F.col("hash").alias("root"))
    groups = _opened(over, root, "root").select("of.group", "path", F.col("hash").alias("subroot"), "root")
    out = _opened(trees, groups, "subroot", "root")
    return out.select("of.row", F.col("hash").alias("leaf"), "subroot", "root", "path")


def siblings(path: Column) -> Column:
    """The hashes that a proof holds: of each run all but the leaf's own ancestor, upwards."""
    others = F.transform(path, lambda step: F.filter(step["run"], lambda h, i: i != step["at"]))
    return F.flatten(others)


def folded(leaf: Column, path: Column) -> Column:
    """The root that ``leaf`` gives with the other hashes of ``path``."""

    def up(own: Column, step: Column) -> Column:
        run = F.transform(step["run"], lambda h, i: F.when(i == step["at"], own).otherwise(h))
        return F.sha2(F.array_join(run, ""), 256)

    return F.aggregate(path, leaf, up)


LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def document_manifest(spark: SparkSession, root: str) -> DataFrame:
    """A manifest of all ``documents`` by source, with each proof tried on the document, or for about a
    fifth of them on a copy whose capital letters were lowered."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    leaf = lambda text: digest(*map(field, [F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text]))
    altered = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    lower = F.translate("text", LETTERS, LETTERS.lower())
    changed = F.when(altered & (lower != F.col("text")), leaf(lower))
    rows = docs.select(F.col("source").alias("group"), F.col("doc_id").alias("key"), leaf(F.col("text")).alias("leaf"), F.struct("doc_id", changed.alias("changed")).alias("row"))
    proven = manifest(rows)
    root_again = folded(F.coalesce("row.changed", "leaf"), F.col("path"))
    out = proven.select("row.doc_id", "leaf", "subroot", "root", F.sha2(F.array_join(siblings(F.col("path")), ""), 256).alias("proof_sha256"), root_again.alias("folded_root"))
    return out.withColumn("verified", F.col("folded_root") == F.col("root"))
