"""Exact search for similar sets on their rarest elements.

Order the elements of each set by how many sets hold them, rarest first. Two sets that are alike enough
then share an element among the first few of both, and the smaller set has it earlier still. So only
these elements are joined on. Elements that one set alone has take up the first places and are never
joined on, and a template that many sets share comes too late in each of them to matter.

An element that many sets hold among their first is mostly one large group of near copies. Pairs within
its largest group are left out, as they would join what is joined already, and the rest is spread over
tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rivulet.llm.storage import stored

TASK_ROWS = 5_000


def first_elements(sets: DataFrame, percent: int) -> DataFrame:
    """``(id, element, rest)`` from ``sets(id, elements)``: the elements that sets alike in ``percent``
    in a hundred can have as the first they share, and how many each set has from there on."""
    held = stored(sets.select("id", F.size("elements").alias("n"), F.explode("elements").alias("element")), "elements")
    counts = held.groupBy("element").agg(F.count(F.lit(1)).alias("sets")).where("sets > 1")
    shared = held.join(counts, "element")
    rest = F.row_number().over(Window.partitionBy("id").orderBy(F.desc("sets"), F.desc("element")))
    return shared.withColumn("rest", rest).where(F.col("rest") * 100 >= F.col("n") * percent).select("id", "element", "rest")


def similar_candidates(sets: DataFrame, groups: DataFrame, percent: int, alike) -> DataFrame:
    """Distinct pairs ``(a, b)`` of ``sets(id, elements)`` in different groups that may be alike in
    ``percent`` in a hundred; none that is gets lost. ``groups(id, group, m)`` has each set's group, its
    size as ``m.n_shingles``, and what ``alike(m, other m)`` needs to rule a pair out early."""
    first = stored(first_elements(sets, percent).join(groups, "id"), "first-elements")
    sizes = first.groupBy("element", "group").agg(F.count(F.lit(1)).alias("n"))
    largest = sizes.groupBy("element").agg(F.max(F.struct("n", "group")).alias("top"), F.sum("n").alias("n")).where("n > top.n")
    tasks = (F.col("n") / TASK_ROWS).cast("int") + 1
    first = first.join(largest.select("element", F.col("top.group").alias("top"), tasks.alias("tasks")), "element")
    inside = F.col("group") == F.col("top")

    # The smaller set of a pair has more than its own share of places left.
    small = first.where(F.col("rest") * (100 + percent) >= F.col("m.n_shingles") * (2 * percent))
    small = small.withColumn("inside", F.explode(F.when(inside, F.array(F.lit(False))).otherwise(F.array(F.lit(False), F.lit(True)))))
    small = small.withColumn("task", F.explode(F.sequence(F.lit(0), F.col("tasks") - 1))).select("element", "inside", "task", "id", "group", "m", "rest")
    large = first.select("element", inside.alias("inside"), F.pmod(F.xxhash64("id"), F.col("tasks")).cast("int").alias("task"), *(F.col(c).alias(f"other_{c}") for c in ("id", "group", "m", "rest")))
    size, other = F.col("m.n_shingles"), F.col("other_m.n_shingles")
    enough = F.least("rest", "other_rest") * (100 + percent) >= (size + other) * percent
    pairs = small.join(large, ["element", "inside", "task"]).where((F.col("group") != F.col("other_group")) & (size <= other) & enough & alike(F.col("m"), F.col("other_m")))
    return pairs.select(F.least("id", "other_id").alias("a"), F.greatest("id", "other_id").alias("b")).distinct()
