"""Credentials in text, found with regular expressions and linked across their parts.

Strong findings stand alone: a value assigned to a telling name, an access key id, a long hex
string. Weak ones, a bare 40-character key or an endpoint, look like much harmless text, so they
count only next to their complement: a bare key near an access key id, an endpoint near both an id
and a secret. Parts are joined as intervals within their scope, the text around them, by search in
sorted arrays, so that the time grows with the findings and not with their pairs. Everything runs as SQL expressions on the row that holds the text; nothing is shuffled.
"""

from __future__ import annotations

import functools
import operator
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{14,}"
HEX = r"[0-9a-f]{16,}"
BARE_KEY = r"(?<![A-Za-z0-9+/_.-])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=_-])"
ENDPOINT = r"https?://[A-Za-z0-9._:/-]+"
KINDS = ("assign", "access", "hex", "key", "endpoint")
SCOPE_CHARS = 400

SPAN = "struct<start:int,kind:int,end:int>"
BLOCK = 256  # spans handled at a time


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once, however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def in_blocks(items: Column, make: Callable[[Column, Column], Column], none: Column) -> Column:
    """Runs over ``items``, a column or a value bound by ``let``, with a position ``at`` that starts at 0, and
    joins what is made on the way. ``make(acc, x)`` returns a struct of the next ``at`` and ``out``, the array
    so far. Appending copies an array, so ``out`` starts anew for every block of items."""

    def block(acc: Column, i: Column) -> Column:
        part = F.aggregate(F.slice(items, i * BLOCK + 1, F.lit(BLOCK)), F.struct(acc["at"].alias("at"), none.alias("out")), make)
        return let(part, lambda p: F.struct(p["at"].alias("at"), F.array_append(acc["out"], p["out"]).alias("out")))

    blocks = F.sequence(F.lit(0), F.floor(F.size(items) / BLOCK).cast("int"))
    return F.aggregate(blocks, F.struct(F.lit(0).alias("at"), F.slice(F.array(none), 1, 0).alias("out")), block, lambda acc: F.flatten(acc["out"]))


def found(text: Column, pattern: str, kind: str, value_group: int = 0, least: int = 0) -> Column:
    """Spans of the leftmost non-overlapping matches of ``pattern``, in code points with the end
    exclusive, dropping those whose ``value_group`` is shorter than ``least``. The text between
    matches gives their positions."""
    p = F.lit(pattern)
    parts = F.arrays_zip(
        F.transform(F.split(text, pattern, -1), F.length).alias("gap"),
        F.transform(
            F.regexp_extract_all(text, p, F.lit(0)),
            lambda m: F.struct(F.length(m).alias("n"), (F.length(F.regexp_extract(m, pattern, value_group)) >= least).alias("keep")),
        ).alias("m"),
    )

    def add(acc: Column, x: Column) -> Column:
        start = acc["at"] + x["gap"]
        end = start + F.coalesce(x["m"]["n"], F.lit(0))
        span = F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), end.alias("end"))
        return F.struct(end.alias("at"), F.when(x["m"]["keep"], F.array_append(acc["out"], span)).otherwise(acc["out"]).alias("out"))

    none = F.expr(f"cast(array() as array<{SPAN}>)")
    return F.when(text.rlike(pattern), let(parts, lambda ps: in_blocks(ps, add, none))).otherwise(none)


def near(span: Column, others: Column, reach: int) -> Column:
    """Whether the interval join of ``span`` with ``others`` finds a partner within ``reach`` characters.
    ``others`` are in order and don't overlap, so only the last one that starts before the end of the
    span's scope can be one; it is found by halving."""

    def halve(at: Column, step: Column) -> Column:
        return F.when(F.get(others, at + step - 1)["start"] < span["end"] + reach, at + step).otherwise(at)

    last = F.aggregate(F.array(*(F.lit(1 << k) for k in range(27, -1, -1))), F.lit(0), halve)
    return F.coalesce(F.get(others, last - 1)["end"] > span["start"] - reach, F.lit(False))


def with_secrets(df: DataFrame, text: str = "text", reach: int = SCOPE_CHARS) -> DataFrame:
    """``df`` with two columns added in front, ``base`` and ``linked``: arrays of (start, kind, end)
    in that order. ``base`` has the strong findings, ``linked`` the weak ones whose
    complements lie within ``reach`` characters. Other columns, also of these names, are kept inside
    the struct column ``row``. Null and empty texts have no findings."""
    none = F.expr(f"cast(array() as array<{SPAN}>)")
    t = F.coalesce(F.col(f"row.`{text}`"), F.lit(""))
    strong = df.select(F.struct("*").alias("row")).select(
        "row", found(t, ASSIGN, "assign", 2, 12).alias("assign"), found(t, ACCESS, "access").alias("access"), found(t, HEX, "hex").alias("hex")
    )
    near_any = lambda w, kinds, within: functools.reduce(operator.or_, (near(w, F.col(k), within) for k in kinds))
    bare = F.filter(found(t, BARE_KEY, "key"), lambda w: near(w, F.col("access"), reach) & ~near_any(w, ("assign", "hex"), 0))
    keys = strong.select("*", F.when(F.size("access") > 0, bare).otherwise(none).alias("keys"))
    ends = F.filter(found(t, ENDPOINT, "endpoint"), lambda w: near(w, F.col("access"), reach) & near_any(w, ("assign", "hex", "keys"), reach))
    both = (F.size("access") > 0) & (F.size("assign") + F.size("hex") + F.size("keys") > 0)
    linked = F.when(both, F.concat("keys", ends)).otherwise(none)
    return keys.select(F.array_sort(F.concat("assign", "access", "hex")).alias("base"), F.array_sort(linked).alias("linked"), "row")


def listed(spans: Column) -> Column:
    """``kind:start:end`` of each span in order, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    one = lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"].cast("string"), s["end"].cast("string"))
    return F.concat_ws(",", F.transform(F.array_sort(spans), one))


def redacted(text: Column, spans: Column, mark: str = "[SECRET]") -> Column:
    """``text`` with each run of overlapping ``spans`` replaced by ``mark``; null stays null."""

    def cut(acc: Column, s: Column) -> Column:
        kept = F.struct(acc["at"].alias("start"), s["start"].alias("end"))
        out = F.when(s["start"] >= acc["at"], F.array_append(acc["out"], kept)).otherwise(acc["out"])
        return F.struct(F.greatest(acc["at"], s["end"]).alias("at"), out.alias("out"))

    def pieces(kept: Column) -> Column:
        """The stretches of text to keep. Positions in a text are found by reading it from its start, so each
        block of stretches is taken out first and then cut."""

        def block(i: Column) -> Column:
            def cut_out(part: Column) -> Column:
                first = F.get(part, F.lit(0))["start"]
                of_text = F.substring(text, first + 1, F.element_at(part, -1)["end"] - first)
                return let(of_text, lambda t: F.transform(part, lambda k: F.substring(t, k["start"] - first + 1, k["end"] - k["start"])))

            return let(F.slice(kept, i * BLOCK + 1, F.lit(BLOCK)), cut_out)

        return F.flatten(F.transform(F.sequence(F.lit(0), F.floor((F.size(kept) - 1) / BLOCK).cast("int")), block))

    # A span of no length at the end of the text closes the last stretch.
    length, none = F.length(text), F.expr("cast(array() as array<struct<start:int,end:int>>)")
    close = F.struct(length.alias("start"), F.lit(len(KINDS)).alias("kind"), length.alias("end"))
    whole = let(let(F.array_append(F.array_sort(spans), close), lambda items: in_blocks(items, cut, none)), lambda kept: F.array_join(pieces(kept), mark))
    return F.when(F.size(spans) > 0, whole).otherwise(text)


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every whole text of ``documents``: counts by strong kind, a digest of the strong
    spans, and all spans with the linked weak ones."""
    docs = with_secrets(spark.read.parquet(f"{root}/documents.parquet"))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == KINDS.index(kind))).cast("long")
    return docs.select(
        F.col("row.doc_id").alias("doc_id"),
        *(count(kind).alias(f"n_{kind}") for kind in KINDS[:3]),
        F.sha2(listed(F.col("base")), 256).alias("base_sha256"),
        listed(F.concat("base", "linked")).alias("spans"),
    )
