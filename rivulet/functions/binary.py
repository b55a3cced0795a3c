"""Byte payloads (Kafka keys and values) to text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_utf8(value: Column | str) -> Column:
    """Bytes as UTF-8 text, each maximal invalid byte subsequence replaced by one U+FFFD.
    Never fails; null stays null and empty bytes give an empty string."""
    return F.make_valid_utf8(_col(value).cast("string"))


def is_utf8(value: Column | str) -> Column:
    """True when the bytes are a valid UTF-8 sequence (null for null)."""
    return F.is_valid_utf8(_col(value).cast("string"))


def encode_utf8(text: Column | str) -> Column:
    """Text as UTF-8 bytes."""
    return _col(text).cast("binary")
