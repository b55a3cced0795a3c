"""Column expressions. Every function returns a ``pyspark.sql.Column`` built from Spark
built-ins only, so it stays inside whole-stage code generation."""

from rivulet.functions.text import tokens, token_count
from rivulet.functions.clicklog import (
    log_fields,
    field_count,
    has_session,
    host_of,
    session_id_of,
    time_text_of,
    parse_log_time,
    hour_of,
)
from rivulet.functions.binary import decode_utf8, is_utf8

__all__ = [
    "tokens",
    "token_count",
    "log_fields",
    "field_count",
    "has_session",
    "host_of",
    "session_id_of",
    "time_text_of",
    "parse_log_time",
    "hour_of",
    "decode_utf8",
    "is_utf8",
]
