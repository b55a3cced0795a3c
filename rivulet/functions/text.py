"""Tokenising text the way a single-character ``String.split`` does on the JVM.

A split on one space keeps leading and inner empty tokens but drops trailing ones; an empty
string gives one empty token and an all-space string gives none. Spark's ``split`` keeps trailing
empty tokens, so the trailing spaces are removed first and the all-space case is handled apart.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokens(text: Column | str, sep: str = " ") -> Column:
    """Array of tokens of ``text`` split on the literal character ``sep``.

    ``'a  b'`` gives ``['a', '', 'b']``, ``' a'`` gives ``['', 'a']``, ``'a  '`` gives ``['a']``,
    ``''`` gives ``['']``, and ``'  '`` and null give ``[]``. No case folding or trimming of other
    characters: TAB, CR and LF stay inside tokens.
    """
    if len(sep) != 1:
        raise ValueError("sep must be one character")
    s = _col(text)
    stripped = rtrim_char(s, sep)
    empty = F.array().cast("array<string>")
    return (
        F.when(s.isNull(), empty)
        .when(s == F.lit(""), F.array(F.lit("")))
        .when(stripped == F.lit(""), empty)
        .otherwise(F.split(stripped, _regex_literal(sep)))
    )


def token_count(text: Column | str, sep: str = " ") -> Column:
    """Number of tokens ``tokens`` gives, as BIGINT (0 for null or all-``sep`` text)."""
    return F.size(tokens(text, sep)).cast("bigint")


def rtrim_char(s: Column | str, ch: str) -> Column:
    """Remove every trailing occurrence of the one character ``ch`` (nothing else)."""
    return F.rtrim(_col(s), F.lit(ch))


def _regex_literal(ch: str) -> str:
    # A one-character literal as a Java regular expression.
    return "\\" + ch if ch in ".^$|?*+()[]{}\\" else ch
