"""Report lines written as a folder of UTF-8 text files, one line per row."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_lines(lines: DataFrame, path: str, col: str = "line") -> None:
    """Write one text line per row to the new folder ``path`` (an existing one is an error). Lines holding a
    newline would read back as several lines, so readers of such reports should use
    ``read_lines`` on the parquet form instead."""
    lines.select(col).write.text(path)


def write_lines_table(lines: DataFrame, path: str) -> None:
    """The same lines as a parquet table, which keeps embedded newlines intact."""
    lines.write.parquet(path)
