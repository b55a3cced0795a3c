"""rivulet: text, log and event analytics on Spark DataFrames and Structured Streaming.

The library is a set of plain ``DataFrame -> DataFrame`` functions (``operators``), column
expressions (``functions``), readers and writers (``sources``, ``sinks``), whole jobs over a folder
of tables (``plans``) and restartable streaming jobs (``streaming``).
"""

__version__ = "0.1.0"
