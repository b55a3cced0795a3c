"""Run one job over a folder of tables and write its result as parquet.

    python -m rivulet word_count /data/tables /data/out/word_count
    python -m rivulet --list

The output folder must not exist yet. Spark settings come from ``spark-submit`` or the
environment as usual; streaming jobs keep their checkpoints under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from rivulet.plans import calls, clicklog, kafka, sentences, site, streams, wordlog
from rivulet.session import build_session


def jobs() -> dict[str, object]:
    """Every ``f(spark, root)`` job of the plans modules, by name."""
    found = {}
    for module in (sentences, clicklog, kafka, wordlog, calls, site, streams):
        for name, f in inspect.getmembers(module, inspect.isfunction):
            if f.__module__ == module.__name__ and not name.startswith("_"):
                params = list(inspect.signature(f).parameters)
                if params[:2] == ["spark", "root"]:
                    found[name] = f
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m rivulet", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("root", nargs="?", help="folder holding <table>.parquet")
    parser.add_argument("out", nargs="?", help="output folder for the result (parquet)")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list:
        for name in sorted(available):
            doc = (inspect.getdoc(available[name]) or "").splitlines()
            print(f"{name:34s} {doc[0] if doc else ''}")
        return 0
    if not (args.job and args.root and args.out):
        parser.error("job, root and out are required")
    if args.job not in available:
        parser.error(f"unknown job {args.job!r}; see --list")
    spark = build_session(app_name=f"rivulet-{args.job}")
    available[args.job](spark, args.root).write.parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
