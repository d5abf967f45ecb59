"""Run one job from the command line.

    python -m mixweek <job> <data_dir> [<output_dir>] [--run-dir <folder>]
    spark-submit --py-files mixweek.zip mixweek/__main__.py channel_report /data/raw /data/out

Without an output folder the first rows are printed. Incremental, streaming and
refresh jobs keep their progress in the run folder: give the same one again to
go on from there. ``python -m mixweek
--list`` lists the jobs. Session settings come from the usual Spark
configuration (``spark-defaults.conf`` or ``--conf``); set
``spark.checkpoint.dir`` to shared storage on a cluster.
"""

from __future__ import annotations

import inspect
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every public job: a function of exactly ``(spark, base)`` defined in a job module."""
    from mixweek.plans import (budget, calendar, channels, exports, feeds, media, model, refresh, report, responses, sales,
                               stack, studies)
    from mixweek.streaming import display, sales as sales_stream
    found = {}
    for module in (sales, calendar, feeds, stack, media, model, responses, channels, budget, studies, refresh,
                   exports, report, sales_stream, display):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            sig = inspect.signature(fn)
            if sig.return_annotation not in ("DataFrame", DataFrame):
                continue
            required = [p for p in sig.parameters.values() if p.default is inspect.Parameter.empty]
            if [p.name for p in required] == ["spark", "base"]:
                found[name] = fn
    return found


def main(argv: list[str]) -> int:
    if not argv or argv[0] in ("-h", "--help"):
        print(__doc__)
        return 0
    available, options = jobs(), {}
    if "--run-dir" in argv[:-1]:
        at = argv.index("--run-dir")
        options, argv = {"run_dir": argv[at + 1]}, argv[:at] + argv[at + 2:]
    if argv[0] == "--list":
        print("\n".join(sorted(available)))
        return 0
    if len(argv) < 2 or argv[0] not in available:
        print(f"usage: python -m mixweek <job> <data_dir> [<output_dir>]; unknown job {argv[0]!r}",
              file=sys.stderr)
        return 2
    if options and "run_dir" not in inspect.signature(available[argv[0]]).parameters:
        print(f"{argv[0]} keeps no progress and takes no run folder", file=sys.stderr)
        return 2
    from mixweek.config import session_defaults
    builder = SparkSession.builder.appName(f"mixweek-{argv[0]}")
    for key, value in session_defaults().items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    result = available[argv[0]](spark, argv[1], **options)
    if len(argv) > 2:
        result.write.mode("errorifexists").parquet(argv[2])
    else:
        result.show(20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
