"""Run one job from the command line, for schedulers and ``spark-submit``.

    python -m recallflow refresh_all_new_batches /data/tables --output /data/out/refresh
    python -m recallflow --list

The job's result is shown, or written as Parquet with ``--output``. Jobs that
write intermediate tables need ``spark.checkpoint.dir``
(``--checkpoint-dir`` sets it when the cluster does not).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import DataFrame

from recallflow.catalog import forecast, listing, model, scheduled, storage, stream, traces

MODULES = (traces, listing, model, forecast, scheduled, storage, stream)


def jobs() -> dict:
    """Every ``f(spark, data_dir)`` job of the catalog, by name."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            signature = inspect.signature(fn)
            returns = signature.return_annotation
            if list(signature.parameters)[:2] == ["spark", "data_dir"] and returns in ("DataFrame", DataFrame):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="recallflow", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("data_dir", nargs="?", help="folder holding the stored tables")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--output", help="write the result here as Parquet instead of showing it")
    parser.add_argument("--store", help="lasting folder for what the job keeps between runs (models, staged outputs)")
    parser.add_argument("--checkpoint-dir", help="shared folder for checkpoints and intermediate tables")
    parser.add_argument("--master", help="Spark master, when not launched by spark-submit")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.list or not args.job:
        for name in sorted(registry):
            doc = (inspect.getdoc(registry[name]) or "").splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return 0
    if args.job not in registry or not args.data_dir:
        parser.error(f"unknown job or missing data folder: {args.job}")
    from recallflow.session import build_session

    extra = {"spark.checkpoint.dir": args.checkpoint_dir} if args.checkpoint_dir else {}
    spark = build_session(args.master, app_name=f"recallflow-{args.job}", **extra)
    options = {"store": args.store} if args.store else {}
    result = registry[args.job](spark, args.data_dir, **options)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
