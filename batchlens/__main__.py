"""Run one named job over a folder of Parquet tables.

    python -m batchlens --list
    python -m batchlens top_customers hdfs:///feeds [--out hdfs:///reports/top] [--show 20]
                        [--input-bytes 100000000000000 --cores 8000]

Jobs are the functions of ``batchlens.plans`` that take ``(spark, root)``.
With ``--out`` the result is written there as Parquet (the folder must not
exist yet); otherwise the first rows are printed. ``--input-bytes`` sizes
scan splits and shuffle partitions for that much input on ``--cores`` task
slots (default: the session's default parallelism).
"""

from __future__ import annotations

import argparse
import inspect

from batchlens.plans import customers, readings, retail, students, tables, text, till

MODULES = (customers, retail, readings, students, text, tables, till)


def jobs() -> dict:
    """Every public plan function whose required parameters are exactly (spark, root)."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            required = [p.name for p in inspect.signature(fn).parameters.values()
                        if p.default is inspect.Parameter.empty]
            if required == ["spark", "root"]:
                found[name] = fn
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="batchlens", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("root", nargs="?", help="folder holding <table>.parquet files")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--input-bytes", type=int, help="input size to size splits and shuffles for")
    parser.add_argument("--cores", type=int, help="task slots of the cluster (with --input-bytes)")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.list or not args.job:
        print("\n".join(registry))
        return
    if args.job not in registry or not args.root:
        parser.error(f"unknown job {args.job!r} or missing root; use --list")
    from batchlens.session import apply_settings, build_session, scale_settings

    spark = build_session()
    if args.input_bytes:
        cores = args.cores or spark.sparkContext.defaultParallelism
        apply_settings(spark, scale_settings(args.input_bytes, cores))
    result = registry[args.job](spark, args.root)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
