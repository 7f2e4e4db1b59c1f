"""Run one job from the command line.

    python -m coopsense JOB DATA_DIR [--out FOLDER] [--master URL] [--show N]

``JOB`` is the name of a job function in ``coopsense.plans`` (for example
``detect_history_anomalies`` or ``monitor_live_alerts``); ``DATA_DIR`` holds
the stored tables as ``<name>.parquet``. With ``--out`` the result is written
there as Parquet; otherwise its first rows are printed.
"""

from __future__ import annotations

import argparse
import inspect

from coopsense.plans import ingest, live, readings, reporting, training
from coopsense.session import build_session

MODULES = [readings, training, reporting, ingest, live]


def find_job(name: str):
    for module in MODULES:
        fn = getattr(module, name, None)
        if fn is not None and inspect.isfunction(fn) and fn.__module__ == module.__name__ \
                and not name.startswith("_"):
            return fn
    known = sorted(n for m in MODULES for n, f in vars(m).items()
                   if inspect.isfunction(f) and f.__module__ == m.__name__ and not n.startswith("_"))
    raise SystemExit(f"unknown job {name!r}; known jobs: {', '.join(known)}")


def main() -> None:
    parser = argparse.ArgumentParser(prog="coopsense", description="Run one coopsense job.")
    parser.add_argument("job")
    parser.add_argument("data_dir")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--master", help="Spark master URL, such as local[*]")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    args = parser.parse_args()
    job = find_job(args.job)
    spark = build_session(f"coopsense-{args.job}", master=args.master)
    result = job(spark, args.data_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
