"""Run one job from the command line.

    python -m tessera list
    python -m tessera JOB FOLDER [--show N] [--master local[8]]

``FOLDER`` holds the input tables as ``{name}.parquet``. The job's result
is counted on the cluster (and ``--show`` prints its first rows); outputs
the job writes land in a fresh folder under the session's checkpoint
folder.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil
import sys
import time

from . import plans, streaming
from .session import build_session


def jobs() -> dict:
    """Every public ``(spark, folder)`` job function in ``plans`` and ``streaming``."""
    found = {}
    for package in (plans, streaming):
        for info in pkgutil.iter_modules(package.__path__):
            module = importlib.import_module(f"{package.__name__}.{info.name}")
            for name, fn in inspect.getmembers(module, inspect.isfunction):
                if name.startswith("_") or fn.__module__ != module.__name__:
                    continue
                params = list(inspect.signature(fn).parameters.values())
                rest_default = all(p.default is not inspect.Parameter.empty for p in params[2:])
                if [p.name for p in params[:2]] == ["spark", "folder"] and rest_default:
                    found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tessera")
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("folder", nargs="?", help="folder holding the input tables")
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    parser.add_argument("--master", default="local[*]")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.job == "list":
        for name in sorted(registry):
            doc = (registry[name].__doc__ or "").strip().splitlines()
            print(f"{name:40s} {doc[0] if doc else ''}")
        return 0
    if args.job not in registry or not args.folder:
        parser.error(f"unknown job {args.job!r} or missing folder; try 'list'")
    spark = build_session(args.master, app_name=f"tessera-{args.job}")
    start = time.perf_counter()
    result = registry[args.job](spark, args.folder)
    rows = result.count()
    print(f"{args.job}: {rows} rows in {time.perf_counter() - start:.1f} s")
    if args.show:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
