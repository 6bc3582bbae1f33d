"""Command-line runner: ``python -m plie <query> <snapshot_dir> [--out PATH] [--show N]``.

Runs one job from ``plie.plans.jobs`` on a snapshot folder and writes the
result as Parquet to ``--out`` (a new folder), or prints its first rows.
``python -m plie --list`` names the jobs.
"""

from __future__ import annotations

import argparse
import inspect

from plie.plans import jobs
from plie.session import build_session


def _jobs() -> dict:
    return {name: fn for name, fn in vars(jobs).items()
            if inspect.isfunction(fn) and fn.__module__ == jobs.__name__ and not name.startswith("_")}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m plie", description=__doc__.splitlines()[0])
    parser.add_argument("query", nargs="?")
    parser.add_argument("snapshot", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    if args.list or not args.query:
        print("\n".join(sorted(_jobs())))
        return
    spark = build_session(args.master)
    df = _jobs()[args.query](spark, args.snapshot)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
