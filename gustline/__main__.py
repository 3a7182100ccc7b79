"""Command line: list the jobs or run one on a folder of input tables.

    python -m gustline list
    python -m gustline run JOB DATA_DIR [--out PATH] [--show N] [--master URL]
"""

from __future__ import annotations

import argparse
import inspect

from gustline.plans import (availability, classifier, congestion, decisions, economics, ingest, investment, quality,
                            storage, streams, trends)

JOB_MODULES = [economics, ingest, congestion, quality, decisions, storage, trends, classifier, streams, investment,
               availability]


def jobs() -> dict:
    """Public job functions of the plan modules, by name."""
    found = {}
    for module in JOB_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") \
                    and params[:2] == ["spark", "data_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="gustline")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list")
    run = sub.add_parser("run")
    run.add_argument("job")
    run.add_argument("data_dir")
    run.add_argument("--out", help="write the result as Parquet to this new folder")
    run.add_argument("--show", type=int, default=0, help="print this many result rows")
    run.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, fn in sorted(jobs().items()):
            print(f"{name:32s} {((fn.__doc__ or '').strip().splitlines() or [''])[0]}")
        return
    from gustline.session import build_session
    spark = build_session(f"gustline-{args.job}", master=args.master)
    df = jobs()[args.job](spark, args.data_dir)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    if args.show:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
