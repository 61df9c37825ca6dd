"""Command line: load a warehouse, or run one job and write or show its result.

    python -m salesmart load --extracts <folder> --warehouse <folder>
    python -m salesmart run top_products --warehouse <folder> [--out <folder>]
    python -m salesmart run top_products --extracts <folder> [--out <folder>]
    python -m salesmart list
"""

from __future__ import annotations

import argparse

from salesmart import jobs
from salesmart.plans.warehouse import Warehouse
from salesmart.session import build_session


def job_names() -> list[str]:
    return sorted(n[:-4] for n in dir(jobs) if n.endswith("_job") and callable(getattr(jobs, n)))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="salesmart")
    sub = parser.add_subparsers(dest="command", required=True)
    load = sub.add_parser("load", help="load (or resume) a warehouse from an extract folder")
    load.add_argument("--extracts", required=True)
    load.add_argument("--warehouse", required=True)
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job", choices=job_names())
    given = run.add_mutually_exclusive_group(required=True)
    given.add_argument("--extracts", help="extract folder; jobs on the warehouse load it first")
    given.add_argument("--warehouse", help="loaded warehouse, for jobs that read its tables only")
    run.add_argument("--out", help="write the result here as Parquet instead of showing it")
    sub.add_parser("list", help="list the jobs")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(job_names()))
        return
    spark = build_session()
    if args.command == "load":
        wh = Warehouse(spark, args.extracts, args.warehouse)
        wh.counts_frame(wh.load()).show(truncate=False)
    else:
        df = getattr(jobs, f"{args.job}_job")(spark, args.warehouse or args.extracts)
        if args.out:
            df.write.mode("errorifexists").parquet(args.out)
        else:
            df.show(50, truncate=False)


if __name__ == "__main__":
    main()
