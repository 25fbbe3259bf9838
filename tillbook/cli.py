"""Command-line entry points, for ``spark-submit`` or ``python -m``.

    python -m tillbook.cli backfill --tables /data/shop --target /shared/snapshot \\
        [--start 2024-01-01] [--end 2024-04-01] [--rerun] [--days-per-job 31]

Without dates the backfill covers yesterday.  Without ``--rerun`` days
already in the target are skipped, so re-submitting after a failure
continues at the first missing day; with it, the given days are replaced.
"""

from __future__ import annotations

import argparse
import sys

from tillbook.plans.snapshot import backfill
from tillbook.session import build_session


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillbook")
    sub = parser.add_subparsers(dest="command", required=True)
    backfill = sub.add_parser("backfill", help="merchant snapshot for a date range")
    backfill.add_argument("--tables", required=True, help="folder of <table>.parquet")
    backfill.add_argument("--target", required=True, help="snapshot table folder")
    backfill.add_argument("--start", help="first day (default: yesterday)")
    backfill.add_argument("--end", help="day after the last one (default: start + 1)")
    backfill.add_argument("--rerun", action="store_true", help="replace days already written")
    backfill.add_argument("--days-per-job", type=int, default=None)
    return parser


def main(argv: list[str] | None = None, spark=None) -> int:
    args = _parser().parse_args(argv)
    spark = spark or build_session()
    if args.command == "backfill":
        ranges = backfill(spark, args.tables, args.target, args.start, args.end,
                          resume=not args.rerun, days_per_job=args.days_per_job)
        for lo, hi in ranges:
            print(f"computed {lo} .. {hi}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
