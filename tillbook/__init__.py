"""tillbook: retail back-office data jobs on Spark.

Moves, reconciles and reports on relational shop data: keyed merges
(upsert, insert-ignore, update from an aggregate), daily merchant
snapshots, net sales, ledgers and scorecards, row-count and column-width
audits, CSV and workbook ingest and export, SQL script handling and
streaming current-state tables.  Every job is a Spark DataFrame plan.
"""

from tillbook.session import build_session, output_root, run_folder

__all__ = ["build_session", "output_root", "run_folder"]
