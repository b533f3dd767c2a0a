"""Command front end: ``python -m reviewlake <command> ...`` (or via spark-submit).

Each command runs one job of the library on the active or a new Spark session
and prints a short JSON summary.
"""

from __future__ import annotations

import argparse
import datetime as dt
import json
import sys

from pyspark.sql import SparkSession

from reviewlake.functions import fields as FD


def _session() -> SparkSession:
    return SparkSession.builder.appName("reviewlake").getOrCreate()


def _refresh_marts(args, spark) -> dict:
    from reviewlake.plans import warehouse
    from reviewlake.sources.tables import read_raw

    raw = {t: read_raw(spark, args.tables, t) for t in ("raw_reviews", "raw_facilities", "raw_serp_responses")}
    counts = warehouse.rebuild_marts(spark, raw, args.warehouse)
    return {r.table_name: r.row_count for r in counts.collect()}


def _build_targets(args, spark) -> dict:
    from reviewlake.plans import targets

    n = targets.write_refresh_targets(
        spark, args.tables, args.out, dt.date.fromisoformat(args.as_of), args.days_back, args.row_limit
    )
    return {"targets": n, "out": args.out}


def _audit(args, spark) -> dict:
    from reviewlake.plans.audits import AuditFailed, audit_mart_against_csv

    try:
        return audit_mart_against_csv(
            spark, args.warehouse, args.table, args.legacy_csv, args.report, args.keys.split(","),
            args.legacy_keys.split(",") if args.legacy_keys else None, args.sample_limit,
        )
    except AuditFailed as failure:
        print(json.dumps({"has_diff": True, "report": args.report, "message": str(failure)}))
        raise SystemExit(1) from failure


def _build_requests(args, spark) -> dict:
    from reviewlake.operators import seeds as S
    from reviewlake.sources.files import read_seed_csv
    from reviewlake.sources.sinks import write_json_lines

    seed = read_seed_csv(spark, args.seed_csv)
    if args.mode != "serp" and (args.start_row != 1 or args.row_limit is not None):
        seed = S.slice_seed(seed, args.start_row, args.row_limit)
    if args.mode == "facility_search":
        requests = S.build_facility_searches(seed, args.query, args.skip_column)
    elif args.mode == "serp":
        requests = S.build_serp_requests(seed, args.skip_column, args.start_row, args.row_limit)
    else:
        requests = S.build_review_requests(seed, args.mode, args.days_back, args.skip_column).drop("row_index")
    write_json_lines(requests, args.out)
    return {"out": args.out}


def _validate_seeds(args, spark) -> dict:
    from reviewlake.operators import seeds as S
    from reviewlake.sources.files import read_seed_csv

    report = S.validate_seed_list(read_seed_csv(spark, args.seed_csv), args.mode, args.days_back,
                                  args.skip_column, args.start_row, args.row_limit, args.query)
    row = report.collect()[0].asDict()
    if not row["ok"]:
        print(json.dumps(row, ensure_ascii=False))
        raise SystemExit(1)
    return row


def _export(args, spark) -> dict:
    from reviewlake.plans import warehouse

    return warehouse.export_marts(spark, args.warehouse, args.out)


def _ingest(args, spark) -> dict:
    from reviewlake.plans import ingest
    from reviewlake.sources.sinks import write_json_lines

    files = ingest.read_file_listing(spark, args.drop_folder)
    loaded_at = dt.datetime.now(dt.timezone.utc) if not args.loaded_at else dt.datetime.fromisoformat(args.loaded_at)
    result = ingest.ingest_files(files, args.raw_zone, args.warehouse, args.bucket, loaded_at)
    rejects = f"{args.warehouse.rstrip('/')}/ingest_rejects/{loaded_at:%Y%m%dT%H%M%S}"
    write_json_lines(result["rejected"], rejects)
    return {"loaded": result["loaded"].count(), "rejected": result["rejected"].count(), "rejects": rejects}


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="reviewlake")
    sub = p.add_subparsers(dest="command", required=True)

    c = sub.add_parser("refresh-marts", help="rebuild staging tables and marts from the raw tables")
    c.add_argument("--tables", required=True)
    c.add_argument("--warehouse", required=True)
    c.set_defaults(run=_refresh_marts)

    c = sub.add_parser("build-targets", help="rank facilities due for a review scrape")
    c.add_argument("--tables", required=True)
    c.add_argument("--out", required=True)
    c.add_argument("--as-of", default=dt.date.today().isoformat())
    c.add_argument("--days-back", type=int, default=10)
    c.add_argument("--row-limit", type=int, default=None)
    c.set_defaults(run=_build_targets)

    c = sub.add_parser("audit", help="reconcile a mart with a legacy CSV extract")
    c.add_argument("--warehouse", required=True)
    c.add_argument("--table", required=True)
    c.add_argument("--legacy-csv", required=True)
    c.add_argument("--report", required=True)
    c.add_argument("--keys", required=True, help="mart key columns, comma separated")
    c.add_argument("--legacy-keys", default=None, help="legacy key columns, same count as --keys")
    c.add_argument("--sample-limit", type=int, default=FD.DEFAULT_AUDIT_SAMPLE_LIMIT)
    c.set_defaults(run=_audit)

    for name, helptext, fn in (("build-requests", "turn a seed CSV into scrape requests", _build_requests),
                               ("validate-seeds", "check a seed CSV before a scrape run", _validate_seeds)):
        c = sub.add_parser(name, help=helptext)
        c.add_argument("--seed-csv", required=True)
        c.add_argument("--mode", default="reviews_sequential",
                       choices=["reviews", "reviews_sequential", "reviews_recent_relevance", "facility_search", "serp"])
        c.add_argument("--days-back", type=int, default=FD.DEFAULT_DAYS_BACK)
        c.add_argument("--skip-column", default=FD.SEED_FLAG_COLUMN)
        c.add_argument("--start-row", type=int, default=1)
        c.add_argument("--row-limit", type=int, default=None)
        c.add_argument("--query", default=FD.DEFAULT_SEARCH_QUERY)
        if name == "build-requests":
            c.add_argument("--out", required=True)
        c.set_defaults(run=fn)

    c = sub.add_parser("export", help="export the three marts as sharded CSV")
    c.add_argument("--warehouse", required=True)
    c.add_argument("--out", required=True)
    c.set_defaults(run=_export)

    c = sub.add_parser("ingest", help="validate, land and load a drop folder of scraped files")
    c.add_argument("--drop-folder", required=True,
                   help="a folder named incoming holding <kind>/<run id>/<file> drops")
    c.add_argument("--raw-zone", required=True)
    c.add_argument("--warehouse", required=True)
    c.add_argument("--bucket", required=True)
    c.add_argument("--loaded-at", default=None)
    c.set_defaults(run=_ingest)
    return p


def main(argv: list[str] | None = None) -> dict:
    args = parser().parse_args(argv)
    result = args.run(args, _session())
    print(json.dumps(result, ensure_ascii=False, default=str))
    return result


if __name__ == "__main__":
    main(sys.argv[1:])
