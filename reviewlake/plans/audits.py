"""Legacy-extract reconciliation jobs against the review mart."""

from __future__ import annotations

import json
import os

from pyspark.sql import DataFrame, SparkSession

from reviewlake.operators import audit as AU
from reviewlake.plans import marts as M
from reviewlake.sources.tables import read_table


class AuditFailed(RuntimeError):
    """Raised after the report is written when the audit finds missing keys."""


def legacy_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "legacy_reviews")


def audit_review_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Review-id reconciliation between the legacy extract and fact_reviews."""
    return AU.audit_compatibility(legacy_reviews(spark, tables_dir), M.fact_reviews(spark, tables_dir), ["review_id"])


def audit_review_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(review_id, facility_id) reconciliation, keys compared as JSON texts."""
    return AU.audit_compatibility(
        legacy_reviews(spark, tables_dir), M.fact_reviews(spark, tables_dir), ["review_id", "facility_id"]
    )


def legacy_key_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return AU.key_profile(legacy_reviews(spark, tables_dir), M.fact_reviews(spark, tables_dir))


def legacy_key_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    return AU.key_diff(legacy_reviews(spark, tables_dir), M.fact_reviews(spark, tables_dir))


def legacy_value_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return AU.value_mismatches(legacy_reviews(spark, tables_dir), M.fact_reviews(spark, tables_dir))


def audit_mart_against_csv(
    spark: SparkSession, warehouse: str, table: str, legacy_csv: str, report_path: str,
    mart_keys: list[str], legacy_keys: list[str] | None = None,
    sample_limit: int = AU.DEFAULT_AUDIT_SAMPLE_LIMIT, fail_on_diff: bool = True,
) -> dict:
    """Audit a stored mart against a legacy CSV extract and write the JSON report.

    Only the three marts can be audited. The report is written before the job
    fails on a difference.
    """
    from reviewlake.plans.warehouse import MART_TABLES, read_mart
    from reviewlake.sources.files import read_legacy_csv

    if table not in MART_TABLES:
        raise ValueError(f"only the marts can be audited: {', '.join(MART_TABLES)}")
    report = AU.audit_compatibility(
        read_legacy_csv(spark, legacy_csv), read_mart(spark, warehouse, table), mart_keys,
        sample_limit, legacy_keys or mart_keys,
    )
    return run_audit(report, report_path, fail_on_diff)


def run_audit(report: DataFrame, report_path: str, fail_on_diff: bool = True) -> dict:
    """Write the one-row report as JSON, then fail when it shows a difference.

    The report is a single row by construction, so collecting it is bounded.
    """
    row = report.collect()[0].asDict()
    parent = os.path.dirname(report_path)
    if parent:
        os.makedirs(parent, exist_ok=True)
    with open(report_path, "w", encoding="utf-8") as fh:
        json.dump(row, fh, ensure_ascii=False, indent=2, default=str)
    if fail_on_diff and row["has_diff"]:
        raise AuditFailed(
            f"{row['missing_in_mart_count']} keys missing in the mart, "
            f"{row['missing_in_legacy_count']} missing in the legacy extract"
        )
    return row
