"""Fetch from the paginated API and log every request, for audits and later loads."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerflow.sinks import Label, Table
from ledgerflow.sources.api import ApiClient, request_scans


def fetch_and_log_scans(
    scans_df: DataFrame,
    client: ApiClient,
    request_log: Table,
    failed_scans: Table,
    connections: int = 8,
    label: Label | None = None,
) -> None:
    """Overwrite `request_log` with all requests, and `failed_scans` with each failed scan's reason and resume URL.

    A failed scan doesn't stop the others. Rerunning with the same label doesn't resend any requests.
    """
    request_log.overwrite(request_scans(scans_df, client, connections), label)
    failures_df = request_log.read().filter("failure IS NOT NULL")
    failed_scans.overwrite(
        failures_df.selectExpr(
            "scan_id", "failure AS reason", "status", "url AS resume_url"
        ),
        label,
    )
