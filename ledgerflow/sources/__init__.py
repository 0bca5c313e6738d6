"""Claim data sources: downloads, gzip CSV snapshots and the paginated API."""
