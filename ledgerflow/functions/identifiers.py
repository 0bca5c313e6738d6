"""Random identifiers that are stable across task retries."""

from __future__ import annotations

import secrets

from pyspark.sql import Column
from pyspark.sql import functions as F


def generate_secret() -> str:
    return secrets.token_hex(16)


def random_uuid(secret: str, *row_key: Column | str) -> Column:
    """Generate a version-4 UUID for the row identified by `row_key`.

    The random bits are a hash of `secret` and the key. A new secret produces unrelated ids, while a
    retried task produces the same id for each row. `uuid()` depends on the row order within a
    task, so a retry could publish the same record to a topic under two ids.
    """
    key_columns = [F.col(part) if isinstance(part, str) else part for part in row_key]
    digest = F.md5(
        F.concat_ws(":", F.lit(secret), *[part.cast("string") for part in key_columns])
    )
    variant = F.translate(
        F.substring(digest, 17, 1), "0123456789abcdef", "89ab89ab89ab89ab"
    )
    return F.concat_ws(
        "-",
        F.substring(digest, 1, 8),
        F.substring(digest, 9, 4),
        F.concat(F.lit("4"), F.substring(digest, 14, 3)),
        F.concat(variant, F.substring(digest, 18, 3)),
        F.substring(digest, 21, 12),
    )
