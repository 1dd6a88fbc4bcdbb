"""Names of the source tables inside a data folder."""

from __future__ import annotations

import hashlib

from pricetrail.session import workspace

OUTLET_PRICES = "outlet_prices"
GRADE_PRICES = "grade_prices"
GRADE_PRICE_SNAPSHOTS = "grade_price_snapshots"
SNAPSHOT_MANIFEST = "snapshot_manifest"
CHECK_HISTORY = "check_history"


def source_path(data_dir: str, table: str) -> str:
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def data_tag(data_dir: str) -> str:
    """A folder name for the tables derived from one data folder: its name and a hash of its full path."""
    clean = data_dir.rstrip("/")
    base = "".join(ch if ch.isalnum() or ch in "._-" else "_" for ch in clean.rsplit("/", 1)[-1]) or "data"
    return f"{base}-{hashlib.sha1(clean.encode()).hexdigest()[:10]}"


def job_workspace(spark, data_dir: str, *parts: str) -> str:
    """The workspace folder of a job run over ``data_dir``, so runs over other data never share tables."""
    return workspace(spark, data_tag(data_dir), *parts)
