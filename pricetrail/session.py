"""Where jobs keep the tables they write.

Jobs write their models under the shared folder that the cluster names in
``spark.checkpoint.dir``, so every executor can read them back and a lost
executor never loses a finished table. In local mode, when that setting is
absent, a fresh temporary folder is made and registered as the checkpoint
directory; on a cluster the setting is required.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
ROOT_NAME = "pricetrail"
LAYOUT_VERSION = "v1"


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session, set up in local mode if missing."""
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        if not _is_local(spark):
            raise RuntimeError(f"{CHECKPOINT_CONF} must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="pricetrail-")
        spark.conf.set(CHECKPOINT_CONF, root)
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def workspace(spark: SparkSession, *parts: str) -> str:
    """A folder for a job's tables: ``<checkpoint dir>/pricetrail/v1/<parts...>``."""
    return "/".join([checkpoint_root(spark), ROOT_NAME, LAYOUT_VERSION, *parts])
