"""Where jobs keep their intermediate and output tables.

Jobs that write tables (validated splits, call answers, stream checkpoints,
snapshots) place them under the shared folder the cluster names in
``spark.checkpoint.dir``. The setting is read from the session; only when it
is unset does the library choose a folder of its own: a fresh temporary
folder in local mode, and an error on a cluster, where a machine-local folder
would not be shared between executors.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_CONF_KEY = "spark.checkpoint.dir"


def _context(spark: SparkSession):
    """The SparkContext, or None for sessions without a local one (Spark Connect)."""
    try:
        return spark.sparkContext
    except Exception:
        return None


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Also makes sure the SparkContext checkpoint directory is set, so that
    ``DataFrame.checkpoint()`` can be used to cut lineage in iterative jobs.
    """
    sc = _context(spark)
    root = sc.getConf().get(_CONF_KEY, None) if sc is not None else None
    if not root:
        try:
            root = spark.conf.get(_CONF_KEY, None)
        except Exception:
            root = None
    if not root and sc is not None:
        current = sc.getCheckpointDir()
        if current:
            root = current.rsplit("/", 1)[0]
    if not root:
        master = sc.master if sc is not None else ""
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; set it to a folder shared by all executors"
            )
        root = tempfile.mkdtemp(prefix="sparkcalls-")
    if sc is not None and not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``, under the checkpoint root.

    Every run gets its own folder, so concurrent or repeated runs never read
    or overwrite each other's files.
    """
    return f"{checkpoint_root(spark)}/sparkcalls/{job}-{uuid.uuid4().hex[:12]}"
