"""Where jobs keep the tables and checkpoints they write themselves.

On a cluster this is the shared folder named by `spark.checkpoint.dir`.
Only a local session without that setting gets a scratch folder of its own.
"""

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession


def work_root(spark: SparkSession) -> str:
    """The shared folder for job output and checkpoints."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="bourse-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder for one run of `job` under the work root."""
    return f"{work_root(spark)}/bourse/{job}/{uuid.uuid4().hex}"


def job_dir(spark: SparkSession, job: str, root: str) -> str:
    """The lasting folder of `job` over the tables under `root`, which later runs resume from."""
    return f"{work_root(spark)}/bourse/{job}/{hashlib.sha256(root.rstrip('/').encode()).hexdigest()[:16]}"
