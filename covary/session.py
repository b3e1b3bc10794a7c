"""Session settings and shared output folders.

Jobs that must leave tables behind (the panel, landed feeds, report files)
write them under one shared output root.  The root comes from the session:

* ``covary.output.dir`` when it is set;
* otherwise ``<spark.checkpoint.dir>/covary-output``.

On a cluster ``spark.checkpoint.dir`` names a shared folder, so outputs and
checkpoints survive the loss of an executor.  Only a local session without
that setting gets a fresh temporary folder (as in tests).
"""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_KEY = "covary.output.dir"
CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def tune(spark: SparkSession) -> SparkSession:
    """Set the SQL options the operators rely on; safe to call repeatedly."""
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    spark.conf.set("spark.sql.execution.arrow.pyspark.enabled", "true")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set up if missing.

    A cluster must name it (``spark.checkpoint.dir``); a local session without
    one gets a fresh temporary folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a shared folder before running covary jobs"
            )
        configured = tempfile.mkdtemp(prefix="covary-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def output_root(spark: SparkSession) -> str:
    """The shared folder under which jobs write their tables."""
    root = spark.conf.get(OUTPUT_DIR_KEY, None)
    if root:
        return root.rstrip("/")
    base = spark.conf.get(CHECKPOINT_DIR_KEY, None) or checkpoint_dir(spark)
    return base.rstrip("/") + "/covary-output"


def job_output(spark: SparkSession, job: str, input_dir: str) -> str:
    """Output folder of one job over one input folder.

    The path is a function of the job and its input, so a rerun over the same
    input replaces its earlier outputs while runs over other inputs do not
    collide.
    """
    tag = hashlib.sha1(input_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{output_root(spark)}/{job}/{tag}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Used where one intermediate feeds many branches (the panel before the
    test battery) or where iterative plans would otherwise grow without end.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
