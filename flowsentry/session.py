"""Session helpers: the shared output folder and committed writes.

Jobs write their tables, fitted state and reports below one folder on
storage every executor can reach.  That folder is taken from the session:
``spark.flowsentry.workspace`` if set, else a ``flowsentry`` folder inside
the cluster's ``spark.checkpoint.dir``.  Only a local-mode session without
either setting gets a fresh scratch folder of its own.

A stage commits by writing a small manifest after all of its data is
written.  Readers follow the manifest, so a stage that stopped midway
leaves nothing that looks complete and is simply redone.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WORKSPACE_CONF = "spark.flowsentry.workspace"
CHECKPOINT_CONF = "spark.checkpoint.dir"
METHOD_LIMIT_CONF = "spark.sql.codegen.hugeMethodLimit"
#: Bytes of code up to which HotSpot compiles a method.
COMPILED_METHOD_BYTES = 8000


def _conf(spark: SparkSession, key: str) -> str | None:
    try:
        value = spark.conf.get(key, None)
    except Exception:
        value = None
    if not value:
        value = spark.sparkContext.getConf().get(key, None)
    return value or None


def split_long_methods(spark: SparkSession) -> None:
    """Have Spark split generated code that HotSpot would leave uncompiled.

    Whole-stage code puts all expressions of a projection into one method.
    With a hundred features that is too long to be compiled, and interpreting
    it takes several times as long.  A limit that the session sets stays.
    """
    if _conf(spark, METHOD_LIMIT_CONF) is None:
        spark.conf.set(METHOD_LIMIT_CONF, COMPILED_METHOD_BYTES)


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, set up for local sessions that lack one."""
    root = _conf(spark, CHECKPOINT_CONF)
    if root:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(root)
        return root.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_CONF} (or {WORKSPACE_CONF}) to a folder on shared storage")
    scratch = tempfile.mkdtemp(prefix="flowsentry-")
    spark.sparkContext.setCheckpointDir(scratch)
    return scratch


def workspace_root(spark: SparkSession) -> str:
    root = _conf(spark, WORKSPACE_CONF)
    if root:
        return root.rstrip("/")
    return checkpoint_root(spark) + "/flowsentry"


def workspace_for(spark: SparkSession, *parts: str) -> str:
    """A folder in the workspace keyed by the given inputs (e.g. the source folder)."""
    digest = hashlib.sha1("\x00".join(parts).encode()).hexdigest()[:16]
    return f"{workspace_root(spark)}/{digest}"


def input_version(spark: SparkSession, *paths: str) -> str:
    """Changes whenever a file below ``paths`` is added, removed, rewritten or resized.

    Spark lists the files; their contents aren't read.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(list(paths))
    count, total = files.agg(F.count("*"), F.sum(F.xxhash64("path", "modificationTime", "length").cast("decimal(38,0)"))).first()
    return f"{count}:{total}"


def new_run_folder(base: str) -> str:
    return f"{base}/run-{uuid.uuid4().hex[:12]}"


def commit(spark: SparkSession, stage_dir: str, run_dir: str, **info: str) -> None:
    """Mark ``run_dir`` as the committed output of ``stage_dir``.

    The manifest is written in one Spark job after the data; until its row
    can be read the stage counts as not done.
    """
    row = {"run_dir": run_dir, **{k: str(v) for k, v in info.items()}}
    (spark.createDataFrame([row]).coalesce(1)
     .write.mode("overwrite").json(f"{stage_dir}/_manifest"))


def committed_run(spark: SparkSession, stage_dir: str) -> str | None:
    """The run folder of the stage's last commit, or None when it never completed."""
    try:
        rows = spark.read.json(f"{stage_dir}/_manifest").select("run_dir").collect()
    except AnalysisException:
        return None
    return rows[0]["run_dir"] if rows else None


def lineage_cut(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Used where a result is reused several times or must not be recomputed
    (for example row identities assigned once); survives executor loss
    because the data lives on shared storage.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def write_json_rows(spark: SparkSession, rows: list[dict], path: str) -> None:
    """Write a handful of metadata rows as one JSON file folder."""
    spark.createDataFrame(rows).coalesce(1).write.mode("overwrite").json(path)


def write_csv_report(df: DataFrame, path: str, header_names: list[str] | None = None) -> None:
    """Write a small result table as a single headed CSV file."""
    out = df
    if header_names is not None:
        out = df.select(*[F.col(f"`{c}`").alias(h) for c, h in zip(df.columns, header_names)])
    out.coalesce(1).write.mode("overwrite").option("header", True).csv(path)


def broadcast_if_small(df: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """Hint a broadcast only after checking the table's size.

    Counting a dimension table is cheap; beyond ``max_rows`` the hint is
    left out and the optimizer plans an ordinary shuffle join.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
