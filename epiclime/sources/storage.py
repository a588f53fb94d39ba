"""Sinks and zone layout.

Tables live under one root URI in three zones: ``raw`` (CSV as uploaded),
``trusted`` (typed Parquet) and ``refined`` (reports and model output).  The
root can be a local folder or an object-store URI; nothing here assumes a
local file system.
"""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

ZONE_ROOT_CONF = "epiclime.zone.root"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and job output.

    Read from ``spark.checkpoint.dir``.  Only when the session names none and
    runs in local mode (a local run or a test) is a fresh folder created and
    set as the checkpoint folder, so ``DataFrame.checkpoint`` works too.  On a
    cluster an unset folder is an error: a machine-local folder would not be
    visible to the executors.
    """
    try:
        sc = spark.sparkContext
    except Exception:  # a Spark Connect session has no SparkContext
        sc = None
    if sc is not None and sc.getCheckpointDir():
        # SparkContext adds a per-application sub-folder; use its parent.
        return sc.getCheckpointDir().rstrip("/").rsplit("/", 1)[0]
    current = spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        master = sc.master if sc is not None else spark.conf.get("spark.master", "")
        if not master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
        current = tempfile.mkdtemp(prefix="epiclime-")
    if sc is not None:
        sc.setCheckpointDir(current)
    return current.rstrip("/")


def zone_root(spark: SparkSession, tables_dir: str | None = None) -> str:
    """Root of the raw, trusted and refined zones.

    The zones sit under ``epiclime.zone.root`` when that is set, else in the
    shared folder.  Each input folder has a sub-folder of its own there, so that
    runs over different inputs never share tables or landing marks.
    """
    root = (spark.conf.get(ZONE_ROOT_CONF, None) or f"{shared_dir(spark)}/zones").rstrip("/")
    if tables_dir is not None:
        tag = hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:12]
        root = f"{root}/{tag}"
    return root.rstrip("/")


def stored_files(spark: SparkSession, path: str, schema: str | None = None) -> list[str]:
    """The Parquet files at ``path``; none only when nothing, or no data file, is there.

    Any other failure to read it is raised: a stored table that can't be read
    just now must not be taken for a missing one, and be started anew.
    """
    try:
        return (spark.read.schema(schema) if schema else spark.read).parquet(path).inputFiles()
    except AnalysisException as exc:
        if exc.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return []
        raise


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` holds a Parquet table; a failed read is raised (see ``stored_files``)."""
    return bool(stored_files(spark, path))


def zone_path(root: str, zone: str, *parts: str) -> str:
    """``<root>/<zone>/<parts...>``."""
    return "/".join([root.rstrip("/"), zone, *parts])


def replaceable(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` may be overwritten: absent, empty, or a Parquet table."""
    try:
        table_exists(spark, path)
        return True
    except Exception:  # other files, or a table that can't be read just now
        return False


def sink_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace the table at ``path``, even with an empty one.

    Only a table can be replaced: a path holding other files is refused
    rather than overwritten.
    """
    if not replaceable(df.sparkSession, path):
        raise ValueError(f"{path} holds files that are not a Parquet table; not replacing it")
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def sink_parquet_if_nonempty(df: DataFrame, path: str) -> bool:
    """Replace the table only when ``df`` has rows; return whether it wrote.

    The result is checkpointed first so the emptiness test and the write read
    the same rows without computing the plan twice.
    """
    shared_dir(df.sparkSession)
    stored = df.checkpoint(eager=True)
    if stored.isEmpty():
        return False
    sink_parquet(stored, path)
    return True


def sink_parquet_single_file(df: DataFrame, path: str) -> None:
    """Write a small report as one part file.

    One task writes all rows, so this is only for outputs whose size is bounded
    by a handful of groups, never for fact data.  The stages before it keep
    their tasks.
    """
    sink_parquet(df.repartition(1), path)


def sink_csv_by_year(df: DataFrame, path: str, year_col: str = "year") -> None:
    """Headed CSV files in ``year=<y>/`` folders.

    Dynamic partition overwrite replaces only the years present in ``df``; the
    other years already under ``path`` stay as they were.
    """
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("header", True)
        .option("escape", '"')
        .partitionBy(year_col)
        .csv(path)
    )


def register_table(spark: SparkSession, name: str, path: str,
                   schema: StructType | None = None) -> DataFrame:
    """Make stored Parquet queryable by name in the session catalog.

    The table is external: the files stay where they are and nothing is
    rewritten.  An existing external table of that name is replaced (only its
    catalog entry goes); a managed one is left alone and reported, because
    dropping it would delete its files, and so is a temporary view.  With a
    ``schema`` the files may be missing yet: the table is then empty.
    ``recoverPartitions`` picks up partition folders, which a partitioned
    external table would otherwise hide.
    """
    if spark.catalog.tableExists(name):
        existing = spark.catalog.getTable(name)
        if existing.tableType == "MANAGED":
            raise ValueError(f"{name} is a managed table; register the files under another name")
        if existing.tableType == "TEMPORARY":
            raise ValueError(f"{name} is a temporary view; register the files under another name")
        spark.sql(f"DROP TABLE {name}")
    spark.catalog.createTable(name, path=path, source="parquet", schema=schema)
    if any(c.isPartition for c in spark.catalog.listColumns(name)):
        spark.catalog.recoverPartitions(name)
    return spark.table(name)
