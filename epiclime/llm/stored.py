"""Intermediate tables kept on the folder the cluster shares."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from epiclime.sources.storage import shared_dir


def new_folder(spark: SparkSession, label: str) -> str:
    """A path under the shared folder that nothing else uses."""
    return f"{shared_dir(spark)}/llm/{label}-{uuid.uuid4().hex}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """Writes ``df`` once under the shared folder and returns the written table.

    Later steps read the files, so a lost executor never makes Spark repeat the
    work behind them, and the planner knows the table's true size when it
    decides whether to broadcast it.
    """
    path = new_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
