"""Session settings the jobs are tuned for.

Jobs never change settings of a session they are handed; this helper is for
the command line and local runs.  On a cluster, pass the same settings to
``spark-submit`` instead.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

DEFAULTS = {
    # Adaptive execution re-plans joins from runtime sizes (broadcasting the
    # small aggregated side), coalesces tiny shuffle partitions and splits
    # skewed ones.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "epiclime",
                  shuffle_partitions: int | None = None, **conf: str) -> SparkSession:
    """A session with the defaults above plus ``conf`` overrides.

    ``shuffle_partitions`` should be sized so one partition of the largest
    shuffle fits in an executor's memory: about input bytes / 128 MB for the
    fact tables at full scale, about the core count for local runs.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULTS)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf)
    for k, v in settings.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()
