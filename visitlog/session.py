"""A Spark session configured for these jobs.

Only settings nobody has chosen are filled in. Adaptive execution re-plans
joins and coalesces small shuffle partitions at run time, splits skewed join
partitions, and turns a join into a broadcast only when the measured size of
one side is under the threshold. These SQL settings are applied to the
running session, and only where neither the submitted configuration (for
example ``spark-submit --conf``) nor the caller names them, so a cluster's
own tuning always wins.

The web UI and console progress bar are settings Spark reads once at start
up; they are off unless the caller turns them on (``spark__ui__enabled="true"``),
so a run opens no port of its own.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

SQL_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
}

STARTUP_DEFAULTS = {
    "spark.ui.showConsoleProgress": "false",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "visitlog", master: str | None = None, **conf: str) -> SparkSession:
    """Get or create a session with the defaults above; ``conf`` keys use ``__`` for dots."""
    chosen = {k.replace("__", "."): v for k, v in conf.items()}
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**STARTUP_DEFAULTS, **chosen}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    submitted = spark.sparkContext.getConf()
    for key, value in SQL_DEFAULTS.items():
        if key not in chosen and not submitted.contains(key):
            spark.conf.set(key, value)
    return spark
