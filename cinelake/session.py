"""Session helpers: sane defaults for the catalogue jobs and the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on. AQE re-plans joins and coalesces small shuffle
# partitions at run time; the skew-join split is a second line of defence behind
# the explicit hot-key handling in ``operators.joins``.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def get_session(master: str | None = None, app_name: str = "cinelake", **conf: str) -> SparkSession:
    """Return a session with the library defaults; explicit ``conf`` wins."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession, fallback: str | None = None) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs cut lineage and keep streaming progress there. A fallback is set only
    when the session names none (local runs and tests); it must be a folder all
    executors can reach.
    """
    current = spark.conf.get("spark.checkpoint.dir", None)
    if current:
        return current
    if fallback is None:
        raise ValueError("spark.checkpoint.dir is not set and no fallback folder was given")
    spark.conf.set("spark.checkpoint.dir", fallback)
    spark.sparkContext.setCheckpointDir(fallback)
    return fallback


def stored(df: DataFrame) -> DataFrame:
    """``df``, computed once and kept in the shared checkpoint folder for the queries built on it.

    Unlike a cached table it takes no memory for the life of the session and survives lost executors.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def join_path(root: str, *parts: str) -> str:
    """Join a base URI or path with child names without touching the scheme."""
    return "/".join([root.rstrip("/")] + [p.strip("/") for p in parts])
