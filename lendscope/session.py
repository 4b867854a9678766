"""Session settings the jobs are designed for."""

from __future__ import annotations

from pyspark.sql import SparkSession


def configure(
    builder: SparkSession.Builder,
    checkpoint_dir: str | None = None,
    shuffle_partitions: int | None = None,
) -> SparkSession.Builder:
    """Apply the settings the jobs rely on to a session builder.

    Adaptive execution re-plans joins by their real sizes, coalesces small
    shuffle partitions and splits skewed ones (one applicant can hold a large
    share of a history table).  ``checkpoint_dir`` must be a folder every
    executor can read; stored results and stream state go there.  Size
    ``shuffle_partitions`` so that one partition of the largest history table
    fits in an executor's memory (about 128-256 MB of input per partition).
    """
    builder = (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
    )
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder
