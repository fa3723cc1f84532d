"""Results kept between the steps of a job."""

from __future__ import annotations

from pyspark.sql import DataFrame

_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(rows: DataFrame, path: str, **options) -> DataFrame:
    """Writes rows to a new folder and reads them back.

    The write's shuffle files are removed as soon as it ends. They would
    otherwise fill the executors' disks until the driver next collects garbage.
    """
    spark = rows.sparkSession
    before = spark.conf.get(_FREE_SHUFFLES)
    spark.conf.set(_FREE_SHUFFLES, "true")
    try:
        rows.write.options(**options).parquet(path)
    finally:
        spark.conf.set(_FREE_SHUFFLES, before)
    return spark.read.parquet(path)
