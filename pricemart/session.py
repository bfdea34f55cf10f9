"""Session settings the library relies on.

``configure`` only touches runtime SQL settings; ``build_session`` is a
convenience for command-line use and tests, where no session exists yet.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings the library needs at runtime. Duplicate keys inside a JSON object
# are legal in captured documents (the last one wins), and ANSI mode makes a
# bad cast fail loudly instead of silently producing nulls. Captured pages are
# long, so Python gets a thousand rows at a time, which is some tens of megabytes.
RUNTIME_SETTINGS = {
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1000",
}


def configure(spark: SparkSession) -> SparkSession:
    for key, value in RUNTIME_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def build_session(master: str | None = None, app_name: str = "pricemart",
                  shuffle_partitions: int | None = None) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in RUNTIME_SETTINGS.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    return configure(spark)
