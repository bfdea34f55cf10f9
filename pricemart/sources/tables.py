"""Access to the input tables of a data folder.

A data folder holds one Parquet dataset per table, named ``<table>.parquet``.
Reads are lazy, so Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from pricemart.session import configure

TABLES = (
    "listings", "listing_pages", "doc_exports", "staging_rows", "dim_current",
    "product_history", "price_facts", "expected_columns", "metric_values",
    "crawl_requests", "recrawl_pages",
)


class Tables:
    """Lazy reader for the tables of one data folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = configure(spark)
        self.folder = folder.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            return self.read(name)
        raise AttributeError(name)


def register_views(spark: SparkSession, folder: str, names=TABLES) -> list[str]:
    """Register the folder's tables as temporary views under their own names."""
    t = Tables(spark, folder)
    for name in names:
        t.read(name).createOrReplaceTempView(name)
    return list(names)


def run_sql(spark: SparkSession, sql: str, path: str | None = None) -> DataFrame:
    """Run SQL over registered views; a statement that fails raises ``ValueError`` with the cause.

    The statement is analysed eagerly. With ``path``, it is also run here and
    its result stored there, so that a failure while running surfaces too.
    """
    try:
        df = spark.sql(sql)
        names = df.columns
        if path is None:
            return df
        numbered = df.toDF(*[f"c{i}" for i in range(len(names))])  # a result may repeat names, a file may not
        numbered.write.parquet(path)
        return spark.read.schema(numbered.schema).parquet(path).toDF(*names)
    except PySparkException as exc:
        raise ValueError(f"query failed: {exc}") from exc
