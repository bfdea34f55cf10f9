"""The tables a refresh maintains, in one catalog database and one root folder.

A table that does not exist yet is seeded from the DataFrame the caller
passes, so the first run creates it and later runs update it.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from pricemart.sources.store import CatalogTable, CountedTable, PartitionedTable


def _missing(exc: Exception) -> bool:
    text = str(exc)
    return "PATH_NOT_FOUND" in text or "does not exist" in text or "UNABLE_TO_INFER_SCHEMA" in text


class Warehouse:
    """Staging, dimension, history, marts and metrics as catalog tables; facts as folders by date.

    ``database`` names the catalog database, for queries such as
    ``SELECT * FROM prices.mart_pricing_over_time``. Without it, each root
    folder gets a database of its own. The marts are views of tables that hold
    equal rows once.
    """

    def __init__(self, spark: SparkSession, root: str, database: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database or f"pricemart_{hashlib.md5(self.root.encode()).hexdigest()[:16]}"
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION '{self.root}/catalog'")
        self.staging = self._table("raw_supermarket_staging")
        self.staging_history = PartitionedTable(spark, f"{self.root}/staging_history", "date_extracted")
        self.dim = self._table("dim_product_descriptions")
        self.prices = PartitionedTable(spark, f"{self.root}/fct_product_prices", "pricing_date")
        self.specials = PartitionedTable(spark, f"{self.root}/fct_product_specials", "date_extracted")
        self.mart_pricing = CountedTable(spark, f"{self.database}.mart_pricing_over_time", f"{self.root}/mart_pricing_over_time", "pricing_date")
        self.mart_specials = CountedTable(spark, f"{self.database}.mart_specials_over_time", f"{self.root}/mart_specials_over_time", "date_extracted")
        self.history = self._table("scd_dim_product_descriptions")
        self.metrics = self._table("metrics")
        self.rejects = PartitionedTable(spark, f"{self.root}/rejected_fragments", "date_extracted")
        self.landing = f"{self.root}/landing"
        self.violations = f"{self.root}/type_violations"

    def _table(self, name: str, partition_by: str | None = None) -> CatalogTable:
        return CatalogTable(self.spark, f"{self.database}.{name}", f"{self.root}/{name}", partition_by)

    def seed(self, table: CatalogTable | PartitionedTable, df: DataFrame) -> None:
        """Create ``table`` from ``df`` unless it already has data."""
        if isinstance(table, CatalogTable):
            if not table.exists():
                table.write(df)
            return
        try:
            self.spark.read.parquet(table.path).schema
        except Exception as exc:
            if not _missing(exc):
                raise
            table.write_all(df)
