"""Where jobs write: a shared work folder, catalog tables and tables partitioned by date.

Overwriting a path that the same plan reads destroys it. Tables that change as
a whole are therefore catalog tables, saved anew and renamed. Fact tables are
partitioned by date, so that replacing some dates rewrites only their folders.

The work folder comes from the session's ``spark.checkpoint.dir``, which a
cluster points at shared storage. Only when it is unset on a local master
does the library choose a temporary folder itself.
"""

from __future__ import annotations

import datetime as _dt
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricemart.functions.copies import unfolding_sql

_WORK_SUBDIR = "pricemart"


def work_root(spark: SparkSession) -> str:
    """The shared work folder: ``spark.checkpoint.dir``, else the context's checkpoint folder.

    Only a local master without either gets a temporary folder, which also
    becomes its checkpoint folder; a cluster without one is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a shared folder before running pricemart jobs")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="pricemart-"))
        root = spark.sparkContext.getCheckpointDir()
    elif not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, unique across runs."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{work_root(spark)}/{_WORK_SUBDIR}/{name}/{stamp}-{uuid.uuid4().hex[:12]}"


def rebalanced(df: DataFrame, column: str) -> DataFrame:
    """Group rows by the partition column before a partitioned write.

    The ``rebalance`` hint lets adaptive execution keep each partition value
    in few tasks (few files per folder) while splitting a value too large for
    one task, so neither tiny files nor one huge task result.
    """
    return df.hint("rebalance", column)


def written(df: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    """Write a result to a folder of its own, partitioned by a column if one is named, and read it back."""
    writer = df.write if partition_by is None else rebalanced(df, partition_by).write.partitionBy(partition_by)
    writer.parquet(path)
    # a table without rows may have no file to take the schema from
    return df.sparkSession.read.schema(df.schema).parquet(path).select(df.columns)


class CatalogTable:
    """A table of Spark's catalog whose whole contents each run replaces.

    New contents are saved as a second table in a fresh folder and take over the
    name once they are complete, so a run may read the table that it replaces,
    and a failed one leaves it as it was. One writer at a time is assumed. How
    long the name lasts is up to the session's catalog: with a metastore, beyond
    the session.
    """

    def __init__(self, spark: SparkSession, name: str, folder: str, partition_by: str | None = None):
        self.spark = spark
        self.name = name
        self.folder = folder
        self.partition_by = partition_by

    def exists(self) -> bool:
        if not self.spark.catalog.tableExists(self.name) and self.spark.catalog.tableExists(f"{self.name}_next"):
            self._take_over()  # an earlier run ended between its last two steps
        return self.spark.catalog.tableExists(self.name)

    def read(self) -> DataFrame:
        if not self.exists():
            raise FileNotFoundError(f"table {self.name} has not been written yet")
        self.spark.catalog.refreshTable(self.name)  # another session may have replaced it
        return self.spark.table(self.name)

    def write(self, df: DataFrame) -> None:
        self.exists()
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name}_next")
        writer = df.write if self.partition_by is None else rebalanced(df, self.partition_by).write.partitionBy(self.partition_by)
        writer.format("parquet").option("path", f"{self.folder}/{uuid.uuid4().hex}").saveAsTable(f"{self.name}_next")
        self._take_over()

    def _take_over(self) -> None:
        # both tables are external: dropping or renaming one leaves its files alone
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name}")
        self.spark.sql(f"ALTER TABLE {self.name}_next RENAME TO {self.name}")


class CountedTable:
    """A table that stores equal rows once with their number, and a view of that name that shows all of them."""

    def __init__(self, spark: SparkSession, name: str, folder: str, partition_by: str | None = None):
        self.spark = spark
        self.name = name
        self.stored = CatalogTable(spark, f"{name}_counted", f"{folder}_counted", partition_by)

    def exists(self) -> bool:
        return self.stored.exists()

    def counted(self) -> DataFrame:
        """The different rows, with ``n_copies``."""
        return self.stored.read()

    def read(self) -> DataFrame:
        """All rows."""
        self.counted()  # another session may have replaced them
        return self.spark.table(self.name)

    def write(self, counted: DataFrame) -> None:
        self.stored.write(counted)
        if self.spark.catalog.tableExists(self.name) and self.spark.catalog.getTable(self.name).tableType != "VIEW":
            self.spark.sql(f"DROP TABLE {self.name}")  # an external table that held all rows; its files stay
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.name} AS {unfolding_sql(self.stored.name, counted.columns)}")


class PartitionedTable:
    """A table partitioned by one column where a run replaces whole partitions."""

    def __init__(self, spark: SparkSession, path: str, partition_column: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.column = partition_column

    def write_all(self, df: DataFrame) -> None:
        """Create the table; an existing folder is never replaced wholesale."""
        rebalanced(df, self.column).write.mode("append").partitionBy(self.column).parquet(self.path)

    def replace_partitions(self, values: list, rows: DataFrame) -> None:
        """Replace the partitions of ``values`` by ``rows``, which hold no other values.

        One write covers all of them; the old rows stay until the new ones are
        complete. A value without new rows is emptied afterwards, since a
        dynamic overwrite leaves partitions alone for which it gets no rows.
        """
        filled = {r[0] for r in rows.select(self.column).distinct().collect()}
        if filled:
            (rebalanced(rows, self.column).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy(self.column).parquet(self.path))
        for value in set(values) - filled:
            text = "__HIVE_DEFAULT_PARTITION__" if value is None else str(value)
            rows.limit(0).drop(self.column).write.mode("overwrite").parquet(f"{self.path}/{self.column}={text}")

    def read(self, schema=None) -> DataFrame:
        reader = self.spark.read.option("basePath", self.path)
        if schema is not None:
            reader = reader.schema(schema)
        df = reader.parquet(self.path)
        if schema is not None:
            df = df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
        return df
