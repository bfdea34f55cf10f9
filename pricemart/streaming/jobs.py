"""Structured Streaming versions of the capture, price and drift jobs."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricemart.functions.scalars import MONEY
from pricemart.operators import contracts as C
from pricemart.operators import extract as X
from pricemart.operators import models as M
from pricemart.plans import refresh as R
from pricemart.plans.warehouse import Warehouse
from pricemart.schema import contract_rows
from pricemart.sources import exports as E

log = logging.getLogger(__name__)


def read_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet table (one file or a folder of files) read as a stream.

    The last character of the name is written as a one-character glob class,
    which matches exactly that name whether it is a file or a folder.
    """
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")


def _run(query) -> None:
    query.awaitTermination()
    if query.exception():
        raise query.exception()


def _epochs(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """What the micro-batches stored under ``path``, with their number as ``epoch``; at first a table without rows."""
    spark.createDataFrame([], schema).write.mode("ignore").parquet(f"{path}/epoch=-1")
    return spark.read.schema(f"{schema}, epoch bigint").parquet(path)


def _store_epoch(rows: DataFrame, path: str, epoch_id: int) -> None:
    """Store a micro-batch's result in a folder of its own, which a repeated micro-batch writes again."""
    rows.write.mode("overwrite").parquet(f"{path}/epoch={epoch_id}")


def stream_fragments(spark: SparkSession, pages_path: str, root: str, source: DataFrame | None = None) -> DataFrame:
    """Fragments of arriving captures appended to a Parquet sink, exactly once."""
    src = source if source is not None else read_stream(spark, pages_path)
    q = (X.extract_fragments(src).writeStream.format("parquet")
         .option("path", f"{root}/sink").option("checkpointLocation", f"{root}/checkpoint")
         .outputMode("append").trigger(availableNow=True).start())
    _run(q)
    return spark.read.parquet(f"{root}/sink")


_PRICE_STATE = "product_id int, latest_date date, price_aud decimal(18,4), n_sightings bigint"


def merge_latest_prices(summaries: DataFrame) -> DataFrame:
    """Combine latest-price summaries of several batches: the latest date wins, equal dates merge."""
    per_day = (summaries.groupBy("product_id", "latest_date")
               .agg(F.min("price_aud").alias("price_aud"), F.sum("n_sightings").alias("n_sightings")))
    best = per_day.groupBy("product_id").agg(F.max(F.struct("latest_date", "price_aud", "n_sightings")).alias("b"))
    return best.select("product_id", "b.latest_date", F.col("b.price_aud").cast(MONEY).alias("price_aud"),
                       F.col("b.n_sightings").cast("bigint").alias("n_sightings"))


def stream_latest_price(spark: SparkSession, staging_path: str, root: str, source: DataFrame | None = None) -> DataFrame:
    """Each product's latest shelf price, merged from one stored summary per micro-batch."""
    from pricemart.operators.analytics import latest_price_per_product
    path = f"{root}/summaries"
    src = source if source is not None else read_stream(spark, staging_path)
    q = (src.writeStream.foreachBatch(lambda batch, epoch_id: _store_epoch(latest_price_per_product(batch), path, epoch_id))
         .option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start())
    _run(q)
    return merge_latest_prices(_epochs(spark, path, _PRICE_STATE))


_COUNTS = "listing_id bigint, date_extracted date, n_captures bigint, n_errors bigint, last_captured_at timestamp_ntz"


def stream_capture_counts(spark: SparkSession, pages_path: str, root: str, source: DataFrame | None = None) -> DataFrame:
    """Running capture and error counts per listing and batch date.

    A stateful streaming aggregate without a watermark, because captures may
    arrive days late and must still count. Each micro-batch stores only the
    groups that it changed; a group's last stored counts are the valid ones.
    """
    src = source if source is not None else read_stream(spark, pages_path)
    counts = (src.groupBy("listing_id", "date_extracted")
              .agg(F.count(F.lit(1)).alias("n_captures"),
                   F.count_if(F.col("http_status").isNull() | (F.col("http_status") != 200)).alias("n_errors"),
                   F.max(F.col("captured_at").cast("timestamp_ntz")).alias("last_captured_at")))
    path = f"{root}/counts"
    q = (counts.writeStream.outputMode("update").foreachBatch(lambda batch, epoch_id: _store_epoch(batch, path, epoch_id))
         .option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start())
    _run(q)
    figures = ["n_captures", "n_errors", "last_captured_at"]
    return (_epochs(spark, path, _COUNTS).groupBy("listing_id", "date_extracted")
            .agg(F.max_by(F.struct(*figures), "epoch").alias("last"))
            .select("listing_id", "date_extracted", *[f"last.{c}" for c in figures]))


_CENSUS = "batch_date date, column_path string, n_documents bigint"


def stream_drift_monitor(spark: SparkSession, exports_path: str, root: str, expected_columns: DataFrame,
                         source: DataFrame | None = None, fail_on_new: bool = False) -> DataFrame:
    """The schema gate per export batch, kept current as exported lines arrive.

    Each micro-batch stores its path census (one row per batch and path, plus
    one null-path row counting valid lines); the gate is computed from their sum.
    """
    contract = contract_rows(expected_columns)
    path = f"{root}/census"

    def add(batch: DataFrame, epoch_id: int) -> None:
        valid = E.scan_exports(batch).where(F.col("valid"))
        part = C.path_census(valid).unionByName(
            valid.groupBy("batch_date").agg(F.count(F.lit(1)).alias("n_documents"))
            .select("batch_date", F.lit(None).cast("string").alias("column_path"), "n_documents"))
        _store_epoch(part, path, epoch_id)

    src = source if source is not None else read_stream(spark, exports_path)
    q = (src.writeStream.foreachBatch(add).option("checkpointLocation", f"{root}/checkpoint")
         .trigger(availableNow=True).start())
    _run(q)
    census = _epochs(spark, path, _CENSUS).groupBy("batch_date", "column_path").agg(F.sum("n_documents").alias("n_documents"))
    return C.schema_gate(census, contract, fail_on_new)


_RUNS = ("batch_date date, status string, n_staging_rows bigint, "
         "latest_pricing_date date, total_price_aud decimal(28,4)")


def incremental_refresh(spark: SparkSession, tables, root: str, source: DataFrame | None = None,
                        as_of=R.DEFAULT_AS_OF) -> DataFrame:
    """Refresh only the batch dates touched by newly arrived captures.

    Arrivals are stored per epoch (idempotent on replay). Each micro-batch
    re-ingests, in one pass, every stored batch date from its earliest
    touched date on, because replace-by-description makes later dates depend
    on earlier ones. When every such date is later than all staged ones, the
    dimension merges just those batches; otherwise it is rebuilt exactly from
    its seed over all staged batches in date order (latest batch per
    description wins). Facts replace the partitions of the re-ingested dates;
    the marts are rebuilt and the total is published once per micro-batch. A date whose documents fail
    the drift gate or the declared types is logged as ``gate_failed`` and its
    earlier staging, if any, is kept.
    """
    from pricemart.operators.incremental import replace_by_key, replay_dimension
    captures = f"{root}/captures"
    runs = f"{root}/runs"
    wh = Warehouse(spark, f"{root}/warehouse")

    def process(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{captures}/epoch={epoch_id:012d}")
        touched = sorted(r[0] for r in batch.select("date_extracted").distinct().collect())
        if not touched:
            return
        stored = spark.read.parquet(captures).drop("epoch")
        todo = sorted(r[0] for r in stored.where(F.col("date_extracted") >= F.lit(touched[0]))
                      .select("date_extracted").distinct().collect())
        staging, failed = R.ingest_pages(spark, stored, tables.expected_columns, wh, todo,
                                         raise_on_failure=False)
        staged_path = f"{root}/staged/epoch={epoch_id:012d}"
        staging.write.mode("overwrite").parquet(staged_path)
        staged = spark.read.parquet(staged_path)
        ok = [d for d in todo if d not in failed]

        wh.seed(wh.prices, tables.price_facts.select(*M.PRICE_COLUMNS))
        wh.seed(wh.specials, M.fct_specials(tables.staging_rows).select(*M.SPECIAL_COLUMNS))
        wh.seed(wh.staging_history, staged.limit(0))
        earlier = [r[0] for r in wh.staging_history.read(staged.schema).agg(F.max("date_extracted")).collect()]
        only_newer = wh.dim.exists() and earlier[0] is not None and todo[0] > earlier[0]
        wh.staging_history.replace_partitions(ok, staged)  # failed dates have no staged rows
        wh.prices.replace_partitions(ok, M.fct_prices(staged))
        wh.specials.replace_partitions(ok, M.fct_specials(staged))
        if only_newer:
            # every re-ingested date is later than all staged ones: merge just these batches
            wh.dim.write(replace_by_key(wh.dim.read(), replay_dimension(M.dim_products(staged)), "description"))
        else:
            # a late or re-crawled date: replay every staged batch in date order from the seed
            history = wh.staging_history.read(staged.schema)
            wh.dim.write(replace_by_key(tables.dim_current.select(*M.DIM_COLUMNS),
                                        replay_dimension(M.dim_products(history)), "description"))
        total = R.rebuild_and_publish(spark, wh, tables.metric_values, as_of).first()
        counts = {r[0]: r[1] for r in staged.groupBy("date_extracted").count().collect()}
        rows = [(d, "gate_failed" if d in failed else "refreshed",
                 None if d in failed else counts.get(d, 0),
                 total["latest_pricing_date"], total["total_price_aud"]) for d in todo]
        _store_epoch(spark.createDataFrame(rows, _RUNS), runs, epoch_id)

    src = source if source is not None else read_stream(spark, tables.path("listing_pages"))
    q = (src.writeStream.foreachBatch(process).option("checkpointLocation", f"{root}/checkpoint")
         .trigger(availableNow=True).start())
    _run(q)
    log_of_runs = _epochs(spark, runs, _RUNS)
    return log_of_runs.select("epoch", *[c for c in log_of_runs.columns if c != "epoch"])


# Reference SQL (DuckDB dialect, tables as views under their names): the
# final state of the capture counts equals this batch aggregate.

STREAM_CAPTURE_COUNTS_SQL = """
SELECT listing_id, date_extracted, CAST(COUNT(*) AS BIGINT) AS n_captures,
       CAST(COUNT(*) FILTER (WHERE http_status IS NULL OR http_status <> 200) AS BIGINT) AS n_errors,
       MAX(captured_at) AS last_captured_at
FROM listing_pages GROUP BY 1, 2
"""
