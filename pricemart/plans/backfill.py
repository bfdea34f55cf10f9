"""Rebuild everything from the exported documents of all batches at once.

The result equals loading batch after batch, but no batch needs a run of its own.
A dimension row lives from its batch until the next loaded one that holds its
description. Counting the rows that begin and end on each date gives, as a running
total, how often a product stands in the dimension after each batch, and so how
often its prices count in the mart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricemart.operators import contracts as C
from pricemart.operators import models as M
from pricemart.operators import normalize as N
from pricemart.operators.incremental import replay_dimension
from pricemart.plans import refresh as R
from pricemart.schema import contract_rows
from pricemart.sources import exports as E
from pricemart.sources.store import rebalanced

TOTAL = "decimal(28,4)"


def products_in_dimension(dim_rows: DataFrame) -> DataFrame:
    """``product_id``, ``from_date``, ``to_date`` and ``n_rows``: how many rows a product has between two dates.

    ``dim_rows`` holds the dimension rows of all loaded batches. ``to_date`` is
    the first date that no longer counts; null means still now.
    """
    seen = dim_rows.where("description IS NOT NULL").select("description", "date_last_updated").distinct()
    replaced = seen.withColumn("replaced", F.lead("date_last_updated").over(Window.partitionBy("description").orderBy("date_last_updated")))
    rows = (dim_rows.where("product_id IS NOT NULL").groupBy("product_id", "description", "date_last_updated").count()
            .join(replaced, ["description", "date_last_updated"], "left"))
    begun = rows.select("product_id", F.col("date_last_updated").alias("from_date"), F.col("count").alias("change"))
    ended = rows.where("replaced IS NOT NULL").select("product_id", "replaced", -F.col("count"))
    by_date = begun.unionAll(ended).groupBy("product_id", "from_date").agg(F.sum("change").alias("change"))
    dates = Window.partitionBy("product_id").orderBy("from_date")  # at most one row per batch
    return by_date.select("product_id", "from_date", F.lead("from_date").over(dates).alias("to_date"), F.sum("change").over(dates).alias("n_rows"))


def totals_after_batches(staging: DataFrame) -> DataFrame:
    """``batch_date`` and ``total_price_aud``: the pricing mart's latest-date total after each batch."""
    facts = (staging.where("id IS NOT NULL").groupBy(F.col("id").alias("product_id"), F.col("date_extracted").alias("pricing_date"))
             .agg(F.sum("pricing_now").alias("price")))
    lives = products_in_dimension(M.dim_products(staging))
    worth = (F.col("price") * F.col("n_rows")).cast(TOTAL)
    # a batch that names any product has the mart's latest date
    own = (facts.join(lives.withColumnRenamed("from_date", "pricing_date"), ["product_id", "pricing_date"])
           .groupBy(F.col("pricing_date").alias("batch_date")).agg(F.sum(worth).cast(TOTAL).alias("total_price_aud")))
    # after any other, it is the latest date of a product that the dimension still holds
    unnamed = [r[0] for r in staging.groupBy("date_extracted").agg(F.count("id").alias("n")).where("n = 0").select("date_extracted").collect()]
    if not unnamed:
        return own
    after = F.filter(F.array(*[F.lit(d) for d in unnamed]), lambda d: (d >= F.col("from_date")) & (F.col("to_date").isNull() | (d < F.col("to_date"))))
    held = lives.where("n_rows > 0").select("product_id", "n_rows", F.explode(after).alias("batch_date"))
    earlier = (held.join(facts, "product_id").where("pricing_date < batch_date")
               .groupBy("batch_date", "pricing_date").agg(F.sum(worth).cast(TOTAL).alias("total")))
    latest = earlier.groupBy("batch_date").agg(F.max(F.struct("pricing_date", "total")).alias("last"))
    return own.unionByName(latest.select("batch_date", F.col("last.total").alias("total_price_aud")))


def backfill_exports(spark: SparkSession, exports: DataFrame, expected_columns: DataFrame, root: str, as_of=R.DEFAULT_AS_OF) -> DataFrame:
    """Load all export batches, in effect in date order, into new tables under ``root``.

    A batch that fails the drift gate or holds values of a wrong type changes no
    table; ``missing_paths`` and ``type_violations`` tell why. Staging ends with
    the last loaded batch. The marts hold equal rows once, with ``n_copies``. Returns one row per batch with its status, its numbers
    of documents and specials, and the published total after it.
    """
    def kept(name: str, df: DataFrame, partition: str | None = None) -> DataFrame:
        writer = (rebalanced(df, partition) if partition else df).write
        (writer.partitionBy(partition) if partition else writer).parquet(f"{root}/{name}")
        return spark.read.schema(df.schema).parquet(f"{root}/{name}").select(df.columns)

    contract = contract_rows(expected_columns)
    docs = kept("documents", E.valid_documents(exports).select("line_id", "batch_date", "doc_id", "document"), "batch_date")
    census = kept("path_census", C.path_census(docs))
    kept("missing_paths", C.drift_missing_columns(census, contract))
    declared = [(r["column_path"], r["declared_type"]) for r in contract if r["declared_type"]]
    wrong = kept("type_violations", N.declared_type_violations(docs, declared, ["line_id", "batch_date"]))
    gate = C.schema_gate(census, contract).select("batch_date", "passed")
    status = F.when(~F.col("passed"), "gate_failed").when(F.col("n_wrong").isNotNull(), "type_failed").otherwise("loaded")
    batches = kept("batches", docs.groupBy("batch_date").agg(F.count("*").alias("n_documents"))
                   .join(gate, "batch_date").join(wrong.groupBy("batch_date").agg(F.count("*").alias("n_wrong")), "batch_date", "left")
                   .select("batch_date", status.alias("status"), "n_documents"))
    loaded = sorted(r[0] for r in batches.where("status = 'loaded'").select("batch_date").collect())  # one per batch

    staging = kept("staging_history", R.exported_staging(docs.where(F.col("batch_date").isin([F.lit(d) for d in loaded]) if loaded else F.lit(False)), contract),
                   "date_extracted")
    kept("raw_supermarket_staging", staging.where(F.col("date_extracted") == F.lit(loaded[-1] if loaded else None).cast("date")))
    dim = kept("dim_product_descriptions", replay_dimension(M.dim_products(staging)))
    prices = kept("fct_product_prices", M.fct_prices(staging), "pricing_date")
    specials = kept("fct_product_specials", M.fct_specials(staging), "date_extracted")
    mart = kept("mart_pricing_over_time", M.mart_pricing(dim, prices, counted=True), "pricing_date")
    kept("mart_specials_over_time", M.mart_specials(dim, specials, counted=True), "date_extracted")
    total = M.latest_total_price(mart).first()["total_price_aud"]
    metrics = spark.createDataFrame([], R.METRICS_SCHEMA)
    kept("metrics", metrics if total is None else R.upsert_metric(metrics, R.LATEST_TOTAL_METRIC, total, as_of))

    promoted = specials.groupBy(F.col("date_extracted").alias("batch_date")).agg(F.count("*").alias("n_specials"))
    return (batches.join(promoted, "batch_date", "left").join(totals_after_batches(staging), "batch_date", "left")
            .select("batch_date", "status", "n_documents",
                    F.when(F.col("status") == "loaded", F.coalesce("n_specials", F.lit(0))).cast("bigint").alias("n_specials"),
                    F.col("total_price_aud").cast(TOTAL)))
