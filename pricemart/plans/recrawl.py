"""Load dates that were crawled a second time, without losing the prices of those whose crawl failed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricemart.operators import contracts as C
from pricemart.operators import models as M
from pricemart.operators import normalize as N
from pricemart.operators.extract import kept_fragments, landed
from pricemart.schema import contract_rows
from pricemart.sources.store import rebalanced


def reload_dates(pages: DataFrame, expected_columns: DataFrame, facts: str, root: str) -> DataFrame:
    """Replace the price facts of each crawled date whose documents are sound, and report every date.

    ``facts`` is a table partitioned by ``pricing_date``. A date without any
    document, with a contract path missing from all of them, or with a value of
    the wrong type keeps its facts. Missing paths and wrong values are stored in
    ``missing`` and ``violations`` under ``root``. A loaded date has rows, so one
    write replaces just the loaded dates.
    """
    spark, contract = pages.sparkSession, contract_rows(expected_columns)

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{root}/{name}")
        return spark.read.schema(df.schema).parquet(f"{root}/{name}")

    def facts_per_date(*figures) -> DataFrame:
        return spark.read.schema(old.schema).parquet(facts).groupBy("pricing_date").agg(*figures)

    old = spark.read.parquet(facts)
    docs = stored(landed(kept_fragments(pages, None).where("valid"))
                  .select("*", F.col("date_extracted").alias("batch_date"), F.col("doc_id").alias("line_id")), "documents")
    missing = stored(C.drift_missing_columns(C.path_census(docs), contract), "missing")
    declared = [(r["column_path"], r["declared_type"]) for r in contract if r["declared_type"]]
    wrong = stored(N.declared_type_violations(docs, declared, ["batch_date", "line_id"]), "violations")

    found = lambda df, name: df.select(F.col("batch_date").alias("pricing_date"), F.lit(True).alias(name)).distinct()
    status = (F.when(F.col("n_documents").isNull(), "no_documents").when(F.col("drifted"), "schema_failed")
              .when(F.col("mistyped"), "type_failed").otherwise("loaded"))
    dates = stored(
        pages.select(F.col("date_extracted").alias("pricing_date")).distinct()
        .join(docs.groupBy(F.col("batch_date").alias("pricing_date")).agg(F.count(F.lit(1)).alias("n_documents")), "pricing_date", "left")
        .join(found(missing, "drifted"), "pricing_date", "left").join(found(wrong, "mistyped"), "pricing_date", "left")
        .join(facts_per_date(F.count(F.lit(1)).alias("n_old_facts")), "pricing_date", "left")
        .select("pricing_date", status.alias("status"), *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("n_documents", "n_old_facts")]),
        "dates")

    sound = docs.join(dates.where("status = 'loaded'").select(F.col("pricing_date").alias("batch_date")), "batch_date", "left_semi")
    stamped = {"_id": F.col("doc_id"), "date_extracted": F.col("date_extracted").cast("string")}
    staging = N.cast_declared_types(N.flatten_documents(sound, [r["column_path"] for r in contract], overrides=stamped), contract)
    (rebalanced(M.fct_prices(staging).select(*old.columns), "pricing_date").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("pricing_date").parquet(facts))
    spark.catalog.refreshByPath(facts)

    after = facts_per_date(F.count(F.lit(1)).alias("n_facts"), F.sum("price_aud").cast("decimal(28,4)").alias("total_price_aud"))
    return (dates.join(after, "pricing_date", "left")
            .select("pricing_date", "status", "n_documents", "n_old_facts", F.coalesce("n_facts", F.lit(0)).cast("bigint").alias("n_facts"),
                    "total_price_aud"))
