"""Streams of page requests and captures: documents landed once, pages that never came.

Both jobs carry on only what recent arrivals need, and forget what lies further
back than the stated limits.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pricemart.operators.extract import fragments_of, landed, parse_fragments
from pricemart.sources.pages import is_usable
from pricemart.streaming.jobs import _epochs, _run, _store_epoch

LANDED = "capture_id bigint, fragment_no int, product_id int, date_extracted date, doc_id string, document variant"
PAGE = ("run_id", "listing_id", "date_extracted", "page_no")
OVERDUE = "run_id bigint, listing_id bigint, date_extracted date, page_no int, deadline timestamp_ntz, n_requests bigint"
_CLOCK = "requested_at timestamp_ntz, captured_at timestamp_ntz"
_OPEN = f"run_id bigint, listing_id bigint, date_extracted date, page_no int, capture_id bigint, {_CLOCK}, forget_at timestamp_ntz, missed timestamp_ntz"


def _append(rows: DataFrame, root: str, schema: str) -> DataFrame:
    """Run a stream until its input is used up, adding its rows to a table, and read that table."""
    (rows.writeStream.format("parquet").option("path", f"{root}/rows").option("checkpointLocation", f"{root}/checkpoint")
     .outputMode("append").trigger(availableNow=True).start().awaitTermination())
    return rows.sparkSession.read.schema(schema).parquet(f"{root}/rows")


def land_captures(captures: DataFrame, root: str, repeated_within: str = "1 day") -> DataFrame:
    """Land the valid product documents of arriving captures, each capture once.

    A capture delivered again within ``repeated_within`` of stream time is
    recognised by its id, also after a restart. One delivered later than that
    is older than the watermark and is dropped as well. Ids are forgotten after
    that time, so the memory needed depends on the pace of the stream, not on
    its length. The documents are cut out beside the scan: page bodies are never
    shuffled. Equal pages captured twice have two ids and both land.
    """
    found = F.transform(fragments_of(F.col("html")), lambda text, i: F.struct(
        (i + 1).cast("int").alias("fragment_no"), text.alias("fragment")))
    once = (captures.select("capture_id", "date_extracted", F.col("captured_at").cast("timestamp").alias("captured_at"),
                            found.alias("found"))
            .withWatermark("captured_at", repeated_within).dropDuplicatesWithinWatermark(["capture_id"]))
    fragments = once.select("capture_id", "date_extracted", F.inline("found"))
    return _append(landed(parse_fragments(fragments).where("valid")), root, LANDED)


def overdue_pages(requests: DataFrame, captures: DataFrame, root: str, limit: str = "1 day",
                  lateness: str = "1 hour", retried_within: str = "30 days") -> DataFrame:
    """Report each requested page that no usable capture answered in time, once its deadline has passed.

    The deadline is the page's first request plus ``limit``; further requests of
    the same page in the same run are retries. Each micro-batch joins its rows to
    those that earlier ones left open, decides the pages whose deadline both
    streams have passed, and stores what stays open. A page that was decided is
    remembered for ``retried_within``, so that a retry after the deadline does not
    report it again. Rows of either stream may be out of order by ``lateness``.
    """
    spark = requests.sparkSession
    span, slack, memory = (F.lit(pd.Timedelta(t).to_pytimedelta()) for t in (limit, lateness, retried_within))
    asked = requests.select(*PAGE, "capture_id", F.col("requested_at").cast("timestamp_ntz").alias("requested_at"))
    came = captures.where(is_usable(captures)).select("capture_id", F.col("captured_at").cast("timestamp_ntz").alias("captured_at"))
    page = Window.partitionBy(*PAGE)

    def decide(batch: DataFrame, epoch_id: int) -> None:
        batch.persist()
        _store_epoch(batch.agg(F.max("requested_at").alias("requested_at"), F.max("captured_at").alias("captured_at")),
                     f"{root}/clock", epoch_id)
        both = F.max("requested_at").isNotNull() & F.max("captured_at").isNotNull()
        now = (_epochs(spark, f"{root}/clock", _CLOCK).where(F.col("epoch") <= epoch_id)
               .agg(F.when(both, F.least(F.max("requested_at"), F.max("captured_at")) - slack)).scalar())
        rows = (_epochs(spark, f"{root}/open", _OPEN).where(F.col("epoch") == epoch_id - 1).drop("epoch", "missed")
                .unionByName(batch, allowMissingColumns=True))

        answers = rows.where("requested_at IS NULL AND captured_at IS NOT NULL").select("capture_id", "captured_at")
        in_time = F.col("captured_at").between(F.col("requested_at") - span, F.col("deadline"))
        decided = F.max("forget_at").over(page)  # rows of this micro-batch have none yet
        due = F.col("deadline") < now
        pages = (rows.where("requested_at IS NOT NULL").drop("captured_at")
                 .join(answers.groupBy("capture_id").agg(F.min("captured_at").alias("captured_at")), "capture_id", "left")
                 .withColumn("deadline", F.min("requested_at").over(page) + span)
                 .withColumn("missed", F.when(due & decided.isNull() & ~F.max(F.coalesce(in_time, F.lit(False))).over(page), F.col("deadline")))
                 .withColumn("forget_at", F.when(F.count_if(F.col("forget_at").isNull()).over(page) == 0, decided)
                             .when(due | decided.isNotNull(), now + memory))
                 .where(F.col("forget_at").isNull() | (F.col("forget_at") >= now)).drop("captured_at", "deadline"))
        # an open page's first request is at most one limit old, and its capture may be dated one limit before that
        waiting = answers.where(now.isNull() | (F.col("captured_at") >= now - span - span))
        _store_epoch(pages.unionByName(waiting, allowMissingColumns=True), f"{root}/open", epoch_id)
        batch.unpersist()

        missed = spark.read.schema(_OPEN).parquet(f"{root}/open/epoch={epoch_id}").where("missed IS NOT NULL")
        _store_epoch(missed.groupBy(*PAGE, F.col("missed").alias("deadline"))
                     .agg(F.count_distinct(F.when(F.col("requested_at") <= F.col("missed"), F.col("capture_id"))).alias("n_requests")),
                     f"{root}/overdue", epoch_id)

    _run(asked.unionByName(came, allowMissingColumns=True).writeStream.foreachBatch(decide)
         .option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start())
    return _epochs(spark, f"{root}/overdue", OVERDUE).drop("epoch")
