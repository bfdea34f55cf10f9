"""Incremental tables: replace-by-key merges and type-2 history.

"Incremental" here means replace every target row that shares a key with the
batch, then insert the whole batch -- not a row upsert. Duplicate keys in a
batch all survive, null keys never match, and the last run wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pricemart.functions.scalars import midnight
from pricemart.operators.models import DIM_COLUMNS, FCT_PRICES_SQL, cut_dimension_by_id

HISTORY_COLUMNS = DIM_COLUMNS + ("scd_id", "updated_at", "valid_from", "valid_to")


def replace_by_key(target: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Target rows whose key is absent from the batch, plus every batch row.

    Null target keys never match a batch key, so they are always kept.
    """
    keys = batch.where(F.col(key).isNotNull()).select(key).distinct()
    kept = target.join(keys, key, "left_anti").select(*target.columns)
    return kept.unionByName(batch.select(*target.columns))


def replace_by_date(target: DataFrame, batch: DataFrame, date_column: str, batch_date) -> DataFrame:
    """All target rows not dated ``batch_date`` (null dates kept), plus the batch."""
    kept = target.where(~F.col(date_column).eqNullSafe(F.lit(batch_date).cast("date")))
    return kept.unionByName(batch.select(*target.columns))


def replay_dimension(dim_rows: DataFrame) -> DataFrame:
    """The dimension left by applying every batch in date order, replaced by description.

    For each non-null description only the rows of its latest date survive;
    rows with a null description are never replaced. Computed with an
    aggregate and an equi-join rather than a window, so a description shared
    by very many rows is combined map-side and split by skew handling.
    """
    described = dim_rows.where(F.col("description").isNotNull())
    latest = described.groupBy("description").agg(F.max("date_last_updated").alias("date_last_updated"))
    kept = described.join(latest, ["description", "date_last_updated"], "left_semi")
    return kept.unionByName(dim_rows.where(F.col("description").isNull())).select(*DIM_COLUMNS)


def _scd_id(*cols) -> F.Column:
    return F.md5(F.concat_ws("|", *[F.coalesce(c.cast("string"), F.lit("")) for c in cols]))


def snapshot(history: DataFrame, dim: DataFrame, as_of, hard_deletes: bool = True) -> DataFrame:
    """One type-2 snapshot step of the dimension into the history.

    The source is the dimension cut to one row per product id; its update
    time is the row's date at midnight. An id without an open version gets
    one; open versions strictly older than the source are closed at the
    source's update time and a new version opens; otherwise nothing changes.
    With ``hard_deletes`` every open version whose id left the source is
    closed at ``as_of``.
    """
    as_of_ts = F.lit(as_of).cast("timestamp_ntz")
    src = cut_dimension_by_id(dim).withColumn("src_updated_at", midnight("date_last_updated"))
    hist = history.select(*HISTORY_COLUMNS)
    is_open = F.col("valid_to").isNull()
    closed = hist.where(~is_open)
    open_ = hist.where(is_open)

    src_times = src.select("product_id", "src_updated_at")
    o = open_.join(src_times, "product_id", "left")
    superseded = F.col("src_updated_at").isNotNull() & (F.col("updated_at") < F.col("src_updated_at"))
    vanished = F.col("src_updated_at").isNull()
    new_valid_to = F.when(superseded, F.col("src_updated_at"))
    if hard_deletes:
        new_valid_to = new_valid_to.when(vanished, as_of_ts)
    updated_open = o.withColumn("valid_to", new_valid_to.otherwise(F.col("valid_to"))).select(*HISTORY_COLUMNS)

    open_min = open_.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.min("updated_at").alias("oldest_open"))
    s = src.join(open_min, "product_id", "left")
    adds = s.where(F.col("oldest_open").isNull() | (F.col("oldest_open") < F.col("src_updated_at")))
    new_rows = adds.select(
        *DIM_COLUMNS,
        _scd_id(F.col("product_id"), F.col("src_updated_at"), F.col("mongodb_document_id"), as_of_ts).alias("scd_id"),
        F.col("src_updated_at").alias("updated_at"),
        F.col("src_updated_at").alias("valid_from"),
        F.lit(None).cast("timestamp_ntz").alias("valid_to"))
    return closed.unionByName(updated_open).unionByName(new_rows)


def add_late_batches(history: DataFrame, dim_rows: DataFrame) -> DataFrame:
    """Versions of batches that the type-2 history missed, fitted between those it has.

    ``dim_rows`` holds the dimension rows of any batches, in any order. Per
    product and batch the row with the greatest document id gives a version that
    starts at the batch date's midnight, unless one of the product already does.
    It ends where another version of the product next starts, or an old one ended.
    An old version ends at the first new start within it. Rows without a product
    id add nothing, and running it again changes nothing.
    """
    hist = history.select(*HISTORY_COLUMNS)
    start = midnight("date_last_updated")
    best = (dim_rows.where(F.col("product_id").isNotNull()).groupBy("product_id", "date_last_updated")
            .agg(F.max(F.struct("mongodb_document_id", F.struct(*DIM_COLUMNS).alias("row"))).alias("best")).select("best.row.*"))
    new = best.withColumn("valid_from", start).join(hist.select("product_id", "valid_from").distinct(), ["product_id", "valid_from"], "left_anti")

    known = hist.where(F.col("product_id").isNotNull())
    starts = new.select("product_id", F.col("valid_from").alias("at"), F.col("valid_from").alias("new_start")).unionByName(
        known.select("product_id", F.col("valid_from").alias("at"), F.lit(None).cast("timestamp_ntz").alias("new_start")))
    moments = starts.select("product_id", "at").union(known.where("valid_to IS NOT NULL").select("product_id", "valid_to")).distinct()
    by_time = Window.partitionBy("product_id").orderBy("at")  # a product has a few moments per batch date
    following = moments.select("product_id", F.col("at").alias("valid_from"), F.lead("at").over(by_time).alias("valid_to"))
    added = new.join(following, ["product_id", "valid_from"]).select(
        *DIM_COLUMNS, _scd_id(F.lit("late"), F.col("product_id"), F.col("valid_from"), F.col("mongodb_document_id")).alias("scd_id"),
        F.col("valid_from").alias("updated_at"), "valid_from", "valid_to")

    cuts = (starts.withColumn("cut", F.min("new_start").over(by_time.rowsBetween(1, Window.unboundedFollowing)))
            .where("new_start IS NULL AND cut IS NOT NULL").select("product_id", F.col("at").alias("valid_from"), "cut").distinct())
    shortened = hist.join(cuts, ["product_id", "valid_from"], "left").withColumn(
        "valid_to", F.when(F.col("valid_to").isNull() | (F.col("cut") < F.col("valid_to")), F.coalesce("cut", "valid_to")).otherwise(F.col("valid_to")))
    return shortened.select(*HISTORY_COLUMNS).unionByName(added)


def hard_deletes(history: DataFrame, dim: DataFrame, as_of) -> DataFrame:
    """Open versions that a snapshot closes because their id left the source."""
    ids = dim.where(F.col("product_id").isNotNull()).select("product_id").distinct()
    open_ = history.where(F.col("valid_to").isNull())
    return (open_.join(ids, "product_id", "left_anti")
            .select("scd_id", "product_id", "valid_from",
                    F.lit(as_of).cast("timestamp_ntz").alias("closed_at")))


def replay_snapshot_history(dim_rows: DataFrame, batch_dates: DataFrame) -> DataFrame:
    """Type-2 history rebuilt from empty by snapshotting after every batch.

    The dimension after batch d holds a row dated t with description s
    exactly while t <= d < (the next date on which s is seen), so the
    snapshot source of product p at d is p's live row with the greatest
    (date, document id). Within a run of consecutive batch dates on which p
    has a live row, a version opens at the run's first date and whenever the
    source date exceeds every earlier source date of the run; it closes when
    the next version opens, or at the midnight of the first batch date after
    the run. All of this is joins, a partial aggregate and windows over one
    product's batch dates -- no per-product loop.

    ``batch_dates`` is ``(date_extracted, date_idx)`` with consecutive indexes.
    """
    rows = dim_rows.where(F.col("product_id").isNotNull())
    # the row a snapshot would pick among equal (product, description, date) rows
    best = (rows.groupBy("product_id", "description", "date_last_updated")
            .agg(F.max(F.struct("mongodb_document_id", F.struct(*DIM_COLUMNS).alias("r"))).alias("b"))
            .select(*[F.col(f"b.r.{c}").alias(c) for c in DIM_COLUMNS]))
    dates = batch_dates.select("date_extracted", "date_idx")
    seen = (dim_rows.where(F.col("description").isNotNull())
            .select("description", F.col("date_last_updated").alias("date_extracted")).distinct()
            .join(dates, "date_extracted"))
    w = Window.partitionBy("description").orderBy("date_idx")
    until = seen.select("description", F.col("date_extracted").alias("date_last_updated"),
                        F.lead("date_idx").over(w).alias("until_idx"))
    last_idx = dates.agg(F.max("date_idx")).scalar()
    live = (best.join(dates.withColumnRenamed("date_extracted", "date_last_updated"), "date_last_updated")
            .join(until, ["description", "date_last_updated"], "left")
            .select("*", F.explode(F.sequence(
                F.col("date_idx"), F.coalesce(F.col("until_idx") - 1, last_idx))).alias("at_idx")))
    order = F.struct("date_last_updated", "mongodb_document_id", F.struct(*DIM_COLUMNS).alias("r"))
    source = (live.groupBy("product_id", "at_idx").agg(F.max(order).alias("s"))
              .select("product_id", "at_idx", F.col("s.date_last_updated").alias("t"), F.col("s.r").alias("r")))
    pw = Window.partitionBy("product_id").orderBy("at_idx")
    runs = source.withColumn("run", F.col("at_idx") - F.row_number().over(pw))
    rw = Window.partitionBy("product_id", "run").orderBy("at_idx")
    before = rw.rowsBetween(Window.unboundedPreceding, -1)
    starts = (runs.withColumn("prev_max", F.max("t").over(before))
              .withColumn("run_end", F.max("at_idx").over(rw.rowsBetween(Window.unboundedPreceding,
                                                                            Window.unboundedFollowing)))
              .where(F.col("prev_max").isNull() | (F.col("t") > F.col("prev_max"))))
    closing = dates.select((F.col("date_idx") - 1).alias("run_end"), midnight("date_extracted").alias("closed_at"))
    versions = (starts.withColumn("next_t", F.lead("t").over(rw))
                .join(closing, "run_end", "left"))
    valid_to = F.coalesce(midnight("next_t"), F.col("closed_at"))
    hist = versions.select(*[F.col(f"r.{c}").alias(c) for c in DIM_COLUMNS],
                           midnight("t").alias("updated_at"), midnight("t").alias("valid_from"),
                           valid_to.alias("valid_to"))
    return hist.select(*DIM_COLUMNS,
                       _scd_id(F.col("product_id"), F.col("updated_at"), F.col("mongodb_document_id")).alias("scd_id"),
                       "updated_at", "valid_from", "valid_to")


# Reference SQL (DuckDB dialect, tables as views under their names).

_DIM_OF_STAGING_SQL = """
  SELECT id AS product_id, name AS product_name, description, merchandise_heir_category_group AS fruit_or_veg,
         merchandise_heir_category AS category, merchandise_heir_sub_category AS subcategory,
         merchandise_heir_class_name AS detail, date_extracted AS date_last_updated, _id AS mongodb_document_id
  FROM staging_rows
"""

REPLAY_BATCHES_SQL = f"""
WITH d AS ({_DIM_OF_STAGING_SQL}),
     m AS (SELECT description, MAX(date_last_updated) AS mx FROM d WHERE description IS NOT NULL GROUP BY 1)
SELECT d.* FROM d JOIN m ON d.description = m.description AND d.date_last_updated = m.mx
UNION ALL
SELECT * FROM d WHERE description IS NULL
"""

DIM_MERGE_BY_DESCRIPTION_SQL = f"""
WITH b AS (SELECT * FROM ({_DIM_OF_STAGING_SQL})
           WHERE date_last_updated = (SELECT MAX(date_extracted) FROM staging_rows))
SELECT product_id, product_name, description, fruit_or_veg, category, subcategory, detail, date_last_updated,
       mongodb_document_id
FROM dim_current
WHERE description IS NULL OR description NOT IN (SELECT description FROM b WHERE description IS NOT NULL)
UNION ALL
SELECT * FROM b
"""

SCD2_HARD_DELETES_SQL = """
SELECT scd_id, product_id, valid_from, TIMESTAMP '2025-01-01 00:00:00' AS closed_at
FROM product_history
WHERE valid_to IS NULL
  AND (product_id IS NULL OR product_id NOT IN (SELECT product_id FROM dim_current WHERE product_id IS NOT NULL))
"""

PRICE_FACTS_REPLACE_BY_DATE_SQL = f"""
WITH d AS (SELECT MAX(date_extracted) AS d FROM staging_rows)
SELECT * FROM price_facts WHERE pricing_date IS DISTINCT FROM (SELECT d FROM d)
UNION ALL
SELECT * FROM ({FCT_PRICES_SQL}) WHERE pricing_date = (SELECT d FROM d)
"""
