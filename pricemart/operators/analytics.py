"""Price and promotion history analytics over staging rows.

Per-product work always aggregates first to one row per (product, batch
date) -- a partial aggregate that absorbs any hot product -- and only then
uses windows partitioned by product, whose groups are bounded by the number
of batch dates. Batch-date lists are tiny (one row per weekly batch).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pricemart.functions.scalars import MONEY


def _mean(c: str):
    """Mean as a double from the exact decimal sum (decimal avg keeps too few places)."""
    return F.sum(c).cast("double") / F.count(c)


def day_prices(staging: DataFrame) -> DataFrame:
    """Lowest non-null shelf price per (product, batch date)."""
    return (staging.where(F.col("id").isNotNull() & F.col("pricing_now").isNotNull())
            .groupBy(F.col("id").alias("product_id"), "date_extracted")
            .agg(F.min("pricing_now").cast(MONEY).alias("price")))


def batch_dates(staging: DataFrame) -> DataFrame:
    """Distinct batch dates with their position (0-based) in date order."""
    dates = staging.select("date_extracted").distinct()
    # the window spans only the distinct batch dates, a few rows per year
    return dates.withColumn("date_idx", F.row_number().over(Window.orderBy("date_extracted")) - 1)


def latest_price_per_product(staging: DataFrame) -> DataFrame:
    """Each product's shelf price on its latest priced date, with sightings that day."""
    priced = staging.where(F.col("id").isNotNull() & F.col("pricing_now").isNotNull())
    per_day = (priced.groupBy(F.col("id").alias("product_id"), "date_extracted")
               .agg(F.min("pricing_now").alias("price"), F.count(F.lit(1)).alias("n")))
    best = (per_day.groupBy("product_id")
            .agg(F.max(F.struct("date_extracted", "price", "n")).alias("b")))
    return best.select("product_id",
                       F.col("b.date_extracted").alias("latest_date"),
                       F.col("b.price").cast(MONEY).alias("price_aud"),
                       F.col("b.n").cast("bigint").alias("n_sightings"))


def price_change_events(staging: DataFrame) -> DataFrame:
    """Consecutive priced dates of a product whose day prices differ."""
    w = Window.partitionBy("product_id").orderBy("date_extracted")
    dp = day_prices(staging)
    lagged = dp.select("product_id", "date_extracted", "price",
                       F.lag("date_extracted").over(w).alias("prev_date"),
                       F.lag("price").over(w).alias("old_price"))
    return (lagged.where(F.col("prev_date").isNotNull() & (F.col("old_price") != F.col("price")))
            .select("product_id", "prev_date",
                    F.col("date_extracted").alias("change_date"),
                    F.col("old_price").cast(MONEY).alias("old_price"),
                    F.col("price").cast(MONEY).alias("new_price"),
                    (F.col("price") - F.col("old_price")).cast("decimal(19,4)").alias("delta")))


def category_weekly_price_stats(staging: DataFrame) -> DataFrame:
    return (staging.where(F.col("pricing_now").isNotNull())
            .groupBy("date_extracted", F.col("merchandise_heir_category").alias("category"))
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.countDistinct("id").alias("n_products"),
                 F.min("pricing_now").cast(MONEY).alias("min_price"),
                 F.max("pricing_now").cast(MONEY).alias("max_price"),
                 _mean("pricing_now").alias("mean_price")))


def specials_share_by_category(staging: DataFrame) -> DataFrame:
    promo = F.col("pricing_promotion_type")
    return (staging.groupBy("date_extracted", F.col("merchandise_heir_category").alias("category"))
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_if(promo == "SPECIAL").alias("n_special"),
                 F.count_if(promo == "LOCKED").alias("n_locked"),
                 F.count_if(promo.isNotNull() & (F.col("pricing_special_type") == "MULTI_SAVE")).alias("n_multi_save"),
                 F.count(promo).alias("n_promo"))
            .select("date_extracted", "category", "n_rows", "n_special", "n_locked", "n_multi_save",
                    (F.col("n_promo") / F.col("n_rows")).cast("double").alias("promo_share")))


def promotion_runs(staging: DataFrame) -> DataFrame:
    """Runs of consecutive batch dates on which a product is promoted (gaps and islands)."""
    dates = batch_dates(staging)
    promoted = (staging.where(F.col("id").isNotNull() & F.col("pricing_promotion_type").isNotNull())
                .select(F.col("id").alias("product_id"), "date_extracted").distinct()
                .join(dates, "date_extracted"))
    w = Window.partitionBy("product_id").orderBy("date_idx")
    islands = promoted.withColumn("island", F.col("date_idx") - F.row_number().over(w))
    return (islands.groupBy("product_id", "island")
            .agg(F.min("date_extracted").alias("run_start"),
                 F.max("date_extracted").alias("run_end"),
                 F.count(F.lit(1)).cast("int").alias("n_dates"))
            .drop("island"))


def multibuy_offer_gap(staging: DataFrame) -> DataFrame:
    shelf = F.col("pricing_now").cast(MONEY)
    offer = F.col("pricing_multi_buy_promotion_reward").cast(MONEY)
    per_item = (shelf - offer).cast("decimal(19,4)")
    return (staging.where(F.col("pricing_promotion_type").isNotNull()
                          & F.col("pricing_multi_buy_promotion_min_quantity").isNotNull()
                          & F.col("pricing_multi_buy_promotion_reward").isNotNull()
                          & F.col("pricing_now").isNotNull())
            .select(F.col("id").alias("product_id"), "date_extracted",
                    F.col("pricing_multi_buy_promotion_min_quantity").alias("min_quantity"),
                    shelf.alias("shelf_price"), offer.alias("offer_price"),
                    per_item.alias("saving_per_item"),
                    (per_item * F.col("pricing_multi_buy_promotion_min_quantity")).cast("decimal(30,4)").alias("saving_total")))


def product_presence_gaps(staging: DataFrame) -> DataFrame:
    """Batch dates missed by a product between its first and last sightings.

    Each pair of consecutive sightings expands only the dates it skips, so
    the work is proportional to the output, never products x dates.
    """
    dates = batch_dates(staging)
    seen = (staging.where(F.col("id").isNotNull())
            .select(F.col("id").alias("product_id"), "date_extracted").distinct()
            .join(dates, "date_extracted"))
    w = Window.partitionBy("product_id").orderBy("date_idx")
    gaps = (seen.select("product_id", "date_idx", F.lag("date_idx").over(w).alias("prev_idx"))
            .where(F.col("date_idx") - F.col("prev_idx") > 1)
            .select("product_id",
                    F.explode(F.sequence(F.col("prev_idx") + 1, F.col("date_idx") - 1)).alias("date_idx")))
    return gaps.join(dates, "date_idx").select("product_id", F.col("date_extracted").alias("missing_date"))


def description_changes(staging: DataFrame) -> DataFrame:
    day = (staging.where(F.col("id").isNotNull() & F.col("description").isNotNull())
           .groupBy(F.col("id").alias("product_id"), "date_extracted")
           .agg(F.min("description").alias("d")))
    w = Window.partitionBy("product_id").orderBy("date_extracted")
    lagged = day.select("product_id", "date_extracted", "d",
                        F.lag("date_extracted").over(w).alias("prev_date"),
                        F.lag("d").over(w).alias("old"))
    return (lagged.where(F.col("prev_date").isNotNull() & (F.col("old") != F.col("d")))
            .select("product_id", "prev_date", F.col("date_extracted").alias("change_date"),
                    F.col("old").alias("old_description"),
                    F.col("d").alias("new_description")))


def orphan_price_facts(dim: DataFrame, prices: DataFrame) -> DataFrame:
    ids = dim.where(F.col("product_id").isNotNull()).select("product_id").distinct()
    orphans = prices.join(ids, "product_id", "left_anti")
    return (orphans.groupBy("pricing_date")
            .agg(F.count(F.lit(1)).alias("n_facts"),
                 F.countDistinct("product_id").alias("n_products"),
                 F.sum("price_aud").cast("decimal(28,4)").alias("orphan_price_aud")))


def staging_duplicates(staging: DataFrame) -> DataFrame:
    """Document ids on several rows; whole rows are compared only for these ids."""
    row = F.struct(*[F.col(f"`{c}`") for c in staging.columns])
    repeated = staging.groupBy(F.col("_id").alias("repeated_id")).count().where("count >= 2").select("repeated_id")
    return (staging.join(repeated, F.col("_id").eqNullSafe(F.col("repeated_id")), "left_semi").groupBy("_id")
            .agg(F.count(F.lit(1)).alias("n_copies"), F.countDistinct(row).alias("n_distinct_rows"))
            .where(F.col("n_copies") >= 2))


def top_price_increases(staging: DataFrame, k: int = 10) -> DataFrame:
    """The k largest shelf-price rises between the two latest batch dates."""
    last_two = (staging.select("date_extracted").distinct()
                .orderBy(F.col("date_extracted").desc()).limit(2))
    dp = day_prices(staging.join(last_two, "date_extracted", "left_semi"))
    # day prices restricted to the two latest dates are one row per product and date
    paired = (dp.groupBy("product_id")
              .agg(F.max_by("price", "date_extracted").alias("new_price"),
                   F.min_by("price", "date_extracted").alias("old_price"),
                   F.count(F.lit(1)).alias("n")))
    rises = (paired.where(F.col("n") == 2)
             .select("product_id", "old_price", "new_price",
                     (F.col("new_price") - F.col("old_price")).cast("decimal(19,4)").alias("increase"))
             .where(F.col("increase") > 0))
    top = rises.orderBy(F.col("increase").desc(), F.col("product_id").asc()).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(F.col("increase").desc(), F.col("product_id").asc())).cast("int").alias("rank"),
        "product_id", F.col("old_price").cast(MONEY), F.col("new_price").cast(MONEY), "increase")


def price_volatility(staging: DataFrame) -> DataFrame:
    return (day_prices(staging).groupBy("product_id")
            .agg(F.count(F.lit(1)).alias("n_dates"),
                 F.min("price").cast(MONEY).alias("min_price"),
                 F.max("price").cast(MONEY).alias("max_price"),
                 _mean("price").alias("mean_price"),
                 F.stddev_samp(F.col("price").cast("double")).alias("stddev_price")))


def cheapest_unit_price_by_subcategory(staging: DataFrame) -> DataFrame:
    latest = staging.agg(F.max("date_extracted")).scalar()
    rows = (staging.where((F.col("date_extracted") == latest) & F.col("pricing_unit_price").isNotNull())
            .select(F.col("merchandise_heir_sub_category").alias("subcategory"),
                    F.col("pricing_unit_of_measure_type").alias("unit"),
                    F.col("id").alias("product_id"),
                    F.col("pricing_unit_price").cast(MONEY).alias("unit_price")))
    mins = rows.groupBy(F.col("subcategory").alias("m_sub"), F.col("unit").alias("m_unit")).agg(
        F.min("unit_price").alias("min_price"))
    joined = rows.join(mins, F.col("subcategory").eqNullSafe(F.col("m_sub"))
                       & F.col("unit").eqNullSafe(F.col("m_unit"))
                       & (F.col("unit_price") == F.col("min_price")))
    return (joined.where(F.col("product_id").isNotNull())
            .select("subcategory", "unit", "product_id", "unit_price")
            .distinct())


def new_products_per_batch(staging: DataFrame) -> DataFrame:
    ids = staging.where(F.col("id").isNotNull())
    first = (ids.groupBy("id").agg(F.min("date_extracted").alias("date_extracted"))
             .groupBy("date_extracted").agg(F.count(F.lit(1)).alias("n_new")))
    seen = ids.groupBy("date_extracted").agg(F.countDistinct("id").alias("n_seen"))
    dates = staging.select("date_extracted").distinct()
    return (dates.join(first, "date_extracted", "left").join(seen, "date_extracted", "left")
            .select("date_extracted",
                    F.coalesce("n_new", F.lit(0)).cast("bigint").alias("n_new"),
                    F.coalesce("n_seen", F.lit(0)).cast("bigint").alias("n_seen")))


def stale_dimension_products(dim: DataFrame, staging: DataFrame) -> DataFrame:
    latest = staging.agg(F.max("date_extracted")).scalar()
    seen = staging.where(F.col("date_extracted") == latest).select(F.col("id").alias("product_id")).distinct()
    return (dim.where(F.col("product_id").isNotNull())
            .join(seen, "product_id", "left_anti")
            .groupBy("product_id").agg(F.max("date_last_updated").alias("last_dim_date")))


def sponsored_tile_exposure(staging: DataFrame) -> DataFrame:
    totals = staging.groupBy("date_extracted").agg(F.count(F.lit(1)).alias("n_all"))
    featured = (staging.where(F.col("featured"))
                .groupBy("date_extracted", F.col("id").alias("product_id"))
                .agg(F.count(F.lit(1)).alias("n_featured")))
    return featured.join(totals, "date_extracted").select(
        "date_extracted", "product_id", "n_featured",
        (F.col("n_featured") / F.col("n_all")).cast("double").alias("share"))


_COMPARABLE = r"^\$([0-9]+(?:\.[0-9]+)?) per ([0-9]+)([A-Za-z]+)\z"


def comparable_text_mismatch(staging: DataFrame) -> DataFrame:
    """Rows whose '$A per NU' text disagrees with the stored unit price or unit."""
    text = F.col("pricing_comparable")
    amount = F.regexp_extract(text, _COMPARABLE, 1).try_cast(MONEY)
    unit = F.regexp_extract(text, _COMPARABLE, 3)
    stored = F.round(F.col("pricing_unit_price").cast(MONEY), 2)
    differs = (~amount.eqNullSafe(stored)) | (~unit.eqNullSafe(F.col("pricing_unit_of_measure_type")))
    return (staging.where(text.rlike(_COMPARABLE) & differs)
            .select("_id", F.col("id").alias("product_id"), "date_extracted",
                    amount.alias("shown_amount"),
                    F.col("pricing_unit_price").cast(MONEY).alias("unit_price")))


def chained_price_index(staging: DataFrame, base: float = 100.0) -> DataFrame:
    """Chained index of day prices over products priced in consecutive batches.

    Links are computed per date with joins and aggregates; only the chain of
    per-date links (one row per batch date) is multiplied out in order.
    """
    dates = batch_dates(staging)
    dp = day_prices(staging).join(dates, "date_extracted")
    prev = dp.select("product_id", (F.col("date_idx") + 1).alias("date_idx"), F.col("price").alias("prev_price"))
    links = (dp.join(prev, ["product_id", "date_idx"])
             .groupBy("date_idx")
             .agg(F.sum("price").alias("cur_sum"), F.sum("prev_price").alias("prev_sum"),
                  F.count(F.lit(1)).alias("n_matched")))
    per_date = (dates.join(links, "date_idx", "left")
                .select("date_idx", "date_extracted",
                        F.coalesce("n_matched", F.lit(0)).cast("bigint").alias("n_matched"),
                        F.when((F.col("date_idx") > 0) & F.col("prev_sum").isNotNull() & (F.col("prev_sum") != 0),
                               F.col("cur_sum").cast("double") / F.col("prev_sum").cast("double"))
                        .otherwise(F.lit(1.0)).alias("link")))
    # The running product must multiply in date order, so the per-date links
    # (one per batch date) are folded in a single ordered array.
    chain = per_date.agg(F.sort_array(F.collect_list(F.struct("date_idx", "date_extracted", "n_matched", "link"))).alias("c"))
    folded = chain.select(F.expr(f"""
        aggregate(c, cast(array() as array<struct<date_extracted:date,n_matched:bigint,index_value:double>>),
          (acc, x) -> concat(acc, array(named_struct(
              'date_extracted', x.date_extracted, 'n_matched', x.n_matched,
              'index_value', CASE WHEN size(acc) = 0 THEN double({base})
                                  ELSE element_at(acc, -1).index_value * x.link END))))
    """).alias("rows"))
    return folded.select(F.explode("rows").alias("r")).select(
        "r.date_extracted", "r.index_value", "r.n_matched")


#: A size: optional approx., optional count and x, number, unit; or a number of items.
_SIZE = r"^(?:approx\.)?(?:([0-9]+)x)?([0-9]+(?:\.[0-9]+)?)(?:(kg|g|ml|l)(?:each)?|each|pack)$"
_UNIT_SCALE = {"g": 1, "kg": 1000, "ml": 1, "l": 1000, "": 1}


def _measure_kind(unit):
    return F.when(unit.isin("g", "kg"), "weight").when(unit.isin("ml", "l"), "volume").when(unit.isin("", "ea"), "items")


def _measure_scale(unit):
    return F.create_map(*[F.lit(x) for pair in _UNIT_SCALE.items() for x in pair])[unit]


def with_size_amount(staging: DataFrame) -> DataFrame:
    """Adds ``size_amount`` in grams, millilitres or items, and ``size_kind``; both are null for other sizes.

    Sizes are read without case and white space.
    """
    size = F.regexp_replace(F.lower("size"), r"(?U)\s", "")
    part = lambda i: F.regexp_extract(size, _SIZE, i)
    count = F.coalesce(part(1).try_cast("decimal(9,0)"), F.lit(1).cast("decimal(9,0)"))
    return (staging.withColumn("size_amount", count * part(2).try_cast("decimal(12,4)") * _measure_scale(part(3)))
            .withColumn("size_kind", F.when(F.col("size_amount").isNotNull(), _measure_kind(part(3)))))


def unit_price_outliers(staging: DataFrame) -> DataFrame:
    """Sightings whose unit price is about ten times too high or too low for shelf price and size.

    The quantities stay exact decimals up to the final comparison; nulls,
    zeros and sizes whose kind (weight, volume, items) differs from the unit
    price's give no row.
    """
    rows = (with_size_amount(staging).withColumnRenamed("size_amount", "amount")
            .withColumn("measure", F.lower("pricing_unit_of_measure_type"))
            .where(F.col("size_kind") == _measure_kind(F.col("measure")))
            .withColumn("per", _measure_scale(F.when(F.col("measure") == "ea", "").otherwise(F.col("measure"))))
            .where("amount > 0 AND pricing_now > 0 AND pricing_unit_price > 0 AND pricing_unit_of_measure_quantity > 0"))
    # unit price / expected = told / due, compared without dividing
    told = F.col("pricing_unit_price").cast("decimal(14,4)") * F.col("amount").cast("decimal(18,4)")
    due = (F.col("pricing_now").cast("decimal(14,4)") * (F.col("pricing_unit_of_measure_quantity") * F.col("per")).cast("decimal(12,0)"))
    near = lambda a, b: (a * 2 >= b * 19) & (a * 2 <= b * 21)
    return (rows.withColumns({"told": told, "due": due})
            .where(near(F.col("told"), F.col("due")) | near(F.col("due"), F.col("told")))
            .select("_id", F.col("id").alias("product_id"), "date_extracted", "size", F.col("pricing_unit_price").alias("unit_price"),
                    (F.col("due").cast("double") / F.col("amount").cast("double")).alias("expected_unit_price"),
                    (F.col("told") > F.col("due")).alias("too_high")))


def was_price_check(staging: DataFrame) -> DataFrame:
    """The earlier price a promotion claims against the price the product really had.

    The real price is the day price of the latest earlier date on which the
    product was priced and on no promotion. Rows are first reduced to one per
    product and date, so a product's window is no longer than its batch dates.
    """
    promoted = F.col("pricing_promotion_type").isNotNull()
    days = (staging.where(F.col("id").isNotNull()).groupBy(F.col("id").alias("product_id"), "date_extracted")
            .agg(F.min("pricing_now").alias("special_price"), F.max(promoted).alias("promoted"),
                 F.max(F.when(promoted & (F.col("pricing_was") > 0), F.col("pricing_was"))).alias("claimed_price")))
    before = Window.partitionBy("product_id").orderBy("date_extracted").rowsBetween(Window.unboundedPreceding, -1)
    regular = F.when(~F.col("promoted") & F.col("special_price").isNotNull(),
                     F.struct(F.col("date_extracted").alias("day"), F.col("special_price").alias("price")))
    return (days.withColumn("regular", F.last(regular, ignorenulls=True).over(before)).where("claimed_price IS NOT NULL")
            .select("product_id", "date_extracted", "claimed_price", "special_price", F.col("regular.day").alias("regular_date"),
                    F.col("regular.price").alias("regular_price"), (F.col("claimed_price") - F.col("regular.price")).alias("overstated_by")))


def mart_pricing_as_known(prices: DataFrame, history: DataFrame) -> DataFrame:
    """Each price with the product name and categories that were valid on its date.

    Versions are looked up once for each product and date, not for each price
    row; a price outside every version keeps nulls.
    """
    asked = prices.where(F.col("product_id").isNotNull()).select("product_id", "pricing_date").distinct()
    midnight = F.col("pricing_date").cast("timestamp_ntz")
    version = F.struct(F.col("valid_from"), F.col("scd_id"), "product_name", F.col("category").alias("product_category"),
                       F.col("subcategory").alias("product_subcategory"))
    known = (asked.join(history, "product_id")
             .where((F.col("valid_from").cast("timestamp_ntz") <= midnight)
                    & (F.col("valid_to").isNull() | (F.col("valid_to").cast("timestamp_ntz") > midnight)))
             .groupBy("product_id", "pricing_date").agg(F.max(version).alias("v")))
    return (prices.join(known, ["product_id", "pricing_date"], "left")
            .select("price_surrogate_key", "product_id", "pricing_date", "price_aud",
                    "v.product_name", "v.product_category", "v.product_subcategory", "v.scd_id"))


# Reference SQL (DuckDB dialect, tables as views under their names).

_DAY_PRICES_SQL = """
  SELECT id AS product_id, date_extracted, MIN(pricing_now) AS price
  FROM staging_rows WHERE id IS NOT NULL AND pricing_now IS NOT NULL GROUP BY 1, 2
"""

_DATES_SQL = """
  SELECT date_extracted, CAST(ROW_NUMBER() OVER (ORDER BY date_extracted) - 1 AS BIGINT) AS date_idx
  FROM (SELECT DISTINCT date_extracted FROM staging_rows)
"""

LATEST_PRICE_PER_PRODUCT_SQL = """
WITH p AS (SELECT id, date_extracted, pricing_now FROM staging_rows WHERE id IS NOT NULL AND pricing_now IS NOT NULL),
     l AS (SELECT id, MAX(date_extracted) AS d FROM p GROUP BY id)
SELECT p.id AS product_id, l.d AS latest_date, MIN(p.pricing_now) AS price_aud,
       CAST(COUNT(*) AS BIGINT) AS n_sightings
FROM p JOIN l ON p.id = l.id AND p.date_extracted = l.d GROUP BY p.id, l.d
"""

PRICE_CHANGE_EVENTS_SQL = f"""
WITH dp AS ({_DAY_PRICES_SQL}),
     l AS (SELECT *, LAG(date_extracted) OVER w AS prev_date, LAG(price) OVER w AS old_price
           FROM dp WINDOW w AS (PARTITION BY product_id ORDER BY date_extracted))
SELECT product_id, prev_date, date_extracted AS change_date, old_price, price AS new_price,
       CAST(price - old_price AS DECIMAL(19,4)) AS delta
FROM l WHERE prev_date IS NOT NULL AND old_price <> price
"""

CATEGORY_WEEKLY_PRICE_STATS_SQL = """
SELECT date_extracted, merchandise_heir_category AS category, CAST(COUNT(*) AS BIGINT) AS n_rows,
       CAST(COUNT(DISTINCT id) AS BIGINT) AS n_products, MIN(pricing_now) AS min_price,
       MAX(pricing_now) AS max_price, CAST(AVG(pricing_now) AS DOUBLE) AS mean_price
FROM staging_rows WHERE pricing_now IS NOT NULL GROUP BY 1, 2
"""

SPECIALS_SHARE_BY_CATEGORY_SQL = """
SELECT date_extracted, merchandise_heir_category AS category, CAST(COUNT(*) AS BIGINT) AS n_rows,
       CAST(COUNT(*) FILTER (WHERE pricing_promotion_type = 'SPECIAL') AS BIGINT) AS n_special,
       CAST(COUNT(*) FILTER (WHERE pricing_promotion_type = 'LOCKED') AS BIGINT) AS n_locked,
       CAST(COUNT(*) FILTER (WHERE pricing_promotion_type IS NOT NULL AND pricing_special_type = 'MULTI_SAVE')
            AS BIGINT) AS n_multi_save,
       CAST(COUNT(pricing_promotion_type) AS DOUBLE) / COUNT(*) AS promo_share
FROM staging_rows GROUP BY 1, 2
"""

PROMOTION_RUNS_SQL = f"""
WITH dates AS ({_DATES_SQL}),
     p AS (SELECT DISTINCT id AS product_id, date_extracted FROM staging_rows
           WHERE id IS NOT NULL AND pricing_promotion_type IS NOT NULL),
     g AS (SELECT p.product_id, p.date_extracted,
                  d.date_idx - ROW_NUMBER() OVER (PARTITION BY p.product_id ORDER BY d.date_idx) AS grp
           FROM p JOIN dates d USING (date_extracted))
SELECT product_id, MIN(date_extracted) AS run_start, MAX(date_extracted) AS run_end, CAST(COUNT(*) AS INT) AS n_dates
FROM g GROUP BY product_id, grp
"""

MULTIBUY_OFFER_GAP_SQL = """
SELECT id AS product_id, date_extracted, pricing_multi_buy_promotion_min_quantity AS min_quantity,
       pricing_now AS shelf_price, pricing_multi_buy_promotion_reward AS offer_price,
       CAST(pricing_now - pricing_multi_buy_promotion_reward AS DECIMAL(19,4)) AS saving_per_item,
       CAST((pricing_now - pricing_multi_buy_promotion_reward) * pricing_multi_buy_promotion_min_quantity
            AS DECIMAL(30,4)) AS saving_total
FROM staging_rows
WHERE pricing_promotion_type IS NOT NULL AND pricing_multi_buy_promotion_min_quantity IS NOT NULL
  AND pricing_multi_buy_promotion_reward IS NOT NULL AND pricing_now IS NOT NULL
"""

PRODUCT_PRESENCE_GAPS_SQL = """
WITH dates AS (SELECT DISTINCT date_extracted AS d FROM staging_rows),
     span AS (SELECT id, MIN(date_extracted) AS f, MAX(date_extracted) AS l FROM staging_rows
              WHERE id IS NOT NULL GROUP BY id),
     seen AS (SELECT DISTINCT id, date_extracted FROM staging_rows WHERE id IS NOT NULL)
SELECT s.id AS product_id, d.d AS missing_date
FROM span s JOIN dates d ON d.d > s.f AND d.d < s.l
WHERE NOT EXISTS (SELECT 1 FROM seen WHERE seen.id = s.id AND seen.date_extracted = d.d)
"""

DESCRIPTION_CHANGES_SQL = """
WITH dd AS (SELECT id AS product_id, date_extracted, MIN(description) AS d FROM staging_rows
            WHERE id IS NOT NULL AND description IS NOT NULL GROUP BY 1, 2),
     l AS (SELECT *, LAG(date_extracted) OVER w AS prev_date, LAG(d) OVER w AS old
           FROM dd WINDOW w AS (PARTITION BY product_id ORDER BY date_extracted))
SELECT product_id, prev_date, date_extracted AS change_date, old AS old_description, d AS new_description
FROM l WHERE prev_date IS NOT NULL AND old <> d
"""

ORPHAN_PRICE_FACTS_SQL = """
SELECT pricing_date, CAST(COUNT(*) AS BIGINT) AS n_facts, CAST(COUNT(DISTINCT product_id) AS BIGINT) AS n_products,
       CAST(SUM(price_aud) AS DECIMAL(28,4)) AS orphan_price_aud
FROM price_facts
WHERE product_id IS NULL
   OR product_id NOT IN (SELECT product_id FROM dim_current WHERE product_id IS NOT NULL)
GROUP BY pricing_date
"""

STAGING_DUPLICATES_SQL = """
WITH c AS (SELECT _id, COUNT(*) AS n FROM staging_rows GROUP BY _id HAVING COUNT(*) >= 2),
     d AS (SELECT _id, COUNT(*) AS n FROM (SELECT DISTINCT * FROM staging_rows) GROUP BY _id)
SELECT c._id, CAST(c.n AS BIGINT) AS n_copies, CAST(d.n AS BIGINT) AS n_distinct_rows
FROM c JOIN d USING (_id)
"""

TOP_PRICE_INCREASES_SQL = f"""
WITH dp AS ({_DAY_PRICES_SQL}),
     d AS (SELECT DISTINCT date_extracted FROM staging_rows ORDER BY date_extracted DESC LIMIT 2),
     d1 AS (SELECT MIN(date_extracted) AS v FROM d), d2 AS (SELECT MAX(date_extracted) AS v FROM d),
     r AS (SELECT a.product_id, a.price AS old_price, b.price AS new_price,
                  CAST(b.price - a.price AS DECIMAL(19,4)) AS increase
           FROM dp a JOIN dp b ON a.product_id = b.product_id
           WHERE a.date_extracted = (SELECT v FROM d1) AND b.date_extracted = (SELECT v FROM d2)
             AND (SELECT v FROM d1) < (SELECT v FROM d2))
SELECT CAST(ROW_NUMBER() OVER (ORDER BY increase DESC, product_id) AS INT) AS rank, product_id,
       old_price, new_price, increase
FROM r WHERE increase > 0 ORDER BY increase DESC, product_id LIMIT 10
"""

PRICE_VOLATILITY_SQL = f"""
WITH dp AS ({_DAY_PRICES_SQL})
SELECT product_id, CAST(COUNT(*) AS BIGINT) AS n_dates, MIN(price) AS min_price, MAX(price) AS max_price,
       CAST(AVG(price) AS DOUBLE) AS mean_price, STDDEV_SAMP(CAST(price AS DOUBLE)) AS stddev_price
FROM dp GROUP BY product_id
"""

CHEAPEST_UNIT_PRICE_BY_SUBCATEGORY_SQL = """
WITH r AS (SELECT merchandise_heir_sub_category AS subcategory, pricing_unit_of_measure_type AS unit,
                  id AS product_id, pricing_unit_price AS unit_price
           FROM staging_rows
           WHERE date_extracted = (SELECT MAX(date_extracted) FROM staging_rows)
             AND pricing_unit_price IS NOT NULL),
     m AS (SELECT subcategory, unit, MIN(unit_price) AS mp FROM r GROUP BY 1, 2)
SELECT DISTINCT r.subcategory, r.unit, r.product_id, r.unit_price
FROM r JOIN m ON r.subcategory IS NOT DISTINCT FROM m.subcategory AND r.unit IS NOT DISTINCT FROM m.unit
             AND r.unit_price = m.mp
WHERE r.product_id IS NOT NULL
"""

NEW_PRODUCTS_PER_BATCH_SQL = """
WITH f AS (SELECT id, MIN(date_extracted) AS d FROM staging_rows WHERE id IS NOT NULL GROUP BY id),
     dates AS (SELECT DISTINCT date_extracted FROM staging_rows)
SELECT dates.date_extracted,
       CAST((SELECT COUNT(*) FROM f WHERE f.d = dates.date_extracted) AS BIGINT) AS n_new,
       CAST((SELECT COUNT(DISTINCT id) FROM staging_rows s WHERE s.date_extracted = dates.date_extracted) AS BIGINT)
         AS n_seen
FROM dates
"""

STALE_DIMENSION_PRODUCTS_SQL = """
SELECT product_id, MAX(date_last_updated) AS last_dim_date FROM dim_current
WHERE product_id IS NOT NULL
  AND product_id NOT IN (SELECT id FROM staging_rows
                         WHERE date_extracted = (SELECT MAX(date_extracted) FROM staging_rows) AND id IS NOT NULL)
GROUP BY product_id
"""

SPONSORED_TILE_EXPOSURE_SQL = """
WITH t AS (SELECT date_extracted, COUNT(*) AS n FROM staging_rows GROUP BY 1)
SELECT s.date_extracted, s.id AS product_id, CAST(COUNT(*) AS BIGINT) AS n_featured,
       CAST(COUNT(*) AS DOUBLE) / MAX(t.n) AS share
FROM staging_rows s JOIN t USING (date_extracted) WHERE s.featured GROUP BY 1, 2
"""

COMPARABLE_TEXT_MISMATCH_SQL = """
WITH m AS (SELECT *, regexp_extract(pricing_comparable, '^\\$([0-9]+(?:\\.[0-9]+)?) per ([0-9]+)([A-Za-z]+)$', 1) AS a,
                  regexp_extract(pricing_comparable, '^\\$([0-9]+(?:\\.[0-9]+)?) per ([0-9]+)([A-Za-z]+)$', 3) AS u
           FROM staging_rows
           WHERE regexp_full_match(pricing_comparable, '\\$([0-9]+(?:\\.[0-9]+)?) per ([0-9]+)([A-Za-z]+)'))
SELECT _id, id AS product_id, date_extracted, CAST(a AS DECIMAL(18,4)) AS shown_amount, pricing_unit_price AS unit_price
FROM m
WHERE CAST(a AS DECIMAL(18,4)) IS DISTINCT FROM
        CAST(floor(abs(pricing_unit_price) * 100 + 0.5) * sign(pricing_unit_price) / 100 AS DECIMAL(18,4))
   OR u IS DISTINCT FROM pricing_unit_of_measure_type
"""

CHAINED_PRICE_INDEX_SQL = f"""
WITH RECURSIVE dates AS ({_DATES_SQL}),
     dp AS (SELECT p.*, d.date_idx FROM ({_DAY_PRICES_SQL}) p JOIN dates d USING (date_extracted)),
     links AS (SELECT c.date_idx, SUM(c.price) AS cur, SUM(p.price) AS prv, COUNT(*) AS n
               FROM dp c JOIN dp p ON c.product_id = p.product_id AND p.date_idx = c.date_idx - 1
               GROUP BY c.date_idx),
     per AS (SELECT d.date_idx, d.date_extracted, COALESCE(l.n, 0) AS n,
                    CASE WHEN d.date_idx > 0 AND l.prv IS NOT NULL AND l.prv <> 0
                         THEN CAST(l.cur AS DOUBLE) / CAST(l.prv AS DOUBLE) ELSE 1.0 END AS link
             FROM dates d LEFT JOIN links l USING (date_idx)),
     chain AS (SELECT date_idx, date_extracted, n, CAST(100.0 AS DOUBLE) AS v FROM per WHERE date_idx = 0
               UNION ALL
               SELECT per.date_idx, per.date_extracted, per.n, chain.v * per.link
               FROM chain JOIN per ON per.date_idx = chain.date_idx + 1)
SELECT date_extracted, v AS index_value, CAST(n AS BIGINT) AS n_matched FROM chain
"""


# Grams and millilitres per standard unit; kilograms, litres and each are
# already standard. Keys are the retailer's unit-of-measure types.
STANDARD_UNITS = {
    "g": ("kg", 1000),
    "kg": ("kg", 1),
    "ml": ("l", 1000),
    "l": ("l", 1),
    "ea": ("each", 1),
}


def standard_unit_prices(staging: DataFrame) -> DataFrame:
    """The retailer's unit price restated per kilogram, litre or each.

    Unit prices are quoted per 100 g, per 1 kg, per 100 ml or per each, so
    they cannot be compared or summed as they stand. The conversion is a
    literal map on the unit type (case-insensitive); an unknown type, a
    missing quantity or a zero quantity gives null.
    """
    unit = F.lower(F.col("pricing_unit_of_measure_type"))
    std = F.create_map(*[x for k, (u, _) in STANDARD_UNITS.items() for x in (F.lit(k), F.lit(u))])
    factor = F.create_map(*[x for k, (_, f) in STANDARD_UNITS.items() for x in (F.lit(k), F.lit(f))])
    qty = F.col("pricing_unit_of_measure_quantity")
    price = F.col("pricing_unit_price").cast(MONEY)
    per_std = F.round(F.try_divide(price * factor[unit], F.when(qty != 0, qty)), 4).cast(MONEY)
    return (staging.where(F.col("pricing_unit_price").isNotNull())
            .select("_id", F.col("id").alias("product_id"), "date_extracted",
                    price.alias("unit_price"), qty.alias("unit_quantity"),
                    F.col("pricing_unit_of_measure_type").alias("unit_type"),
                    std[unit].alias("standard_unit"),
                    F.when(std[unit].isNotNull(), per_std).alias("price_per_standard_unit")))


STANDARD_UNIT_PRICES_SQL = """
WITH u(k, std, f) AS (VALUES ('g', 'kg', 1000), ('kg', 'kg', 1), ('ml', 'l', 1000), ('l', 'l', 1), ('ea', 'each', 1)),
     r AS (SELECT s.*, u.std, u.f FROM staging_rows s LEFT JOIN u ON lower(s.pricing_unit_of_measure_type) = u.k
           WHERE s.pricing_unit_price IS NOT NULL)
SELECT _id, id AS product_id, date_extracted, pricing_unit_price AS unit_price,
       pricing_unit_of_measure_quantity AS unit_quantity, pricing_unit_of_measure_type AS unit_type,
       std AS standard_unit,
       CASE WHEN std IS NULL OR pricing_unit_of_measure_quantity IS NULL OR pricing_unit_of_measure_quantity = 0
            THEN NULL
            ELSE CAST(sign(pricing_unit_price) * sign(pricing_unit_of_measure_quantity) *
                 ((2 * abs(CAST(pricing_unit_price * 10000 AS HUGEINT)) * f + abs(pricing_unit_of_measure_quantity))
                  // (2 * abs(pricing_unit_of_measure_quantity))) / 10000 AS DECIMAL(18,4)) END
         AS price_per_standard_unit
FROM r
"""
