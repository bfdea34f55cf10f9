"""Dimension, facts, marts and the latest-date total.

The models take staging rows (snake-case column names, one row per product
sighting) and the current dimension and facts. They are bags: nothing here
deduplicates, so repeated input rows stay repeated and duplicate join keys
multiply, exactly as a plain SQL model would behave.

Joins are written as plain equi-joins and left to adaptive execution: a side
that turns out small at run time is broadcast, a large one is shuffled with
skewed partitions split. The pricing mart cannot broadcast the dimension
because the dimension is its preserved side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricemart.functions.copies import COPIES, with_copies
from pricemart.functions.scalars import MONEY, size_quantity, size_unit, surrogate_key, unit_price

DIM_COLUMNS = ("product_id", "product_name", "description", "fruit_or_veg", "category",
               "subcategory", "detail", "date_last_updated", "mongodb_document_id")

PRICE_COLUMNS = ("price_surrogate_key", "product_id", "price_aud", "size_quantity", "size_unit",
                 "standard_pricing_price_aud", "standard_pricing_unit",
                 "check_for_standard_pricing_units_aud", "pricing_date", "mongodb_document_id")

SPECIAL_COLUMNS = ("product_on_special_surrogate_key", "product_id", "special_id",
                   "special_description", "special_end_date_text", "has_online_special",
                   "special_type", "special_subtype", "min_purchase_quantity", "savings",
                   "date_extracted", "mongodb_document_id")

MART_PRICING_COLUMNS = ("pricing_date", "product_name", "product_category", "product_subcategory",
                        "price_aud", "size_quantity", "size_unit", "price_aud_per_quantity_unit")

MART_SPECIALS_COLUMNS = ("date_extracted", "product_name", "product_category",
                         "product_subcategory", "special_id", "special_description",
                         "special_end_date_text", "special_type", "special_subtype",
                         "min_purchase_quantity", "savings")


def latest_batch_date(staging: DataFrame):
    """Greatest ``date_extracted`` in staging as a Python date (one small aggregate)."""
    return staging.agg(F.max("date_extracted")).first()[0]


def batch_rows(staging: DataFrame, batch_date) -> DataFrame:
    return staging.where(F.col("date_extracted") == F.lit(batch_date))


def dim_products(staging: DataFrame) -> DataFrame:
    """One dimension row per staging row: identity and category fields renamed."""
    return staging.select(
        F.col("id").alias("product_id"),
        F.col("name").alias("product_name"),
        F.col("description"),
        F.col("merchandise_heir_category_group").alias("fruit_or_veg"),
        F.col("merchandise_heir_category").alias("category"),
        F.col("merchandise_heir_sub_category").alias("subcategory"),
        F.col("merchandise_heir_class_name").alias("detail"),
        F.col("date_extracted").alias("date_last_updated"),
        F.col("_id").alias("mongodb_document_id"),
    )


def fct_prices(staging: DataFrame, size_mode: str = "guarded") -> DataFrame:
    """One price fact per staging row, null prices kept."""
    return staging.select(
        surrogate_key("id", "_id", "date_extracted").alias("price_surrogate_key"),
        F.col("id").alias("product_id"),
        F.col("pricing_now").cast(MONEY).alias("price_aud"),
        size_quantity("size", size_mode).alias("size_quantity"),
        size_unit("size").alias("size_unit"),
        F.col("pricing_unit_price").cast(MONEY).alias("standard_pricing_price_aud"),
        F.col("pricing_unit_of_measure_type").alias("standard_pricing_unit"),
        F.col("pricing_comparable").alias("check_for_standard_pricing_units_aud"),
        F.col("date_extracted").alias("pricing_date"),
        F.col("_id").alias("mongodb_document_id"),
    )


def fct_specials(staging: DataFrame) -> DataFrame:
    """One promotion fact per staging row that carries a promotion type.

    A subtype without a type is not a promotion; an empty type text is.
    ``savings`` is the per-item offer price, not a discount.
    """
    return staging.where(F.col("pricing_promotion_type").isNotNull()).select(
        surrogate_key("id", "_id", "date_extracted").alias("product_on_special_surrogate_key"),
        F.col("id").alias("product_id"),
        F.col("pricing_multi_buy_promotion_id").alias("special_id"),
        F.col("pricing_offer_description").alias("special_description"),
        F.col("pricing_promotion_description").alias("special_end_date_text"),
        F.col("pricing_online_special").alias("has_online_special"),
        F.col("pricing_promotion_type").alias("special_type"),
        F.col("pricing_special_type").alias("special_subtype"),
        F.col("pricing_multi_buy_promotion_min_quantity").alias("min_purchase_quantity"),
        F.col("pricing_multi_buy_promotion_reward").cast(MONEY).alias("savings"),
        F.col("date_extracted"),
        F.col("_id").alias("mongodb_document_id"),
    )


def cut_dimension_by_id(dim: DataFrame) -> DataFrame:
    """One dimension row per non-null product id: latest update, then greatest document id.

    A partial aggregate (``max`` of a struct) instead of a ranking window, so
    a product with very many rows never lands in one task whole.
    """
    order = F.struct("date_last_updated", "mongodb_document_id",
                     F.struct(*[c for c in DIM_COLUMNS]).alias("row"))
    return (dim.where(F.col("product_id").isNotNull())
            .groupBy("product_id").agg(F.max(order).alias("best"))
            .select(*[F.col(f"best.row.{c}").alias(c) for c in DIM_COLUMNS]))


def mart_pricing(dim: DataFrame, prices: DataFrame, keep_product_id: bool = False, counted: bool = False) -> DataFrame:
    """Dimension left-joined to price facts on product id, plus price per size unit.

    A product that a batch shows on every page has as many dimension rows, and
    each meets all its prices, so the mart grows with the square of the pages.
    With ``counted``, equal rows are joined once and ``n_copies`` tells how many
    mart rows each result row stands for.
    """
    d = dim.select("product_id", "product_name", "category", "subcategory")
    p = prices.select("product_id", "pricing_date", "price_aud", "size_quantity", "size_unit")
    if counted:
        d, p = with_copies(d, "dim_copies"), with_copies(p, "price_copies")
    # A left outer join cannot have its right (fact) side split for skew, and
    # one product may hold a large share of all facts. The same rows come from
    # an inner join, whose sides adaptive execution can split, plus the
    # dimension rows whose id has no fact, found against the distinct fact ids.
    matched = d.join(p, on="product_id", how="inner")
    fact_ids = p.select("product_id").distinct()
    unmatched = d.join(fact_ids, on="product_id", how="left_anti").select(
        *d.columns, *[F.lit(None).cast(p.schema[c].dataType).alias(c) for c in p.columns if c != "product_id"])
    joined = matched.unionByName(unmatched)
    cols = [
        F.col("pricing_date"),
        F.col("product_name"),
        F.col("category").alias("product_category"),
        F.col("subcategory").alias("product_subcategory"),
        F.col("price_aud").cast(MONEY).alias("price_aud"),
        F.col("size_quantity").cast(MONEY).alias("size_quantity"),
        F.col("size_unit"),
        unit_price("price_aud", "size_quantity").alias("price_aud_per_quantity_unit"),
    ]
    if keep_product_id:
        cols = [F.col("product_id")] + cols
    if counted:
        cols.append((F.col("dim_copies") * F.coalesce("price_copies", F.lit(1))).alias(COPIES))
    return joined.select(*cols)


def mart_specials(dim: DataFrame, specials: DataFrame, counted: bool = False) -> DataFrame:
    """Promotions right-joined to the dimension: every special survives.

    ``counted`` does the same as for the pricing mart.
    """
    d = dim.select("product_id", "product_name", "category", "subcategory")
    s = specials.select("product_id", "date_extracted", "special_id", "special_description",
                        "special_end_date_text", "special_type", "special_subtype",
                        "min_purchase_quantity", "savings")
    copies = []
    if counted:
        d, s = with_copies(d, "dim_copies"), with_copies(s, "special_copies")
        copies = [(F.coalesce("dim_copies", F.lit(1)) * F.col("special_copies")).alias(COPIES)]
    return d.join(s, on="product_id", how="right").select(
        "date_extracted", "product_name",
        F.col("category").alias("product_category"),
        F.col("subcategory").alias("product_subcategory"),
        "special_id", "special_description", "special_end_date_text", "special_type",
        "special_subtype", "min_purchase_quantity", "savings", *copies)


def latest_mart_date(dim: DataFrame, prices: DataFrame) -> Column:
    """The pricing mart's latest date, found without building the mart."""
    ids = dim.select("product_id").distinct()
    return prices.join(ids, "product_id", "left_semi").agg(F.max("pricing_date")).scalar()


def latest_total_price(mart: DataFrame, latest: Column | None = None) -> DataFrame:
    """Sum of prices on the mart's latest date: always exactly one row.

    The latest date is an uncorrelated scalar subquery, so on a mart stored
    partitioned by date the total reads only that date's partition. For a mart
    that is not stored, pass ``latest``, so that it is not built twice. In a
    counted mart, each price counts as often as its row says.
    """
    price = F.col("price_aud") * F.col(COPIES) if COPIES in mart.columns else F.col("price_aud")
    latest = mart.agg(F.max("pricing_date")).scalar() if latest is None else latest
    return (mart.where(F.col("pricing_date") == latest)
            .agg(F.sum(price).alias("total_price_aud"))
            .select(latest.cast("date").alias("latest_pricing_date"),
                    F.col("total_price_aud").cast("decimal(28,4)")))


def weekly_totals(mart: DataFrame) -> DataFrame:
    """Basket total, mart rows and priced rows for every pricing date."""
    return (mart.where(F.col("pricing_date").isNotNull())
            .groupBy("pricing_date")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count("price_aud").alias("n_priced"),
                 F.sum("price_aud").cast("decimal(28,4)").alias("total_price_aud")))


#: In which months each kind of produce is cheap: a month's mean price against the mean of all months.
SEASONAL_PRICES_SQL = """
SELECT product_category, product_subcategory, CAST(month(pricing_date) AS INT) AS month, COUNT(*) AS n_prices,
       CAST(SUM(price_aud) AS DOUBLE) / COUNT(*) AS mean_price,
       CAST(SUM(price_aud) AS DOUBLE) / COUNT(*)
         / NULLIF(CAST(SUM(SUM(price_aud)) OVER kind AS DOUBLE) / SUM(COUNT(*)) OVER kind, 0) AS seasonal_index
FROM mart_pricing_over_time
WHERE pricing_date IS NOT NULL AND price_aud IS NOT NULL
GROUP BY product_category, product_subcategory, month(pricing_date)
WINDOW kind AS (PARTITION BY product_category, product_subcategory)
"""


# Reference SQL (DuckDB dialect, tables as views under their names). The
# unit price is computed on integers scaled by 10,000 so that DuckDB, which
# divides decimals as doubles, rounds halves the same way as Spark does.

_MART_SQL = """
  SELECT f.pricing_date, d.product_name, d.category AS product_category,
         d.subcategory AS product_subcategory, f.price_aud, f.size_quantity, f.size_unit,
         CASE WHEN f.size_quantity IS NULL OR f.size_quantity = 0 OR f.price_aud IS NULL THEN NULL
              ELSE CAST(sign(f.price_aud) * sign(f.size_quantity) *
                   ((2 * abs(CAST(f.price_aud * 10000 AS HUGEINT)) * 10000 + abs(CAST(f.size_quantity * 10000 AS HUGEINT)))
                    // (2 * abs(CAST(f.size_quantity * 10000 AS HUGEINT)))) / 10000 AS DECIMAL(18,4)) END
           AS price_aud_per_quantity_unit
  FROM dim_current d LEFT JOIN price_facts f ON d.product_id = f.product_id
"""

MART_PRICING_SQL = _MART_SQL

WEEKLY_BASKET_TOTALS_SQL = f"""
WITH mart AS ({_MART_SQL})
SELECT pricing_date, CAST(COUNT(*) AS BIGINT) AS n_rows, CAST(COUNT(price_aud) AS BIGINT) AS n_priced,
       CAST(SUM(price_aud) AS DECIMAL(28,4)) AS total_price_aud
FROM mart WHERE pricing_date IS NOT NULL GROUP BY pricing_date
"""

LATEST_TOTAL_PRICE_SQL = f"""
WITH mart AS ({_MART_SQL}), l AS (SELECT MAX(pricing_date) AS d FROM mart)
SELECT l.d AS latest_pricing_date,
       CAST((SELECT SUM(price_aud) FROM mart WHERE pricing_date = l.d) AS DECIMAL(28,4)) AS total_price_aud
FROM l
"""

_CUT_DIM_SQL = """
  SELECT * FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY product_id
                                 ORDER BY date_last_updated DESC, mongodb_document_id DESC) AS rn
    FROM dim_current WHERE product_id IS NOT NULL) WHERE rn = 1
"""

MART_PRICING_BY_PRODUCT_ID_SQL = f"""
  SELECT d.product_id, f.pricing_date, d.product_name, d.category AS product_category,
         d.subcategory AS product_subcategory, f.price_aud, f.size_quantity, f.size_unit,
         CASE WHEN f.size_quantity IS NULL OR f.size_quantity = 0 OR f.price_aud IS NULL THEN NULL
              ELSE CAST(sign(f.price_aud) * sign(f.size_quantity) *
                   ((2 * abs(CAST(f.price_aud * 10000 AS HUGEINT)) * 10000 + abs(CAST(f.size_quantity * 10000 AS HUGEINT)))
                    // (2 * abs(CAST(f.size_quantity * 10000 AS HUGEINT)))) / 10000 AS DECIMAL(18,4)) END
           AS price_aud_per_quantity_unit
  FROM ({_CUT_DIM_SQL}) d LEFT JOIN price_facts f ON d.product_id = f.product_id
"""

LATEST_TOTAL_BY_PRODUCT_ID_SQL = f"""
WITH mart AS (SELECT d.product_id, f.pricing_date, f.price_aud
              FROM ({_CUT_DIM_SQL}) d LEFT JOIN price_facts f ON d.product_id = f.product_id),
     l AS (SELECT MAX(pricing_date) AS d FROM mart)
SELECT l.d AS latest_pricing_date,
       CAST((SELECT SUM(price_aud) FROM mart WHERE pricing_date = l.d) AS DECIMAL(28,4)) AS total_price_aud,
       CAST((SELECT COUNT(DISTINCT product_id) FROM mart WHERE pricing_date = l.d AND price_aud IS NOT NULL) AS BIGINT)
         AS n_products
FROM l
"""

DIM_PRODUCTS_SQL = """
SELECT id AS product_id, name AS product_name, description, merchandise_heir_category_group AS fruit_or_veg,
       merchandise_heir_category AS category, merchandise_heir_sub_category AS subcategory,
       merchandise_heir_class_name AS detail, date_extracted AS date_last_updated, _id AS mongodb_document_id
FROM staging_rows WHERE date_extracted = (SELECT MAX(date_extracted) FROM staging_rows)
"""

_KEY_SQL = ("md5(concat_ws('-', coalesce(CAST(id AS VARCHAR), ''), coalesce(_id, ''), "
            "coalesce(strftime(date_extracted, '%Y-%m-%d'), '')))")

FCT_PRICES_SQL = f"""
SELECT {_KEY_SQL} AS price_surrogate_key, id AS product_id, pricing_now AS price_aud,
       CASE WHEN regexp_full_match(size, '[0-9]*\\.?[0-9]*') AND regexp_matches(size, '[0-9]')
            THEN TRY_CAST(regexp_replace(size, '[^0-9]', '', 'g') AS DECIMAL(18,4)) END AS size_quantity,
       trim(regexp_replace(size, '[0-9]', '', 'g'), ' ') AS size_unit,
       pricing_unit_price AS standard_pricing_price_aud, pricing_unit_of_measure_type AS standard_pricing_unit,
       pricing_comparable AS check_for_standard_pricing_units_aud, date_extracted AS pricing_date,
       _id AS mongodb_document_id
FROM staging_rows
"""

FCT_SPECIALS_SQL = f"""
SELECT {_KEY_SQL} AS product_on_special_surrogate_key, id AS product_id,
       pricing_multi_buy_promotion_id AS special_id, pricing_offer_description AS special_description,
       pricing_promotion_description AS special_end_date_text, pricing_online_special AS has_online_special,
       pricing_promotion_type AS special_type, pricing_special_type AS special_subtype,
       pricing_multi_buy_promotion_min_quantity AS min_purchase_quantity,
       pricing_multi_buy_promotion_reward AS savings, date_extracted, _id AS mongodb_document_id
FROM staging_rows WHERE pricing_promotion_type IS NOT NULL
"""

MART_SPECIALS_SQL = """
SELECT s.date_extracted, d.product_name, d.category AS product_category, d.subcategory AS product_subcategory,
       s.pricing_multi_buy_promotion_id AS special_id, s.pricing_offer_description AS special_description,
       s.pricing_promotion_description AS special_end_date_text, s.pricing_promotion_type AS special_type,
       s.pricing_special_type AS special_subtype, s.pricing_multi_buy_promotion_min_quantity AS min_purchase_quantity,
       s.pricing_multi_buy_promotion_reward AS savings
FROM dim_current d RIGHT JOIN (SELECT * FROM staging_rows WHERE pricing_promotion_type IS NOT NULL) s
  ON d.product_id = s.id
"""
