"""Models trained on the price and promotion history with Spark ML.

Features come from window functions over one row per (product, batch date),
which bounds every window group by the number of batch dates. Training and
scoring run in the JVM (Spark ML), distributed like any other stage.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.feature import HashingTF, IDF, IndexToString, RegexTokenizer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pricemart.functions.scalars import MONEY
from pricemart.operators.analytics import batch_dates, day_prices

_SPECIAL_FEATURES = ("promo_now", "promo_prev", "promo_rate", "promo_recency", "seen_now", "seen_recency")


def _promotion_panel(staging: DataFrame) -> DataFrame:
    """Per product and batch date since its first sighting: promotion history up to that date.

    Dates on which the product is missing count too. Recency is 1 for the
    date itself, falls with the batches since, and is 0 for what never happened.
    """
    dates = batch_dates(staging)
    seen = (staging.where(F.col("id").isNotNull())
            .groupBy(F.col("id").alias("product_id"), "date_extracted")
            .agg(F.max(F.col("pricing_promotion_type").isNotNull().cast("int")).alias("promo"))
            .join(dates, "date_extracted"))
    last = dates.agg(F.max("date_idx")).scalar()
    every = seen.groupBy("product_id").agg(F.min("date_idx").alias("first")).select(
        "product_id", F.explode(F.sequence("first", last)).alias("date_idx"))
    w = Window.partitionBy("product_id").orderBy("date_idx")
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    promo = F.coalesce("promo", F.lit(0)).cast("double")
    recency = lambda when: F.coalesce(1 / (1 + F.col("date_idx") - F.max(F.when(when, F.col("date_idx"))).over(upto)), F.lit(0.0))
    return every.join(seen, ["product_id", "date_idx"], "left").select(
        "product_id", "date_idx", F.max("date_extracted").over(upto).alias("last_seen_date"),
        promo.alias("promo_now"), F.coalesce(F.lag(promo).over(w), F.lit(0.0)).alias("promo_prev"),
        F.avg("promo").over(upto).alias("promo_rate"), recency(F.col("promo") == 1).alias("promo_recency"),
        F.col("promo").isNotNull().cast("double").alias("seen_now"), recency(F.col("promo").isNotNull()).alias("seen_recency"),
        F.lead(promo).over(w).alias("label"))


def next_week_special_scores(staging: DataFrame) -> DataFrame:
    """Probability that each product is promoted in the batch after the latest one.

    Trained on every product and date after its first sighting: the label is
    whether the product was promoted in the next batch (missing counts as not
    promoted). Scored on each product's state at the latest batch date.
    """
    panel = _promotion_panel(staging)
    assembler = VectorAssembler(inputCols=list(_SPECIAL_FEATURES), outputCol="features")
    model = Pipeline(stages=[assembler, LogisticRegression(maxIter=50, regParam=0.001)]).fit(panel.where("label IS NOT NULL"))
    return model.transform(panel.where("label IS NULL")).select(
        "product_id", "last_seen_date", vector_to_array("probability")[1].alias("special_probability"),
        F.col("promo_now").cast("boolean").alias("on_special_now"))


def price_forecast(staging: DataFrame, half_life: float = 4.0) -> DataFrame:
    """Next-batch shelf price per product: a trend over its whole price history.

    A least-squares line is fitted to all priced batch dates; a price's weight
    halves every ``half_life`` batches. A slope needs evidence: one is added to
    its denominator, so a product with few prices stays near their mean.
    Forecasts never go below zero.
    """
    dates = batch_dates(staging)
    next_idx = dates.agg(F.max("date_idx")).scalar() + 1
    age, y = (next_idx - F.col("date_idx")).cast("double"), F.col("price").cast("double")
    w = F.pow(F.lit(0.5), age / half_life)
    sums = day_prices(staging).join(dates, "date_extracted").groupBy("product_id").agg(
        F.count(F.lit(1)).alias("n_points"), F.sum(w).alias("w"), F.sum(w * age).alias("x"), F.sum(w * y).alias("y"),
        F.sum(w * age * age).alias("xx"), F.sum(w * age * y).alias("xy"),
        F.max_by("price", "date_idx").alias("last_price"), F.max("date_extracted").alias("last_date"))
    slope = (F.col("xy") - F.col("x") * F.col("y") / F.col("w")) / (F.col("xx") - F.col("x") * F.col("x") / F.col("w") + 1)
    forecast = (F.col("y") - slope * F.col("x")) / F.col("w")
    return sums.select("product_id", "last_date", F.col("last_price").cast(MONEY), "n_points",
                       F.round(F.greatest(forecast, F.lit(0.0)), 4).cast(MONEY).alias("forecast_price"))


def category_from_text(staging: DataFrame, num_features: int = 1 << 18) -> DataFrame:
    """Merchandise category predicted from name and description text.

    A TF-IDF naive Bayes model is trained on the distinct (text, category)
    pairs of sightings that have a category and applied to those that lack one.
    """
    text = F.lower(F.concat_ws(" ", F.coalesce("name", F.lit("")), F.coalesce("description", F.lit(""))))
    rows = staging.select("_id", F.col("id").alias("product_id"), "date_extracted",
                          F.col("merchandise_heir_category").alias("category"), text.alias("text"))
    labelled = rows.where(F.col("category").isNotNull()).select("text", "category").distinct()
    indexer = StringIndexer(inputCol="category", outputCol="label").fit(labelled)
    feats = [RegexTokenizer(inputCol="text", outputCol="tokens", pattern=r"[^\p{L}\p{N}]+"),
             HashingTF(inputCol="tokens", outputCol="tf", numFeatures=num_features),
             IDF(inputCol="tf", outputCol="features")]
    model = Pipeline(stages=[*feats, NaiveBayes(smoothing=1.0)]).fit(indexer.transform(labelled))
    to_label = IndexToString(inputCol="prediction", outputCol="predicted_category", labels=indexer.labels)
    scored = to_label.transform(model.transform(rows.where(F.col("category").isNull())))
    return scored.select("_id", "product_id", "date_extracted", "category", "predicted_category",
                         F.array_max(vector_to_array("probability")).alias("confidence"))
