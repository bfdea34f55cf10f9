"""Models: held-out accuracy and a brute-force check of the price trend."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from pricemart.operators import analytics as A
from pricemart.operators import learn as L
from tests.conftest import data_dir


def _staging(spark, folder="sf0.01"):
    return spark.read.parquet(f"{data_dir(folder)}/staging_rows.parquet")


def test_category_from_text_beats_the_majority_class(spark):
    st = _staging(spark)
    held_out = F.abs(F.hash("id")) % 5 == 0
    masked = st.withColumn("merchandise_heir_category",
                           F.when(held_out, F.lit(None)).otherwise(F.col("merchandise_heir_category")))
    pred = L.category_from_text(masked).join(
        st.select("_id", F.col("merchandise_heir_category").alias("truth")).dropDuplicates(["_id"]), "_id")
    test = pred.where(F.col("category").isNull())
    n = test.count()
    accuracy = test.where(F.col("predicted_category") == F.col("truth")).count() / n
    majority = test.groupBy("truth").count().agg(F.max("count")).first()[0] / n
    assert n > 100 and accuracy > majority + 0.2


def test_next_week_special_scores_rank_promotions(spark):
    st = _staging(spark)
    last = st.agg(F.max("date_extracted")).first()[0]
    scores = L.next_week_special_scores(st.where(F.col("date_extracted") < last))
    truth = (st.where(F.col("date_extracted") == last)
             .groupBy(F.col("id").alias("product_id"))
             .agg(F.max(F.col("pricing_promotion_type").isNotNull().cast("int")).alias("y")))
    rows = scores.join(truth, "product_id", "left").fillna({"y": 0}).select("special_probability", "y").collect()
    p = np.array([r[0] for r in rows])
    y = np.array([r[1] for r in rows])
    assert ((p >= 0) & (p <= 1)).all() and y.sum() > 0
    pos, neg = p[y == 1], p[y == 0]
    auc = (pos[:, None] > neg[None, :]).mean() + 0.5 * (pos[:, None] == neg[None, :]).mean()
    assert auc > 0.55


def test_price_forecast_weighs_the_whole_history_by_age(spark):
    st = _staging(spark, "sf0.001")
    got = {r["product_id"]: r for r in L.price_forecast(st, half_life=4.0).collect()}
    dates = {r["date_extracted"]: r["date_idx"] for r in A.batch_dates(st).collect()}
    next_idx = max(dates.values()) + 1
    by_id: dict = {}
    for r in A.day_prices(st).collect():
        by_id.setdefault(r["product_id"], []).append((next_idx - dates[r["date_extracted"]], float(r["price"])))
    for pid, pts in by_id.items():
        x, y = np.array(pts, dtype=float).T
        w = 0.5 ** (x / 4.0)
        mx, my = np.average(x, weights=w), np.average(y, weights=w)
        slope = (w * (x - mx) * (y - my)).sum() / ((w * (x - mx) ** 2).sum() + 1)
        assert abs(float(got[pid]["forecast_price"]) - max(my - slope * mx, 0.0)) < 1e-3, pid


def test_product_gone_for_long_scores_below_one_just_seen(spark):
    rows = spark.sql("""SELECT id, date_add(DATE'2024-01-07', 7 * week) AS date_extracted,
                               IF(pmod(hash(id, week), 3) = 0, 'SPECIAL', NULL) AS pricing_promotion_type
                        FROM (SELECT CAST(id AS int) AS id FROM range(200)), (SELECT CAST(id AS int) AS week FROM range(16))
                        WHERE id % 2 = 0 OR week < 8""")
    scores = {r.product_id: r.special_probability for r in L.next_week_special_scores(rows).collect()}
    assert len(scores) == 200 and max(scores[i] for i in range(1, 200, 2)) < min(scores[i] for i in range(0, 200, 2))
