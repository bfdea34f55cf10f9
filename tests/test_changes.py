"""Updates that touch only what a batch changes, against full rebuilds. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import Counter
from decimal import Decimal

from pyspark.sql import functions as F

from pricemart.operators import incremental as I
from pricemart.operators import models as M
from pricemart.plans.marts import update_pricing_mart
from pricemart.sources.store import run_folder

WEEK = [dt.date(2024, 1, 7) + dt.timedelta(weeks=i) for i in range(12)]
DIM = ("product_id int, product_name string, description string, fruit_or_veg string, category string, subcategory string, "
       "detail string, date_last_updated date, mongodb_document_id string")


def dim_row(product, description, date, key="k", name="n"):
    return (product, name, description, None, "c", "s", None, date, key)


def mart_of(df) -> Counter:
    return Counter(map(tuple, df.select(*M.MART_PRICING_COLUMNS).collect()))


def test_only_changed_dates_are_written(spark, tmp_path):
    prices = "product_id int, pricing_date date, price_aud decimal(18,4), size_quantity decimal(18,4), size_unit string"
    price = lambda product, week, amount: (product, WEEK[week] if week is not None else None, Decimal(amount), None, "g")
    old_dim = spark.createDataFrame([dim_row(1, "a", WEEK[0]), dim_row(2, "b", WEEK[0]), dim_row(3, "c", WEEK[0]), dim_row(9, "z", WEEK[0])], DIM)
    old = spark.createDataFrame([price(1, 0, 1), price(1, 1, 2), price(2, 2, 3), price(2, 2, 3), price(3, 4, 5)], prices)
    # product 1 is renamed, 9 gets its first price, and 3 loses its only one on the batch's date
    new_dim = spark.createDataFrame([dim_row(1, "a", WEEK[4], name="new"), dim_row(2, "b", WEEK[0]), dim_row(9, "z", WEEK[4])], DIM)
    new = spark.createDataFrame([price(1, 0, 1), price(1, 1, 2), price(2, 2, 3), price(2, 2, 3), price(9, 4, 7), price(9, 4, 7)], prices)
    path = str(tmp_path / "mart")
    M.mart_pricing(old_dim, old).write.partitionBy("pricing_date").parquet(path)
    files = lambda: {d: sorted(os.listdir(os.path.join(path, d))) for d in os.listdir(path) if "=" in d}
    before, old_rows = files(), mart_of(M.mart_pricing(old_dim, old))
    found = {r.pricing_date: tuple(r)[1:] for r in update_pricing_mart(spark, path, old_dim, new_dim, new, WEEK[4], run_folder(spark, "test-mart")).collect()}
    want = mart_of(M.mart_pricing(new_dim, new))
    assert mart_of(spark.read.schema(M.mart_pricing(new_dim, new).schema).parquet(path)) == want
    assert found == {WEEK[0]: (1, 1, Decimal(1)), WEEK[1]: (1, 1, Decimal(2)), WEEK[4]: (1, 2, Decimal(14)), None: (1, 0, None)}
    assert sum((old_rows - want).values()) == 4 and sum((want - old_rows).values()) == 4
    after = files()
    assert [d for d in before if before[d] == after.get(d)] == [f"pricing_date={WEEK[2]}"]


def test_repeated_sightings_are_counted_in_the_updated_mart(spark, tmp_path):
    old_dim = spark.createDataFrame([dim_row(1, "a", WEEK[0])], DIM)
    new_dim = spark.createDataFrame([dim_row(1, "a", WEEK[1])], DIM).withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(20_000)))).drop("copy")
    prices = spark.sql(f"""SELECT 1 AS product_id, DATE'{WEEK[0]}' AS pricing_date, CAST(2 AS DECIMAL(18,4)) AS price_aud,
                           CAST(NULL AS DECIMAL(18,4)) AS size_quantity, 'g' AS size_unit FROM range(50000)""")
    path = str(tmp_path / "mart")
    M.mart_pricing(old_dim, prices, counted=True).write.partitionBy("pricing_date").parquet(path)
    found = update_pricing_mart(spark, path, old_dim, new_dim, prices, WEEK[1], run_folder(spark, "test-counted-mart")).collect()
    assert [tuple(r) for r in found] == [(WEEK[0], 0, 999_950_000, Decimal(2_000_000_000))]
    assert [r.n_copies for r in spark.read.parquet(path).collect()] == [1_000_000_000]


def history_by_hand(history: list[tuple], batches: list[tuple]) -> set:
    """Versions as (product, start, end) after the late batches, one product and batch at a time."""
    had = {(p, s) for p, s, _ in history}
    new = {(p, s) for p, s in batches if p is not None and (p, s) not in had}
    out = []
    for p, s, e in history:
        inside = [x for q, x in new if q == p and s < x and (e is None or x < e)]
        out.append((p, s, min(inside) if inside else e))
    for p, s in new:
        later = [x for q, x in new | had if q == p and x > s] + [e for q, _, e in history if q == p and e is not None and e > s]
        out.append((p, s, min(later) if later else None))
    return Counter(out)


def test_late_batches_fit_into_the_history(spark):
    rng = random.Random(7)
    at = lambda week: dt.datetime.combine(WEEK[week], dt.time())
    versions = []
    for product in range(1, 40):
        week = rng.randint(0, 6)
        while week < 11 and rng.random() < .8:
            end = rng.randint(week + 1, 12)
            versions.append((product, at(week), at(end) if end < 12 else None))
            week = end + rng.randint(0, 2)
    versions += [(None, at(2), None), (5, at(3), None), (5, at(3), None)]
    schema = f"{DIM}, scd_id string, updated_at timestamp_ntz, valid_from timestamp_ntz, valid_to timestamp_ntz"
    history = spark.createDataFrame([(*dim_row(p, "a", s.date()), f"v{i}", s, s, e) for i, (p, s, e) in enumerate(versions)], schema)
    rows = [dim_row(rng.choice([*range(1, 45), None]), "x", rng.choice(WEEK), f"{rng.random()}") for _ in range(250)]
    midnight = lambda day: dt.datetime.combine(day, dt.time())
    late = I.add_late_batches(history, spark.createDataFrame(rows, DIM)).cache()
    found = late.collect()
    assert Counter((r.product_id, r.valid_from, r.valid_to) for r in found) == history_by_hand(versions, [(r[0], midnight(r[7])) for r in rows])
    assert len({r.scd_id for r in found}) == len(found)
    best = max(r[8] for r in rows if (r[0], r[7]) == (rows[0][0], rows[0][7]))
    if rows[0][0] is not None and (rows[0][0], midnight(rows[0][7])) not in {(p, s) for p, s, _ in versions}:
        assert [r.mongodb_document_id for r in found if (r.product_id, r.valid_from) == (rows[0][0], midnight(rows[0][7]))] == [best]
    again = I.add_late_batches(late, spark.createDataFrame(rows, DIM))
    assert Counter(map(tuple, again.collect())) == Counter(map(tuple, found))
    halves = I.add_late_batches(I.add_late_batches(history, spark.createDataFrame(rows, DIM).where("date_last_updated > '2024-02-20'")),
                                spark.createDataFrame(rows, DIM).where("date_last_updated <= '2024-02-20'"))
    assert Counter(map(tuple, halves.drop("scd_id").collect())) == Counter(map(tuple, late.drop("scd_id").collect()))
