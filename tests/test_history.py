"""Type-2 history: the set-based replay against a literal batch-by-batch replay."""

from __future__ import annotations


import pandas as pd
import pytest

from pricemart.operators import models as M
from pricemart.plans import jobs
from tests.conftest import data_dir

DIM = list(M.DIM_COLUMNS)


def literal_replay(staging: pd.DataFrame) -> list[tuple]:
    """Apply each batch in date order, then snapshot, exactly as the rules read."""
    rows = staging.rename(columns={"id": "product_id", "name": "product_name",
                                   "merchandise_heir_category_group": "fruit_or_veg",
                                   "merchandise_heir_category": "category",
                                   "merchandise_heir_sub_category": "subcategory",
                                   "merchandise_heir_class_name": "detail",
                                   "date_extracted": "date_last_updated", "_id": "mongodb_document_id"})[DIM]
    dim = rows.iloc[0:0]
    history: list[dict] = []
    for d in sorted(rows["date_last_updated"].unique()):
        batch = rows[rows["date_last_updated"] == d]
        descs = set(batch["description"].dropna())
        dim = pd.concat([dim[~dim["description"].isin(descs) | dim["description"].isna()], batch])
        src = dim[dim["product_id"].notna()].sort_values(["date_last_updated", "mongodb_document_id"])
        src = src.groupby("product_id").tail(1).set_index("product_id")
        as_of = pd.Timestamp(d)
        for v in history:
            if v["valid_to"] is None and v["product_id"] not in src.index:
                v["valid_to"] = as_of
        for pid, s in src.iterrows():
            upd = pd.Timestamp(s["date_last_updated"])
            open_ = [v for v in history if v["product_id"] == pid and v["valid_to"] is None]
            if open_ and not any(v["updated_at"] < upd for v in open_):
                continue
            for v in open_:
                if v["updated_at"] < upd:
                    v["valid_to"] = upd
            history.append({**{c: s[c] for c in DIM if c != "product_id"}, "product_id": pid,
                            "updated_at": upd, "valid_from": upd, "valid_to": None})
    out = []
    for v in history:
        out.append((int(v["product_id"]), v["product_name"], v["description"], v["mongodb_document_id"],
                    v["date_last_updated"], v["updated_at"].to_pydatetime(), v["valid_from"].to_pydatetime(),
                    None if v["valid_to"] is None else v["valid_to"].to_pydatetime()))
    return out


def _clean(x):
    return None if x is None or (isinstance(x, float) and pd.isna(x)) else x


def _sorted(rows):
    return sorted((tuple(_clean(x) for x in r) for r in rows), key=repr)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_replay_snapshot_history_matches_literal_replay(spark, folder):
    path = data_dir(folder)
    staging = spark.read.parquet(f"{path}/staging_rows.parquet")
    got = jobs.replay_snapshot_history(spark, path).select(
        "product_id", "product_name", "description", "mongodb_document_id", "date_last_updated",
        "updated_at", "valid_from", "valid_to").collect()
    expected = literal_replay(staging.toPandas())
    assert _sorted(got) == _sorted(expected)


def test_scd_ids_are_distinct(spark):
    hist = jobs.replay_snapshot_history(spark, data_dir("sf0.01"))
    assert hist.count() == hist.select("scd_id").distinct().count()
