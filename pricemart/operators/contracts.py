"""Data contracts: path census, schema drift, the load gate and staging checks.

Drift is measured on the raw documents, not on a parsed schema, because
parsing into a declared schema would hide exactly the keys that drifted.
The census explodes one object level at a time and aggregates per batch and
path with a partial aggregate, so its shuffle is proportional to
(batches x distinct paths), not to documents.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricemart.functions import json as J
from pricemart.schema import STAMPED_PATHS, TYPE_FAMILIES, snake_name_col

log = logging.getLogger(__name__)

_OBJECT_MAP = "map<string,variant>"


class SchemaGateError(ValueError):
    """A batch failed a contract check; nothing was written for it."""


def nesting_depth(document) -> F.Column:
    """How deep objects and arrays are nested in a document; 1 for an object of plain values."""
    plain = F.regexp_replace(F.schema_of_variant(document), "`(?:[^`]|``)*+`", "")  # unusual names are quoted
    steps = F.transform(F.regexp_extract_all(plain, F.lit("[<>]"), F.lit(0)), lambda mark: F.when(mark == "<", 1).otherwise(-1))
    start = F.struct(F.lit(0).alias("open"), F.lit(0).alias("most"))
    return F.aggregate(steps, start, lambda at, step: F.struct(
        (at["open"] + step).alias("open"), F.greatest(at["most"], at["open"] + step).alias("most")), lambda at: at["most"])


def document_paths(docs: DataFrame, keep: list[str]) -> DataFrame:
    """Every dotted key path of each document, with arrays and scalars as leaves.

    An object-valued key yields its children's paths, or itself when the
    object is empty. ``_id`` is a single path whatever its form. The levels
    are a chain of ``explode_outer`` over object members, so each document
    is parsed once and the plan has no unions. There are as many levels as the
    deepest document has, so none is cut short, however many objects stand side
    by side. A document without keys gives one null path, so that its batch is
    not lost. Documents are read twice; pass stored ones.
    """
    max_depth = docs.agg(F.max(nesting_depth(F.col("document")))).first()[0] or 1
    keys = [f"_k{i}" for i in range(1, max_depth + 1)]
    df = docs.select(*keep, F.explode_outer(J.as_object_map(F.col("document"))).alias(keys[0], "_v"))
    for i in range(1, max_depth + 1):
        members = J.as_object_map(F.col("_v"))
        # only a chain that is still descending opens its value; the top-level _id is a leaf
        opens = members.isNotNull() & (F.size(members) > 0) & F.col(keys[i - 1]).isNotNull()
        if i == 1:
            opens = opens & (F.col(keys[0]) != "_id")
        df = df.withColumn("_m", F.when(opens, members))
        if i == max_depth:
            break
        df = df.select(*keep, *keys[:i], F.explode_outer("_m").alias(keys[i], "_v"))
    path = F.when(F.col(keys[0]).isNotNull(), F.concat_ws(".", *[F.col(k) for k in keys]))
    return df.select(*keep, path.alias("path"))


def path_census(valid_docs: DataFrame) -> DataFrame:
    """Valid documents holding each path, per batch; a null path counts documents without keys."""
    # a document whose keys hold dots may spell one path in two ways; only such documents are told apart
    dotted = F.when(F.contains(F.schema_of_variant("document"), F.lit(".")), F.col("line_id")).alias("dotted_line")
    paths = document_paths(valid_docs.select("batch_date", dotted, "document"), ["batch_date", "dotted_line"])
    return (paths.groupBy("batch_date", F.col("path").alias("column_path"), "dotted_line").count()
            .groupBy("batch_date", "column_path")
            .agg(F.sum(F.when(F.col("dotted_line").isNull(), F.col("count")).otherwise(1)).alias("n_documents")))


def _required_paths(contract: list) -> list[str]:
    return [r["column_path"] for r in contract
            if not r["optional"] and r["column_path"] not in STAMPED_PATHS]


def _per_batch(census: DataFrame, contract: list) -> DataFrame:
    """One aggregate over the census: required paths seen and new paths, per batch.

    The set collected per batch holds only contract paths, so its size is
    bounded by the contract, not by the data.
    """
    required = _required_paths(contract)
    known = [r["column_path"] for r in contract] + ["_id"]
    path = F.col("column_path")
    seen = F.collect_set(F.when(path.isin(required), path)) if required else F.array().cast("array<string>")
    req = F.array(*[F.lit(p) for p in required]) if required else F.array().cast("array<string>")
    return (census.groupBy("batch_date")
            .agg(seen.alias("seen"), F.count_if(~path.isin(known)).alias("n_new"))
            .select("batch_date", F.array_except(req, F.col("seen")).alias("missing"), "n_new"))


def drift_missing_columns(census: DataFrame, contract: list) -> DataFrame:
    """Contract paths that no valid document of a batch holds.

    The required paths are a contract-sized literal; per batch the observed
    ones are removed with ``array_except``, so no batch x path product is
    ever formed beyond the result itself.
    """
    return _per_batch(census, contract).select("batch_date", F.explode("missing").alias("column_path"))


def drift_new_columns(census: DataFrame, contract: list) -> DataFrame:
    known = [r["column_path"] for r in contract] + ["_id"]
    return census.where(~F.col("column_path").isin(known))


def schema_gate(census: DataFrame, contract: list, fail_on_new: bool = False) -> DataFrame:
    """Per batch: missing and new path counts and whether the batch may load."""
    out = _per_batch(census, contract).select(
        "batch_date", F.size("missing").cast("bigint").alias("n_missing"), F.col("n_new").cast("bigint"))
    passed = F.col("n_missing") == 0
    if fail_on_new:
        passed = passed & (F.col("n_new") == 0)
    return out.withColumn("passed", passed)


def enforce_gate(gate_rows: list, missing_rows: list = (), new_rows: list = ()) -> None:
    """Log the drift report and raise when any batch failed."""
    for r in missing_rows:
        log.warning("batch %s is missing contract path %s", r["batch_date"], r["column_path"])
    for r in new_rows:
        log.warning("batch %s has new path %s in %s documents", r["batch_date"], r["column_path"], r["n_documents"])
    failed = [str(r["batch_date"]) for r in gate_rows if not r["passed"]]
    if failed:
        raise SchemaGateError(f"schema drift in batch(es) {', '.join(failed)}; nothing was loaded")


def _schema_frame(spark: SparkSession, df: DataFrame) -> DataFrame:
    return spark.createDataFrame([(f.name, f.dataType.simpleString()) for f in df.schema.fields],
                                 "column_name string, actual_type string")


def expect_columns_exist(spark: SparkSession, staging: DataFrame, expected_columns: DataFrame) -> DataFrame:
    """Every required contract column, and whether staging has it (by snake-case name)."""
    required = expected_columns.where(F.col("must_exist")).select(
        "column_path", snake_name_col(F.col("column_path")).alias("column_name"))
    have = _schema_frame(spark, staging).select("column_name", F.lit(True).alias("present"))
    return (required.join(have, "column_name", "left")
            .select("column_path", F.coalesce("present", F.lit(False)).alias("exists")))


def expect_column_types(spark: SparkSession, staging: DataFrame, expected_columns: DataFrame) -> DataFrame:
    """Every typed contract column with its staging type and whether the family matches."""
    tested = expected_columns.where(F.col("type_test").isNotNull()).select(
        "column_path", "type_test", snake_name_col(F.col("column_path")).alias("column_name"))
    have = _schema_frame(spark, staging)
    t = F.col("actual_type")
    ok = F.lit(False)
    for family, names in TYPE_FAMILIES.items():
        ok = F.when(F.col("type_test") == family, t.isin(*names)).otherwise(ok)
    ok = F.when(F.col("type_test") == "numeric", t.startswith("decimal")).otherwise(ok)
    return (tested.join(have, "column_name", "left")
            .select("column_path", "type_test", "actual_type",
                    F.coalesce(ok, F.lit(False)).alias("ok")))


def enforce_checks(exist_rows: list, type_rows: list) -> None:
    missing = [r["column_path"] for r in exist_rows if not r["exists"]]
    wrong = [f'{r["column_path"]} ({r["actual_type"]})' for r in type_rows if not r["ok"]]
    if missing or wrong:
        raise SchemaGateError(f"staging checks failed: missing {missing}, wrong type {wrong}")


# Reference SQL (DuckDB dialect, tables as views under their names).

_CENSUS_SQL = """
  WITH RECURSIVE docs AS (
      SELECT line_id, batch_date, CAST(body AS JSON) AS j FROM doc_exports
      WHERE starts_with(body, '{') AND COALESCE(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false)),
    walk(line_id, batch_date, path, j) AS (
      SELECT d.line_id, d.batch_date, t.k, json_extract(d.j, '$."' || t.k || '"')
      FROM docs d, unnest(json_keys(d.j)) AS t(k)
      UNION ALL
      SELECT w.line_id, w.batch_date, w.path || '.' || t.k, json_extract(w.j, '$."' || t.k || '"')
      FROM walk w, unnest(json_keys(w.j)) AS t(k)
      WHERE w.path <> '_id' AND json_type(w.j) = 'OBJECT')
  SELECT batch_date, path AS column_path, CAST(COUNT(DISTINCT line_id) AS BIGINT) AS n_documents
  FROM walk
  WHERE path = '_id' OR json_type(j) <> 'OBJECT' OR len(json_keys(j)) = 0
  GROUP BY 1, 2
"""

PATH_CENSUS_SQL = _CENSUS_SQL

_MISSING_SQL = f"""
  WITH census AS ({_CENSUS_SQL}),
       b AS (SELECT DISTINCT batch_date FROM census),
       req AS (SELECT column_path FROM expected_columns
               WHERE NOT optional AND column_path NOT IN ('_id', 'date_extracted'))
  SELECT b.batch_date, req.column_path FROM b CROSS JOIN req
  WHERE NOT EXISTS (SELECT 1 FROM census c WHERE c.batch_date = b.batch_date AND c.column_path = req.column_path)
"""

DRIFT_MISSING_COLUMNS_SQL = _MISSING_SQL

_NEW_SQL = f"""
  WITH census AS ({_CENSUS_SQL})
  SELECT batch_date, column_path, n_documents FROM census
  WHERE column_path <> '_id' AND column_path NOT IN (SELECT column_path FROM expected_columns)
"""

DRIFT_NEW_COLUMNS_SQL = _NEW_SQL

SCHEMA_GATE_SQL = f"""
WITH census AS ({_CENSUS_SQL}),
     m AS (SELECT batch_date, COUNT(*) AS n FROM ({_MISSING_SQL}) GROUP BY 1),
     n AS (SELECT batch_date, COUNT(*) AS n FROM ({_NEW_SQL}) GROUP BY 1)
SELECT b.batch_date, CAST(COALESCE(m.n, 0) AS BIGINT) AS n_missing, CAST(COALESCE(n.n, 0) AS BIGINT) AS n_new,
       COALESCE(m.n, 0) = 0 AS passed
FROM (SELECT DISTINCT batch_date FROM census) b LEFT JOIN m USING (batch_date) LEFT JOIN n USING (batch_date)
"""

_SNAKE_SQL = "lower(regexp_replace(replace(column_path, '.', '_'), '([A-Z])', '_\\1', 'g'))"

_STAGING_TYPES_SQL = """
  SELECT column_name,
         CASE data_type WHEN 'INTEGER' THEN 'int' WHEN 'BIGINT' THEN 'bigint' WHEN 'SMALLINT' THEN 'smallint'
                        WHEN 'TINYINT' THEN 'tinyint' WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean'
                        WHEN 'DATE' THEN 'date' WHEN 'DOUBLE' THEN 'double' WHEN 'FLOAT' THEN 'float'
                        WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(data_type) END AS actual_type
  FROM information_schema.columns WHERE table_name = 'staging_rows'
"""

EXPECT_COLUMNS_EXIST_SQL = f"""
SELECT e.column_path, s.column_name IS NOT NULL AS "exists"
FROM expected_columns e LEFT JOIN ({_STAGING_TYPES_SQL}) s ON s.column_name = {_SNAKE_SQL.replace('column_path', 'e.column_path')}
WHERE e.must_exist
"""

EXPECT_COLUMN_TYPES_SQL = f"""
SELECT e.column_path, e.type_test, s.actual_type,
       COALESCE(CASE e.type_test
         WHEN 'integer' THEN s.actual_type IN ('tinyint', 'smallint', 'int', 'bigint')
         WHEN 'numeric' THEN starts_with(s.actual_type, 'decimal')
         WHEN 'boolean' THEN s.actual_type = 'boolean'
         WHEN 'date' THEN s.actual_type = 'date' END, false) AS ok
FROM expected_columns e LEFT JOIN ({_STAGING_TYPES_SQL}) s ON s.column_name = {_SNAKE_SQL.replace('column_path', 'e.column_path')}
WHERE e.type_test IS NOT NULL
"""
