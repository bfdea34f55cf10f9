"""Exported document lines (JSON lines, one landed document per line).

Each line is parsed once into a VARIANT. A line counts only when it is
exactly one JSON object followed by nothing but white space; blank,
truncated and junk-tailed lines are kept as invalid rows so that nothing
disappears unreported.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricemart.functions import json as J


def scan_exports(exports: DataFrame) -> DataFrame:
    """Adds ``document``, ``valid``, ``doc_id``, ``product_id`` and ``date_text``."""
    parsed = exports.withColumn("document", J.single_object(F.col("body")))
    return _with_fields(parsed.withColumn("valid", F.col("document").isNotNull()))


def valid_documents(exports: DataFrame) -> DataFrame:
    """The valid lines of ``scan_exports``, without ``valid``.

    Invalid lines fall out of a generator, because a filter on the parsed
    document would make Spark parse each line once more.
    """
    parsed = F.filter(F.array(J.single_object(F.col("body"))), lambda d: d.isNotNull())
    return _with_fields(exports.select("*", F.explode(parsed).alias("document")))


def _with_fields(parsed: DataFrame) -> DataFrame:
    raw_id = J.get(F.col("document"), "_id")
    oid = J.as_string(J.get(F.col("document"), "_id.$oid"))
    # a string _id is the id itself; an object _id holds it under $oid
    doc_id = F.coalesce(J.as_string(raw_id), oid)
    return (parsed.withColumn("doc_id", doc_id)
            .withColumn("product_id", J.as_int(J.get(F.col("document"), "id")))
            .withColumn("date_text", J.as_string(J.get(F.col("document"), "date_extracted"))))


def export_document_scan(exports: DataFrame) -> DataFrame:
    return scan_exports(exports).select("line_id", "batch_date", "valid", "doc_id", "product_id", "date_text")


def export_duplicate_documents(exports: DataFrame) -> DataFrame:
    valid = scan_exports(exports).where(F.col("valid") & F.col("doc_id").isNotNull())
    return (valid.groupBy("doc_id")
            .agg(F.count(F.lit(1)).alias("n_lines"),
                 F.countDistinct("batch_date").alias("n_batches"),
                 (F.min("body") == F.max("body")).alias("identical"))
            .where(F.col("n_lines") >= 2))


# Reference SQL (DuckDB dialect, tables as views under their names).

_SCAN_SQL = """
  SELECT *,
    CASE WHEN v THEN CASE json_type(body, '$._id')
        WHEN 'OBJECT' THEN CASE WHEN json_type(body, '$._id."$oid"') = 'VARCHAR'
                                THEN json_extract_string(body, '$._id."$oid"') END
        WHEN 'VARCHAR' THEN json_extract_string(body, '$._id') END END AS doc_id,
    CASE WHEN v THEN CASE json_type(body, '$.id')
        WHEN 'BIGINT' THEN TRY_CAST(json_extract_string(body, '$.id') AS INTEGER)
        WHEN 'UBIGINT' THEN TRY_CAST(json_extract_string(body, '$.id') AS INTEGER)
        WHEN 'VARCHAR' THEN CASE WHEN regexp_full_match(json_extract_string(body, '$.id'), '-?[0-9]+')
                                 THEN TRY_CAST(json_extract_string(body, '$.id') AS INTEGER) END END END AS product_id,
    CASE WHEN v AND json_type(body, '$.date_extracted') = 'VARCHAR'
         THEN json_extract_string(body, '$.date_extracted') END AS date_text
  FROM (SELECT *, starts_with(body, '{') AND COALESCE(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END,
                                                      false) AS v
        FROM doc_exports)
"""

EXPORT_DOCUMENT_SCAN_SQL = f"""
SELECT line_id, batch_date, v AS valid, doc_id, product_id, date_text FROM ({_SCAN_SQL})
"""

EXPORT_DUPLICATE_DOCUMENTS_SQL = f"""
SELECT doc_id, CAST(COUNT(*) AS BIGINT) AS n_lines, CAST(COUNT(DISTINCT batch_date) AS BIGINT) AS n_batches,
       MIN(body) = MAX(body) AS identical
FROM ({_SCAN_SQL}) WHERE v AND doc_id IS NOT NULL GROUP BY doc_id HAVING COUNT(*) >= 2
"""


def read_export_lines(spark, path: str, batch_date=None) -> DataFrame:
    """Exported JSON-lines files as ``(line_id, batch_date, source_file, body)`` rows.

    Each line stays raw text so that invalid lines are kept and reported by
    ``scan_exports``. Line ids are unique within one read.
    """
    lines = spark.read.text(path).select(
        F.col("value").alias("body"), F.col("_metadata.file_path").alias("source_file"))
    return lines.select(F.monotonically_increasing_id().alias("line_id"),
                        F.lit(batch_date).cast("date").alias("batch_date"), "source_file", "body")
