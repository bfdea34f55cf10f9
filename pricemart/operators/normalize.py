"""From parsed documents to typed, flat staging rows.

``flatten_documents`` reads every contract path of a document as text:
strings as themselves, numbers and booleans as their JSON text, arrays and
objects as JSON text. A path absent from a document -- or from the whole
batch -- is a typed null, never an empty string or the text ``nan``.
``cast_declared_types`` then applies the declared types strictly: text in a
numeric column fails the load instead of turning into null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricemart.functions import json as J
from pricemart.schema import ARRAY_PATHS, DECLARED_SPARK_TYPES, quoted, snake_name

_DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def flatten_documents(docs: DataFrame, paths: list[str], keep: list[str] | None = None,
                      overrides: dict | None = None) -> DataFrame:
    """One text column per dotted path, named by the path itself.

    All paths are read in a single pass over each document.
    """
    overrides = overrides or {}
    wanted = [p for p in paths if p not in overrides]
    flat = F.try_variant_get(F.col("document"), "$", J.struct_type_of_paths(wanted)) if wanted else None
    cols = [F.col(k) for k in (keep or [])]
    cols += [(overrides[p] if p in overrides else J.field(F.col("_flat"), p)).alias(p) for p in paths]
    staged = docs.select("*", flat.alias("_flat")) if flat is not None else docs
    return staged.select(*cols)


def serialize_nested(docs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The array-valued fields rendered as JSON text (null stays null)."""
    flat = F.try_variant_get(F.col("document"), "$", J.struct_type_of_paths(list(ARRAY_PATHS)))
    cols = [F.col(k) for k in (keep or [])]
    cols += [J.field(F.col("_flat"), p).alias(snake_name(p)) for p in ARRAY_PATHS]
    return docs.select("*", flat.alias("_flat")).select(*cols)


def violates(text: Column, json_text: Column, declared: str) -> Column:
    """True when a present, non-null value cannot load into the declared type.

    ``text`` is the value as read by ``flatten_documents``; ``json_text`` its
    JSON rendering, needed only where quoting matters (booleans).
    """
    if declared == "int":
        ok = text.rlike(r"^-?[0-9]+\z") & text.try_cast("int").isNotNull()
    elif declared == "numeric":
        ok = text.rlike(_DECIMAL_TEXT)
    elif declared == "boolean":
        ok = json_text.isin("true", "false")
    elif declared == "date":
        ok = text.rlike(_DATE_TEXT) & F.try_to_date(text, "yyyy-MM-dd").isNotNull()
    else:
        raise ValueError(f"unknown declared type {declared!r}")
    return text.isNotNull() & ~ok


def declared_type_violations(docs: DataFrame, declared: list[tuple[str, str]],
                             keep: list[str]) -> DataFrame:
    """One row per (document, declared path) whose value cannot be loaded.

    The declared paths (a contract-sized list) are read in one pass and
    unpivoted into an array of (path, bad) structs per document; the JSON
    text of a value is rendered only for violations.
    """
    doc = F.col("document")
    flat = F.col("_flat")
    checks = []
    for path, dtype in declared:
        text = J.field(flat, path)
        json_text = F.to_json(J.get(doc, path)) if dtype == "boolean" else None
        bad = violates(text, json_text, dtype)
        checks.append(F.struct(F.lit(path).alias("column_path"),
                               F.when(bad, F.to_json(J.get(doc, path))).alias("raw_value"),
                               bad.alias("bad")))
    staged = docs.select("*", F.try_variant_get(doc, "$", J.struct_type_of_paths([p for p, _ in declared])).alias("_flat"))
    exploded = staged.select(*keep, F.explode(F.filter(F.array(*checks), lambda c: c["bad"])).alias("c"))
    return exploded.select(*keep, "c.column_path", "c.raw_value")


def cast_declared_types(flat: DataFrame, contract: list, keep: list[str] | None = None) -> DataFrame:
    """Typed staging rows with snake-case names, in contract order.

    Declared columns use a strict cast: under ANSI mode an impossible value
    raises and the load stops. Other columns stay text.
    """
    cols = [F.col(k) for k in (keep or [])]
    for row in contract:
        src = F.col(quoted(row["column_path"]))
        dtype = row["declared_type"]
        if dtype == "int":
            # quoted integers load; fractions or words fail the cast
            typed = src.cast("int")
        elif dtype is not None:
            typed = src.cast(DECLARED_SPARK_TYPES[dtype])
        else:
            typed = src.cast("string")
        cols.append(typed.alias(snake_name(row["column_path"])))
    return flat.select(*cols)


def backfill_optional_columns(flat: DataFrame, contract: list) -> DataFrame:
    """Add every optional contract column missing from a flat frame as a typed null.

    A batch without any promotion has none of the promotion paths; they
    become nulls of the declared type, never empty strings.
    """
    present = set(flat.columns)
    missing = [r for r in contract if r["optional"] and r["column_path"] not in present]
    return flat.withColumns({
        r["column_path"]: F.lit(None).cast(DECLARED_SPARK_TYPES.get(r["declared_type"], "string"))
        for r in missing}) if missing else flat
