"""The staging column contract and name helpers.

Documents are nested JSON; staging is flat. A document path such as
``pricing.unit.ofMeasureType`` becomes the staging column
``pricing_unit_of_measure_type``: each dot becomes ``_`` and each capital
letter becomes ``_`` plus its lower case.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Spark types for the contract's declared type names.
DECLARED_SPARK_TYPES = {
    "int": "int",
    "numeric": "decimal(18,4)",
    "boolean": "boolean",
    "date": "date",
}

# Spark simple type names accepted by each type test family.
TYPE_FAMILIES = {
    "integer": ("tinyint", "smallint", "int", "bigint"),
    "boolean": ("boolean",),
    "date": ("date",),
}

# Paths whose values are arrays and are stored in staging as JSON text.
ARRAY_PATHS = ("imageUris", "locations", "onlineHeirs", "restrictions.delivery")

# Paths the pipeline sets itself, so they count as present in every batch.
STAMPED_PATHS = ("_id", "date_extracted")


def snake_name(path: str) -> str:
    return re.sub(r"[A-Z]", lambda m: "_" + m.group(0).lower(), path.replace(".", "_"))


def snake_name_col(path: Column) -> Column:
    """``snake_name`` as a column expression, for contract tables."""
    underscored = F.regexp_replace(F.regexp_replace(path, r"\.", "_"), "([A-Z])", "_$1")
    return F.lower(underscored)


def quoted(name: str) -> str:
    return f"`{name}`"


def contract_rows(expected_columns: DataFrame) -> list:
    """The column contract on the driver, ordered by position: one row per staging column."""
    return expected_columns.orderBy("position").collect()
