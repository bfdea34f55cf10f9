"""Tables that hold equal rows once, with their number."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COPIES = "n_copies"
_BLOCK = 10_000  # a row may stand for hundreds of millions, too many for one array


def with_copies(rows: DataFrame, name: str = COPIES) -> DataFrame:
    """Each different row once, with the number of times that it occurs."""
    return rows.groupBy(*rows.columns).agg(F.count("*").alias(name))


def unfolding_sql(source: str, columns: list[str]) -> str:
    """A query for each row of ``source`` as often as its ``n_copies`` says, without that column."""
    names = ", ".join(f"`{c}`" for c in columns if c != COPIES)
    return (f"SELECT {names} FROM (SELECT *, explode(sequence(0L, ({COPIES} - 1) div {_BLOCK})) AS block FROM {source}) "
            f"LATERAL VIEW explode(array_repeat(true, CAST(least({_BLOCK}, {COPIES} - block * {_BLOCK}) AS INT))) AS copy")


def unfolded(counted: DataFrame) -> DataFrame:
    return counted.sparkSession.sql(unfolding_sql("{counted}", counted.columns), counted=counted)
