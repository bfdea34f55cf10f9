"""Adding columns that are computed in Arrow batches."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from pricemart.llm.storage import short_batches


PORTION = 1 << 20  # characters that an operator handles at once


def portions(texts: pa.Array):
    """Lists of consecutive texts of about ``PORTION`` characters in all; nulls become empty."""
    held, size = [], 0
    for text in texts:
        held.append(text.as_py() or "")
        size += len(held[-1])
        if size >= PORTION:
            yield held
            held, size = [], 0
    if held:
        yield held


def extend(df: DataFrame, read: Column, added: str, work) -> DataFrame:
    """All columns of a table and those that ``work`` makes from the column ``read``.

    ``work`` takes one Arrow array and returns one array for each column that
    the schema text ``added`` names. Columns of ``df`` with such a name are
    replaced; all others pass through, whatever they are called.
    """
    short_batches(df.sparkSession)
    new = StructType.fromDDL(added)
    taken = {name.lower() for name in new.names}
    kept = [F.col(f"`{c.replace('`', '``')}`") for c in df.columns if c.lower() not in taken]
    rows = df.select(F.struct(*kept, F.lit(True).alias("_")).alias("kept"), read.alias("read"))
    names = ["kept", *new.names]

    def run(batches):
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays([batch.column("kept"), *work(batch.column("read"))], names)

    schema = StructType([StructField("kept", rows.schema["kept"].dataType)] + new.fields)
    done = rows.mapInArrow(run, schema)
    return done.select(*[F.col("kept")[c].alias(c) for c in df.columns if c.lower() not in taken], *new.names)
