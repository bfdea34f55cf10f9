"""CSV extracts with a header line and a bare NULL token.

Spark's CSV writer prints a null and the text "NULL" the same way, so the
lines are rendered with column expressions instead: text fields are always
quoted (doubling inner quotes), a null is the bare token NULL, dates are
yyyy-mm-dd and decimals plain. The rendered line is written through the CSV
writer with quoting switched off and the header line as the column name.
Reading splits files into records and records into fields with regular
expressions; a quoted field is text even when it reads NULL, and may hold line
breaks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

NULL_TOKEN = "NULL"
# possessive runs: a field of any length is matched without recursion
_FIELD = r'(?:^|,)("[^"]*+(?:""[^"]*+)*+"|[^,]*+)'
_RECORD = r'((?:[^"\n]++|"[^"]*+")++)'
_FILE_ROWS = 100_000  # a file is read as one text, so that line breaks inside quotes don't end a record


def _render(field, dtype) -> F.Column:
    c = F.col(f"`{field}`")
    if isinstance(dtype, StringType):
        text = F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"'))
    else:
        text = c.cast("string")
    return F.coalesce(text, F.lit(NULL_TOKEN))


def write_csv_extract(df: DataFrame, path: str) -> None:
    header = ",".join(df.columns)
    line = F.concat_ws(",", *[_render(f.name, f.dataType) for f in df.schema.fields]).alias(header)
    (df.select(line).write.mode("errorifexists")
     .option("header", True).option("quote", "").option("escape", "")
     .option("sep", "\u0001").option("maxRecordsPerFile", _FILE_ROWS).csv(path))


def read_csv_extract(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    header = ",".join(schema.fieldNames())
    lines = (spark.read.text(path, wholetext=True)
             .select(F.explode(F.regexp_extract_all("value", F.lit(_RECORD), F.lit(1))).alias("value"))
             .where(F.col("value") != header))
    fields = F.regexp_extract_all(F.col("value"), F.lit(_FIELD), F.lit(1))
    cols = []
    for i, f in enumerate(schema.fields):
        raw = F.col("fields")[i]
        inner = F.expr(f"substring(fields[{i}], 2, length(fields[{i}]) - 2)")
        value = (F.when(raw.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"')))
                 .when(raw != NULL_TOKEN, raw))
        cols.append(value.cast(f.dataType).alias(f.name))
    return lines.select(fields.alias("fields")).select(*cols)
