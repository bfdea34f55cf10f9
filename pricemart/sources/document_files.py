"""Read files of JSON documents however they are laid out.

A file may hold one document, several in a row, one per line, or one array, with
any indentation. Files are read as lines, so a large one is split between tasks.
Each part of a file is cut where a document could end, which is where braces
close below all earlier ones of the part. Totals over the parts then tell which
cuts are ends. Most documents come out of one part whole and stay where they were
cut; only those that run over a border are put together from pieces.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricemart.sources.store import written

_MARK = re.compile(r'"(?:[^"\\]|\\.)*"|[{}]')  # texts are passed over whole; they never hold a line break
_LONGEST = 1_000_000  # characters that may wait for the end of a document

_PIECE = pa.schema([("piece", pa.int64()), ("text", pa.string()), ("opened", pa.int64()), ("closes", pa.bool_()),
                    ("level", pa.int64()), ("nth", pa.int64()), ("whole", pa.bool_())])


class Cutter:
    """Cuts the lines of one part of a file into pieces.

    A piece has the braces that it opens beyond those it closes, the lowest depth
    closed so far (``level``, from the part's start) and how many pieces have
    closed there (``nth``). It is ``whole`` if it lies between two such closings.
    """

    def __init__(self, at_start: bool):
        self.depth = self.before = self.level = self.nth = self.count = self.waiting = 0
        self.after_end = at_start
        self.texts: list[str] = []

    def _piece(self, closes: bool, whole: bool) -> tuple:
        out = (self.count, "".join(self.texts), self.depth - self.before, closes, self.level, self.nth, whole)
        self.count, self.before, self.waiting, self.texts = self.count + 1, self.depth, 0, []
        return out

    def cut(self, line: str) -> Iterator[tuple]:
        start = 0
        for mark in _MARK.finditer(line):
            if mark[0] == "{":
                self.depth += 1
            elif mark[0] == "}":
                self.depth -= 1
                if self.depth <= self.level:
                    same = self.depth == self.level
                    self.level, self.nth = self.depth, self.nth + 1 if same else 1
                    self.texts.append(line[start:mark.end()])
                    yield self._piece(True, same and self.after_end)
                    start, self.after_end = mark.end(), True
        if line[start:].strip():
            self.texts.append(line[start:] + "\n")
            self.waiting += len(line) - start
            if self.waiting > _LONGEST:
                yield from self.rest()

    def rest(self) -> Iterator[tuple]:
        if self.texts:
            self.after_end = False
            yield self._piece(False, False)


def _cut_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pieces of all lines, which come part by part; the other columns are those of the part."""
    def table(part: pa.RecordBatch, pieces: list[tuple]) -> pa.RecordBatch:
        own = part.take(pa.array([0] * len(pieces), pa.int64()))
        columns = [pa.array(values, f.type) for values, f in zip(zip(*pieces), _PIECE)]
        return pa.RecordBatch.from_arrays([*own.columns, *columns], [*own.schema.names, *_PIECE.names])

    now = part = cutter = None
    for batch in batches:
        lines, about = batch.column("value").to_pylist(), batch.drop_columns(["value"])
        pieces: list[tuple] = []
        for i, (line, *key) in enumerate(zip(lines, batch.column("path").to_pylist(), batch.column("part").to_pylist())):
            if key != now:
                if cutter is not None:
                    pieces += cutter.rest()
                if pieces:
                    yield table(part, pieces)
                now, part, cutter, pieces = key, about.slice(i, 1), Cutter(key[1] == 0), []
            pieces += cutter.cut(line)
        if pieces:
            yield table(part, pieces)
    if cutter is not None and (pieces := list(cutter.rest())):
        yield table(part, pieces)


def _before(parts: DataFrame, total: str, name: str) -> DataFrame:
    """Adds the sum of ``total`` over the earlier parts of a file."""
    earlier = Window.partitionBy("path").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return parts.withColumn(name, F.coalesce(F.sum(total).over(earlier), F.lit(0)))


def read_documents(spark: SparkSession, folder: str, work: str) -> DataFrame:
    """``path``, ``doc_no`` (from 1 in each file) and ``body`` of all documents in the files of a folder.

    ``work`` is a new folder for the cut lines. Bodies are raw text, so a document
    that is no valid JSON stays to be reported; one whose braces do not match
    takes the rest of its file along. Columns of a partitioned folder are kept.
    """
    lines = spark.read.text(folder)
    extra = [c for c in lines.columns if c != "value"]
    lines = lines.select(*extra, F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("part"), "value")
    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in lines.drop("value").schema)
    pieces = "piece long, text string, opened long, closes boolean, level long, nth long, whole boolean"
    cut = written(lines.mapInArrow(_cut_parts, f"{kept}, {pieces}"), f"{work}/pieces")

    # one row for each part of a file: how deep it starts, and how many documents end before it
    opened = cut.groupBy("path", "part").agg(F.sum("opened").alias("opened"))
    depths = _before(opened, "opened", "depth").select("path", "part", "depth")
    at_end = F.col("closes") & (F.col("level") + F.col("depth") == 0)
    ends = (cut.select("path", "part", "closes", "level").join(depths, ["path", "part"])
            .groupBy("path", "part", "depth").agg(F.count_if(at_end).alias("ends")))
    parts = written(_before(ends, "ends", "ended"), f"{work}/parts")  # its true size shows that it can go to the texts

    over = F.col("level") + F.col("depth")  # above 0, no document has ended in this part yet
    earlier = F.when(over == 0, F.col("nth") - F.col("closes").cast("int")).when(over < 0, F.col("ends")).otherwise(0)
    placed = cut.join(parts, ["path", "part"]).withColumn("doc_no", (F.col("ended") + earlier + 1).cast("int"))
    alone = F.col("whole") & (over == 0)
    pieces_in_order = F.array_sort(F.collect_list(F.struct("part", "piece", "text")))
    joined = (placed.where(~alone).groupBy(*extra, "path", "doc_no").agg(pieces_in_order.alias("pieces"))
              .select(*extra, "path", "doc_no", F.array_join("pieces.text", "").alias("text")))
    body = F.regexp_replace("text", r"^[\s,\[]+", "")
    return (placed.where(alone).select(*extra, "path", "doc_no", "text").unionByName(joined)
            .select(*extra, "path", "doc_no", body.alias("body")).where(F.startswith("body", F.lit("{"))))
