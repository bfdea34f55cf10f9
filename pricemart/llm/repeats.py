"""Remove text that occurs more than once, byte for byte, anywhere in a corpus.

Every string of LENGTH bytes that starts at two places is found by counting
hashes; no suffixes are sorted. Positions first fall into buckets by the hash of
the GRAM bytes that follow; only positions that winnowing chooses are entered,
and any repeated string holds such a position at the same offset. In a bucket
with several members, those with equal surroundings are repeated as a whole, and
for the others the strings that contain the position are hashed and counted in
turn. Buckets are counted by key,
so a passage shared by a third of the corpus needs no task of its own.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricemart.llm.hashing import Slices, mix, winnow_runs
from pricemart.llm.storage import is_member, membership, stored

LENGTH = 200
GRAM = LENGTH // 2


def anchors(data: bytes, length: int = LENGTH):
    """Hashed slices, and for each chosen position: itself, its first string, the string after its last, its hash."""
    gram = length // 2
    if len(data) < length:
        return None
    slices = Slices(data)
    hashes = slices.grams(gram)
    at, first = winnow_runs(hashes, length - gram + 1)
    return slices, at, first, np.append(first[1:], len(data) - length + 1), hashes[at]


def merged(packed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs that ranges cover together; a range is one number, its start above its end."""
    packed = np.sort(packed)
    starts, ends = packed >> 32, np.maximum.accumulate(packed & 0xFFFFFFFF)
    first = np.concatenate([[True], starts[1:] > ends[:-1]])
    return starts[first], ends[np.append(first[1:], True)]


def _each(batches, names: list[str], emit):
    """Run ``emit(line, data)`` for every text and join its arrays into batches."""
    for batch in batches:
        rows, held = [], 0
        for line, text in zip(batch.column("line").to_pylist(), batch.column("text").to_pylist()):
            found = emit(line, (text or "").encode("utf-8", "surrogatepass"))
            if found is not None and len(found[0]):
                rows.append(found)
                held += len(found[0])
            if held > 200_000:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*rows)], names)
                rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*rows)], names)


def repeated_ranges(lines: DataFrame, length: int = LENGTH) -> DataFrame:
    """``line``, ``start`` and ``end`` of byte ranges that are covered by repeated strings.

    ``lines`` has ``line`` and ``text``. Ranges may overlap.
    """
    gram = length // 2

    def buckets(batches):
        for batch in _each(batches, ["bucket"], lambda line, data: (found := anchors(data, length)) and (found[4],)):
            keys, n = np.unique(batch.column("bucket").to_numpy(), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(n.astype(np.int64))], ["bucket", "n"])

    crowded = (lines.mapInArrow(buckets, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).where("n > 1"))
    shared = membership(crowded, F.col("bucket"))

    def surroundings(batches):
        def emit(line, data):
            found = anchors(data, length)
            if found is None:
                return None
            slices, at, _, _, hashes = found
            take = is_member(shared, hashes)
            at, hashes = at[take], hashes[take]
            start, end = np.maximum(at - (length - gram), 0), np.minimum(at + length, len(data))
            around = mix(slices.hashes(start, end) + (at - start).astype(np.uint64))
            return (hashes.view(np.int64), around.view(np.int64), np.full(len(at), line), start, end)

        return _each(batches, ["bucket", "around", "line", "start", "end"], emit)

    members = stored(lines.mapInArrow(surroundings, "bucket long, around long, line long, start long, end long"), "repeats")
    kinds = stored(members.groupBy("bucket", "around").agg(F.count("*").alias("n"), F.min(F.col("line").bitwiseXOR(F.col("start"))).alias("place")), "repeats")
    whole = members.join(kinds.where("n > 1").select("bucket", "around"), ["bucket", "around"]).select("line", "start", "end")
    mixed = kinds.groupBy("bucket").agg(F.count("*").alias("kinds")).where("kinds > 1").select("bucket")
    open_ = membership(kinds.join(mixed, "bucket"), F.col("place"))

    def strings(batches):
        def emit(line, data):
            found = anchors(data, length)
            if found is None:
                return None
            slices, at, first, after, hashes = found
            take = is_member(shared, hashes) & is_member(open_, line ^ np.maximum(at - (length - gram), 0))
            if not take.any():
                return None
            starts = np.concatenate([np.arange(a, b) for a, b in zip(first[take], after[take])])
            return slices.hashes(starts, starts + length).view(np.int64), np.full(len(starts), line), starts

        return _each(batches, ["string", "line", "start"], emit)

    same = Window.partitionBy("string")
    partly = (lines.mapInArrow(strings, "string long, line long, start long").withColumn("n", F.count("*").over(same))
              .where("n > 1").select("line", "start", (F.col("start") + length).alias("end")))
    return whole.unionByName(partly)


def strip(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Remove all repeated strings of ``length`` bytes, at every place where they occur.

    Returns all columns, with ``text`` holding what is left, and ``n_bytes``,
    ``n_removed``, ``n_spans`` and ``kept_sha256`` (of the bytes left). Where a
    cut falls inside a character, ``text`` leaves out the character's rest. A
    null text stays null and counts as empty. Strings are compared by 64-bit
    hashes. Repeated rows repeat each other's text. Columns that already have the
    new names are replaced.
    """
    line = F.xxhash64("doc_id", "text").alias("line")  # names a row; equal rows have equal repeats
    lines = docs.select(line, "text")
    packed = F.shiftleft("start", 32).bitwiseOR(F.col("end"))

    def merge(batches):
        for batch in batches:
            runs = [merged(x.values.to_numpy()) for x in batch.column("packed")]
            yield pa.RecordBatch.from_arrays([batch.column("line"), *(pa.array([r[i] for r in runs], pa.list_(pa.int64())) for i in (0, 1))],
                                             ["line", "starts", "ends"])

    ranges = stored(repeated_ranges(lines, length).groupBy("line").agg(F.collect_list(packed).alias("packed"))  # at most a few for each byte
                    .mapInArrow(merge, "line long, starts array<long>, ends array<long>"), "repeats")
    cut_lines = membership(ranges, F.col("line"))

    @F.pandas_udf("boolean")
    def may_have_ranges(line: pd.Series) -> pd.Series:
        return pd.Series(is_member(cut_lines, line.to_numpy()))

    new = ["n_bytes", "n_removed", "n_spans", "kept_sha256"]
    docs = docs.drop(*new)
    rest = [c for c in docs.columns if c != "text"]
    own = docs.select(F.struct(*rest).alias("row"), "text", line)
    touched = own.where(may_have_ranges("line")).join(ranges, "line", "left").drop("line")
    clean = own.where(~may_have_ranges("line")).drop("line").withColumns({c: F.lit(None).cast("array<long>") for c in ("starts", "ends")})
    schema = f"row {own.schema['row'].dataType.simpleString()}, text string, n_bytes long, n_removed long, n_spans long, kept_sha256 string"

    def cut(batches):
        for batch in batches:
            out = []
            for text, starts, ends in zip(batch.column("text").to_pylist(), batch.column("starts"), batch.column("ends")):
                data = (text or "").encode("utf-8", "surrogatepass")
                if not starts.is_valid:
                    out.append((text, len(data), 0, 0, hashlib.sha256(data).hexdigest()))
                    continue
                depth = np.zeros(len(data) + 1, np.int64)
                np.add.at(depth, starts.values.to_numpy(), 1)
                np.add.at(depth, ends.values.to_numpy(), -1)
                gone = np.cumsum(depth)[:-1] > 0
                kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
                spans = int(gone[0]) + int(np.count_nonzero(gone[1:] & ~gone[:-1]))
                out.append((kept.decode("utf-8", "ignore"), len(data), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest()))
            text, n, removed, spans, digest = zip(*out) if out else ((),) * 5
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(text, pa.string()), pa.array(n, pa.int64()), pa.array(removed, pa.int64()),
                                              pa.array(spans, pa.int64()), pa.array(digest, pa.string())],
                                             ["row", "text", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    done = touched.mapInArrow(cut, schema).unionByName(clean.mapInArrow(cut, schema))
    return done.select(*[F.col("row")[c].alias(c) if c != "text" else F.col("text") for c in docs.columns],
                       *new)


def strip_documents(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of all documents without strings of 200 bytes that occur twice."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return strip(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")
