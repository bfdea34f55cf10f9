"""Document fingerprints by winnowing.

Every run of ``gram`` characters is hashed, and of every ``window``
consecutive hashes the smallest is kept (the rightmost of equal ones). Two
texts that share ``window + gram - 1`` characters in a row therefore share a
fingerprint hash. Positions are kept, so a shared hash can be traced to its place.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from pricemart.llm.hashing import Slices, winnow
from pricemart.llm.storage import short_batches

GRAM = 12
WINDOW = 25


def fingerprint(text: str | None, gram: int = GRAM, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """32-bit hashes and their character positions; a shorter text is one gram, an empty one has none."""
    if not text:
        return np.zeros(0, np.uint32), np.zeros(0, np.int64)
    data = text.encode("utf-32-le", "surrogatepass")  # four bytes per character, so grams are runs of characters
    n = len(text)
    width = min(gram, n)
    starts = np.arange(n - width + 1) * 4
    hashes = Slices(data).hashes(starts, starts + 4 * width)
    at = winnow(hashes, window)
    return (hashes[at] >> np.uint64(32)).astype(np.uint32), at


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Shared share of two fingerprints' distinct hashes; 1 for two empty ones."""
    a, b = np.unique(a), np.unique(b)
    shared = len(np.intersect1d(a, b, assume_unique=True))
    union = len(a) + len(b) - shared
    return shared / union if union else 1.0


def add_fingerprints(df: DataFrame, texts: dict[str, str], compare: dict[str, tuple[str, str]],
                     gram: int = GRAM, window: int = WINDOW) -> DataFrame:
    """Replace text columns by fingerprints and compare them within each row.

    ``texts`` maps a text column to the name of its fingerprint, a string of
    eight hexadecimal digits per hash in order of position; ``<name>_positions``
    holds the positions. ``compare`` maps new columns to pairs of text columns
    whose likeness (0 to 1) they hold. Null texts count as empty. Other columns
    are kept, unless a new one has their name; a text column that is only compared is dropped.
    """
    short_batches(df.sparkSession)
    used = list(dict.fromkeys([*texts, *(c for pair in compare.values() for c in pair)]))
    new = [*texts.values(), *(f"{name}_positions" for name in texts.values()), *compare]
    kept = [c for c in df.columns if c not in used and c not in new]
    schema = T.StructType([df.schema[c] for c in kept])
    for name in texts.values():
        schema = schema.add(name, T.StringType()).add(f"{name}_positions", T.ArrayType(T.IntegerType()))
    for name in compare:
        schema = schema.add(name, T.DoubleType())

    def run(batches):
        for whole in batches:
            for at in range(0, whole.num_rows, 1000):
                batch = whole.slice(at, 1000)
                marks = {c: [fingerprint(x, gram, window) for x in batch.column(c).to_pylist()] for c in used}
                out = [batch.column(c) for c in kept]
                for c in texts:
                    out.append(pa.array([h.astype(">u4").tobytes().hex() for h, _ in marks[c]], pa.string()))
                    out.append(pa.array([p.astype(np.int32) for _, p in marks[c]], pa.list_(pa.int32())))
                for a, b in compare.values():
                    out.append(pa.array([likeness(x[0], y[0]) for x, y in zip(marks[a], marks[b])], pa.float64()))
                yield pa.RecordBatch.from_arrays(out, schema.names)

    return df.select(*kept, *used).mapInArrow(run, schema)
