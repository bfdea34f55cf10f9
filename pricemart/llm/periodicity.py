"""Find words that repeat periodically, such as a phrase said over and over.

A run is a longest stretch of words in which every word equals the one a period
earlier, at least LEAST_TURNS times over. Runs are found at scales that double.
At scale w a position is chosen if the smallest hash of the w words from it, or
from one of the w positions after it, stands at either end of that range. The
choice depends on 2w words only, so in a run it recurs with the period: two
neighbouring chosen positions with equal 2w words propose their distance.
Stretches with a period of at most w/4 were found at smaller scales. They are
left out of the choice, since all their positions look alike, and the smallest
periods of all are found by comparing each word with its neighbours.

All texts of a portion are searched at once, longest first, so that a larger
scale looks only at the texts that are long enough for it.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricemart.llm.columns import extend, portions
from pricemart.llm.hashing import Slices, mix

LEAST_TURNS = 4
LEAST_WORDS = 6
_LAST = np.uint64(2**64 - 1)
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _stretch(codes: np.ndarray, at: int, period: int) -> tuple[int, int]:
    """The longest stretch around ``at`` in which each code equals the one a period on."""
    start, end, step = at, at, 64
    while True:  # to the right, in growing steps
        differ = codes[end: end + step][: max(0, len(codes) - period - end)] != codes[end + period: end + period + step]
        if differ.any():
            end += int(differ.argmax())
            break
        if not len(differ):
            break
        end, step = end + len(differ), 2 * step
    step = 64
    while start:
        low = max(0, start - step)
        differ = codes[low:start] != codes[low + period: start + period]
        if differ.any():
            start -= int(differ[::-1].argmax())
            break
        start, step = low, 2 * step
    return start, end + period


def _close_repeats(codes: np.ndarray, period: int) -> list[tuple[int, int, int]]:
    same = np.concatenate([[False], codes[:-period] == codes[period:], [False]])
    edges = np.flatnonzero(same[1:] != same[:-1])
    start, end = edges[::2], edges[1::2] + period
    long = end - start >= LEAST_TURNS * period
    return [(s, e, period) for s, e in zip(start[long].tolist(), end[long].tolist())]


def find_runs(codes: np.ndarray, sizes: np.ndarray) -> list[tuple[int, int, int]]:
    """Start, period and end of all runs of at least ``LEAST_TURNS`` periods, in order.

    ``codes`` holds one number per word of some texts, longest text first. Each
    text is followed by a number that occurs nowhere else; ``sizes`` counts the words.
    """
    found: dict[tuple[int, int], int] = {}
    for period in (1, 2, 3):
        if len(codes) > period:
            for start, end, p in _close_repeats(codes, period):
                found.setdefault((start, end), p)  # a stretch keeps its smallest period
    ends = np.cumsum(sizes + 1)
    width, ids = 1, codes
    while True:
        n_texts = int(np.count_nonzero(sizes >= LEAST_TURNS * width))
        if not n_texts:
            break
        n = int(ends[n_texts - 1])  # words that this scale looks at; ids[i] stands for the words from i to i + width
        ids = ids[: n - width + 1]
        if width >= 4:
            _runs_of_scale(codes[:n], ids, width, found)
        ids = mix(ids[:-width] * _ODD + ids[width:]) if len(ids) > width else ids[:0]
        width *= 2
    return sorted((start, period, end) for (start, end), period in found.items())


def _runs_of_scale(codes: np.ndarray, ids: np.ndarray, width: int, found: dict) -> None:
    """Add the runs whose period is at least ``width`` and below twice that."""
    if len(ids) <= width:
        return
    regular = np.zeros(len(codes) + 1, np.int32)
    for (start, end), period in found.items():
        if 4 * period <= width <= end - start and start < len(ids):
            regular[start] += 1
            regular[end - width + 1] -= 1
    whole, ids = ids, np.where(np.cumsum(regular)[: len(ids)] > 0, _LAST, ids)
    least, span = ids, 1
    while span < width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    least = np.minimum(least[:-1], least[1:])  # of width + 1 positions
    at = np.flatnonzero(((least == ids[:-width]) | (least == ids[width:])) & (least != _LAST))
    context = mix(whole[at] * _ODD + whole[at + width])
    order = np.argsort(context, kind="stable")
    here, there = at[order[:-1]], at[order[1:]]
    gap = there - here
    take = (context[order[1:]] == context[order[:-1]]) & (gap >= width) & (gap < 2 * width)
    last, last_end = 0, 0
    for period, start in sorted(zip(gap[take].tolist(), here[take].tolist())):
        if period == last and start + period < last_end:
            continue  # in the run just found
        first, end = _stretch(codes, start, period)
        last, last_end = period, end
        if end - first >= LEAST_TURNS * period:
            found[first, end] = min(period, found.get((first, end), period))


def _search(texts: list[str]) -> tuple[list, list]:
    """The runs of each text by word number, and the text's words without their repetitions."""
    words = [text.encode("utf-8", "surrogatepass").split() for text in texts]
    order = sorted(range(len(words)), key=lambda i: -len(words[i]))
    sizes = np.array([len(words[i]) for i in order])
    data = b"".join([b" ".join(words[i]) + b" " for i in order if words[i]])
    ends = np.flatnonzero(np.frombuffer(data, np.uint8) == 32) + 1
    breaks = np.cumsum(sizes + 1) - 1
    codes = np.empty(int(sizes.sum()) + len(sizes), np.uint64)
    is_word = np.ones(len(codes), bool)
    is_word[breaks] = False
    codes[breaks] = mix(np.arange(len(sizes), dtype=np.uint64) + _ODD)
    if len(ends):
        codes[is_word] = Slices(data).hashes(np.concatenate([[0], ends[:-1]]), ends)
    runs: list = [[] for _ in texts]
    for start, period, end in find_runs(codes, sizes):
        if end - start >= LEAST_WORDS:
            text = int(np.searchsorted(breaks, start))
            offset = int(breaks[text] - sizes[text])
            runs[order[text]].append((start - offset, end - start, period))
    left = []
    for own, found in zip(words, runs):
        if found:
            keep = np.ones(len(own), bool)
            for start, length, period in found:
                keep[start + period: start + length] = False
            own = compress(own, keep.tolist())
        left.append(b" ".join(own))
    return runs, left


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Adds ``runs`` and ``collapsed``, the text with every run cut to its first period.

    Words are runs of anything but the space and the control characters 9 to 13,
    compared by 64-bit hashes. A run has at least ``LEAST_WORDS`` words and
    ``LEAST_TURNS`` periods; ``runs`` gives its first word's number from 0, its
    length and its smallest period, by start and then period. ``collapsed`` joins
    the kept words by one space. A null text counts as empty. Columns that
    already have these names are replaced.
    """
    def work(texts: pa.Array) -> list[pa.Array]:
        runs, left = [], []
        for some in portions(texts):
            r, c = _search(some)
            runs += r
            left += c
        each = [x for one in runs for x in one]
        columns = [pa.array([x[k] for x in each], pa.int64()) for k in range(3)]
        ends = pa.array(np.cumsum([0] + [len(one) for one in runs]), pa.int32())
        return [pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays(columns, ["start", "length", "period"])),
                pa.array(left, pa.binary()).cast(pa.string())]

    return extend(docs, F.col("text"), "runs array<struct<start: long, length: long, period: long>>, collapsed string", work)


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document: its number of runs, the longest one, and digests of all runs and of the collapsed text."""
    found = collapse_runs(docs.select("doc_id", "text"))
    longest = F.array_max(F.transform("runs", lambda r: F.struct(  # of equal lengths the first, then the smallest period
        r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.array_join(F.transform("runs", lambda r: F.concat(r["start"], F.lit(","), r["length"], F.lit(","), r["period"], F.lit("\n"))), "")
    return found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"),
        F.col("longest.length").alias("length"), (-F.col("longest.period")).alias("period"),
        F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        F.sha2(lines.cast("binary"), 256).alias("runs_sha256"), F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))
