"""Byte-level BPE: texts to token ids and back, by the ranks of a given vocabulary.

A text is cut into pieces by a pattern. A piece that is a token itself gets its
id; all others start as single bytes and merge, again and again, the leftmost
pair whose joined bytes have the smallest rank. Pieces of similar length stand
in one padded matrix, a row each. In every round each row merges one pair and so
loses one column, and rows without a pair leave the matrix. Pairs are looked up
in a hash table of all pairs that form a token. Pieces too long for a matrix,
whose rounds would cost the square of their length, take their pairs from a heap.
"""

from __future__ import annotations

import base64
import heapq
import os

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricemart.llm.columns import extend, portions

# Split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"

WIDEST = 256  # bytes of the longest piece that enters a matrix
ROWS = 1 << 16
MOST_PIECES = 500_000  # pieces a task remembers before it starts anew
_PAD, _NONE = np.int32(-1), np.int32(2**31 - 1)


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks from lines of a base64 text and a number."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Vocabulary:
    """Token ids by bytes, bytes by id, and a hash table of the pairs that merge."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN):
        self.ranks, self.pattern = ranks, pattern
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        self.tokens = pa.array(tokens, pa.binary())
        self.bytes = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        pairs = [(ranks[t[:k]], ranks[t[k:]], rank) for t, rank in ranks.items()
                 for k in range(1, len(t)) if t[:k] in ranks and t[k:] in ranks]
        left, right, merged = np.array(pairs, np.int64).reshape(-1, 3).T
        self.bits = max(4, int(len(pairs) * 3).bit_length())
        self.keys = np.full(1 << self.bits, -1, np.int64)
        self.merged = np.full(1 << self.bits, _NONE, np.int32)
        keys = left << 32 | right
        slot = self._slot(keys)
        while len(keys):  # a taken slot sends a pair to the next one
            _, first = np.unique(slot, return_index=True)
            first = first[self.keys[slot[first]] < 0]
            self.keys[slot[first]], self.merged[slot[first]] = keys[first], merged[first]
            rest = np.ones(len(keys), bool)
            rest[first] = False
            keys, merged, slot = keys[rest], merged[rest], (slot[rest] + 1) & (len(self.keys) - 1)

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair's joined bytes; padding and other pairs have none."""
        out = np.full(left.shape, _NONE, np.int32)
        open_ = np.flatnonzero((left.ravel() >= 0) & (right.ravel() >= 0))
        keys = left.ravel()[open_].astype(np.int64) << 32 | right.ravel()[open_]
        slot = self._slot(keys)
        while len(open_):
            seen = self.keys[slot]
            hit = seen == keys
            out.ravel()[open_[hit]] = self.merged[slot[hit]]
            go = ~hit & (seen >= 0)
            open_, keys, slot = open_[go], keys[go], (slot[go] + 1) & (len(self.keys) - 1)
        return out

    def merge(self, ids: np.ndarray) -> list[bytes]:
        """The merged ids of every row, as bytes of 32-bit numbers; rows are padded at the end."""
        out, row = [b""] * len(ids), np.arange(len(ids))
        ranks = self.pair_ranks(ids[:, :-1], ids[:, 1:])
        while len(ids):
            each = np.arange(len(ids))
            at = ranks.argmin(1) if ranks.shape[1] else np.zeros(len(ids), np.int64)
            best = ranks[each, at] if ranks.shape[1] else np.full(len(ids), _NONE)
            done = best == _NONE
            if done.any():
                left = ids[done]
                flat, ends = left[left >= 0].tobytes(), np.cumsum((left >= 0).sum(1)) * 4
                for r, start, end in zip(row[done].tolist(), [0, *ends.tolist()], ends.tolist()):
                    out[r] = flat[start:end]
                ids, ranks, row, at, best = ids[~done], ranks[~done], row[~done], at[~done], best[~done]
                each = np.arange(len(ids))
                if not len(ids):
                    break
            width = ids.shape[1]
            ids[each, at] = best
            keep = np.ones(ids.shape, bool)
            keep[each, at + 1] = False
            ids = ids[keep].reshape(-1, width - 1)
            keep = np.ones(ranks.shape, bool)
            keep[each, at] = False
            ranks = ranks[keep].reshape(-1, width - 2)
            before, after = np.flatnonzero(at > 0), np.flatnonzero(at < width - 2)
            ranks[before, at[before] - 1] = self.pair_ranks(ids[before, at[before] - 1], best[before])
            ranks[after, at[after]] = self.pair_ranks(best[after], ids[after, at[after] + 1])
        return out

    def merge_long(self, piece: bytes) -> bytes:
        """As ``merge`` for one piece of any length."""
        end = list(range(1, len(piece) + 1))  # of the part that starts here; 0 once it is merged away
        back = list(range(-1, len(piece) - 1))
        ranks = self.ranks
        heap = [(ranks[piece[i:i + 2]], i, i + 2) for i in range(len(piece) - 1) if piece[i:i + 2] in ranks]
        heapq.heapify(heap)
        while heap:
            _, i, stop = heapq.heappop(heap)
            middle = end[i]
            if not middle or middle >= len(piece) or end[middle] != stop:
                continue
            end[i], end[middle] = stop, 0
            if stop < len(piece):
                back[stop] = i
                rank = ranks.get(piece[i:end[stop]])
                if rank is not None:
                    heapq.heappush(heap, (rank, i, end[stop]))
            if i:
                rank = ranks.get(piece[back[i]:stop])
                if rank is not None:
                    heapq.heappush(heap, (rank, back[i], stop))
        return np.array([ranks[piece[i:e]] for i, e in enumerate(end) if e], np.int32).tobytes()

    def encode_pieces(self, pieces: list[bytes]) -> list[bytes]:
        """The ids of each piece, as bytes of 32-bit numbers."""
        out: list[bytes] = [b""] * len(pieces)
        sizes = np.array([len(p) for p in pieces], np.int64)
        classes = np.ceil(np.log2(np.maximum(sizes, 2))).astype(int)
        open_ = np.ones(len(pieces), bool)
        for i, piece in enumerate(pieces):
            whole = self.ranks.get(piece)
            if whole is not None or len(piece) > WIDEST:
                out[i], open_[i] = self.merge_long(piece) if whole is None else np.int32(whole).tobytes(), False
        for width in np.unique(classes[open_]):
            members = np.flatnonzero(open_ & (classes == width))
            for at in range(0, len(members), ROWS):
                some = members[at: at + ROWS]
                ids = np.full((len(some), int(sizes[some].max())), _PAD)
                ids[np.arange(ids.shape[1]) < sizes[some][:, None]] = self.bytes[np.frombuffer(b"".join([pieces[i] for i in some]), np.uint8)]
                for i, merged in zip(some.tolist(), self.merge(ids)):
                    out[i] = merged
        return out


def encode(df: DataFrame, vocabulary: Vocabulary, column: str = "text", to: str = "ids") -> DataFrame:
    """Adds the token ids of a text column; a null or empty text has none.

    Every text is encoded whole and as plain text, control strings included. A
    column that already has the name ``to`` is replaced.
    """
    known: dict[str, bytes] = {}

    def ids(texts: pa.Array) -> list[pa.Array]:
        split = regex.compile(vocabulary.pattern).findall
        found = []
        for some in portions(texts):
            pieces = [split(text) for text in some]
            if len(known) > MOST_PIECES:
                known.clear()
            new = list({p for one in pieces for p in one if p not in known})
            known.update(zip(new, vocabulary.encode_pieces([p.encode() for p in new])))
            found += [b"".join([known[p] for p in one]) for one in pieces]
        ends = np.cumsum([0] + [len(f) // 4 for f in found])
        return [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(found), np.int32)))]

    return extend(df, F.col(column), f"{to} array<int>", ids)


def decode(df: DataFrame, vocabulary: Vocabulary, column: str = "ids", to: str = "decoded") -> DataFrame:
    """Adds the bytes that a column of token ids stands for; null or no ids give none.

    A column that already has the name ``to`` is replaced.
    """
    def joined(ids: pa.Array) -> list[pa.Array]:
        ends = np.cumsum([0] + [len(one) if one.is_valid else 0 for one in ids])
        tokens = vocabulary.tokens.take(ids.flatten())  # their bytes stand one after another
        at = np.frombuffer(tokens.buffers()[1], np.int32, len(tokens) + 1)[ends] if len(tokens) else np.zeros(len(ends), np.int32)
        return [pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(at.astype(np.int32).tobytes()), tokens.buffers()[2]])]

    return extend(df, F.col(column), f"{to} binary", joined)


def encode_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Token ids of all documents, and what they decode to, as digests.

    ``tokenizers`` is the folder of the rank file, by default that of the
    environment variable TOKENIZER_DIR.
    """
    vocabulary = Vocabulary(read_ranks(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], RANKS_FILE)))
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    done = decode(encode(docs, vocabulary).drop("text"), vocabulary)
    return done.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                       F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
                       F.sha2("decoded", 256).alias("decoded_sha256"))
