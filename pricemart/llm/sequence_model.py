"""Text probability by context-tree weighting.

Each byte is eight binary decisions. Every context of 0 to DEPTH preceding
bytes keeps, for each decision, a Krichevsky-Trofimov estimate, and the tree's
weighting decides how far each context's own estimate counts against those of
its longer contexts. Every context of the training texts is kept, so the tree
grows with the corpus. It is a table: contexts that share their last bytes are
weighed in one task, and the few that are shorter than that on the driver.
Texts look up frequent grams in memory and are joined to all others.

A word model with additive smoothing is computed beside it as a baseline.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricemart.llm.hashing import word_hashes, words
from pricemart.llm.sampling import remainder
from pricemart.llm.storage import stored

DEPTH = 5
TOP = 3  # contexts that share so many last bytes are weighed together; shorter ones have at most 2**24 grams
TASK_GRAMS = 250_000  # grams weighed at once
MOST_GRAMS = 1 << 24  # a gram's chance goes to every task if it holds at least this fraction of all positions; the others are joined
MOST_WORDS = 1 << 20  # likewise for words
CHUNK = 4_000_000  # bytes handled at once
END = 10  # ends a text, and fills the context before its first byte; words hold no such byte
END_WORD = np.uint64(1)
WORD, GRAM = 0, 1


def grams(text: str | None, depth: int = DEPTH) -> np.ndarray:
    """For each byte of the text and its end: the ``depth`` bytes before it and the byte, as one number."""
    codes = np.frombuffer(bytes([END]) * depth + words(text) + bytes([END]), np.uint8).astype(np.uint64)
    n = len(codes) - depth
    key = codes[:n]
    for i in range(1, depth + 1):
        key = (key << np.uint64(8)) | codes[i: n + i]
    return key


def chunks(texts: list, size: int = CHUNK):
    """Runs of texts of about ``size`` characters; a longer text stands alone."""
    start, total = 0, 0
    for i, text in enumerate(texts):
        total += len(text or "") + 1
        if total > size and i > start:
            yield start, i
            start, total = i, len(text or "") + 1
    if start < len(texts):
        yield start, len(texts)


def _first(keys: np.ndarray) -> np.ndarray:
    """Where each run of equal keys starts."""
    return np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[: len(keys)])


def _merge(parts: list) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = (np.concatenate(x) for x in zip(*parts))
    parts.clear()  # their memory is needed for the sort
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    first = _first(keys)
    return keys[first], np.add.reduceat(counts, first)


def corpus_counts(docs: DataFrame) -> DataFrame:
    """``kind``, ``key`` and ``n``: how often each word and each byte gram occurs in all texts."""
    def run(batches):
        held = {WORD: [], GRAM: []}

        def flush(kind):
            keys, counts = _merge(held[kind])
            held[kind] = []
            for i in range(0, len(keys), 100_000):
                part = keys[i: i + 100_000]
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(part), kind, np.int32)), pa.array(part.view(np.int64)),
                                                  pa.array(counts[i: i + 100_000])], ["kind", "key", "n"])

        for batch in batches:
            texts = batch.column("text").to_pylist()
            for a, b in chunks(texts):
                for kind, keys_of in ((WORD, lambda t: np.append(word_hashes(t), END_WORD)), (GRAM, grams)):
                    found, n = np.unique(np.concatenate([keys_of(t) for t in texts[a:b]]), return_counts=True)
                    held[kind].append((found, n.astype(np.int64)))
                    if sum(len(k) for k, _ in held[kind]) > 4_000_000:
                        held[kind] = [_merge(held[kind])]
                        if len(held[kind][0][0]) > 2_000_000:
                            yield from flush(kind)
        for kind in held:
            if held[kind]:
                yield from flush(kind)

    return docs.select("text").mapInArrow(run, "kind int, key long, n long").groupBy("kind", "key").agg(F.sum("n").alias("n"))


def _log_gamma(x: np.ndarray) -> np.ndarray:
    low = x[None] + np.arange(6)[:, None]
    x = x + 6
    return (x - 0.5) * np.log(x) - x + 0.9189385332046727 + 1 / (12 * x) - 1 / (360 * x ** 3) - np.log(low).sum(0)


def _log_kt(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log probability that the estimator gives to so many zeros and ones."""
    return _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1.0) - np.log(np.pi)


def suffixes(keys: np.ndarray, n: np.ndarray, depths: range) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each context length: the sorted grams that the given ones end with, and their counts."""
    return [_merge([(keys & np.uint64((1 << (8 * (d + 1))) - 1), n)]) for d in depths]


def weigh(tables: list[tuple[np.ndarray, np.ndarray]], shortest: int = 0, above=None, longer=None):
    """Weigh the contexts of consecutive lengths, of which ``shortest`` is the first.

    ``tables`` has sorted grams of each length and their counts. A node is a
    context with the bits of the byte decided so far. Three lists are
    returned, with an item for each of the eight decisions:

    * for each length, nodes and the chance of a 1 that their path's mixture gives;
    * the shortest contexts' nodes and the log probability of their subtrees;
    * the longest contexts' nodes, the chance mixed so far, and the weight left for longer contexts.

    ``above`` is the third list of the next shorter contexts; ``longer`` has,
    for the longest contexts' nodes, the sums of their longer contexts' log
    probabilities.
    """
    chances, roots, rest = [], [], []
    for bit in range(8):
        nodes, zeros, ones = [], [], []
        for keys, n in tables:
            at = keys >> np.uint64(8 - bit)
            first = _first(at)
            one = np.add.reduceat(n * ((keys >> np.uint64(7 - bit)) & np.uint64(1)).astype(float), first)
            nodes.append(at[first])
            ones.append(one)
            zeros.append(np.add.reduceat(n.astype(float), first) - one)
        parents = [None] + [np.searchsorted(nodes[d - 1], shorter(nodes[d], shortest + d, bit)) for d in range(1, len(tables))]
        stay, below = [None] * len(tables), longer and longer[bit]
        for d in reversed(range(len(tables))):
            own = _log_kt(zeros[d], ones[d])
            if below is None:
                stay[d], below = np.ones(len(own)), own
            else:
                both = np.logaddexp(own, below)
                stay[d], below = np.exp(own - both), both - np.log(2)
            if d:
                below = np.bincount(parents[d], below, len(nodes[d - 1]))
        roots.append((nodes[0], below))
        spent, left = np.zeros(len(nodes[0])), np.ones(len(nodes[0]))
        if above:
            known, spent, left = above[bit]
            at = np.searchsorted(known, shorter(nodes[0], shortest, bit))
            spent, left = spent[at], left[at]
        level = []
        for d in range(len(tables)):
            if d:
                spent, left = spent[parents[d]], left[parents[d]]
            chance = (ones[d] + 0.5) / (zeros[d] + ones[d] + 1)
            level.append((nodes[d], (spent + left * chance).astype(np.float32)))
            spent, left = spent + left * stay[d] * chance, left * (1 - stay[d])
        chances.append(level)
        rest.append((nodes[-1], spent, left))
    return chances, roots, rest


def shorter(nodes: np.ndarray, depth: int, bit: int) -> np.ndarray:
    """The nodes whose contexts lack the first of the ``depth`` bytes."""
    return nodes & np.uint64((1 << (8 * (depth - 1) + bit)) - 1)


def log10_chances(keys: np.ndarray, model) -> np.ndarray:
    """The log10 probability of each gram's last byte after the bytes before it."""
    out = np.zeros(len(keys))
    depth = len(model[0]) - 1
    for bit in range(8):
        chance = np.full(len(keys), 0.5)
        open_ = np.arange(len(keys))
        for d in range(depth, -1, -1):  # the longest context that the model has seen at this decision
            nodes, ones = model[bit][d]
            if not len(open_) or not len(nodes):
                continue
            want = (keys[open_] & np.uint64((1 << (8 * (d + 1))) - 1)) >> np.uint64(8 - bit)
            at = np.minimum(np.searchsorted(nodes, want), len(nodes) - 1)
            seen = nodes[at] == want
            chance[open_[seen]] = ones[at[seen]]
            open_ = open_[~seen]
        one = (keys >> np.uint64(7 - bit)) & np.uint64(1) == 1
        out += np.log10(np.where(one, chance, 1 - chance))
    return out


def _in_subtrees(grams: DataFrame, run, schema: str) -> DataFrame:
    """Apply ``run`` to the ``gram`` and ``n`` columns of whole subtrees, as two arrays."""
    def whole(batches):
        parts = [(b.column("gram").to_numpy().view(np.uint64), b.column("n").to_numpy()) for b in batches]
        if parts:
            yield from run(*(np.concatenate(x) for x in zip(*parts)))

    context = F.shiftright("gram", 8).bitwiseAND(F.lit((1 << (8 * TOP)) - 1))
    return grams.repartition(grams.count() // TASK_GRAMS + 1, context).mapInArrow(whole, schema)


def grow(grams: DataFrame):
    """The context tree of a stored table of grams (``gram``, ``n``): the table, and its contexts of fewer than TOP bytes."""
    def subtrees(keys, n):
        for bit, (nodes, below) in enumerate(weigh(suffixes(keys, n, range(TOP, DEPTH + 1)), TOP)[1]):
            slot = shorter(nodes, TOP, bit) | np.uint64(1 << (8 * (TOP - 1) + bit))  # the leading 1 tells the decision
            yield pa.RecordBatch.from_arrays([pa.array(slot.view(np.int64)), pa.array(below)], ["slot", "below"])

    below = _in_subtrees(grams, subtrees, "slot long, below double").groupBy("slot").agg(F.sum("below").alias("below")).toPandas().sort_values("slot")
    ends = np.searchsorted(below.slot.to_numpy(np.int64), [1 << (8 * (TOP - 1) + bit) for bit in range(1, 8)])
    short = grams.groupBy(F.col("gram").bitwiseAND(F.lit((1 << (8 * TOP)) - 1)).alias("gram")).agg(F.sum("n").alias("n")).toPandas()
    tables = suffixes(short.gram.to_numpy(np.int64).view(np.uint64), short.n.to_numpy(np.int64), range(TOP))
    top, _, rest = weigh(tables, longer=np.split(below.below.to_numpy(float), ends))
    return grams, top, rest


def gram_chances(wanted: DataFrame, tree) -> DataFrame:
    """``gram`` and ``chance``, the log10 probability of its last byte after the bytes before it, for a stored table of distinct grams."""
    grams, top, rest = tree
    shared = wanted.sparkSession.sparkContext.broadcast((top, rest))

    def run(keys, n):
        top, rest = shared.value
        asked, seen = keys[n == 0], n > 0
        levels = weigh(suffixes(keys[seen], n[seen], range(TOP, DEPTH + 1)), TOP, above=rest)[0]
        chance = log10_chances(asked, [a + b for a, b in zip(top, levels)])
        yield pa.RecordBatch.from_arrays([pa.array(asked.view(np.int64)), pa.array(chance)], ["gram", "chance"])

    return _in_subtrees(grams.unionByName(wanted.select("gram", F.lit(0).cast("long").alias("n"))), run, "gram long, chance double")


def _sorted(table, key: str, value: str) -> tuple[np.ndarray, np.ndarray]:
    keys = table[key].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(keys)
    return keys[order], table[value].to_numpy()[order]


def fit(docs: DataFrame):
    """Context tree, frequent grams and words, all word counts (a table), and the totals N and V, from all given texts."""
    counts = stored(corpus_counts(docs), "sequence_model")
    totals = {r.kind: (r.n, r.v) for r in counts.groupBy("kind").agg(F.sum("n").alias("n"), F.count("*").alias("v")).collect()}
    tokens, distinct = totals.get(WORD, (0, 0))
    positions = totals.get(GRAM, (0, 0))[0]
    tree = grow(counts.where(F.col("kind") == GRAM).select(F.col("key").alias("gram"), "n"))
    common = gram_chances(tree[0].where(F.col("n") * MOST_GRAMS >= positions), tree).toPandas()
    vocabulary = counts.where(F.col("kind") == WORD).select(F.col("key").alias("word"), "n")
    known = vocabulary.where(F.col("n") * MOST_WORDS >= tokens).toPandas()
    return tree, (_sorted(common, "gram", "chance"), _sorted(known, "word", "n")), vocabulary, tokens, distinct


def _look_up(keys: np.ndarray, known: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each key's value, 0 if it is not known, and whether it is."""
    if not len(known):
        return np.zeros(len(keys)), np.zeros(len(keys), bool)
    at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
    seen = known[at] == keys
    return np.where(seen, values[at], 0.0), seen


def score(docs: DataFrame, model) -> DataFrame:
    """All columns of ``docs`` but ``text``, with ``n_tokens``, ``n_known``, ``base_score`` and ``score``.

    ``score`` is the log10 probability of the text's words, in lower case and
    with one space after each, and of its end. A null text counts as empty.
    Without training texts every byte has chance 1/256. Repeated rows are
    scored as often as they occur. Columns of ``docs`` that already have the new
    names are replaced.
    """
    tree, (common, (known, n_known)), vocabulary, tokens, distinct = model
    kept = [c for c in docs.columns if c not in ("text", "n_tokens", "n_known", "base_score", "score")]
    own = docs.select(F.struct(*kept).alias("row"), "text")
    floor = np.log10(max(tokens + 0.1 * (distinct + 1), 1e-9))
    logs = np.log10(n_known + 0.1) - floor
    shared = docs.sparkSession.sparkContext.broadcast((common, (known, logs)))  # bounded by MOST_GRAMS and MOST_WORDS
    fields = "n_tokens long, n_known long, base_score double, score double, rare array<long>, grams array<long>"
    schema = f"row {own.schema['row'].dataType.simpleString()}, {fields}"

    def run(batches):
        common, frequent = shared.value
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for a, b in chunks(texts):
                keys = [grams(t) for t in texts[a:b]]
                starts = np.concatenate([[0], np.cumsum([len(k) for k in keys])])
                keys = np.concatenate(keys)
                order = np.argsort(keys)
                found = keys[order]
                first = _first(found)
                chance, seen = _look_up(found[first], *common)
                times = np.diff(np.append(first, len(found)))
                del found
                chances = np.empty(len(keys))
                chances[order] = np.repeat(np.where(seen, chance, np.nan), times)
                del order
                lost = np.flatnonzero(np.isnan(chances))
                chances[lost] = 0
                scores = np.add.reduceat(chances, starts[:-1])
                lost_grams = pa.ListArray.from_arrays(pa.array(np.searchsorted(lost, starts), pa.int32()), pa.array(keys[lost].view(np.int64)))
                del keys, chances
                rows = []
                for text in texts[a:b]:
                    said = np.append(word_hashes(text), END_WORD)
                    log, seen = _look_up(said, *frequent)
                    rows.append((len(said), int(seen.sum()), float(log.sum()), said[~seen].view(np.int64)))
                count, seen, base, rare = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("row").slice(a, b - a), pa.array(count, pa.int64()), pa.array(seen, pa.int64()), pa.array(base, pa.float64()),
                     pa.array(scores), pa.array(rare, pa.list_(pa.int64())), lost_grams],
                    ["row", "n_tokens", "n_known", "base_score", "score", "rare", "grams"])

    done = stored(own.mapInArrow(run, schema).withColumn("line", F.monotonically_increasing_id()), "sequence_model")
    n = F.coalesce("n", F.lit(0))
    rare_words = done.select("line", F.explode("rare").alias("word")).join(vocabulary, "word", "left").select(
        "line", (F.log10(n + 0.1) - float(floor)).alias("base"), (n > 0).cast("long").alias("known"), F.lit(0.0).alias("chance"))
    lost = done.select("line", F.explode("grams").alias("gram"))
    rare_grams = lost.join(gram_chances(stored(lost.select("gram").distinct(), "sequence_model"), tree), "gram").select(
        "line", F.lit(0.0).alias("base"), F.lit(0).cast("long").alias("known"), "chance")
    rest = rare_words.unionByName(rare_grams).groupBy("line").agg(*[F.sum(c).alias(f"more_{c}") for c in ("base", "known", "chance")])
    more = lambda c: F.coalesce(f"more_{c}", F.lit(0))
    return done.join(rest, "line", "left").select(
        "row.*", "n_tokens", (F.col("n_known") + more("known")).alias("n_known"),
        (F.col("base_score") + more("base")).alias("base_score"), (F.col("score") + more("chance")).alias("score"))


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of all documents, learnt from the nine tenths that are not held out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    model = fit(docs.where(remainder(10) != 0))
    return score(docs, model).select("doc_id", (remainder(10) == 0).alias("held_out"), "n_tokens", "n_known",
                                     F.lit(model[3]).cast("long").alias("train_tokens"), "base_score", "score")
