"""Mix sources to target weights, repeating documents where a source is short.

Documents are summed by membership pattern (the set of sources they belong
to). A minimum-cost flow sends the patterns' words to the sources' quotas;
every further use of the same words costs more, so repetition is spread as
thinly as the quotas allow. Seeded hash order then decides which documents of
a pattern are used once more than the others.
"""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricemart.llm.storage import stored

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (3.0, 1.0, 2.0)
SHARE = 1.5
REPEATS = 2
SEED = 17
_SLICES = 1024  # parts of a pattern's hash range, so that running sums never gather a whole source


def targets(sizes: dict, weights: dict, total: float, repeats: int = REPEATS) -> dict:
    """Words each source should give: ``total`` by weight, none above ``repeats`` times its size."""
    open_, out, left = set(sizes), {}, total
    while open_:
        weight = sum(weights[s] for s in open_)
        want = {s: left * weights[s] / weight for s in open_}
        full = {s for s in open_ if want[s] > repeats * sizes[s]}
        if not full:
            return out | want
        for s in full:
            out[s] = float(repeats * sizes[s])
        open_ -= full
        left = total - sum(out.values())
    return out


def route(capacity: dict, quotas: dict, repeats: int = REPEATS) -> dict:
    """Minimum-cost flow from patterns to quotas: words taken by pattern and source.

    ``capacity`` maps a pattern (a tuple of sources) to its words. The first
    use of a word is free and the n-th costs n - 1. Shortest augmenting paths
    are found in the residual network; there is one node per pattern and source.
    """
    left, cost, near = {}, {}, defaultdict(set)

    def arc(a, b, room, price):
        left[a, b], left[b, a] = room, 0
        cost[a, b], cost[b, a] = price, -price
        near[a].add(b)
        near[b].add(a)

    for pattern, words in capacity.items():
        for use in range(repeats):
            arc("start", ("use", pattern, use), words, use)
            arc(("use", pattern, use), ("pattern", pattern), words, 0)
        for source in pattern:
            arc(("pattern", pattern), ("source", source), repeats * words, 0)
    for source, words in quotas.items():
        arc(("source", source), "end", words, 0)
    while True:
        best, back, queue = {"start": 0}, {}, deque(["start"])
        while queue:
            a = queue.popleft()
            for b in near[a]:
                if left[a, b] > 0 and best[a] + cost[a, b] < best.get(b, float("inf")):
                    best[b], back[b] = best[a] + cost[a, b], a
                    queue.append(b)
        if "end" not in back:
            break
        path, b = [], "end"
        while b != "start":
            path.append((back[b], b))
            b = back[b]
        flow = min(left[x] for x in path)
        for a, b in path:
            left[a, b] -= flow
            left[b, a] += flow
    return {(p, s): left[("source", s), ("pattern", p)] for p in capacity for s in p}


def mix(docs: DataFrame, sources: Column, weights=WEIGHTS, share: float = SHARE,
        repeats: int = REPEATS, seed: int = SEED, keep: Sequence[str] = ()) -> DataFrame:
    """Adds ``size``, ``source_size``, ``target`` and ``taken`` to ``doc_id`` and the columns in ``keep``.

    ``sources`` is an array column with the sources a document belongs to.
    Weights are dealt to the sources in code point order, null last, and
    repeat. ``taken`` counts a document's words in the mix: whole uses, except
    that the last document a quota reaches gives only the words still missing.
    For a document of several sources, ``source_size`` and ``target`` are sums
    over them. Null texts and texts without words have size 0 and are never
    taken; repeated rows count as further documents. An empty table gives an
    empty result. One row per pattern reaches the driver.
    """
    rows = stored(docs.select(
        "doc_id", *keep, F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.array_sort(F.array_distinct(sources)).alias("pattern"))
        .withColumn("place", F.xxhash64("doc_id", F.lit(seed)))
        .withColumn("slice", F.pmod("place", F.lit(_SLICES))), "mix")
    sums = rows.groupBy("pattern", "slice").agg(F.sum("size").alias("words"))
    spark = docs.sparkSession
    capacity = {tuple(r.pattern): int(r.words) for r in sums.groupBy("pattern").agg(F.sum("words").alias("words")).collect()}
    sizes = defaultdict(int)
    for pattern, words in capacity.items():
        for s in pattern:
            sizes[s] += words
    ordered = sorted(sizes, key=lambda s: (s is None, s or ""))
    goal = targets(sizes, {s: weights[i % len(weights)] for i, s in enumerate(ordered)},
                   share * sum(capacity.values()), repeats)
    flow = route(capacity, {s: round(x) for s, x in goal.items()}, repeats)
    plan = spark.createDataFrame(
        [(list(p), sum(sizes[s] for s in p), float(sum(goal[s] for s in p)), int(sum(flow[p, s] for s in p)), words)
         for p, words in capacity.items()],
        "pattern array<string>, source_size long, target double, flow long, words long")
    before = Window.partitionBy("pattern").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = (sums.withColumn("start", F.coalesce(F.sum("words").over(before), F.lit(0))).drop("words")
              .join(plan, "pattern"))
    within = Window.partitionBy("pattern", "slice").orderBy("place", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    at = F.col("start") + F.col("ahead")
    uses = F.when(F.col("words") > 0, F.floor(F.col("flow") / F.col("words"))).otherwise(0)
    rest = F.col("flow") - uses * F.col("words")
    return (rows.withColumn("ahead", F.coalesce(F.sum("size").over(within), F.lit(0)))
            .join(starts, ["pattern", "slice"])
            .select("doc_id", *keep, "size", "source_size", "target",
                    (uses * F.col("size") + F.greatest(F.lit(0), F.least(rest - at, F.col("size")))).cast("long").alias("taken")))


def training_mix(docs: DataFrame, sources: Column, **settings) -> DataFrame:
    """The documents that a mix takes words of, with all their columns and those that ``mix`` adds.

    Rows with the same id and text become one, which holds the words taken of all
    of them. Columns that already have the new names are replaced. Texts are
    joined to their shares once; the mix itself moves only sizes.
    """
    row = F.xxhash64("doc_id", "text").alias("row")
    shares = mix(docs.select("doc_id", "text", sources.alias("sources"), row), F.col("sources"), keep=["row"], **settings)
    chosen = (shares.where("taken > 0").groupBy("row")
              .agg(*[F.max(c).alias(c) for c in ("size", "source_size", "target")], F.sum("taken").alias("taken")))
    new = ["size", "source_size", "target", "taken"]
    docs = docs.drop(*new)
    return (docs.select(row, F.struct("*").alias("doc")).dropDuplicates(["row"]).join(chosen, "row")
            .select(*[F.col("doc")[c].alias(c) for c in docs.columns], *new))


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Mix all documents by source, 3 : 1 : 2 repeating, to 1.5 times their words."""
    return mix(spark.read.parquet(f"{folder}/documents.parquet"), F.array("source"))
