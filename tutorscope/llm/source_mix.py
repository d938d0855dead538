"""Mix overlapping sources to target sizes by min-cost flow.

Documents with the same set of sources are alike to the mix, so only the size of each such
group counts. Groups send words to their sources' quotas through a flow network. Each
further repetition of a group costs more than the one before, so the flow repeats as
little as the quotas allow. Whole passes over a group take every document; what is left is
filled with documents drawn by a seeded hash.
"""

from __future__ import annotations

import json
from collections import deque

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tutorscope.llm.storage import stored

DRAWS = 1 << 40
CELLS = 1024


def route(sizes: dict[str, int], members: dict[str, list], quotas: dict, repeats: int) -> dict[str, int]:
    """Words that each group gives, for a largest flow into the quotas of least repetition cost.

    All of a group's repetitions but the present one are paid for before dearer ones, so
    the cheapest flow is found by opening one repetition of all groups at a time and
    filling it along paths that may move earlier words between sources.
    """
    given = dict.fromkeys(sizes, 0)
    left = dict(quotas)
    sent: dict[tuple, int] = {}
    readers: dict = {}
    for group, sources in members.items():
        for source in sources:
            readers.setdefault(source, []).append(group)
    for turn in range(1, repeats + 1):
        for start in sizes:
            while (room := turn * sizes[start] - given[start]) > 0:
                # a path from the group over sources and groups that can move words, to a source with room
                came: dict = {("g", start): None}
                line, end = deque([("g", start)]), None
                while line and end is None:
                    kind, name = node = line.popleft()
                    if kind == "g":
                        steps = [("s", s) for s in members[name] if s in left]
                    elif left[name] > 0:
                        end = node
                        break
                    else:
                        steps = [("g", g) for g in readers[name] if sent.get((g, name), 0) > 0]
                    for step in steps:
                        if step not in came:
                            came[step] = node
                            line.append(step)
                if end is None:
                    break
                path = [end]
                while came[path[-1]] is not None:
                    path.append(came[path[-1]])
                path.reverse()
                moved = min([room, left[end[1]]] + [sent[(b[1], a[1])] for a, b in zip(path, path[1:]) if a[0] == "s"])
                for a, b in zip(path, path[1:]):
                    key = (a[1], b[1]) if a[0] == "g" else (b[1], a[1])
                    sent[key] = sent.get(key, 0) + (moved if a[0] == "g" else -moved)
                left[end[1]] -= moved
                given[start] += moved
    return given


class _Fill:
    """Search for the draws below which a group's documents fill the room that is left.

    Each look at the counts per cell narrows the bound by a factor of CELLS. Once it is found, documents
    that still fit the rest are looked for anew, until none fits.
    """

    def __init__(self, room: int) -> None:
        self.room, self.done = room, False
        self._restart()

    def _restart(self) -> None:
        self.most, self.low, self.width, self.before = self.room, 0, DRAWS, self.room

    def narrow(self, cells: list[tuple[int, int, int]], slack: float) -> tuple[int, int] | None:
        """Take the first cells that fit; the finished rule once the bound is found."""
        step = max(self.width // CELLS, 1)
        for cell, words, n in cells:
            if words > self.room:
                below = self.low + cell * step
                if n > 1 and step > 1 and self.room > slack:
                    self.low, self.width = below, step
                    return None
                break
            self.room -= words
        else:
            below = self.low + self.width
        rule = (self.most, below)
        self.done = self.room <= slack or self.room == self.before
        self._restart()
        return rule


def mixed(docs: DataFrame, sources: Column, size: Column, quotas: dict, repeats: int = 2, seed: int = 0, slack: float = 0.001) -> DataFrame:
    """``docs`` with ``copies``: how often the mix takes each document, from 0 to ``repeats`` times.

    ``sources`` is the array of a document's sources and ``size`` its length; ``quotas`` gives the
    words wanted of each source. A group's total comes within ``slack`` of its flow, or as close as
    whole documents come. Rows of one ``doc_id`` are taken alike; null sizes count as 0; documents
    without a source are not taken. A column named ``copies`` is replaced.
    """
    docs = docs.drop("copies")
    key = F.coalesce(F.to_json(F.array_sort(F.array_distinct(sources))), F.lit("[]"))
    draw = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(DRAWS))
    marked = docs.withColumns({"_group": key, "_size": F.coalesce(size.cast("long"), F.lit(0)), "_draw": draw})
    slim = stored(marked.select("_group", "_size", "_draw"), "mix")
    sizes = {r[0]: r[1] for r in slim.groupBy("_group").agg(F.sum("_size")).collect()}  # a row per set of sources
    given = route(sizes, {g: json.loads(g) for g in sizes}, {s: round(q) for s, q in quotas.items()}, repeats)
    passes = {g: given[g] // n if n else 0 for g, n in sizes.items()}
    # a group's rules: documents of at most this size whose draw is below this bound are taken once more
    rules: dict[str, list[tuple[int, int]]] = {g: [] for g in sizes}
    fills = {g: _Fill(given[g] - passes[g] * n) for g, n in sizes.items() if given[g] - passes[g] * n > slack * given[g]}
    extra = F.exists("_rules", lambda r: (F.col("_size") <= r["most"]) & (F.col("_draw") < r["below"]))
    while fills:
        rows = [(g, rules[g], f.most, f.low, f.width, max(f.width // CELLS, 1)) for g, f in fills.items()]
        state = docs.sparkSession.createDataFrame(rows, "_group string, _rules array<struct<most:long,below:long>>, most long, low long, width long, step long")
        found = (
            slim.join(F.broadcast(state), "_group")
            .where("_size BETWEEN 1 AND most AND _draw >= low AND _draw < low + width")
            .where(~extra)
            .groupBy("_group", F.expr("(_draw - low) DIV step").alias("cell"))
            .agg(F.sum("_size").alias("words"), F.count("*").alias("n"))
            .collect()
        )  # at most CELLS rows per group
        for group, fill in list(fills.items()):
            rule = fill.narrow(sorted((r.cell, r.words, r.n) for r in found if r._group == group), slack * given[group])
            if rule:
                rules[group].append(rule)
            if fill.done:
                del fills[group]
    rows = [(g, passes[g], rules[g]) for g in sizes]
    choice = docs.sparkSession.createDataFrame(rows, "_group string, _passes long, _rules array<struct<most:long,below:long>>")
    return marked.join(F.broadcast(choice), "_group").withColumn("copies", F.col("_passes") + extra.cast("long")).select(*docs.columns, "copies")


def source_targets(sizes: dict[str | None, int], percent: int = 150, most: int = 2) -> dict[str | None, float]:
    """Words wanted of each source: shares of ``percent`` of all words by the weights 3, 1, 2, in turn by name.

    No target exceeds ``most`` times its source's size; what is cut off goes to the others by weight.
    """
    names = sorted((s for s in sizes if s is not None)) + [s for s in sizes if s is None]
    weights = {s: (3, 1, 2)[k % 3] for k, s in enumerate(names)}
    total, targets = sum(sizes.values()) * percent / 100, {}
    while len(targets) < len(names):
        rest, left = [s for s in names if s not in targets], total - sum(targets.values())
        share = left / sum(weights[s] for s in rest)
        full = {s: float(most * sizes[s]) for s in rest if weights[s] * share > most * sizes[s]}
        targets |= full or {s: weights[s] * share for s in rest}
    return targets


def weighted_mix(docs: DataFrame) -> DataFrame:
    """``docs`` (``doc_id``, ``text``, ``source``) with the mix's ``copies``, and ``size``, ``source_size`` and ``target`` in words."""
    docs = docs.drop("size", "source_size", "target").withColumn("size", F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long"))
    # sources are named by a mark and their name, so that a null one is a source as well
    name = F.coalesce(F.concat(F.lit("="), "source"), F.lit("-"))
    sizes = {r[0]: r[1] for r in docs.groupBy("source").agg(F.sum("size")).collect()}
    targets = source_targets(sizes)
    of = lambda s: "-" if s is None else f"={s}"
    found = mixed(docs, F.array(name), F.col("size"), {of(s): t for s, t in targets.items()})
    table = docs.sparkSession.createDataFrame([(of(s), sizes[s], targets[s]) for s in sizes], "_name string, source_size long, target double")
    return found.join(F.broadcast(table), name == F.col("_name")).drop("_name")


def mix_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the mix takes of each of the ``documents``, beside its source's size and target."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "source")
    return weighted_mix(docs).select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mix itself: each document as many times as it is taken, with the columns of ``docs``."""
    # a document's own columns stay out of the way of those that the mix adds
    rows = docs.select("doc_id", "text", "source", F.struct(*docs.columns).alias("_row"))
    found = weighted_mix(rows).where("copies > 0").withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies"))))
    return found.select("_row.*")
