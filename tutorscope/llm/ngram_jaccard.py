"""Find near-duplicate texts by the Jaccard similarity of their word n-gram sets.

Two sets can only be similar enough if their rarest n-grams meet: with all n-grams in
one global order, rare ones first, each set's first few (its prefix) must share one. So
texts are joined on prefix n-grams, pairs that differ too much in length, in the
position of the shared n-gram or in how the rest is spread are dropped, and the others
are compared once.

Near copies come in groups that may hold much of the corpus, where all pairs would be far
too many. Only components are asked for, so pairs already known to be connected need no
comparison: first every prefix n-gram compares its texts with one of them, and only
texts that are then still apart from the rest of their group are compared with all of it.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tutorscope.llm.components import connected_components
from tutorscope.llm.corpus_counts import pack_sorted, unpack_sorted, with_corpus_counts
from tutorscope.llm.storage import stored
from tutorscope.llm.words import shingles, slices, word_hashes

CELLS = 16
SIDE = 512
HUB_ROUNDS = 2
COPY_PARTS = 256


def _sets(block: pa.Table, width: int) -> list[np.ndarray]:
    """Sorted distinct n-gram hashes of every text."""
    out = []
    for part in slices(block):
        keys, texts = shingles(*word_hashes(part["text"]), width)
        order = np.argsort(texts, kind="stable")
        out += [np.unique(x) for x in np.split(keys[order], np.searchsorted(texts[order], np.arange(1, part.num_rows)))]
    return out


def needed(size: int, percent: int) -> int:
    """Fewest members that a set must share with a similar one."""
    return -(-percent * size // 100)


def _prefixes(block: pa.Table, totals: np.ndarray, width: int, percent: int) -> pa.Table:
    """Each text's set size and, if other texts hold an n-gram of its prefix, that part of the prefix and the set."""
    rows = []
    end = 0
    for own in _sets(block, width):
        end += len(own)
        found = totals[0, end - len(own) : end]
        order = np.lexsort((own, found))[: len(own) - needed(len(own), percent) + 1] if len(own) else np.zeros(0, np.int64)
        shared = np.flatnonzero(found[order] > 1)
        grams = own[order][shared].view(np.int64)
        kept = len(grams) > 0
        rows.append(
            {
                "n_shingles": len(own),
                "digest": blake2b(own.tobytes(), digest_size=16).digest() if kept else None,
                "grams": grams,
                "places": shared,
                "members": pack_sorted(own) if kept else None,
            }
        )
    schema = pa.schema(
        [("n_shingles", pa.int64()), ("digest", pa.binary()), ("grams", pa.list_(pa.int64())), ("places", pa.list_(pa.int64())), ("members", pa.binary())]
    )
    found = pa.Table.from_pylist(rows, schema)
    return found.add_column(0, "doc_id", block["doc_id"])


def _spread(members: np.ndarray) -> np.ndarray:
    """Number of a set's members in each range of the hash space."""
    return np.bincount((members >> np.uint64(60)).astype(np.int64), minlength=CELLS)


def _alike(one: np.ndarray, others: list[np.ndarray], spreads: np.ndarray, percent: int) -> np.ndarray:
    """Indices of those of ``others`` that reach the similarity with ``one``; all are sorted sets.

    The suffix filter goes first: two sets cannot share more than the smaller number in
    each hash range. The rest is counted exactly.
    """
    sizes = spreads.sum(1) + len(one)
    most = np.minimum(_spread(one), spreads).sum(1)
    out = []
    for k in np.flatnonzero(100 * most >= percent * (sizes - most)).tolist():
        at = np.searchsorted(one, others[k])
        shared = int((one[np.minimum(at, len(one) - 1)] == others[k]).sum())
        if 100 * shared >= percent * (int(sizes[k]) - shared):
            out.append(k)
    return np.array(out, np.int64)


def _pair_links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs (``a``, ``b``) whose sets are similar."""

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = zip(map(unpack_sorted, batch["left"].to_pylist()), map(unpack_sorted, batch["right"].to_pylist()))
            keep = [len(_alike(x, [y], _spread(y)[None], percent)) > 0 for x, y in sets]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    left = sets.select(F.col("doc_id").alias("a"), F.col("members").alias("left"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("members").alias("right"))
    return pairs.join(left, "a").join(right, "b").select("a", "b", "left", "right").mapInArrow(verify, pairs.select("a", "b").schema)


def _group_links(open_grams: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between texts that share a prefix n-gram but are in different components.

    The n-grams whose texts are mostly of one component form a group. Its texts outside
    that component meet all its texts, in blocks of about SIDE by SIDE, so no task
    holds a whole group, and a text's set travels once per group, not per n-gram.
    """
    parts = open_grams.groupBy("gram", "component").agg(F.count("*").alias("n"))
    mains = parts.groupBy("gram").agg(F.max_by("component", F.struct("n", "component")).alias("main"))
    rows = stored(open_grams.join(mains, "gram").select("main", "doc_id", "component").distinct(), "groups")
    sizes = rows.groupBy("main").agg(F.count("*").alias("n_all"), F.count_if(F.col("component") != F.col("main")).alias("n_apart"))
    rows = rows.join(sizes, "main")
    chunks = lambda n: F.ceil(F.col(n) / SIDE).cast("int")
    drawn = lambda n: F.pmod(F.xxhash64("doc_id"), chunks(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), chunks(n) - 1))
    apart = rows.where("component <> main").select("main", drawn("n_apart").alias("i"), every("n_all").alias("j"), "doc_id", "component", F.lit(True).alias("apart"))
    both = rows.select("main", every("n_apart").alias("i"), drawn("n_all").alias("j"), "doc_id", "component", F.lit(False).alias("apart"))

    def compare(block: pa.Table) -> pa.Table:
        apart = np.array(block["apart"].to_pylist(), bool)
        ids, parts = block["doc_id"].to_pylist(), np.unique(np.array(block["component"].to_pylist()), return_inverse=True)[1]
        members = [unpack_sorted(x) for x in block["members"].to_pylist()]
        spreads = np.array([_spread(x) for x in members])
        others = np.flatnonzero(~apart)
        links = []
        for k in np.flatnonzero(apart).tolist():
            left = others[parts[others] != parts[k]]
            found = left[_alike(members[k], [members[x] for x in left], spreads[left], percent)]
            links += [(ids[k], ids[found[x]]) for x in np.unique(parts[found], return_index=True)[1]]
        return pa.table({"a": pa.array([x for x, _ in links], block["doc_id"].type), "b": pa.array([x for _, x in links], block["doc_id"].type)})

    kind = sets.schema["doc_id"].dataType.simpleString()
    return apart.union(both).join(sets.select("doc_id", "members"), "doc_id").groupBy("main", "i", "j").applyInArrow(compare, f"a {kind}, b {kind}")


def near_duplicate_components(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Components of texts linked by a Jaccard similarity of at least ``percent`` / 100.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. A text's set holds
    its distinct ``width``-word runs, lower-cased; a shorter text is one run, and a null
    or empty one has no set and no links. Returns one row per document: ``doc_id``,
    ``n_shingles`` and ``component_id``, the smallest id that links reach. Rows that repeat
    an id count as one document for links and each get its component; a null id
    has a null component.
    """
    found = stored(
        with_corpus_counts(
            docs.select("doc_id", "text"),
            lambda block: (np.concatenate(s := _sets(block, width)), np.ones((1, sum(map(len, s))), np.int8)),
            lambda block, totals: _prefixes(block, totals, width, percent),
            f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_shingles long, digest binary, grams array<long>, places array<long>, members binary",
        ),
        "prefixes",
    )
    likely = found.where("digest IS NOT NULL AND doc_id IS NOT NULL")
    # a group of equal sets may hold much of the corpus: its parts meet first, and then one text of each
    parted = likely.select("digest", "doc_id", F.pmod(F.xxhash64("doc_id"), F.lit(COPY_PARTS)).alias("part"))
    near = parted.groupBy("digest", "part").agg(F.min("doc_id").alias("near"))
    first = near.groupBy("digest").agg(F.min("near").alias("first"))
    copies = (
        parted.join(near, ["digest", "part"])
        .select(F.col("doc_id").alias("a"), F.col("near").alias("b"))
        .union(near.join(first, "digest").select("near", "first"))
        .where("a <> b")
    )
    sets = stored(likely.join(first.select("digest", F.col("first").alias("doc_id")), ["digest", "doc_id"]).dropDuplicates(["doc_id", "digest"]), "sets")

    parts = sets.select("doc_id", F.col("doc_id").alias("component")).distinct()
    grams = sets.select("doc_id", "n_shingles", F.explode(F.arrays_zip("grams", "places")).alias("g")).select(
        "doc_id", F.col("n_shingles").alias("n"), F.col("g.grams").alias("gram"), F.col("g.places").alias("place")
    )
    links = copies
    for turn in range(HUB_ROUNDS + 1):
        placed = grams.join(parts, "doc_id")
        split = placed.groupBy("gram").agg(
            F.min("component").alias("low"),
            F.max("component").alias("high"),
            F.min_by(F.struct("doc_id", "component", "n", "place"), F.xxhash64("doc_id", F.lit(turn))).alias("hub"),
        )
        split = split.where("low <> high")
        if turn == HUB_ROUNDS:
            new = _group_links(placed.join(split.select("gram"), "gram"), sets, percent)
        else:
            # the shared n-gram, at most all before it, and the shorter rest can be common
            most = F.least("place", "hub.place") + F.least(F.col("n") - F.col("place"), F.col("hub.n") - F.col("hub.place"))
            pairs = (
                placed.join(split, "gram")
                .where(F.col("component") != F.col("hub.component"))
                .where(100 * F.least("n", "hub.n") >= percent * F.greatest("n", "hub.n"))
                .where(100 * most >= percent * (F.col("n") + F.col("hub.n") - most))
                .select(F.greatest("doc_id", "hub.doc_id").alias("a"), F.least("doc_id", "hub.doc_id").alias("b"))
                .distinct()
            )
            new = _pair_links(pairs, sets, percent)
        links = links.union(stored(new, "near-links"))
        if turn < HUB_ROUNDS:
            joined = connected_components(links)
            links = joined.select(F.col("node").alias("a"), F.col("component").alias("b"))
            parts = parts.select("doc_id").join(joined, F.col("doc_id") == F.col("node"), "left").select("doc_id", F.coalesce("component", "doc_id").alias("component"))
            parts = stored(parts, "parts")
    joined = connected_components(links)
    return (
        found.select("doc_id", "n_shingles")
        .join(joined, F.col("doc_id") == F.col("node"), "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate components of all ``documents``."""
    return near_duplicate_components(spark.read.parquet(f"{data_dir}/documents.parquet"))
