"""Similarity join of texts on their word n-grams, through prefix trees.

Two texts link when the Jaccard similarity of their sets of distinct ``width``-
word shingles is at least ``percent`` / 100.  The join is exact:

1. A sketch of all repeated shingles shows which of them surely occur in one
   text only.  A text with more than 1 - t of its set unique can't link and
   drops out; for most texts this is the end.
2. The rest are ordered by (estimated frequency, hash), the same order for all.
   Linked sets share one of their first few shingles in it, so texts that share
   one, directly or through others, form a cluster.
3. Within a cluster the ordered sets are stored in a prefix tree.  A walk over
   the tree carries the overlap with every other set at once, shares it among
   all sets below a node, and leaves a whole branch when the longest set below
   it can't lift any overlap to the bound of the smallest.

Equal sets are compared once.  Clusters beyond ``BLOCK`` sets are split into
blocks.  A set goes to those pairs of blocks in which the other block holds one
of its first shingles, so a chain of texts that each share something with the
next is compared along the chain only.  Where only the groups are asked for, the
first block meets the others first, and further pairs only where the cluster has
not yet become one component.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.components import components
from touchline.llm.sketch import repeat_sketch
from touchline.llm.storage import free_name, lookup, shuffle_partitions, stored
from touchline.llm.text import (
    binary_rows, mix, prefix_sums, span_hashes, text_bytes, text_chunks, word_hashes)

WIDTH = 5
PERCENT = 75
#: Size of the sketch; most of a set has to look repeated, so a rough one does.
LOG_CELLS = 27
#: Sets that meet in one task.
BLOCK = 1000


def shingle_sets(column: pa.Array, width: int = WIDTH) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text, and where each text's begin.

    Letters A-Z count as a-z.  A text with fewer than ``width`` words has its
    whole word sequence as the only shingle, one without words has none.
    """
    items, offsets = word_hashes(*text_bytes(column), lower=True)
    words = np.diff(offsets)
    counts = np.where(words >= width, words - width + 1, words > 0)
    ends = np.concatenate([[0], np.cumsum(counts)])
    starts = np.arange(ends[-1]) + np.repeat(offsets[:-1] - ends[:-1], counts)
    stops = np.minimum(starts + width, np.repeat(offsets[1:], counts))
    hashes = span_hashes(prefix_sums(items), starts, stops)
    for a, b in zip(ends[:-1], ends[1:]):
        hashes[a:b].sort()
    new = np.ones(len(hashes), bool)
    new[1:] = hashes[1:] != hashes[:-1]
    new[ends[:-1][counts > 0]] = True
    return hashes[new], np.concatenate([[0], np.cumsum(new)])[ends]


def _all_shingles(width: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in text_chunks(batches, "_text"):
            yield shingle_sets(batch["_text"], width)[0]

    return run


_SETS = "doc_id long, n_shingles long, node long, prefix array<bigint>, shared binary"


def _candidate_sets(width: int, percent: int, sketch):
    """All texts with their set sizes; those that may link also get their set."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in text_chunks(batches, "_text"):
            hashes, ends = shingle_sets(batch["_text"], width)
            sizes = np.diff(ends)
            repeated = sketch.value.maybe_repeated(hashes)
            order = np.concatenate([[0], np.cumsum(repeated)])[ends]
            shared = np.diff(order)
            linked = np.flatnonzero((100 * shared >= percent * sizes) & (sizes > 0))
            sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(hashes, 3), dtype=np.uint64)])
            nodes = mix(sums[ends[1:]] - sums[ends[:-1]], 5).astype(np.int64)
            hashes = hashes[repeated]
            often = sketch.value.frequency(hashes)
            prefixes: list = [None] * len(sizes)
            sets: list = [None] * len(sizes)
            for k in linked:
                node = int(nodes[k])
                if node in seen:
                    continue
                seen.add(node)
                own = slice(order[k], order[k + 1])
                unique = sizes[k] - shared[k]
                first = sizes[k] - -(-percent * sizes[k] // 100) + 1 - unique
                prefixes[k] = hashes[own][np.argsort(often[own], kind="stable")[:first]].astype(np.int64)
                sets[k] = hashes[own].tobytes()
            may = np.zeros(len(sizes), bool)
            may[linked] = True
            yield pa.record_batch([
                batch["doc_id"], pa.array(sizes.astype(np.int64)), pa.array(nodes, mask=~may),
                pa.array(prefixes, pa.list_(pa.int64())), pa.array(sets, pa.binary())],
                ["doc_id", "n_shingles", "node", "prefix", "shared"])

    return run


class _Tree:
    """Ordered sets as a prefix tree: sorted sequences and the depths they share."""

    def __init__(self, sets: list[np.ndarray]):
        keys = [s.astype(">u4").tobytes() for s in sets]
        self.order = sorted(range(len(sets)), key=keys.__getitem__)
        self.sets = [sets[k] for k in self.order]
        self.common = [0]
        for a, b in zip(self.sets, self.sets[1:]):
            size = min(len(a), len(b))
            differ = np.flatnonzero(a[:size] != b[:size])
            self.common.append(int(differ[0]) if len(differ) else size)


def tree_links(sets: list[np.ndarray], sizes: np.ndarray, left: np.ndarray, right: np.ndarray,
               percent: int = PERCENT) -> Iterator[tuple[int, np.ndarray]]:
    """For each set in ``left``, the sets in ``right`` similar enough to it.

    ``sets`` hold the shingles that can be shared, ``sizes`` the full set sizes.
    """
    tokens, local, often = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rank = np.empty(len(tokens), np.int64)
    rank[np.argsort(often, kind="stable")] = np.arange(len(tokens))
    cuts = np.cumsum([len(s) for s in sets])[:-1]
    ranked = [np.sort(r[o > 1]) for r, o in zip(np.split(rank[local], cuts), np.split(often[local], cuts))]
    # Which sets of the right side hold each shingle.
    lengths = [len(ranked[k]) for k in right]
    held = np.concatenate([ranked[k] for k in right])
    by_token = np.argsort(held, kind="stable")
    holders = np.repeat(np.arange(len(right)), lengths)[by_token]
    places = np.searchsorted(held[by_token], np.arange(len(tokens) + 1))

    def overlap(shingles: np.ndarray) -> np.ndarray:
        a, n = places[shingles], places[shingles + 1] - places[shingles]
        at = np.arange(n.sum()) + np.repeat(a - (np.cumsum(n) - n), n)
        return np.bincount(holders[at], minlength=len(right))

    tree = _Tree([ranked[k] for k in left])
    lengths, common = np.array([len(s) for s in tree.sets]), np.array(tree.common)
    own = np.asarray(left)[tree.order]
    stack = [(0, len(own), 0, np.zeros(len(right), np.int64))]
    while stack:
        low, high, depth, shared = stack.pop()
        # similarity >= t  <=>  overlap * (1 + t) >= t * (size + size)
        needed = percent * (sizes[own[low:high]].min() + sizes[right])
        if ((100 + percent) * (shared + lengths[low:high].max() - depth) < needed).all():
            continue
        end = common[low + 1:high].min() if high - low > 1 else lengths[low]
        if end > depth:
            stack.append((low, high, end, shared + overlap(tree.sets[low][depth:end])))
        elif high - low > 1:
            cuts = [low, *low + 1 + np.flatnonzero(common[low + 1:high] == end), high]
            stack.extend((a, b, depth, shared) for a, b in zip(cuts, cuts[1:]))
        else:
            yield own[low], right[(100 + percent) * shared >= needed]


def _root(parent: np.ndarray, k: int) -> int:
    while parent[k] != k:
        parent[k] = parent[parent[k]]
        k = parent[k]
    return k


def _link_blocks(percent: int):
    """Spanning links between the sets of one block, or of two blocks.

    ``links`` counts the texts with other sets that each set is similar to there.
    """
    def run(table: pa.Table) -> pa.Table:
        cluster = np.asarray(table["cluster"])
        rows = np.argsort(cluster, kind="stable")
        made = []
        for own in np.split(rows, np.flatnonzero(np.diff(cluster[rows])) + 1):
            nodes, first = np.unique(np.asarray(table["node"])[own], return_index=True)
            if len(nodes) < 2:
                continue
            own = own[first]
            sizes = np.asarray(table["n_shingles"])[own]
            side = np.asarray(table["side"])[own]
            sets = [np.frombuffer(table["shared"][int(k)].as_buffer(), np.uint64) for k in own]
            left, right = np.flatnonzero(side != 1), np.flatnonzero(side != 0)
            if not len(left) or not len(right):
                continue
            copies = np.asarray(table["copies"])[own]
            links = np.zeros(len(own), np.int64)
            parent = np.arange(len(own))
            for k, found in tree_links(sets, sizes, left, right, percent):
                found = found[found != k]
                links[k] += copies[found].sum()
                if side[k] == 0:
                    links[found] += copies[k]
                for other in found:
                    a, b = _root(parent, int(k)), _root(parent, int(other))
                    parent[max(a, b)] = min(a, b)
            roots = np.array([_root(parent, k) for k in range(len(own))])
            some = links > 0
            made.append((nodes[some], nodes[roots[some]], links[some]))
        a, b, links = map(np.concatenate, zip(*made)) if made else (np.zeros(0, np.int64),) * 3
        return pa.table({"a": a, "b": b, "links": links})

    return run


def _compare(pairs: DataFrame, percent: int) -> DataFrame:
    """Links within the groups of ``pairs`` (task, cluster, node, n_shingles, copies, side, shared)."""
    return pairs.groupBy("task").applyInArrow(_link_blocks(percent), "a long, b long, links long")


def jaccard_components(df: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                       width: int = WIDTH, percent: int = PERCENT,
                       log_cells: int = LOG_CELLS, block: int = BLOCK, count_links: bool = True) -> DataFrame:
    """(doc_id, n_shingles, component_id, n_links) for every row of ``df``.

    ``component_id`` is the smallest id reachable over links, the row's own
    included; ``n_links`` counts the other rows that the row links with, copies
    included.  Without ``count_links`` that column is left out, which spares
    comparisons in large groups.  Null and empty texts have no shingles and no links; rows that
    repeat link with each other; a row with a null id takes part, and has the
    component of its links.  Equality is that of 64-bit hashes.
    """
    texts = df.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("_text"))
    sketch = repeat_sketch(texts, _all_shingles(width), log_cells)
    sets = stored(texts.mapInArrow(_candidate_sets(width, percent, sketch), _SETS))
    return components_of_sets(sets, percent, block, count_links)


def components_of_sets(sets: DataFrame, percent: int, block: int, count_links: bool = True) -> DataFrame:
    known = sets.where("shared is not null")
    prefixes = known.select("node", F.explode("prefix").alias("shingle"))
    hubs = prefixes.groupBy("shingle").agg(F.min("node").alias("hub"), F.max("node").alias("last"))
    near = (prefixes.join(hubs.where("hub <> last"), "shingle")
            .select(F.col("node").alias("a"), F.col("hub").alias("b")).distinct())
    clusters = components(near).withColumnRenamed("component", "cluster")
    spread = clusters.groupBy("cluster").agg(F.ceil(F.count("*") / block).alias("blocks"))
    # One set may stand for very many rows.
    distinct = stored(sets.where("node is not null").groupBy("node").agg(
        F.min("doc_id").alias("first"), F.count("*").alias("copies")))
    clusters = stored(clusters.join(spread, "cluster").join(distinct.drop("first"), "node").withColumn(
        "own", F.pmod(F.xxhash64("node"), F.col("blocks"))))
    members = known.select("node", "n_shingles", "shared").join(lookup(clusters), "node")
    reach = _blocks_in_reach(prefixes, clusters.where("blocks > 1"))
    tasks = 4 * shuffle_partitions(sets)

    small = members.where("blocks = 1").select(
        F.pmod(F.xxhash64("cluster"), F.lit(tasks)).alias("task"), "cluster", "node", "n_shingles", "copies",
        F.lit(2).alias("side"), "shared")
    large = members.where("blocks > 1").join(reach, "node").withColumn(
        "reach", F.coalesce("reach", F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    if count_links:
        every = _block_pairs(large, F.transform(
            "reach", lambda k: F.struct(F.least("own", k).alias("i"), F.greatest("own", k).alias("j"))))
        links = stored(_compare(small.unionAll(every), percent))
    else:
        links = _spanning_links(clusters, small, large, percent)

    # Rows that can't link (most of them) keep their own id without a join.
    counts = links.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    labels = (distinct.join(components(links.select("a", "b")), "node", "left")
              .withColumn("component", F.coalesce("component", "node")))
    least = labels.groupBy("component").agg(F.min("first").alias("least"))
    found, alone = ["least"], [F.col("doc_id").alias("component_id")]
    if count_links:
        labels = labels.join(counts, "node", "left").withColumn(
            "n_links", F.coalesce("links", F.lit(0)) + F.col("copies") - 1)
        found, alone = [*found, "n_links"], [*alone, F.lit(0).cast("long").alias("n_links")]
    ids = stored(labels.join(least, "component").select("node", *found))
    rows = sets.select("doc_id", "n_shingles", "node")
    return rows.where("node is null").select("doc_id", "n_shingles", *alone).unionAll(
        rows.where("node is not null").join(lookup(ids), "node").select(
            "doc_id", "n_shingles", F.coalesce("least", "doc_id").alias("component_id"), *found[1:]))


def _blocks_in_reach(prefixes: DataFrame, members: DataFrame) -> DataFrame:
    """(node, reach): the blocks that hold one of a set's first shingles; null for all blocks."""
    held = prefixes.join(members.select("node", "own", "blocks"), "node")
    blocks = held.groupBy("shingle").agg(F.collect_set("own").alias("held"))
    # A shingle of every block needs no list of them.
    reach = held.join(blocks, "shingle").select("node", F.when(F.size("held") < F.col("blocks"), F.col("held")).alias("held"))
    return stored(reach.groupBy("node").agg(
        F.when(F.every(F.col("held").isNotNull()), F.array_distinct(F.flatten(F.collect_set("held")))).alias("reach")))


def _spanning_links(clusters: DataFrame, small: DataFrame, large: DataFrame, percent: int) -> DataFrame:
    """Enough links to connect each component; their counts are not complete."""
    # The first block against every block, each block against itself.
    first = _block_pairs(large, F.transform(
        F.filter("reach", lambda k: (k == 0) | (F.col("own") == 0) | (k == F.col("own"))),
        lambda k: F.struct(F.least("own", k).alias("i"), F.greatest("own", k).alias("j"))))
    links = stored(_compare(small.unionAll(first), percent))
    if not clusters.where("blocks > 1").isEmpty():
        joined = clusters.where("blocks > 1").join(
            components(links.select("a", "b")), "node", "left").withColumn("component", F.coalesce("component", "node"))
        open_ = joined.groupBy("cluster").agg(F.min("component").alias("x"), F.max("component").alias("y"))
        rest = large.join(open_.where("x <> y").select("cluster"), "cluster", "left_semi")
        rest = _block_pairs(rest, F.transform(
            F.filter("reach", lambda k: (k > 0) & (k != F.col("own"))),
            lambda k: F.struct(F.least("own", k).alias("i"), F.greatest("own", k).alias("j"))),
            F.col("own") > 0)
        links = links.unionAll(_compare(rest, percent))
    return links


def _block_pairs(members: DataFrame, pairs, keep=None) -> DataFrame:
    """Copy each set to the block pairs it takes part in; side 2 is both sides."""
    members = members if keep is None else members.where(keep)
    out = members.select("cluster", "node", "n_shingles", "copies", "shared", "own", F.explode(pairs).alias("p"))
    return out.select(
        F.xxhash64("cluster", "p").alias("task"), "cluster", "node", "n_shingles", "copies",
        F.when(F.col("p.i") == F.col("p.j"), 2).when(F.col("own") == F.col("p.i"), 0).otherwise(1).alias("side"),
        "shared")


def one_per_component(df: DataFrame, text_column: str = "text", width: int = WIDTH,
                      percent: int = PERCENT) -> DataFrame:
    """``df`` with one row of every group of similar texts.

    Rows without words are in no group and stay; of rows equal in every column
    one stays.
    """
    row = free_name(df, "_row")
    keyed = df.withColumn(row, F.xxhash64(*df.columns))
    found = jaccard_components(keyed, row, text_column, width, percent, count_links=False)
    kept = found.where("doc_id = component_id").select(F.col("doc_id").alias(row))
    return keyed.join(kept, row, "left_semi").dropDuplicates([row]).drop(row)


def document_components(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate component and number of links of every document."""
    return jaccard_components(spark.read.parquet(f"{root}/documents.parquet"))
