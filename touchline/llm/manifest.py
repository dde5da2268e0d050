"""Merkle manifest of a data set, with a proof for every row.

Each row is a leaf, the leaves of a group (say, a source) form a tree, and the
groups' roots form the tree of the data set.  A parent is the SHA-256 of up to
``ARITY`` children.  While it is hashed, the state before each child is kept as
a copy.  To check a row, folding resumes the state at its place, adds the row's
digest and the siblings to the right, and so on to the root; siblings to the
left are never hashed again.

Trees are built in subtrees of a fixed height, each in one task, so neither a
huge group nor a huge number of groups has to fit anywhere.  Only digests are
shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.storage import stored
from touchline.operators.scan import global_positions, group_ranks

#: Children of a parent.
ARITY = 3
#: Levels of a subtree that one task builds, over 2,187 nodes at most.
HEIGHT = 7
#: What a row's leaf covers, in this order.
COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")

_PATH = "array<struct<left:string,right:string>>"
_ARROW_PATH = pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))


def row_digest(columns: Sequence[Column | str]) -> Column:
    """SHA-256 of a row: each value with its byte count, and a dash for a null."""
    def field(value: Column | str) -> Column:
        text = (F.col(value) if isinstance(value, str) else value).cast("string")
        return F.when(text.isNull(), "-").otherwise(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text))

    return F.sha2(F.concat(*map(field, columns)).cast("binary"), 256)


class Subtree:
    """Parents over neighbouring nodes, each with its hash states before every child.

    With a ``height`` the tree rises by that many levels, else until one node is left.
    """

    def __init__(self, digests: Sequence[bytes], height: int | None = None):
        self.levels: list[tuple[list, Sequence[bytes]]] = []
        while len(digests) > 1 if height is None else len(self.levels) < height:
            states, parents = [], []
            for start in range(0, len(digests), ARITY):
                state = sha256()
                for child in digests[start:start + ARITY]:
                    states.append(state.copy())
                    state.update(child)
                parents.append(state.hexdigest().encode())
            self.levels.append((states, digests))
            digests = parents
        self.root = digests[0]

    def path(self, place: int) -> Iterator[tuple[bytes, object, bytes]]:
        """Left siblings, the state after them, and right siblings on each level."""
        for states, digests in self.levels:
            first = place - place % ARITY
            yield b"".join(digests[first:place]), states[place], b"".join(digests[place + 1:first + ARITY])
            place //= ARITY


def fold(digest: bytes, path: Sequence[tuple[bytes, object, bytes]]) -> bytes:
    """The root that a node's digest leads to."""
    for _, state, right in path:
        state = state.copy()
        state.update(digest + right)
        digest = state.hexdigest().encode()
    return digest


def _sorted(table: pa.Table) -> tuple[pa.Table, list[bytes]]:
    table = table.sort_by("place")
    return table, [digest.encode() for digest in table["digest"].to_pylist()]


def _below(nodes: DataFrame, height: int) -> DataFrame:
    return nodes.withColumn("subtree", F.expr(f"place div {ARITY ** height}"))


def _climb(nodes: DataFrame, height: int) -> list[DataFrame]:
    """``nodes`` (tree, place, digest) and the subtrees above, tier by tier, up to one for each tree.

    ``whole`` marks a subtree that is all of its tree, which ends at its single root.
    """
    def root(table: pa.Table) -> pa.Table:
        table, digests = _sorted(table)
        return pa.table({"tree": table["tree"][:1], "place": table["subtree"][:1],
                         "full": [Subtree(digests, height).root.decode()], "alone": [Subtree(digests).root.decode()]})

    tiers = [nodes]
    while len(tiers) == 1 or not tiers[-1].where("place = 1").isEmpty():
        roots = stored(_below(tiers[-1].select("tree", "place", "digest"), height).groupBy("tree", "subtree")
                       .applyInArrow(root, "tree string, place long, full string, alone string"))
        split = roots.where("place = 1").select("tree", F.lit(False).alias("whole"))
        whole = F.coalesce("whole", F.lit(True))
        tiers.append(roots.join(split, "tree", "left").select(
            "tree", "place", whole.alias("whole"), F.when(whole, F.col("alone")).otherwise(F.col("full")).alias("digest")))
    return tiers


def _paths(digests: list[bytes], above: pa.Table, height: int) -> Iterator[list[tuple[bytes, object, bytes]]]:
    """The path of every node in a subtree to the root of all."""
    tree = Subtree(digests, None if above["whole"][0].as_py() else height)
    upper = [(p["left"].encode(), sha256(p["left"].encode()), p["right"].encode()) for p in above["path"][0].as_py()]
    for place in range(len(digests)):
        yield [*tree.path(place), *upper]


def _descend(nodes: DataFrame, above: DataFrame, height: int, run: Callable, schema: str) -> DataFrame:
    """Hand each subtree's path on to the nodes below it."""
    return (_below(nodes, height).groupBy("tree", "subtree")
            .cogroup(above.withColumnRenamed("place", "subtree").groupBy("tree", "subtree"))
            .applyInArrow(run, schema))


def _with_paths(tiers: list[DataFrame], above: DataFrame, height: int) -> DataFrame:
    """Paths of all nodes of the lowest of ``tiers``, given those of the highest."""
    def run(below: pa.Table, above: pa.Table) -> pa.Table:
        below, digests = _sorted(below)
        paths = [[{"left": left.decode(), "right": right.decode()} for left, _, right in path]
                 for path in _paths(digests, above, height)]
        return pa.table({"tree": below["tree"], "place": below["place"], "whole": below["whole"],
                         "path": pa.array(paths, _ARROW_PATH),
                         "subroot": pa.array(above["subroot"].to_pylist() * len(below), pa.string())})

    for nodes in reversed(tiers[:-1]):
        above = _descend(nodes, above, height, run, f"tree string, place long, whole boolean, path {_PATH}, subroot string")
    return above


def _with_proofs(leaves: DataFrame, above: DataFrame, height: int, kinds: list[str]) -> DataFrame:
    """Proof and folded root of every leaf, given the paths of the subtrees above."""
    def run(below: pa.Table, above: pa.Table) -> pa.Table:
        below, digests = _sorted(below)
        proofs, folded = [], []
        for path, received in zip(_paths(digests, above, height), below["received"].to_pylist()):
            proofs.append(sha256(b"".join(x for left, _, right in path for x in (left, right))).hexdigest())
            folded.append(fold(received.encode(), path).decode())
        return pa.table({"id": below["id"], "member": below["member"], "leaf": below["digest"],
                         "subroot": pa.array(above["subroot"].to_pylist() * len(below), pa.string()),
                         "proof_sha256": proofs, "folded_root": folded})

    return _descend(leaves, above, height, run, f"id {kinds[0]}, member {kinds[1]}, leaf string, subroot string, "
                                                "proof_sha256 string, folded_root string")


def merkle_manifest(df: DataFrame, id_column: str = "doc_id", group_column: str = "source",
                    columns: Sequence[str] = COLUMNS, received: dict[str, Column] | None = None,
                    height: int = HEIGHT) -> DataFrame:
    """Leaf, roots and proof of every row, and whether the row as received still fits.

    Returns the id and the group, ``leaf``, ``subroot`` (of the group), ``root``,
    ``proof_sha256`` (over all siblings, from the leaf up and left to right),
    ``folded_root`` and ``verified``.  ``received`` gives columns as they are
    found now, if they may differ from those that the manifest was made of; the
    folded root then follows from them and the original siblings.

    Leaves are in the order of their ids, nulls first; rows with the same id by
    digest.  A null group comes before all others.  Other columns are left out.
    An empty table has no rows and no root.
    """
    received = received or {}
    member = F.col(group_column).cast("string")
    rows = df.select(
        F.col(id_column).alias("id"), F.col(group_column).alias("member"),
        F.coalesce(F.concat(F.lit("="), member), F.lit("")).alias("tree"), row_digest(columns).alias("digest"),
        row_digest([received.get(c, F.col(c)) for c in columns]).alias("received"))
    leaves = stored(group_ranks(rows, ["tree"], ["id", "digest", "received"], name="place"))
    tiers = _climb(leaves, height)
    groups = stored(global_positions(tiers[-1].select(F.col("tree").alias("group"), "digest", "whole"), ["group"], "number")
                    .select("group", "whole", "digest", F.lit("").alias("tree"), (F.col("number") - 1).alias("place")))
    tops = _climb(groups, height)
    root = tops[-1].first()
    above = tops[-1].select("tree", "place", "whole", F.array().cast(_PATH).alias("path"), F.lit("").alias("subroot"))
    above = groups.join(_with_paths(tops, above, height).select("place", "path"), "place").select(
        F.col("group").alias("tree"), F.lit(0).cast("long").alias("place"), "whole", "path", F.col("digest").alias("subroot"))
    proven = _with_proofs(leaves, _with_paths(tiers[1:], above, height), height,
                          [df.schema[c].dataType.simpleString() for c in (id_column, group_column)])
    root = F.lit(root and root["digest"])
    return proven.select(F.col("id").alias(id_column), F.col("member").alias(group_column), "leaf", "subroot",
                         root.alias("root"), "proof_sha256", "folded_root", (F.col("folded_root") == root).alias("verified"))


def document_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Proofs of all documents; every second one is checked as if its line breaks had been lost."""
    documents = spark.read.parquet(f"{root}/documents.parquet")
    broken = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0
    text = F.when(broken, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    return merkle_manifest(documents, received={"text": text}).drop("source")
