"""The manifest against a plain recursive tree, on small rows that include odd ones."""

from __future__ import annotations

from hashlib import sha256
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from touchline.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, tree string, place string"


def _hash(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def _leaf(row: tuple) -> str:
    return _hash(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def _tree(digests: list[str]) -> tuple[str, list[list[tuple[list[str], list[str]]]]]:
    """The root, and for every digest its left and right siblings on each level."""
    paths, at = [[] for _ in digests], list(range(len(digests)))
    while len(digests) > 1:
        for path, k in zip(paths, at):
            first = k - k % 3
            path.append((digests[first:k], digests[k + 1:first + 3]))
        at = [k // 3 for k in at]
        digests = [_hash(*digests[k:k + 3]) for k in range(0, len(digests), 3)]
    return digests[0], paths


def _expected(rows: list[tuple]) -> dict[int, tuple]:
    rows = sorted(rows, key=lambda r: (r[1] is not None, (r[1] or "").encode(), r[0]))
    trees = [(list(own), *_tree([_leaf(r) for r in own]))
             for own in (list(g) for _, g in groupby(rows, key=lambda r: r[1]))]
    root, tops = _tree([subroot for _, subroot, _ in trees])
    out = {}
    for (own, subroot, paths), top in zip(trees, tops):
        for row, path in zip(own, paths):
            path = [*path, *top]
            digest = _leaf((*row[:4], row[4] and row[4].replace("\n", "")))
            for left, right in path:
                digest = _hash(*left, digest, *right)
            out[row[0]] = (_leaf(row), subroot, root, _hash(*(x for side in path for s in side for x in s)),
                           digest, digest == root)
    return out


@pytest.mark.parametrize("height", [1, 2, 7])
def test_manifest_equals_a_plain_tree(spark, height):
    sources = [None, "", "é", "z", "a", "hot", "=", *(f"s{k}" for k in range(5))]
    rows = [(k, "hot" if k % 3 else sources[k // 3 % len(sources)], None if k % 5 else "en", k * 7 or None,
             [None, "", "a\nb", "ü" * 50_000, "same"][k % 5]) for k in range(-3, 80)]
    df = spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA)
    got = manifest.merkle_manifest(df, received={"text": F.replace("text", F.lit("\n"), F.lit(""))}, height=height).collect()
    assert {r.doc_id: tuple(r)[2:] for r in got} == _expected(rows)
    assert {r.doc_id: r.source for r in got} == {r[0]: r[1] for r in rows}


def test_odd_tables_have_a_manifest(spark):
    df = spark.createDataFrame([(None, None, None, None, None, "", "")] * 3 + [(1, "a", "en", 1, "x", "", "")] * 2, SCHEMA)
    got = manifest.merkle_manifest(df).collect()
    assert len(got) == 5 and all(r.verified for r in got) and len({r.root for r in got}) == 1
    assert manifest.merkle_manifest(df.limit(0)).isEmpty()
    one = manifest.merkle_manifest(df.limit(1)).first()
    assert one.leaf == one.subroot == one.root == _hash("-----") and one.proof_sha256 == _hash()
    # Made up for the test: a text with bytes that are no UTF-8.
    broken = df.withColumn("text", F.expr("cast(X'ff61' as string)"))
    assert all(r.verified for r in manifest.merkle_manifest(broken).collect())
