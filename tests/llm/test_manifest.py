"""The manifest against a plain tree in one process."""

import hashlib
import random

import pytest

from postlens.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def _hash(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _leaf(row):
    return _hash(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def _tree(nodes):
    """The root of a list of digests, and for each the siblings (left, right) on its way there."""
    ways, members = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 3, len(nodes))) for i in range(0, len(nodes), 3)]
        for run in runs:
            for i in run:
                for leaf in members[i]:
                    ways[leaf].append(("".join(nodes[k] for k in run if k < i), "".join(nodes[k] for k in run if k > i)))
        members = [[leaf for i in run for leaf in members[i]] for run in runs]
        nodes = [_hash(*(nodes[i] for i in run)) for run in runs]
    return nodes[0], ways


def _expected(rows, received):
    """(doc_id, leaf) to the other columns."""
    order = lambda row: (row[0] is not None, row[0] or 0, _leaf(row))
    sources = sorted({row[1] for row in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: sorted((row for row in rows if row[1] == s), key=order) for s in sources}
    subroots = {s: _tree([_leaf(row) for row in own]) for s, own in trees.items()}
    root, tops = _tree([subroots[s][0] for s in sources])
    found = []
    for source, top in zip(sources, tops):
        subroot, ways = subroots[source]
        for row, way in zip(trees[source], ways):
            folded = _leaf((*row[:4], received(row[4])))
            for left, right in way + top:
                folded = _hash(left, folded, right)
            proof = _hash(*(side for pair in way + top for side in pair))
            found.append((row[0], source, _leaf(row), subroot, root, proof, folded, folded == root))
    return found


def _build(spark, rows, received=lambda text: text, levels=manifest.LEVELS):
    table = spark.createDataFrame([(*row, received(row[4]), "x", "y") for row in rows], f"{SCHEMA}, received string, leaf string, `tree` string")
    return [tuple(r) for r in manifest.build(table.repartition(5), {"text": "received"}, levels=levels).collect()]


def _key(row):
    return tuple((v is not None, v) for v in row)


@pytest.mark.parametrize("levels", [1, 2, 6])
def test_manifest_equals_a_plain_tree(spark, levels):
    # Sources of many sizes, a null and an empty one, one with half of the rows; a null key, repeated rows and keys.
    draw = random.Random(levels)
    sources = [None, "", "é", "z", "a", "s", *["hot"] * 6]
    rows = [(i, draw.choice(sources), draw.choice(["en", None]), i, draw.choice(["a\nb", "", None, "ü" * i])) for i in range(130)]
    rows += [(500, "lone", None, None, None), (None, "a", None, 1, "x"), rows[3], rows[3], (7, "a", None, 2, "other")]
    received = lambda text: text and text.replace("\n", "")
    found = _build(spark, rows, received, levels)
    assert sorted(found, key=_key) == sorted(_expected(rows, received), key=_key)
    assert {row[7] for row in found} == {True, False}


def test_small_tables(spark):
    assert _build(spark, []) == []
    row = (1, None, None, None, None)
    leaf = _leaf(row)
    assert _build(spark, [row]) == [(1, None, leaf, leaf, leaf, _hash(), leaf, True)]


def test_very_long_text_and_string_keys(spark):
    table = spark.createDataFrame([("b", "s", "word " * 400_000), ("a", "s", "")], "name string, origin string, text string")
    found = manifest.build(table, columns=("name", "text"), source="origin", key="name").orderBy("name").collect()
    leaves = [_leaf(("a", "")), _leaf(("b", "word " * 400_000))]
    assert [r.leaf for r in found] == leaves and found[0].root == _hash(*leaves) and all(r.verified for r in found)
    assert found[0].proof_sha256 == _hash(leaves[1])
