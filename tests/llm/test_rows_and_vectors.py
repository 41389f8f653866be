"""Exact copies, manifests and whitening against plain versions of what they compute. All rows are made up for the tests."""

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tripcraft.llm.exact_copies import drop_copies, mark_copies
from tripcraft.llm.row_manifest import proof_digest, prove_rows
from tripcraft.llm.vector_whitening import whiten

# Columns named like those that the operators use inside.
CLASHING = "doc_id long, source string, lang string, n_chars long, text string, row string, content string, tree string, place long, x string"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def odd_docs(spark):
    """A source with most rows, copies with other white space, a large group, nulls, a repeated row and a very long text."""
    draw = random.Random(4)
    texts = [None, "", " \n", "Ärger im Zug", "Ärger  im\tZug", "ärger im Zug", "a\xa0b", "ab", "long Text " * 30_000, "x\x0by", "xy"]
    rows = [(i, "hot", "en", 3, text) for i, text in enumerate(texts)]
    rows += [(100 + i, "hot", "en", 4, "the SAME again" + " " * (i % 3)) for i in range(300)]
    rows += [(1000 + i, draw.choice(["b", "é", "z", None, ""]), None, None, f"Text {draw.randrange(60)}") for i in range(200)]
    rows += [rows[3], (5000, "alone", "en", 1, "Q"), (None, "b", "en", 1, "no key"), (None, None, None, None, None)]
    return spark.createDataFrame([(*row, "r", "c", "t", 7, "x") for row in rows], CLASHING).repartition(5)


def test_copies_equal_a_plain_grouping(odd_docs):
    groups = defaultdict(list)
    for row in odd_docs.collect():
        groups[re.sub(r"[\x20\x09-\x0D]", "", row.text or "")].append(row)
    expected = []
    for content, rows in groups.items():
        best = min(rows, key=lambda r: (-len(r.text or ""), r.doc_id is None, r.doc_id or 0))
        for row in rows:
            kept = row.doc_id == best.doc_id and len(row.text or "") == len(best.text or "")
            expected.append((row.doc_id, best.doc_id, len(rows), kept, sha(content)))
    assert sorted(map(tuple, mark_copies(odd_docs).collect()), key=repr) == sorted(expected, key=repr)


def test_texts_with_one_digest_are_told_apart(odd_docs):
    by_sha = mark_copies(odd_docs).drop("digest").collect()
    by_crc = mark_copies(odd_docs, digest=lambda text: (F.crc32(text) % 3).cast("string")).drop("digest").collect()
    assert sorted(by_crc, key=repr) == sorted(by_sha, key=repr)


def test_one_document_stays_for_each_text(odd_docs):
    left = drop_copies(odd_docs)
    contents = [re.sub(r"[\x20\x09-\x0D]", "", row.text or "") for row in left.collect()]
    assert left.columns == odd_docs.columns
    assert len(contents) == len(set(contents)) == mark_copies(odd_docs).select("digest").distinct().count()


def plain_manifest(rows, received):
    """Leaf, subroot, root, proof and folded root of every row, by lists."""

    def leaf(row, text):
        fields = [row.doc_id, row.source, row.lang, row.n_chars, text]
        return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in fields))

    def climb(nodes):
        """The top node, and for every node its siblings level by level as (before, after)."""
        paths, at = [[] for _ in nodes], list(range(len(nodes)))
        while len(nodes) > 1:
            for i, place in enumerate(at):
                start = place // 16 * 16
                paths[i].append(("".join(nodes[start:place]), "".join(nodes[place + 1 : start + 16])))
            nodes = [sha("".join(nodes[start : start + 16])) for start in range(0, len(nodes), 16)]
            at = [place // 16 for place in at]
        return nodes[0], paths

    sources = defaultdict(list)
    for row in rows:
        sources[row.source].append((leaf(row, row.text), leaf(row, received(row.text)), row))
    names = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    for name in names:
        sources[name].sort(key=lambda item: (item[2].doc_id is not None, item[2].doc_id or 0, item[0]))
    trees = {name: climb([item[0] for item in sources[name]]) for name in names}
    root, above = climb([trees[name][0] for name in names])
    found = []
    for name, path_above in zip(names, above, strict=True):
        subroot, paths = trees[name]
        for (node, folded, row), path in zip(sources[name], paths, strict=True):
            proof = sha("".join(a + b for a, b in path + path_above))
            for before, after in path + path_above:
                folded = sha(before + folded + after)
            found.append((row.doc_id, node, subroot, root, proof, folded, folded == root))
    return found


@pytest.mark.parametrize("extra_sources", [0, 40])
def test_manifest_equals_plain_hash_trees(spark, odd_docs, extra_sources):
    more = spark.range(extra_sources).selectExpr("id + 9000 doc_id", "concat('s', id) source", "'en' lang", "1L n_chars", "'One More' text")
    docs = odd_docs.select(more.columns).union(more).withColumn("came", F.when(F.col("doc_id") % 7 == 0, F.upper("text")).otherwise(F.col("text")))
    rows = docs.collect()
    arrived = {(row.doc_id, row.text): row.came for row in rows}
    proven = prove_rows(docs, received={"text": "came"}).withColumn("proof", proof_digest(F.col("proof"))).collect()

    def plain(text, row_id):
        return arrived[row_id, text]

    expected = []
    for changed in (False, True):
        part = plain_manifest(rows, lambda text: text and text.upper() if changed else text)
        expected += [row for row in part if (row[0] is not None and row[0] % 7 == 0) == changed]
    assert sorted(map(tuple, proven), key=repr) == sorted(expected, key=repr)
    assert {row.verified for row in proven} == {True, False}


def test_a_single_row_is_its_own_root(spark, odd_docs):
    row = prove_rows(odd_docs.where("doc_id = 5000")).first()
    assert row.leaf == row.subroot == row.root == row.folded_root
    assert row.proof == [] and row.verified


def test_empty_tables_give_no_rows(spark, odd_docs):
    none = odd_docs.where("doc_id < 0")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert mark_copies(none).count() == drop_copies(none).count() == prove_rows(none).count() == whiten(vectors).count() == 0


@pytest.fixture(scope="module")
def odd_vectors(spark):
    """Correlated vectors, a third of them equal, with nulls, entries that are not finite, another length and no entries."""
    draw = np.random.default_rng(3)
    mix = draw.normal(size=(6, 6))
    values = (draw.normal(size=(400, 6)) @ mix).astype(np.float32).tolist()
    rows = [(i, v) for i, v in enumerate(values)] + [(1000 + i, values[0]) for i in range(200)]
    rows += [(1, values[1]), (None, values[2]), (2000, None), (2001, []), (2002, [1.0, None, 0.0, 0.0, 0.0, 0.0])]
    rows += [(2003, [float("nan")] * 6), (2004, [float("inf"), *values[0][1:]]), (3000, [1.0, 2.0]), (3001, [1.5, 0.5]), (3002, [0.0, 0.25])]
    return spark.createDataFrame([(*row, "x", 3) for row in rows], "vec_id long, embedding array<float>, x string, weight int").repartition(4)


@pytest.mark.parametrize("weighted", [True, False])
def test_whitening_equals_numpy(odd_vectors, weighted):
    usable = [
        (row.vec_id, tuple(int(np.floor(64 * float(np.float32(c)))) + 1_000_000 for c in row.embedding))
        for row in odd_vectors.collect()
        if row.embedding and len(row.embedding) == 6 and all(c is not None and np.isfinite(c) for c in row.embedding)
    ]
    fit = np.array([x for _, x in usable] if weighted else sorted({x for _, x in usable}))
    n, sums, mean = len(fit), fit.sum(axis=0), fit.mean(axis=0)
    spread = (fit - mean).T @ (fit - mean) / n
    values, axes = np.linalg.eigh(spread)
    order = np.argsort(-values)
    found = [row for row in whiten(odd_vectors, weighted=weighted).collect() if len(row.whitened) == 6]
    assert sorted((str(row.vec_id), row.deviation) for row in found) == sorted(
        (str(key), int(((n * np.array(x) - sums) ** 2).sum())) for key, x in usable
    )
    by_id = {row.vec_id: row for row in found}
    for key, x in usable:
        plain = ((np.array(x) - mean) @ axes / np.sqrt(values))[order]
        assert np.allclose(np.abs(by_id[key].whitened), np.abs(plain), atol=1e-8)
        assert np.allclose(by_id[key].explained, values[order] / np.trace(spread))
        assert by_id[key].n == n and by_id[key].identity_error < 1e-9


def test_vectors_of_another_length_are_a_space_of_their_own(odd_vectors):
    found = {row.vec_id: row for row in whiten(odd_vectors).where("vec_id between 2000 and 3002").collect()}
    assert sorted(found) == [3000, 3001, 3002]
    assert all(row.n == 3 and len(row.whitened) == 2 for row in found.values())


def test_equal_vectors_have_no_components(spark):
    rows = whiten(spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<float>")).collect()
    assert [(row.n, row.deviation, row.whitened) for row in rows] == [(2, 0, [])] * 2


def test_deviation_beyond_a_long_is_null(spark):
    rows = whiten(spark.createDataFrame([(1, [1e12]), (2, [0.0]), (3, [1e300])], "vec_id long, embedding array<double>")).collect()
    assert sorted((row.vec_id, row.deviation) for row in rows) == [(1, None), (2, None)]
