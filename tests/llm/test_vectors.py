"""Vector codes and exact search against direct computation, on vectors made up here."""

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from cabspark.llm import codebooks, exact_search

SCHEMA = "vec_id long, embedding array<float>, label int, entry string, score string"


def table(spark, rows):
    return spark.createDataFrame([(*r, "x", "x") for r in rows], SCHEMA)


def rows_of(seed: int, n: int, d: int = 16, copies: int = 20) -> list[tuple]:
    """Vectors around a few centres, with copies, ties and unusable ones."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(0, 0.3, (5, d))
    x = (centres[rng.integers(0, 5, n)] + rng.normal(0, 0.05, (n, d))).astype(np.float32)
    x[-copies:] = x[0]
    x[5:9] = np.round(x[5:9], 1)
    rows = [(int(i), [float(c) for c in v], int(i % 4) if i % 9 else None) for i, v in enumerate(x)]
    odd = [None, [], [None] * d, [0.1] * (d - 1) + [None], [float("nan")] * d, [float("inf")] + [0.0] * (d - 1)]
    return rows + [(n + i, v, 1) for i, v in enumerate(odd)]


def whole(rows: list[tuple], scale: int) -> dict[int, np.ndarray]:
    good = lambda v: v and all(c is not None and np.isfinite(c) for c in v)
    return {i: np.floor(np.array(v, np.float64) * scale).astype(np.int64) for i, v, _ in rows if good(v)}


def lloyd(rows: list[tuple]) -> tuple[dict[int, tuple[str, int]], str]:
    """Codes and errors by comparing every part with every entry in every round."""
    vectors = whole(rows, 4096)
    ids = sorted(vectors)
    parts = np.array([vectors[i] for i in ids]).reshape(len(ids), 8, -1)
    entries = parts[:16].copy()
    for updates_left in range(6, -1, -1):
        d = ((parts[:, None] - entries[None]) ** 2).sum(axis=3)
        nearest = d.argmin(axis=1)
        for p in range(8) if updates_left else ():
            for e in set(nearest[:, p].tolist()):
                mine = parts[nearest[:, p] == e, p]
                entries[e, p] = mine.sum(axis=0) // len(mine)
    digest = hashlib.sha256(",".join(str(c) for c in entries.transpose(1, 0, 2).ravel()).encode()).hexdigest()
    return {i: ("".join(f"{e:02x}" for e in nearest[k]), int(d[k].min(axis=0).sum())) for k, i in enumerate(ids)}, digest


@pytest.mark.parametrize("n", [3, 60, 1500])
def test_codes_equal_full_comparison(spark, scratch, n):
    rows = rows_of(n, n, copies=min(20, n - 1))
    table(spark, rows).repartition(5).write.parquet(f"{scratch}/embeddings.parquet")
    expected, digest = lloyd(rows)
    labels = {}
    for i, _, label in rows:
        labels[label] = labels.get(label, 0) + expected.get(i, ("", 0))[1]
    label_of = {i: label for i, _, label in rows}
    got = codebooks.vector_codes(spark, scratch).collect()
    assert {(r.vec_id, r.code, r.error, r.label_error, r.codebooks_sha256) for r in got} == {
        (i, code, error, labels[label_of[i]], digest) for i, (code, error) in expected.items()
    }


def test_unmoved_entries_are_not_compared_again(monkeypatch):
    compared = []
    real = codebooks.distances
    monkeypatch.setattr(codebooks, "distances", lambda p, e: compared.append((len(p), len(e))) or real(p, e))
    entries = np.array([[0, 0], [10, 0], [20, 0]])
    parts = np.array([[1, 0], [11, 0], [15, 0]])
    entry, distance = np.array([0, 1, 1]), np.array([1, 1, 25])
    codebooks.nearest(parts, entries, np.array([False, False, True]), entry, distance)
    assert compared == [(3, 1)] and entry.tolist() == [0, 1, 1]  # a tie stays with the lower entry
    codebooks.nearest(parts, entries, np.array([True, False, False]), entry, distance)
    assert compared[1:] == [(1, 3), (2, 1)]


def test_codes_of_odd_tables(spark):
    assert codebooks.compress(table(spark, []))[0].count() == 0
    rows = [(None, [0.5] * 8, 1), (1, [0.25] * 8, 1), (1, [0.25] * 8, None), (2, [0.1] * 9, 1), (3, [0.1] * 16, 1)]
    codes, books = codebooks.compress(table(spark, rows))
    assert sorted(str(r.vec_id) for r in codes.collect()) == ["1", "1", "None"]
    assert books.entries.shape == (8, 3, 1)
    with pytest.raises(Exception, match="outside"):
        codebooks.compress(table(spark, [(1, [5000.0] * 8, 1)]))


@pytest.mark.parametrize("n", [4, 300, 3000])
def test_search_equals_comparing_all(spark, monkeypatch, n):
    monkeypatch.setattr(exact_search, "BLOCK_ROWS", 400)
    monkeypatch.setattr(exact_search, "QUERY_ROWS", 30)
    rows = rows_of(n + 1, n, copies=min(50, n - 1))
    vectors = whole(rows, 256)
    expected = set()
    for q in (i for i in vectors if i % 25 == 0):
        best = sorted((-int(vectors[q] @ v), i) for i, v in vectors.items() if i != q)[:5]
        expected |= {(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)}
    got = exact_search.most_similar(table(spark, rows), F.col("vec_id") % 25 == 0).collect()
    assert len(got) == len(expected) and {tuple(r) for r in got} == expected


def test_search_of_odd_tables(spark):
    is_query = F.col("vec_id") % 2 == 0
    assert exact_search.most_similar(table(spark, []), is_query).count() == 0
    rows = [(None, [0.5, 1.0], 1), (2, [1.0, 1.0], 1), (3, [0.5, 1.0], 1), (3, [0.5, 1.0], 1), (4, [1.0] * 3, 1)]
    # Query blocks too large to broadcast meet the others block by block, not under one key.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = exact_search.most_similar(table(spark, rows), is_query)
        assert "CartesianProduct" in found._jdf.queryExecution().toString()
        got = found.orderBy("query_id", "rank").collect()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert [tuple(r) for r in got] == [(2, 1, 3, 98304), (2, 2, 3, 98304)]
