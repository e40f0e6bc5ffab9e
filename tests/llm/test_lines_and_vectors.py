"""Repeated lines, clusters and whitening against brute force, on small made-up rows with odd ones among them."""

import math
from fractions import Fraction

import numpy as np
import pytest

from rowsmith.llm import repeated_lines
from rowsmith.llm.clusters import cluster_vectors, nearest
from rowsmith.llm.repeated_lines import LineIndex, without_repeated_lines
from rowsmith.llm.whitening import whitened_components

LONG = "a line of more than twenty characters"


def documents(spark, rows):
    # extra columns have names that the operators use inside
    return spark.createDataFrame([(i, t, 1, "x", 2) for i, t in rows], "doc_id long, text string, hash long, version string, docs int")


@pytest.mark.parametrize("least_broadcast", [repeated_lines.BROADCAST_ROWS, -1])
@pytest.mark.parametrize("batches", [1, 3, 8])
def test_repeated_lines_match_brute_force(spark, monkeypatch, batches, least_broadcast):
    monkeypatch.setattr(repeated_lines, "BROADCAST_ROWS", least_broadcast)
    monkeypatch.setattr(repeated_lines, "FANOUT", 2)
    rows = [(i, "\n".join(f"{'  ' * (k % 2)}{LONG} {(i * k) % 11}{chr(13) * (i % 2)}" for k in range(6)) + "\nshort") for i in range(20)]
    rows += [(30, None), (31, ""), (32, f"{LONG.upper()} 3\n{LONG} 3\n\n"), (33, "É" * 20), (34, "é" * 20), (35, "é" * 20), (36, "\n".join([LONG] * 3000))]
    rows += [(5, rows[5][1]), (None, f"{LONG} 3"), (40, "x" * 19), (41, "x" * 19), (42, "x" * 19)]
    upper = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    holders = {}
    for i, text in rows:
        for line in (text or "").split("\n"):
            key = line.strip(" \t\n\x0b\f\r").translate(upper)
            if i is not None and len(key) >= 20:
                holders.setdefault(key, set()).add(i)
    want = []
    for i, text in rows:
        lines = (text or "").split("\n")
        held = [holders.get(line.strip(" \t\n\x0b\f\r").translate(upper), set()) for line in lines]
        stay = [line for line, h in zip(lines, held) if i is None or len(h) < 3 or max(h) == i]
        want.append((i, "\n".join(stay), len(lines), len(lines) - len(stay)))
    got = without_repeated_lines(documents(spark, rows), batches=batches)
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(want, key=repr)


def test_no_documents_have_no_lines(spark):
    assert without_repeated_lines(documents(spark, [])).count() == 0


def test_runs_are_merged_and_joined_where_they_lie(spark):
    index = LineIndex(spark)
    for i in range(9):
        lines = spark.range(10 * i, 10 * i + 20).selectExpr("id as hash", "id as check", "1L as docs", "id as keeper")
        assert index.new(lines).count() == (20 if i == 0 else 10)
        index.add(index.new(lines))
    assert [len(level) for level in index.levels] == [1, 2]
    assert sum(run.count() for run in index.runs()) == 100
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    plan = index.new(lines)._jdf.queryExecution().executedPlan().toString()
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    # only the new batch is dealt out; the runs are read as they lie
    assert plan.count("SortMergeJoin") == 3 and plan.count("Exchange hashpartitioning") == 1
    index.close()


def vectors(spark, rows):
    return spark.createDataFrame([(i, v, 7, 8) for i, v in enumerate(rows)], "vec_id long, embedding array<float>, cluster int, n int")


ODD = [None, [], [1.0], [None, 1.0, 2.0], [math.nan, 0.0, 0.0], [0.0, math.inf, 0.0], [3e38, 0.0, 0.0]]


def test_clusters_match_plain_k_means(spark):
    rng = np.random.default_rng(3)
    rows = (rng.normal(size=(300, 3)) + rng.integers(0, 4, (300, 1))).astype(np.float32).tolist()
    rows += [rows[0]] * 150 + ODD
    got = cluster_vectors(vectors(spark, rows), clusters=6, rounds=4, size=3).orderBy("vec_id").collect()
    x = np.floor(np.array(rows[:450], np.float32).astype(float) * 64).astype(int)
    import hashlib

    first = sorted(range(450), key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())[:6]
    c = x[first]
    for turn in range(5):
        d = ((x[:, None] - c) ** 2).sum(axis=2)
        cluster = d.argmin(axis=1)
        if turn < 4:
            c = np.array([x[cluster == k].sum(axis=0) // (cluster == k).sum() if (cluster == k).any() else c[k] for k in range(6)])
    assert [(r.vec_id, r.cluster, r.distance, r.centroid) for r in got] == [(i, k, d[i, k], c[k].tolist()) for i, k in enumerate(cluster)]
    assert {r.inertia for r in got} == {d.min(axis=1).sum()}
    assert all(r.cluster_inertia == d.min(axis=1)[cluster == r.cluster].sum() for r in got)
    assert np.mean([r.measurements for r in got]) < 5
    assert cluster_vectors(vectors(spark, ODD), size=3).count() == 0


def test_a_centroid_that_comes_back_is_not_measured_again():
    x, near, far = np.array([[0, 0]]), np.array([[0, 1], [50, 0]]), np.array([[0, 1], [30, 0]])
    state = np.zeros(1, int), np.zeros((1, 2), int), np.full((1, 2), -1)
    assert nearest(x, [near], *state)[2] == 2
    # its way there and back is longer than its distance, but it has not moved in the end
    assert nearest(x, [near, far, near], *state)[2] == 1


def test_whitening_is_exact(spark):
    rng = np.random.default_rng(5)
    rows = (rng.normal(size=(200, 3)) @ [[1, 0.5, 0], [0, 0.3, 0.1], [0, 0, 0.02]]).astype(np.float32).tolist()
    rows += [rows[3]] * 100 + ODD
    got = whitened_components(vectors(spark, rows)).collect()
    x = np.floor(np.array(rows[:300], np.float32).astype(float) * 1024).astype(int) + 100_000
    n, total = 300, x.sum(axis=0)
    cov = [[float(Fraction(int(((n * x[:, i] - total[i]) * (n * x[:, k] - total[k])).sum()), n**3)) for k in range(3)] for i in range(3)]
    value, vector = np.linalg.eigh(np.array(cov))
    want = (x - total / n) @ vector[:, ::-1] / np.sqrt(value[::-1])
    assert len(got) == 900 and {r.n for r in got} == {300}
    assert max(abs(abs(r.whitened) - abs(want[r.vec_id, r.component - 1])) for r in got) < 1e-9
    assert all(r.deviation == int(((n * x[r.vec_id] - total) ** 2).sum()) for r in got)
    assert all(math.isclose(r.explained, value[3 - r.component] / value.sum(), rel_tol=1e-9) for r in got)
    assert {r.identity_error for r in got}.pop() < 1e-9


def test_vectors_without_variance_have_no_components(spark):
    assert whitened_components(vectors(spark, [*ODD, [1.0, 2.0, 3.0], [1.0, 2.0, 3.0]])).count() == 0
    assert whitened_components(vectors(spark, ODD[:2])).count() == 0
    large = whitened_components(vectors(spark, [[2.0**49, 1.0], [0.0, 2.0], [5.0, 5.0]])).where("component = 1").orderBy("vec_id").collect()
    x = [[2**59 + 100_000, 101_024], [100_000, 102_048], [105_120, 105_120]]
    total = [sum(v) for v in zip(*x)]
    assert [r.deviation for r in large] == [sum((3 * a - s) ** 2 for a, s in zip(v, total)) for v in x]
