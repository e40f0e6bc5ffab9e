import os
import random
from collections import Counter

import pytest

from rowsmith.operators import manifest as mf
from rowsmith.plans import files as plans
from rowsmith.sinks.compaction import compact, redistribute
from rowsmith.sources.files import read_archive, read_small_files

# made-up small files; lines repeat within and across files, one is empty
FILES = {
    "/a/1.txt": ["x", "y", "x"],
    "/a/2.txt": ["y", "", "z"],
    "/b/c/3.txt": ["Z", "x", "café"],
    "/b/4.txt": ["solo"],
    "/b/50% + a%20b é.txt": ["odd name"],
}


@pytest.fixture()
def file_root(tmp_path):
    root = tmp_path / "my files"
    for path, lines in FILES.items():
        target = root / path.lstrip("/")
        target.parent.mkdir(parents=True, exist_ok=True)
        target.write_text("".join(v + "\n" for v in lines), encoding="utf-8")
    return str(root)


def _multiset(rows):
    return Counter(tuple(r) for r in rows)


def test_small_files_independent_of_packing(spark, file_root):
    want = Counter((p, v) for p, lines in FILES.items() for v in lines)
    for max_bytes in (8, 64, 32 * 1024 * 1024):
        df = read_small_files(spark, file_root, max_bytes=max_bytes)
        assert _multiset(df.collect()) == want


def test_many_small_files_share_tasks(spark, tmp_path):
    root = tmp_path / "many"
    for i in range(60):
        (root / f"d{i % 3}").mkdir(parents=True, exist_ok=True)
        (root / f"d{i % 3}" / f"f{i}.txt").write_text(f"line {i}\n" * 3)
    df = read_small_files(spark, str(root))
    assert df.count() == 180
    assert df.rdd.getNumPartitions() <= spark.sparkContext.defaultParallelism


def test_redistribute_keeps_duplicates(spark, file_root, tmp_path):
    lines = read_small_files(spark, file_root).select("value")
    target = str(tmp_path / "redis")
    back = plans.redistribute_lines(spark, lines, target, file_root, n=3)
    rows = back.collect()
    assert Counter(r.value for r in rows) == Counter(v for vs in FILES.values() for v in vs)
    assert len({f for f in os.listdir(target) if f.startswith("part-")}) == 3
    homes = {}
    for r in rows:
        homes.setdefault(r.value, set()).add(r.file_no)
    assert all(len(h) == 1 for h in homes.values())
    for f in os.listdir(target):
        if f.startswith("part-"):
            body = open(os.path.join(target, f), encoding="utf-8").read().split("\n")[:-1]
            assert body == sorted(body)


def test_compact_drops_duplicates_into_one_sorted_file(spark, file_root, tmp_path):
    target = str(tmp_path / "compacted")
    got = compact(read_small_files(spark, file_root), target, file_root, distinct=True).collect()
    values = sorted({v for vs in FILES.values() for v in vs}, key=lambda s: s.encode())
    assert [(r.pos, r.value) for r in sorted(got)] == list(enumerate(values, 1)) and {r.file_no for r in got} == {0}
    parts = [f for f in os.listdir(target) if f.startswith("part-")]
    assert len(parts) == 1
    assert open(os.path.join(target, parts[0]), encoding="utf-8").read() == "".join(v + "\n" for v in values)


def _written(folder):
    """The lines of each file, in the order of the files' names."""
    names = sorted(f for f in os.listdir(folder) if f.startswith("part-"))
    return [open(os.path.join(folder, f), encoding="utf-8", newline="\n").read().split("\n")[:-1] for f in names]


@pytest.mark.parametrize("n", [1, 3, 8, 40])
@pytest.mark.parametrize("distinct", [True, False])
def test_compacted_files_follow_one_another(spark, workdir, n, distinct):
    rng = random.Random(n)
    values = [rng.choice("abcé") * rng.choice([1, 2, 3, 400]) + str(rng.randint(0, 9)) for _ in range(300)] + ["a\rb", "", "z" * 5000]
    want = sorted(set(values) if distinct else values, key=lambda v: v.encode())
    lines = spark.createDataFrame([(v,) for v in values], "value string").repartition(5)
    got = compact(lines, f"{workdir}/out", f"{workdir}/in", distinct, n=n).orderBy("pos").collect()
    files = _written(f"{workdir}/out")
    assert len(files) == n and [v for f in files for v in f] == want
    assert [(r.pos, r.value) for r in got] == list(enumerate(want, 1))
    assert [[r.value for r in got if r.file_no == i] for i in range(n)] == files
    size = sum(len(v.encode()) + 1 for v in want)
    for f in files:
        assert len(f) <= 2 * len(want) / n + 1
        assert sum(len(v.encode()) + 1 for v in f) <= 2 * size / n + 5001


def test_compacting_nothing_still_writes_every_file(spark, workdir):
    none = spark.createDataFrame([], "value string")
    assert compact(none, f"{workdir}/out", f"{workdir}/in", True, n=4).count() == 0
    assert _written(f"{workdir}/out") == [[]] * 4
    with pytest.raises(ValueError):
        compact(none, f"{workdir}/out", f"{workdir}/in", True, n=0)


def test_redistributed_files_are_as_many_as_asked_and_of_similar_size(spark, workdir):
    few = spark.createDataFrame([("a",), ("b\rc",), ("d",), ("d",)], "value string")
    back = plans.redistribute_lines(spark, few, f"{workdir}/few", f"{workdir}/in", n=10)
    assert sorted(sum(_written(f"{workdir}/few"), [])) == ["a", "b\rc", "d", "d"] == sorted(r.value for r in back.collect())
    assert len(_written(f"{workdir}/few")) == 10
    many = spark.range(4000).selectExpr("if(id % 4 = 0, 'a frequent line', repeat(id, 1 + id % 7)) as value")
    redistribute(many, f"{workdir}/many", f"{workdir}/in", 4)
    sizes = [sum(len(v) + 1 for v in f) for f in _written(f"{workdir}/many")]
    assert max(sizes) < 1.05 * min(sizes)


def test_overlapping_target_is_refused(spark, file_root):
    lines = read_small_files(spark, file_root)
    with pytest.raises(ValueError):
        redistribute(lines, file_root + "/a", file_root)
    with pytest.raises(ValueError):
        compact(lines, os.path.dirname(file_root), file_root, distinct=False)


def test_archive_members_and_plain_folder_agree(spark, tmp_path):
    har = tmp_path / "f.har"
    har.mkdir()
    (har / "part-0").write_text("a\nb\nb\nc\n")
    index = ("%2F dir 0+493+u+g 0 0 x.txt y.txt \n%2Fx.txt file part-0 0 4 0+420+u+g \n"
             "%2Fy.txt file part-0 4 4 0+420+u+g \n")
    (har / "_index").write_text(index)
    (har / "_masterindex").write_text(f"3 \n0 2147483647 0 {len(index)} \n")
    members = sorted(r.value for r in read_archive(spark, str(har), as_members=True).collect())
    plain = sorted(r.value for r in read_archive(spark, str(har), as_members=False).collect())
    assert members == plain == ["a", "b", "b", "c"]
    back = plans.archive_distinct_lines(spark, str(har), str(tmp_path / "distinct"))
    assert sorted(r.value for r in back.collect()) == ["a", "b", "c"]


def test_manifest_reports(spark):
    b = mf.BLOCK_SIZE
    rows = [("/d/a.java", 0), ("/d/b.java", 1), ("/d/c.java.bak", b), ("/d/D.JAVA", b + 1),
            ("/d/_SUCCESS", 0), ("/d/.hidden.java", 5), ("/e/x.txt", 10), ("/e/y.txt", 3 * b)]
    df = spark.createDataFrame(rows, "path string, length long")
    fill = {r.path: (r.blocks, r.partial_blocks) for r in mf.block_fill(df).collect()}
    assert fill["/d/a.java"] == (0, 0) and fill["/d/b.java"] == (1, 1)
    assert fill["/d/c.java.bak"] == (1, 0) and fill["/d/D.JAVA"] == (2, 1) and fill["/e/y.txt"] == (3, 0)
    assert {r.dir: r.n_files for r in mf.suffix_counts(df, "java").collect()} == {"/d": 3}
    cands = [(r.dir, r.small_files, r.small_bytes, r.files) for r in mf.compaction_candidates(df).collect()]
    assert cands == []
    cands2 = mf.compaction_candidates(df, min_small=1).collect()
    assert {(r.dir, r.small_files, r.small_bytes, r.files) for r in cands2} == {("/d", 1, 1, 4), ("/e", 1, 10, 2)}


def test_duplicate_lines_across_files(spark, file_root):
    df = plans.ops.duplicate_lines_across_files(read_small_files(spark, file_root))
    got = {r.value: (r.n_files, r.n_copies) for r in df.collect()}
    assert got == {"x": (2, 3), "y": (2, 2)}


def test_manifest_from_a_listing(spark, file_root):
    from rowsmith.sources.files import read_manifest

    got = {r.path: r.length for r in read_manifest(spark, file_root).collect()}
    want = {p: len("".join(v + "\n" for v in lines).encode()) for p, lines in FILES.items()}
    assert got == want
    plan = read_manifest(spark, file_root)._jdf.queryExecution().executedPlan().toString()
    assert "content" not in plan.split("ReadSchema:")[-1].split("\n")[0]


@pytest.mark.parametrize("chunk", [100_000, 7])
def test_no_two_outputs_of_a_plan_fit_together(spark, chunk):
    rng = random.Random(5)
    rows = [(f"/{d}/{i}.txt", rng.choice([rng.randint(1, 99), rng.randint(1, 12), 100, 0])) for d in "abcdefgh" for i in range(rng.randint(1, 60))]
    rows += [("/z/1", 60), ("/z/2", 30), ("/y/1", 5), ("/x/_SUCCESS", 5), ("/x/1", 5)]
    small = Counter(os.path.dirname(p) for p, n in rows if 0 < n < 100 and "_" not in p)
    plan = mf.compaction_plan(spark.createDataFrame(rows, "path string, length long"), most=100, chunk=chunk).collect()
    assert sorted(r.path for r in plan) == sorted(p for p, n in rows if 0 < n < 100 and "_" not in p and small[os.path.dirname(p)] > 1)
    sizes = {}
    for r in plan:
        sizes.setdefault(r.dir, Counter())[r.output_no] += r.length
    for outputs in sizes.values():
        assert sorted(outputs) == list(range(1, len(outputs) + 1)) and max(outputs.values()) <= 100
        assert len(outputs) == 1 or sum(sorted(outputs.values())[:2]) > 100
    assert len(sizes["/z"]) == 1


def test_redistribute_writes_every_copy_of_a_frequent_line(spark, workdir):
    lines = spark.range(25_001).selectExpr("if(id = 7, 'a', 'b') as value")
    redistribute(lines, f"{workdir}/out", f"{workdir}/in", 3)
    assert {r.value: r["count"] for r in spark.read.text(f"{workdir}/out").groupBy("value").count().collect()} == {"a": 1, "b": 25_000}
