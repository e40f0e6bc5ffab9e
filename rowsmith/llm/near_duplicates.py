"""Near-duplicate documents by SuperMinHash signatures, banding and exact checks.

1. Every text becomes a set of five-word shingles. Documents with equal sets are
   one case from here on, however many there are.
2. A SuperMinHash signature: each shingle visits the slots in its own random
   order, and its value in its n-th slot lies between n and n + 1. The slots are
   thus correlated, which lowers the variance, and a text is done as soon as
   every slot holds a value below the current turn.
3. Bands of four slots put sets into buckets. Within a bucket, short sketches of
   the signatures pick the pairs worth a look, and connected groups of these
   pairs are the families within which all true links lie.
4. Each family's full shingle sets are compared, and the links that hold are
   joined into groups by union-find.

Two sets of similarity 0.75 share no band with a chance of 5e-6, and higher
similarities are missed less often still.

A bucket or family larger than one task should hold is cut into parts. Each part is
compared within itself and with a few representatives of the whole, which joins
most sets into one group. Only what is left outside that group is then compared with
all parts. Every pair is thus either compared or known to be in one group, and the
texts read grow in proportion to a family of near copies, not with its square.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from rowsmith.llm.groups import LINKS, connected_groups, union_find
from rowsmith.llm.shingles import mix, shingle_sets
from rowsmith.llm.storage import small as small_table, stored

SLOTS = 128
ROWS_PER_BAND = 4
SKETCH_BYTES = 64
#: Share of equal sketch bytes from which a pair is looked at; a pair of similarity 0.75 falls below with a chance of 2e-6.
SKETCH_LIKENESS = 0.5
#: Rows of a bucket, and shingles of a family, that one side of a comparison holds at most (a single row may hold more).
BUCKET_BLOCK = 8192
FAMILY_BLOCK = 500_000
#: Sets of a family that one side of a comparison holds at most, about; short texts reach it before ``FAMILY_BLOCK``.
FAMILY_SETS = 4096
#: Members of a large bucket or family that each of its parts is compared with at first, at most.
REPRESENTATIVES = 16
#: Pairs of sets whose intersections are held at a time.
STRIP_CELLS = 4_000_000

_U64 = np.uint64
_EMPTY = _U64(2**64 - 1)
_SEED = _U64(0xD6E8FEB86659FD93)


def signature(shingles: np.ndarray, slots: int = SLOTS) -> np.ndarray:
    """SuperMinHash values of one set: the turn in the upper 32 bits, a random fraction in the lower."""
    best = np.full(slots, _EMPTY)
    turns = _SEED * np.arange(1, slots + 1, dtype=_U64)
    for at in range(0, len(shingles), 4096):
        seeds = shingles[at : at + 4096]
        order = np.tile(np.arange(slots, dtype=np.int16), (len(seeds), 1))
        row = np.arange(len(seeds))
        for turn in range(slots):
            if turn > int(best.max() >> _U64(32)):
                break
            drawn = mix(seeds + turns[turn])
            pick = turn + ((drawn & _U64(0xFFFFFFFF)) * _U64(slots - turn) >> _U64(32)).astype(np.int64)
            slot = order[row, pick]
            order[row, pick] = order[:, turn]
            np.minimum.at(best, slot, (drawn >> _U64(32)) | _U64(turn << 32))
    return best


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    bands = SLOTS // ROWS_PER_BAND
    factors = mix(np.arange(1, SLOTS + 1, dtype=_U64)) | _U64(1)
    for batch in batches:
        size, first, second, values = [], [], [], []
        for s in shingle_sets(batch.column("text")):
            size.append(len(s))
            first.append(mix(s ^ _SEED).sum(dtype=_U64))
            second.append(mix(s + _SEED).sum(dtype=_U64))
            values.append(signature(s))
        values = np.array(values, _U64).reshape(-1, SLOTS)
        keys = mix((values * factors).reshape(-1, bands, ROWS_PER_BAND).sum(axis=2, dtype=_U64) + np.arange(bands, dtype=_U64))
        sketch = mix(values[:, :: SLOTS // SKETCH_BYTES]).astype(np.uint8)
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"),
                pa.array(size, pa.int64()),
                pa.array(np.array(first, _U64).view(np.int64)),
                pa.array(np.array(second, _U64).view(np.int64)),
                pa.array([r.tobytes() for r in sketch], pa.binary()),
                pa.ListArray.from_arrays(np.arange(0, keys.size + 1, bands, np.int32), pa.array(keys.ravel().view(np.int64))),
            ],
            ["doc_id", "n_shingles", "set1", "set2", "sketch", "bands"],
        )


def signatures(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): set size, a 128-bit key of the set, sketch and band keys."""
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        _signed, "doc_id long, n_shingles long, set1 long, set2 long, sketch binary, bands array<long>"
    )


def _first_of_group(group: np.ndarray) -> np.ndarray:
    """For each row, the first row of the same group."""
    _, first, at = np.unique(group, return_index=True, return_inverse=True)
    return first[at]


def _linked(key: np.ndarray, ids: np.ndarray, sketch: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Enough similar pairs to connect all that similar pairs connect beyond ``group``; rows are sorted by ``key``."""
    label, a, b = _first_of_group(group), [], []
    low = int(np.ceil(SKETCH_LIKENESS * SKETCH_BYTES))
    size = np.unique(key, return_counts=True)[1].max(initial=0)
    at = np.arange(len(key))
    for step in range(1, size):
        at = at[at + step < len(key)]
        at = at[key[at] == key[at + step]]
        open_ = at[label[at] != label[at + step]]
        near = open_[np.count_nonzero(sketch[open_] == sketch[open_ + step], axis=1) >= low]
        if len(near):
            a.append(near)
            b.append(near + step)
            node, least = union_find(label[near], label[near + step])
            new = np.arange(len(key))
            new[node] = least
            label = new[label]
    if not a:
        return ids[:0], ids[:0]
    return ids[np.concatenate(a)], ids[np.concatenate(b)]


def _candidates(key: tuple, table: pa.Table) -> pa.Table:
    table = table.sort_by("within")
    sketch = np.frombuffer(b"".join(table.column("sketch").to_pylist()), np.uint8).reshape(-1, SKETCH_BYTES)
    a, b = _linked(*(table.column(c).to_numpy() for c in ("within", "id")), sketch, table.column("group").to_numpy())
    return pa.table({"a": a, "b": b})


def _representatives(large: DataFrame, most: int) -> DataFrame:
    """A few members of each large bucket or family, drawn by a hash; together they weigh ``most`` or are a single one."""
    drawn = Window.partitionBy("within").orderBy(F.xxhash64("id", F.lit(1)), "id")
    few = large.withColumn("place", F.row_number().over(drawn)).where(F.col("place") <= REPRESENTATIVES)
    return few.withColumn("sum", F.sum("weight").over(drawn)).where((F.col("place") == 1) | (F.col("sum") <= most)).drop("place", "sum")


def _groups_within(members: DataFrame, contents: DataFrame, most: int, compare: Callable) -> DataFrame:
    """(node, group): what the links connect that ``compare`` finds between members of the same bucket or family.

    ``members`` has id, within (the bucket or family) and weight; ``contents`` has what
    ``compare`` needs of each id. A task gets whole small buckets or families, packed
    together up to a weight of about ``most``, or two parts of a large one.
    """
    totals = members.groupBy("within").agg(F.sum("weight").alias("total"))
    packs = F.lit(1) + F.floor(F.lit(totals.where(F.col("total") <= most).agg(F.sum("total")).first()[0] or 0) / most)
    parts = F.ceil(F.col("total") / most)
    block = ["id", "within", "pack", "part", "group", "settled"]

    def links(placed: DataFrame) -> DataFrame:
        return placed.select(block).join(contents, "id").groupBy("pack", "part").applyInArrow(compare, LINKS)

    alone = {"group": F.col("id"), "settled": F.lit(False)}
    small = members.join(totals.where(F.col("total") <= most), "within").withColumns(
        {"pack": F.pmod(F.xxhash64("within"), packs), "part": F.lit(-1).cast("long"), **alone}
    )
    large = stored(
        members.join(totals.where(F.col("total") > most), "within").withColumns(
            {"pack": F.xxhash64("within"), "parts": parts, "part": F.pmod(F.xxhash64("id"), parts), **alone}
        ),
        "large-groups",
    )
    if large.isEmpty():
        return connected_groups(links(small))
    part = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))
    guests = _representatives(large, most).withColumn("own", F.col("part")).withColumn("part", part).where("part != own")
    groups = stored(connected_groups(links(small.select(block).union(large.select(block)).union(guests.select(block)))), "groups")

    found = large.drop("group", "settled").join(groups, F.col("id") == F.col("node"), "left").withColumn("group", F.coalesce("group", "id"))
    largest = found.groupBy("within", "group").agg(F.sum("weight").alias("size"))
    largest = largest.groupBy("within").agg(F.max_by("group", F.struct("size", "group")).alias("main"))
    found = stored(found.join(small_table(largest), "within").withColumn("settled", F.col("group") == F.col("main")), "settled")
    rest = found.where("not settled")
    if rest.isEmpty():
        return groups
    rests = rest.groupBy("within").agg(F.ceil(F.sum("weight") / most).alias("rests"))
    found = found.join(small_table(rests), "within")
    rest_part = F.pmod(F.xxhash64("id", F.lit(2)), F.col("rests"))
    each_rest = F.explode(F.sequence(F.lit(0).cast("long"), F.col("rests") - 1))
    met = found.withColumn("other", each_rest).withColumn("part", F.col("part") * F.col("rests") + F.col("other"))
    meeting = rest.join(small_table(rests), "within").withColumn("other", part).withColumn("part", F.col("other") * F.col("rests") + rest_part)
    late = links(met.select(block).union(meeting.select(block)).distinct())
    return connected_groups(groups.toDF("a", "b").union(late))


def _families(sets: DataFrame) -> DataFrame:
    """(node, group): sets that may be linked, directly or through others."""
    banded = sets.select("id", F.explode("bands").alias("within"))
    shared = banded.groupBy("within").agg(F.count("*").alias("rows")).where("rows > 1")
    members = banded.join(shared.select("within"), "within").withColumn("weight", F.lit(1))
    return _groups_within(members, sets.select("id", "sketch"), BUCKET_BLOCK, _candidates)


def _joined(sets: list[np.ndarray], percent: int, label: np.ndarray) -> np.ndarray:
    """For each set of a family, the first one that links lead to; ``label`` holds those known before.

    A strip of rows is compared with all later ones at a time, and it ends when all
    that are left are in one group.
    """
    size = np.array([len(s) for s in sets])
    if len(sets) == 2:
        both = len(np.intersect1d(*sets, assume_unique=True))
        return label * (100 * both < percent * (size.sum() - both))
    row = np.repeat(np.arange(len(sets)), size)
    _, column, copies = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = copies > 1
    keep = shared[column]
    row, column = row[keep], (np.cumsum(shared) - 1)[column[keep]]
    by = np.argsort(column, kind="stable")
    row, column = row[by], column[by]
    height = width = max(64, STRIP_CELLS // len(sets))
    for top in range(0, len(sets), height):
        if (label[top:] == label[top]).all():
            break
        both = np.zeros((min(height, len(sets) - top), len(sets) - top), np.float32)
        for at in range(0, int(shared.sum()), width):
            a, b = np.searchsorted(column, [at, at + width])
            later = row[a:b] >= top
            has = np.zeros((len(sets) - top, min(width, int(shared.sum()) - at)), np.float32)
            has[row[a:b][later] - top, column[a:b][later] - at] = 1
            both += has[:height] @ has.T
        linked = (100 + percent) * both.astype(np.int64) >= percent * (size[top : top + height, None] + size[top:])
        for i, near in enumerate(linked, top):
            new = np.unique(label[top:][near & (label[top:] != label[i])])
            if len(new):
                new = np.append(new, label[i])
                label[np.isin(label, new)] = new.min()
    return label


def _confirmed(percent: int):
    def links(key: tuple, table: pa.Table) -> pa.Table:
        # settled sets last: once all others have been compared, the rest is one group
        table = table.sort_by([("within", "ascending"), ("settled", "ascending")])
        family, ids, group = (table.column(c).to_numpy() for c in ("within", "id", "group"))
        cuts = np.flatnonzero(np.diff(family)) + 1
        a, b, one, last = [], [], [], len(ids) - 1
        ends = set((cuts - 1).tolist()) | {last}
        texts = table.column("text").combine_chunks()
        texts = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
        for i, s in enumerate(shingle_sets(texts)):
            one.append(s)
            if i in ends:
                if len(one) > 1:
                    first = i + 1 - len(one)
                    known = _first_of_group(group[first : i + 1])
                    least = _joined(one, percent, known.copy())
                    node = np.flatnonzero(least != known)
                    a.append(ids[first + node])
                    b.append(ids[first + least[node]])
                one = []
        none = np.empty(0, np.int64)
        return pa.table({"a": np.concatenate([none, *a]), "b": np.concatenate([none, *b])})

    return links


def near_duplicate_groups(docs: DataFrame, percent: int = 75) -> DataFrame:
    """Group documents whose shingle sets have a similarity of ``percent`` or more.

    ``docs`` needs ``doc_id`` (unique) and ``text``; other columns are ignored. Two
    documents are linked if 100 * intersection >= percent * union of their sets,
    and a group is all that links connect. ``percent`` must be 75 or more, for
    which the bands are made.

    Returns one row per document: doc_id, n_shingles, component_id (the group's
    smallest doc_id) and kept (whether the document is that one). Null, empty and
    blank texts have no shingles and stay alone. An empty table gives no rows.
    """
    if not 75 <= percent <= 100:
        raise ValueError("percent must lie between 75 and 100")
    signed = stored(signatures(docs), "signatures")
    same = ["n_shingles", "set1", "set2"]
    firsts = signed.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("id"))
    sets = signed.join(firsts.select("id"), signed["doc_id"] == F.col("id"), "left_semi").withColumnRenamed("doc_id", "id")

    families = _families(sets).toDF("id", "within")
    weight = F.greatest("n_shingles", F.lit(FAMILY_BLOCK // FAMILY_SETS)).alias("weight")
    members = families.join(sets.select("id", "n_shingles"), "id").select("id", "within", weight)
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), F.col("text").cast("string"))
    groups = _groups_within(members, texts, FAMILY_BLOCK, _confirmed(percent)).withColumnRenamed("node", "id")
    of_set = firsts.join(groups, "id", "left").select(*same, F.coalesce("group", "id").alias("component_id"))
    component = F.coalesce("component_id", "doc_id")
    return (
        signed.select("doc_id", *same)
        .join(of_set, same, "left")
        .select("doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept"))
    )


def without_near_duplicates(docs: DataFrame, percent: int = 75) -> DataFrame:
    """The rows of ``docs`` whose document is the kept one of its group, with all their columns; a null doc_id stays."""
    dropped = near_duplicate_groups(docs.where("doc_id is not null"), percent).where("not kept").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)
