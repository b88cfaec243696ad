"""Documents that share most of their word n-grams, joined by vertical partitioning.

All n-grams have one global order, that of their hashes. It is cut into
fragments, so every document's set falls into segments. Two sets that overlap
enough differ in few n-grams, and each of these spoils one segment at most, so
many segments are equal in both. Documents meet by equal segments, overlaps are
counted fragment by fragment, and summed for each pair.

Similar sets have more equal segments than they need to meet. Each set therefore
leaves out its most frequent ones: a line that stands in many documents brings
none of them together.

Links are only needed as groups. In each round a set is compared with one other,
the one at its meeting points that has most in common with all the rest; what
those links have joined is not compared again, so a large group of copies never
gives all its pairs. Each set also has a bitmap of its n-grams; bits found in one
set only are n-grams that differ for certain, so pairs that differ too much are
left out. A long set fills its bitmap, but has many segments. Pairs that have too
few in common for their sizes are left out as well, before any n-grams are sent.

Where many sets of different groups are still left at one point, they are not
paired with one another. Each is described by what it differs in from a central
one. Two similar sets that are not both similar to the central one differ from it
in part in the same n-grams, so they meet again by their rarest differences. Near
copies that were changed in different places have none in common.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from proscenium.llm.components import connected_components
from proscenium.llm.storage import stored
from proscenium.llm.words import mix, phrases, slices, word_table

SMALL = 64
PARTS = 8
BITMAP_LONGS = 16
#: First n-grams that two small sets have in common at least, if they are similar and have as many.
COMMON = 16
ROUNDS = 12
#: Pairs for each set at a meeting point, up to which the sets there are compared with one another.
PAIRS_PER_SET = 4


def _sets(texts: pa.Array, n: int) -> Iterator[np.ndarray]:
    """Sorted distinct n-gram hashes of each text; a shorter text is one n-gram."""
    for part in slices(texts):
        _, _, _, words, first = word_table(part, lower=True)
        grams = phrases(words, n)
        for a, b in zip(first, first[1:]):
            if b - a >= n:
                yield np.unique(grams[a : b - n + 1])
            else:
                yield phrases(words[a:b], b - a) if b > a else np.zeros(0, np.uint64)


def _differ_at_most(a: int, b: int, percent: int) -> int:
    """Most n-grams in only one of two similar sets with ``a`` and ``b`` n-grams."""
    return (100 - percent) * (a + b) // (100 + percent)


def _fragments(least: int, percent: int) -> int:
    """Number of fragments for pairs whose smaller set has ``least`` to ``2 * least - 1`` n-grams."""
    smaller = 2 * least - 1
    differ = _differ_at_most(smaller, smaller * 100 // percent, percent)
    return max(differ + 1, ceil(1.25 * differ))


def _node(own: np.ndarray) -> int | None:
    """One hash for a whole set; null for an empty one."""
    return int(mix(np.array([mix(own + np.uint64(1)).sum(dtype=np.uint64) + np.uint64(len(own))], np.uint64)).view(np.int64)[0]) if len(own) else None


def _bitmap(own: np.ndarray) -> np.ndarray:
    """One bit for each n-gram, by its hash, in ``BITMAP_LONGS`` longs; n-grams may share a bit."""
    bits = np.zeros(64 * BITMAP_LONGS, np.uint8)
    bits[own % np.uint64(len(bits))] = 1
    return np.packbits(bits).view(np.int64)


def _cut(own: np.ndarray, least: int, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """(segment of each n-gram, where each segment with n-grams begins) in a set's sorted hashes."""
    segment = ((own >> np.uint64(32)) * np.uint64(_fragments(least, percent))) >> np.uint64(32)
    return segment, np.flatnonzero(np.concatenate([[True], segment[1:] != segment[:-1]]))


def _n_segments(own: np.ndarray, percent: int) -> int:
    """Number of segments by which a set meets others of at least its size; 0 if it is too small for segments."""
    least = 1 << max(len(own).bit_length() - 1, 0)
    return len(_cut(own, least, percent)[1]) if least >= SMALL else 0


def _kinds(own: np.ndarray, percent: int) -> Iterator[tuple[int, np.ndarray, int]]:
    """(kind, points, spare) of a set: two similar sets have more than ``spare`` points of some kind in common, by the count of either."""
    size, few = len(own), False
    least_other = (size * percent + 99) // 100
    for level in range(max(least_other.bit_length() - 1, 0), size.bit_length()):
        least = 1 << level
        if least < SMALL:
            few = True
            continue
        largest_other = size * 100 // percent if 2 * least > size else 2 * least - 1
        segment, begin = _cut(own, least, percent)
        common = len(begin) - _differ_at_most(size, largest_other, percent)
        yield 1 + level % 7, mix(np.add.reduceat(mix(own), begin) + segment[begin] * np.uint64(977) + np.uint64(least)), max(common - 1, 0)
        few |= common <= 0
    if few:
        # Sets with too few segments meet by their first n-grams.
        yield 0, mix(own[: size - least_other + COMMON]), min(COMMON, least_other) - 1


def _spare(own: np.ndarray, percent: int) -> list[int]:
    """How many points of each kind a set can do without."""
    out = [0] * 8
    for kind, _, spare in _kinds(own, percent):
        out[kind] = spare
    return out


def _set_hashes(n: int, percent: int):
    """(doc, node, n, segments, spare, bits): the hash, the size, the number of segments, the points to spare and the bitmap of each document's set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [(_node(own), len(own), _n_segments(own, percent), _spare(own, percent), _bitmap(own)) for own in _sets(batch.column(1), n)]
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int64())]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *[pa.array([x[i] for x in sets], kind) for i, kind in enumerate(kinds)]], ["doc", "node", "n", "segments", "spare", "bits"]
            )

    return run


def _meeting_points(n: int, percent: int):
    """(point, node): equal points are where two similar sets can meet. The last three bits of a point are its kind."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points, nodes, held = [], [], 0
            for own in _sets(batch.column(0), n):
                if len(own):
                    points.append(np.concatenate([x & ~np.uint64(7) | np.uint64(kind) for kind, x, _ in _kinds(own, percent)]))
                    nodes.append(np.full(len(points[-1]), _node(own), np.int64))
                    held += len(points[-1])
                if held > 1 << 16:
                    yield _rows(points, nodes)
                    points, nodes, held = [], [], 0
            if points:
                yield _rows(points, nodes)

    return run


def _rows(points: list[np.ndarray], nodes: list[np.ndarray]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(points).view(np.int64)), pa.array(np.concatenate(nodes))], ["point", "node"])


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each (point, node) once where several sets meet, from rows sorted by point and set."""
    last, sent = None, False
    for batch in batches:
        if not batch.num_rows:
            continue
        point, node = batch.column(0).to_numpy(), batch.column(1).to_numpy()
        if last is not None:
            point, node = np.concatenate([[last[0]], point]), np.concatenate([[last[1]], node])
        other = np.concatenate([[True], (point[1:] != point[:-1]) | (node[1:] != node[:-1])])
        point, node = point[other], node[other]
        follows = np.concatenate([[False], point[1:] == point[:-1]])
        keep = follows | np.concatenate([follows[1:], [False]])
        keep[0] &= not sent
        last, sent = (point[-1], node[-1]), bool(keep[-1]) or (sent and len(point) == 1)
        yield pa.RecordBatch.from_arrays([pa.array(x[keep]) for x in (point, node)], ["point", "node"])


def _segments(n: int):
    """(node, part, grams, n): each set cut into parts of the global order."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for node, own in zip(batch.column(0).to_pylist(), _sets(batch.column(1), n)):
                if _node(own) != node:
                    continue  # another text under the same key
                cuts = np.searchsorted(own >> np.uint64(61), np.arange(PARTS + 1, dtype=np.uint64))
                yield pa.RecordBatch.from_arrays([
                    pa.array([node] * PARTS, pa.int64()), pa.array(range(PARTS), pa.int32()),
                    pa.array([own[a:b].view(np.int64) for a, b in zip(cuts, cuts[1:])], pa.list_(pa.int64())),
                    pa.array([len(own)] * PARTS, pa.int64()),
                ], ["node", "part", "grams", "n"])

    return run


def _linked(pairs: DataFrame, segments: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` (a, b) whose overlap, summed over the fragments, is large enough."""
    side = lambda c: segments.select(F.col("node").alias(c), "part", F.col("grams").alias(f"g{c}"), F.col("n").alias(f"n{c}"))
    return (
        pairs.join(side("a"), "a").join(side("b"), ["b", "part"])
        .select("a", "b", "na", "nb", F.size(F.array_intersect("ga", "gb")).alias("both"))
        .groupBy("a", "b").agg(F.sum("both").alias("both"), F.first("na").alias("na"), F.first("nb").alias("nb"))
        .where(100 * F.col("both") >= percent * (F.col("na") + F.col("nb") - F.col("both")))
        .select("a", "b")
    )


def _bits(side: str) -> list[Column]:
    """The longs of a bitmap as columns of one ``side`` of a join."""
    return [F.col("bits")[i].alias(f"{side}{i}") for i in range(BITMAP_LONGS)]


def _differ() -> Column:
    """Least number of n-grams in one of the sets a and b only: each bit that is set in one bitmap only is one or more."""
    return sum((F.bit_count(F.col(f"a{i}").bitwiseXOR(F.col(f"b{i}"))) for i in range(BITMAP_LONGS)), F.lit(0))


def _surplus(percent: int) -> Column:
    """100 + ``percent`` times the least number of points at which a and b meet if they are similar.

    Sets meet by the segments of the smaller one, all but those with an n-gram that differs.
    """
    segments = F.when(F.col("na") <= F.col("nb"), F.col("sa")).otherwise(F.col("sb"))
    return (100 + percent) * segments - (100 - percent) * (F.col("na") + F.col("nb"))


def _alike(pairs: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` (a, b) that may be similar by their bitmaps and by the number of points at which they meet."""
    side = lambda c: sketches.select(F.col("node").alias(c), F.col("n").alias(f"n{c}"), F.col("segments").alias(f"s{c}"), F.col("points").alias(f"p{c}"), *_bits(c))
    similar = (100 - percent) * (F.col("na") + F.col("nb")) >= (100 + percent) * _differ()
    often = (100 + percent) * F.size(F.array_intersect("pa", "pb")) >= _surplus(percent)
    return pairs.join(side("a"), "a").join(side("b"), "b").where(similar).where(often).select("a", "b")


def _placed(points: DataFrame, groups: DataFrame | None) -> DataFrame:
    """``points`` with the group of each set, at points where different groups meet."""
    if groups is None:
        return points.withColumn("group", F.col("node"))
    placed = points.join(groups, "node", "left").withColumn("group", F.coalesce("component", "node")).drop("component")
    split = placed.groupBy("point").agg(F.min("group").alias("g"), F.max("group").alias("h")).where("g <> h").select("point")
    return placed.join(split, "point", "left_semi")


def _pairs_left(placed: DataFrame) -> tuple[int, int]:
    """(rows, pairs of sets of different groups) at all points."""
    held = placed.groupBy("point", "group").agg(F.count(F.lit(1)).cast("double").alias("k")).groupBy("point").agg(F.sum("k").alias("k"), F.sum(F.col("k") * F.col("k")).alias("own"))
    found = held.agg(F.sum("k"), F.sum((F.col("k") * F.col("k") - F.col("own")) / 2)).first()
    return int(found[0] or 0), int(found[1] or 0)


def _crowded(placed: DataFrame) -> DataFrame:
    """Points with more than ``PAIRS_PER_SET`` pairs of sets of different groups for each of their sets."""
    held = placed.groupBy("point", "group").agg(F.count(F.lit(1)).cast("double").alias("k"))
    held = held.groupBy("point").agg(F.sum("k").alias("k"), F.sum(F.col("k") * F.col("k")).alias("own"))
    return held.where(F.col("k") * F.col("k") - F.col("own") > 2 * PAIRS_PER_SET * F.col("k")).select("point")


def _ways_to_hubs(placed: DataFrame) -> DataFrame:
    """(node, group, hub): sets that meet at a point have the same hub there.

    This is the most central set of all points that a set of this point is at, so nearly all near copies of one text have a single hub.
    """
    nearest = placed.groupBy("point").agg(F.max(F.struct("central", "node")).alias("hub"))
    best = placed.join(nearest, "point").groupBy("node").agg(F.max("hub").alias("hub"))
    hubs = placed.join(best, "node").groupBy("point").agg(F.max("hub")["node"].alias("hub"))
    return placed.join(hubs, "point").select("node", "group", "hub").where("node <> hub").distinct()


def _apart(ways: DataFrame, segments: DataFrame) -> DataFrame:
    """``ways`` (node, hub, group) with the sizes n and nh of both sets and, part by part, the n-grams that are in one of them only."""
    side = lambda c, size, grams: segments.select(F.col("node").alias(c), "part", F.col("n").alias(size), F.col("grams").alias(grams))
    apart = F.concat(F.array_except("own", "other"), F.array_except("other", "own"))
    return ways.join(side("node", "n", "own"), "node").join(side("hub", "nh", "other"), ["hub", "part"]).select("hub", "node", "group", "n", "nh", apart.alias("apart"))


def _differences(apart: DataFrame, percent: int) -> DataFrame:
    """(hub, node, group, n, nh, excess, shared): ``shared`` are the differences from the hub that other sets have too, rarest first.

    ``excess`` is 100 + ``percent`` times the number of all differences, less what two sets as large as this may differ in.
    """
    each = apart.select("hub", "node", F.explode("apart").alias("gram"))
    common = each.withColumn("times", F.count(F.lit(1)).over(Window.partitionBy("hub", "gram"))).where("times > 1")
    shared = common.groupBy("hub", "node").agg(F.sort_array(F.collect_list(F.struct("times", "gram")))["gram"].alias("shared"))
    excess = (100 + percent) * F.sum(F.size("apart")) - (100 - percent) * F.first("n")
    sizes = apart.groupBy("hub", "node").agg(*[F.first(c).alias(c) for c in ("group", "n", "nh")], excess.alias("excess"))
    return sizes.join(shared, ["hub", "node"], "left")


def _similar_to_hub(percent: int) -> Column:
    return F.col("excess") <= (100 - percent) * F.col("nh")


def _pairs_by_difference(sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of different groups with all similar ones that have a hub in common, but are not both similar to it.

    Two sets differ in the differences of both from the hub, less twice those they
    share. So similar ones x and y share at least (excess of x + excess of y) / (2 * (100 + percent)).
    If they share t of their differences, the rarest of these is among the first
    d - t + 1 of the d that either has. Here x is the one with more excess; it is not similar to the hub.
    """
    may, of = 100 - percent, 100 + percent
    least_x = F.ceil((percent * F.col("excess") - 100 * may * F.col("n")) / (percent * of))
    least_y = F.ceil((F.col("excess") + F.greatest("excess", may * F.col("nh"))) / (2 * of))

    def side(c: str, rows: DataFrame, least: Column) -> DataFrame:
        # Differences that no other set has come first and meet nothing.
        rarest = F.slice("shared", F.lit(1), F.greatest(F.size("shared") + 1 - F.greatest(least, F.lit(1)), F.lit(0)).cast("int"))
        return rows.select("hub", F.explode(rarest).alias("gram"), F.size("shared").alias(f"most_{c}"), *[F.col(x).alias(f"{x}_{c}") for x in ("node", "group", "excess")])

    met = side("x", sets.where(~_similar_to_hub(percent)), least_x).join(side("y", sets, least_y), ["hub", "gram"])
    enough = 2 * of * F.least("most_x", "most_y") >= F.col("excess_x") + F.col("excess_y")
    return met.where("group_x <> group_y and excess_x >= excess_y").where(enough).select(F.least("node_x", "node_y").alias("a"), F.greatest("node_x", "node_y").alias("b")).distinct()


def link_similar(documents: DataFrame, key: str = "doc_id", text: str = "text", n: int = 5, percent: int = 80) -> DataFrame:
    """(key, n_shingles, component_id) for every document.

    Texts are compared by their distinct ``n``-word shingles, A-Z lower-cased.
    Two are linked if the shingles in both are at least ``percent`` percent of
    those in either. ``component_id`` is the smallest key reachable over links.
    A text with fewer than ``n`` words is one shingle; null and blank texts have
    none and are alone. Keys are integers; each row of a repeated key is compared
    by its own text, and repeated rows get equal results. An empty table gives
    an empty result.
    """
    own = documents.select(F.col(key).cast("long").alias("doc"), F.col(text).alias("text"))
    schema = "doc long, node long, n long, segments long, spare array<int>, bits array<long>"
    found = stored(own.mapInArrow(_set_hashes(n, percent), schema), "ngram-sets")
    points = own.select("text").mapInArrow(_meeting_points(n, percent), "point long, node long")
    meets = stored(points.repartition("point").sortWithinPartitions("point", "node").mapInArrow(_shared, "point long, node long"), "ngram-meets")
    first = found.where("node is not null").groupBy("node").agg(F.min("doc").alias("doc"))
    # Overlaps are summed over segments, so each may be there once only; unique keys give no others.
    repeated = not found.groupBy("doc").count().where("count > 1").isEmpty()

    # Each set leaves out its most frequent points, as many as it can spare. ``central`` tells how much of it others have too.
    counted = meets.join(meets.groupBy("point").agg(F.count(F.lit(1)).alias("times")), "point")
    held = counted.groupBy("node").agg(F.sort_array(F.collect_list(F.struct((-F.col("times")).alias("rank"), "point"))).alias("held"))
    sizes = found.where("node is not null").dropDuplicates(["node"]).select("node", "n", "segments", "spare", "bits")
    of_kind = lambda kind: F.filter("held", lambda x: x["point"].bitwiseAND(F.lit(7)) == kind)
    kept = F.flatten(F.array(*[F.slice(of_kind(kind), F.col("spare")[kind] + 1, F.greatest(F.size("held"), F.lit(1))) for kind in range(8)]))
    sketches = stored(
        held.join(sizes, "node").select(
            "node", "n", "segments", "bits", F.col("held.point").alias("points"), kept.getField("point").alias("kept"),
            (F.aggregate("held", F.lit(0).cast("long"), lambda a, x: a - x["rank"]) / F.col("n")).alias("central"),
        ).where(F.size("kept") > 0),
        "ngram-sketches",
    )
    points = sketches.select("node", "central", F.explode("kept").alias("point"))

    def segments(pairs: DataFrame, one: str, other: str) -> DataFrame:
        """The sets that ``pairs`` name. Few are sent to the texts and not the other way round, so these are saved first."""
        chosen = stored(first.join(pairs.select(F.explode(F.array(one, other)).alias("node")).distinct(), "node"), "ngram-chosen")
        cut = own.join(chosen, "doc").select("node", "text").mapInArrow(_segments(n), "node long, part int, grams array<long>, n long")
        return stored(cut.dropDuplicates(["node", "part"]) if repeated else cut, "ngram-segments")

    def linked(pairs: DataFrame) -> DataFrame:
        return _linked(pairs, segments(pairs, "a", "b"), percent)

    links, tried, groups = None, None, None
    for _ in range(ROUNDS):
        placed = stored(_placed(points, groups), "ngram-placed")
        rows, pairs = _pairs_left(placed)
        if links is not None and pairs <= rows:
            break
        hubs = placed.groupBy("point").agg(F.max(F.struct("central", "node", "group")).alias("hub"))
        ways = placed.join(hubs, "point").where(F.col("group") != F.col("hub.group")).groupBy("node", F.col("hub.node").alias("hub")).agg(F.count(F.lit(1)).alias("shared"))
        ways = ways.select("node", "shared", F.least("node", "hub").alias("a"), F.greatest("node", "hub").alias("b"))
        if tried is not None:
            ways = ways.join(tried, ["a", "b"], "left_anti")
        nearest = stored(ways.groupBy("node").agg(F.max(F.struct("shared", "a", "b")).alias("way")).select("way.a", "way.b").distinct(), "ngram-nearest")
        new = stored(linked(stored(_alike(nearest, sketches, percent), "ngram-tried")), "ngram-links")
        tried = nearest if tried is None else tried.union(nearest)
        links = new if links is None else links.union(new)
        groups = stored(connected_components(links), "ngram-groups")
        if 10 * new.count() < nearest.count():
            break  # most sets that are still apart have no similar one
    # Then all that meet and are still in different groups: in pairs where these are few, else by what they differ in from the hub.
    placed = stored(_placed(points, groups), "ngram-open")
    crowded = stored(_crowded(placed), "ngram-crowded")
    side = lambda c: placed.join(crowded, "point", "left_anti").select("point", F.col("node").alias(c), F.col("group").alias(f"g{c}"))
    met = side("a").join(side("b"), "point").where("a < b and ga <> gb").select("a", "b").distinct()
    ways = stored(_ways_to_hubs(placed.join(crowded, "point", "left_semi")), "ngram-ways")
    apart = stored(_apart(ways, segments(ways, "node", "hub")), "ngram-apart")
    sets = stored(_differences(apart, percent), "ngram-differences")
    near = sets.where(_similar_to_hub(percent)).select(F.col("node").alias("a"), F.col("hub").alias("b"))
    met = stored(met.union(_pairs_by_difference(sets, percent)).distinct().join(tried, ["a", "b"], "left_anti"), "ngram-met")
    sets = connected_components(links.union(near).union(linked(stored(_alike(met, sketches, percent), "ngram-pairs"))))
    # Copies share a set; a component's id is its smallest document.
    placed = found.join(sets, "node", "left").withColumn("g", F.coalesce("component", "node"))
    least = placed.where("node is not null").groupBy("g").agg(F.min("doc").alias("component_id"))
    return placed.join(least, "g", "left").select(
        F.col("doc").alias(key), F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc").alias("component_id")
    )
