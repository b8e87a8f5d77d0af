"""Linking documents whose sets of word n-grams are nearly equal, exactly and without comparing all pairs.

Two sets can only be similar enough if they share one of their first few n-grams, taken from
rare to common. An index lists the sets behind each such n-gram by position. The set at the
lowest position has the fewest rare n-grams, so it is the most typical text of its kind: each
list first compares its sets with that one only. Sets linked in this way are highly similar,
and what is known of the typical set bounds what any of them can share with another set:
most answers follow from it, and only the rest are computed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbtide.llm.components import connected
from ebbtide.llm.storage import stored
from ebbtide.llm.textblocks import blocks, mix, span_hashes

COMMON_GRAMS = 1 << 21
CHUNK_GRAMS = 1 << 20
BROADCAST_ROWS = 1_000_000


def text_grams(data: np.ndarray, offsets: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's distinct n-grams, sorted within the text, and the texts' offsets in them.

    Words are runs without ASCII white space, A-Z lower-cased. A text with fewer words is one n-gram.
    """
    low = np.where((data >= 0x41) & (data <= 0x5A), data | 0x20, data)
    solid = ~((data == 0x20) | ((data >= 0x09) & (data <= 0x0D)))
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(solid & (edge[:-1] | np.append(True, ~solid[:-1])))
    ends = np.flatnonzero(solid & (edge[1:] | np.append(~solid[1:], True))) + 1
    hashes = span_hashes(low, starts, ends)
    bounds = np.searchsorted(starts, offsets)
    grams, sizes = [], [0]
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        n = min(words, b - a)
        gram = np.zeros(b - a - n + 1 if n else 0, np.uint64)
        for i in range(n):
            gram = mix(gram * np.uint64(31) + hashes[a + i : a + i + len(gram)])
        grams.append(np.unique(gram.view(np.int64)))
        sizes.append(len(grams[-1]))
    return np.concatenate(grams), np.cumsum(sizes)


def common_grams(docs: DataFrame, words: int) -> np.ndarray:
    """N-grams that make up more than one in COMMON_GRAMS of all, so there are fewer than that, from less to more common.

    Tasks count every text and report what repeats within a chunk. A missed n-gram only costs time.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def repeated(chunk: list[np.ndarray]) -> pa.RecordBatch:
            gram, n = np.unique(np.concatenate(chunk), return_counts=True)
            kept = np.append(gram[n > 1], 0)
            return pa.record_batch([pa.array(kept), pa.array(np.append(n[n > 1], 0)), pa.array(np.append(np.zeros(len(kept) - 1, np.int64), n.sum()))], names=["gram", "n", "total"])

        chunk, held = [], 0
        for batch in batches:
            for _, _, data, offsets in blocks(batch.column(0)):
                if len(data):
                    chunk.append(text_grams(data, offsets, words)[0])
                    held += len(chunk[-1])
                if held >= CHUNK_GRAMS:
                    yield repeated(chunk)
                    chunk, held = [], 0
        if chunk:
            yield repeated(chunk)

    counts = stored(docs.select("text").mapInArrow(count, "gram long, n long, total long").groupBy("gram").agg(F.sum("n").alias("n"), F.sum("total").alias("total")))
    total = counts.agg(F.sum("total")).first()[0] or 0
    found = counts.filter(F.col("n") > max(total / COMMON_GRAMS, 2)).select("gram", "n").toArrow()
    gram, n = found["gram"].to_numpy(), found["n"].to_numpy()
    return gram[np.lexsort((gram, n))]


def _describe(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """doc_id, size, set_id (equal for equal sets), the first n-grams from rare to common, and parity of each document.

    Parity has a bit for each of 64, 128, 256 ... buckets of n-grams, more than the set has n-grams:
    whether their number there is odd. Half as many buckets are the sum of both halves.
    """
    common = common_grams(docs, words)
    order = np.argsort(common)
    shared = docs.sparkSession.sparkContext.broadcast((common[order], order.astype(np.int32)))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, rank = shared.value
        for batch in batches:
            for row, end, data, offsets in blocks(batch.column(1)):
                grams, at = text_grams(data, offsets, words) if len(data) else (np.zeros(0, np.int64), np.zeros(end - row + 1, np.int64))
                place = np.minimum(np.searchsorted(known, grams), max(len(known) - 1, 0))
                ranks = np.where(known[place] == grams, rank[place] + 1, 0) if len(known) else np.zeros(len(grams), np.int32)
                sizes, firsts, ids, parities = np.diff(at), [], [], []
                for a, b in zip(at[:-1].tolist(), at[1:].tolist(), strict=True):
                    n = b - a
                    firsts.append(grams[a:b][np.argsort(ranks[a:b], kind="stable")[: n - -(-percent * n // 100) + 1]] if n else grams[a:a])
                    ids.append(mix(grams[a:b].view(np.uint64)).sum(dtype=np.uint64))
                    buckets = max(64, 1 << n.bit_length())
                    parities.append(np.packbits((np.bincount(grams[a:b] & (buckets - 1), minlength=buckets) & 1).astype(bool)).view(np.int64))
                lists = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, firsts)]), pa.int32()), pa.array(np.concatenate(firsts)))
                yield pa.record_batch([batch.column(0).slice(row, end - row), pa.array(sizes), pa.array(np.array(ids, np.uint64).view(np.int64)), lists, pa.array(parities, pa.list_(pa.int64()))], names=["doc_id", "size", "set_id", "first", "parity"])

    return docs.select("doc_id", "text").mapInArrow(describe, f"doc_id {dict(docs.dtypes)['doc_id']}, size long, set_id long, first array<long>, parity array<long>")


def _sets(docs: DataFrame, described: DataFrame, wanted: DataFrame, words: int) -> DataFrame:
    """All n-grams of each set in ``wanted`` (set_id), read from one document that has it."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, offsets in blocks(batch.column(1)):
                grams, at = text_grams(data, offsets, words)
                yield pa.record_batch([batch.column(0).slice(row, end - row), pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(grams))], names=["set_id", "grams"])

    one_each = stored(described.join(wanted, "set_id", "left_semi").groupBy("set_id").agg(F.min("doc_id").alias("doc_id")))
    if one_each.count() <= BROADCAST_ROWS:  # else Spark sorts both sides
        one_each = F.broadcast(one_each)
    return stored(docs.select("doc_id", "text").join(one_each, "doc_id").select("set_id", "text").mapInArrow(read, "set_id long, grams array<long>"))


def _can_link(shared: Column, a: Column, b: Column, percent: int) -> Column:
    """Whether sets of sizes a and b are similar enough if they share so many n-grams."""
    return 100 * shared >= percent * (a + b - shared)


def _may_link(pairs: DataFrame, described: DataFrame, slack: Column, sizes: Column, percent: int) -> DataFrame:
    """Rows of ``pairs`` (a, b) whose sets may be similar enough, by their parities.

    Each bucket of unlike parity holds at least one n-gram that only one of the sets has. Up to
    ``slack`` of these may be missing from other sets that the pair stands for, of summed ``sizes``.
    """
    parity = described.select("set_id", "parity").join(pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct(), "set_id", "left_semi").groupBy("set_id").agg(F.first("parity").alias("parity"))
    parity = stored(parity)
    for x in "ab":
        pairs = pairs.join(parity.select(F.col("set_id").alias(x), F.col("parity").alias(f"parity_{x}")), x)
    words = F.least(F.size("parity_a"), F.size("parity_b"))

    def word(x: str, i: Column) -> Column:
        """The i-th word of a parity brought down to as many buckets as the other one has."""
        halves = F.sequence(i, F.size(x) - 1, words)
        return F.aggregate(halves, F.lit(0).cast("long"), lambda a, j: a.bitwiseXOR(F.get(x, j)))

    unlike = F.aggregate(F.sequence(F.lit(0), words - 1), F.lit(0), lambda n, i: n + F.bit_count(word("parity_a", i).bitwiseXOR(word("parity_b", i))))
    return stored(pairs.filter((100 + percent) * (unlike - slack) <= (100 - percent) * sizes).drop("parity_a", "parity_b"))


def _overlaps(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """``pairs`` of set ids a and b with the number of n-grams that they share."""
    left, right = (sets.select(F.col("set_id").alias(x), F.col("grams").alias(f"grams_{x}")) for x in "ab")
    joined = pairs.join(left, "a").join(right, "b")
    return joined.withColumn("shared", F.size(F.array_intersect("grams_a", "grams_b")).cast("long")).drop("grams_a", "grams_b")


def _ends(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()


def _index(described: DataFrame) -> DataFrame:
    """gram, set_id, size and place of each set's first n-grams that other sets have too, with the typical set of the gram's list."""
    one_each = described.filter("size > 0").groupBy("set_id").agg(F.first("size").alias("size"), F.first("first").alias("first"))
    posts = one_each.select("set_id", F.col("size").cast("int"), "first", F.posexplode("first").alias("place", "gram"))
    posts = posts.select("set_id", "size", "place", "gram", F.get("first", F.col("place") - 1).alias("previous")).repartition("gram")
    # Order by position, then by id, in one number.
    order = F.shiftleft(F.col("place").cast("long"), 40) + F.shiftrightunsigned("set_id", 24)
    typical = posts.groupBy("gram").agg(F.count("*").alias("sets"), F.min_by("set_id", order).alias("typical"), F.min_by("size", order).alias("typical_size"))
    return stored(posts.join(typical.filter("sets > 1").drop("sets"), "gram"))


def _links_to_typical(docs: DataFrame, described: DataFrame, listed: DataFrame, words: int, percent: int) -> DataFrame:
    """Links (a, b) of each set a to the typical set b of most of its lists, with sizes and shared n-grams."""
    others = listed.filter("set_id != typical").groupBy("set_id", "size", "typical", "typical_size").count()
    pairs = others.groupBy(F.col("set_id").alias("a"), F.col("size").alias("size_a")).agg(*(F.max_by(x, F.struct("count", "typical")).alias(y) for x, y in (("typical", "b"), ("typical_size", "size_b"))))
    pairs = stored(pairs.filter(_can_link(F.least("size_a", "size_b"), F.col("size_a"), F.col("size_b"), percent)))
    pairs = _may_link(pairs, described, F.lit(0), F.col("size_a") + F.col("size_b"), percent)
    sets = _sets(docs, described, _ends(pairs), words)
    return stored(_overlaps(pairs, sets).filter(_can_link(F.col("shared"), F.col("size_a"), F.col("size_b"), percent)))


def _members(listed: DataFrame, linked: DataFrame) -> DataFrame:
    """Each listed set with the typical set (star) that it stands behind, or itself, and the component found so far (root).

    ``extra`` is the number of its n-grams that the star lacks, ``lacking`` the number that it lacks of the star's.
    """
    roots = connected(linked.select("a", "b")).withColumnRenamed("node", "set_id")
    centres = linked.select(F.col("b").alias("set_id")).distinct().withColumn("centre", F.lit(True))
    behind = linked.select(F.col("a").alias("set_id"), F.col("b").alias("star"), (F.col("size_a") - F.col("shared")).alias("extra"), (F.col("size_b") - F.col("shared")).alias("lacking"))
    rows = listed.select("set_id", "size").distinct().join(behind, "set_id", "left").join(centres, "set_id", "left").join(roots, "set_id", "left")
    alone = F.col("centre").isNotNull() | F.col("star").isNull()
    zero = (F.when(alone, 0).otherwise(F.col(c)).alias(c) for c in ("extra", "lacking"))
    return stored(rows.select("set_id", "size", F.when(alone, F.col("set_id")).otherwise(F.col("star")).alias("star"), *zero, F.coalesce("root", "set_id").alias("root")))


def _open_stars(described: DataFrame, listed: DataFrame, member: DataFrame, percent: int) -> DataFrame:
    """Pairs of stars in different components, of which some sets meet in a list and may link, with both stars' bounds."""
    held = listed.select("gram", "set_id", "place", "previous").join(member, "set_id")
    mixed = held.groupBy("gram").agg(F.min("root").alias("x"), F.max("root").alias("y")).filter("x < y").select("gram")
    stars = held.join(mixed, "gram").groupBy("gram", "star", "root").agg(F.min("size").alias("low"), F.max("size").alias("high"), F.max(F.col("size") - F.col("place")).alias("reach"), F.when(F.count("*") == 1, F.first("previous")).alias("previous"))
    left, right = (stars.select("gram", *(F.col(c).alias(f"{c}_{x}") for c in ("star", "root", "low", "high", "reach", "previous"))) for x in "ab")
    possible = (F.col("root_a") < F.col("root_b")) & (100 * F.col("high_a") >= percent * F.col("low_b")) & (100 * F.col("high_b") >= percent * F.col("low_a"))
    possible &= _can_link(F.least("reach_a", "reach_b"), F.col("low_a"), F.col("low_b"), percent)
    # Two sets that have the same n-gram before this one have met there already.
    possible &= F.coalesce(F.col("previous_a") != F.col("previous_b"), F.lit(True))
    pairs = left.join(right, (left.gram == right.gram) & possible).select(F.col("star_a").alias("a"), F.col("star_b").alias("b")).distinct()
    size = F.max(F.when(F.col("set_id") == F.col("star"), F.col("size"))).alias("size")
    bounds = member.groupBy("star").agg(size, F.max("extra").alias("extra"), F.max(F.col("extra") + F.col("lacking")).alias("apart"), F.min("size").alias("low"), F.max("size").alias("high"), F.count("*").alias("sets"))
    for x in "ab":
        pairs = pairs.join(bounds.select(F.col("star").alias(x), *(F.col(c).alias(f"{c}_{x}") for c in ("size", "extra", "apart", "low", "high", "sets"))), x)
    return _may_link(stored(pairs), described, F.col("apart_a") + F.col("apart_b"), F.col("high_a") + F.col("high_b"), percent)


def _dealt(asking: DataFrame, targets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both tables (target, set_id, size) with part and asking_part, which hold about CHUNK_GRAMS n-grams of each at most.

    Every asking set meets every set of its target in one of these groups.
    """
    sides = ((targets, "part", "asking_part"), (asking, "asking_part", "part"))
    counts = [rows.groupBy("target").agg(F.ceil(F.sum("size") / CHUNK_GRAMS).cast("int").alias(f"{own}s")) for rows, own, _ in sides]
    counts = stored(counts[0].join(counts[1], "target"))
    held, asked = (
        rows.join(counts, "target")
        .withColumn(own, F.pmod(F.xxhash64("set_id"), F.col(f"{own}s")).cast("int"))
        .withColumn(other, F.explode(F.sequence(F.lit(0), F.col(f"{other}s") - 1)))
        .select("target", "part", "asking_part", "set_id")
        for rows, own, other in sides
    )
    return asked, held


def _links_through_stars(docs: DataFrame, described: DataFrame, member: DataFrame, pairs: DataFrame, words: int, percent: int) -> DataFrame:
    """For each set behind ``star``, a link (a, b) to some set behind ``target`` in the same pair, if there is one.

    What a set shares with the typical set of the target is counted once. For every other set
    there, only the n-grams in which it differs from the typical one are added or taken off.
    """
    asking = pairs.join(member.select("star", "set_id", "size"), "star").select("target", "set_id", "size").distinct()
    targets = member.select(F.col("star").alias("target"), "set_id", "size").join(pairs.select("target").distinct(), "target", "left_semi")
    asking, targets = stored(asking), stored(targets)
    sets = _sets(docs, described, asking.select("set_id").union(targets.select("set_id")).distinct(), words)
    asking, targets = (rows.join(sets, "set_id") for rows in _dealt(asking, targets))
    asking = asking.toDF(*asking.columns)  # columns of its own, apart from those of targets

    def link(asked: pa.Table, held: pa.Table) -> pa.Table:
        found = []
        if len(asked) and len(held):
            ids, grams = held["set_id"].to_numpy(), [np.array(x.values) for x in held["grams"]]
            typical = grams[0]
            changes = [np.setxor1d(typical, x, assume_unique=True) for x in grams]
            changed, sizes = np.concatenate([*changes, typical[:1]]), np.array([len(x) for x in grams])
            sign = np.where(np.isin(changed, typical), -1, 1)
            starts = np.cumsum([0, *map(len, changes)])
            for own, mine in zip(asked["set_id"].to_numpy(), asked["grams"], strict=True):
                mine = mine.values.to_numpy()
                at = np.minimum(np.searchsorted(mine, changed), len(mine) - 1)
                moves = np.append(0, np.cumsum(np.where(mine[at] == changed, sign, 0)))
                shared = len(np.intersect1d(mine, typical, assume_unique=True)) + moves[starts[1:]] - moves[starts[:-1]]
                similar = np.flatnonzero(100 * shared >= percent * (len(mine) + sizes - shared))
                found += [(own, ids[similar[0]])] if len(similar) else []
        return pa.table({x: pa.array([pair[i] for pair in found], pa.int64()) for i, x in enumerate("ab")})

    group = ["target", "part", "asking_part"]
    return asking.groupBy(*group).cogroup(targets.groupBy(*group)).applyInArrow(link, "a long, b long")


def link_near_copies(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles and component_id of every row of ``docs``.

    Two documents link when their sets of word n-grams share at least ``percent`` hundredths of
    their union; a component is all that links reach, named by its smallest doc_id. Texts that
    are null or have no words have an empty set and link with nothing. No link between different
    sets is missed; equal sets count as one. Other columns are ignored.
    """
    described = stored(_describe(docs, words, percent))
    listed = _index(described)
    linked = _links_to_typical(docs, described, listed, words, percent)
    member = _members(listed, linked)

    # Lists that still hold several components: compare these star by star, then set by set where that leaves doubt.
    pairs = _open_stars(described, listed, member, percent)
    known = stored(_overlaps(pairs, _sets(docs, described, _ends(pairs), words)))
    direct = _can_link(F.col("shared"), F.col("size_a"), F.col("size_b"), percent)
    most = F.col("shared") + F.col("extra_a") + F.col("extra_b")
    doubtful = known.filter(~direct & (F.col("sets_a") + F.col("sets_b") > 2) & _can_link(most, F.col("low_a"), F.col("low_b"), percent))
    larger = F.col("sets_a") >= F.col("sets_b")
    doubtful = doubtful.select(F.when(larger, F.col("a")).otherwise(F.col("b")).alias("target"), F.when(larger, F.col("b")).otherwise(F.col("a")).alias("star"))
    late = _links_through_stars(docs, described, member, doubtful, words, percent)

    links = linked.select("a", "b").union(known.filter(direct).select("a", "b")).union(late)
    rooted = described.select("doc_id", F.col("size").alias("n_shingles"), "set_id").join(connected(links).withColumnRenamed("node", "set_id"), "set_id", "left")
    # Documents with no words stay alone, each under its own id.
    rooted = rooted.withColumn("root", F.coalesce("root", "set_id"))
    smallest = rooted.filter("n_shingles > 0").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    full = rooted.filter("n_shingles > 0").join(smallest, "root").select("doc_id", "n_shingles", "component_id")
    return full.union(rooted.filter("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id")))
