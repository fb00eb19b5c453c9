"""Groups of similar documents, by an exact Jaccard join on sets of word shingles.

The join treats small and large sets differently. A small set lists all its subsets of the
size it must share with a similar set, so that meeting in one subset is enough. A large set
enters inverted lists instead, under its rarest shingles: two similar sets must meet in at
least one of those. The size up to which subsets are listed is where their number outgrows
the lists that would be scanned.

Equal sets count as one throughout. Very long lists are first linked through one member each.
Where that leaves members in different groups, they are compared in blocks that return one link
per member, so a large group of near copies never becomes a table of pairs, and no link between
groups is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.components import components
from tidemark.llm.staging import discard, stage
from tidemark.llm.text import mix, shingles, signed, texts

_U = np.uint64
CODE_BITS, PART_BITS = 36, 12  # a shingle's frequency is counted under 36 bits of its hash
COUNTED_SHARE = 0.4
FREQUENT = 8
MOST_FREQUENT = 1 << 20
LONG_LIST = 32
LARGEST_SMALL_SET = 10
MOST_BROADCAST = 1_000_000
PROVEN = 1 << 30
POSTINGS = "part int, keys binary, nodes binary, sizes binary, subsets binary"
BLOCK = 512
COLUMNS = 4096


class Threshold:
    """Set sizes that follow from a least Jaccard similarity of ``percent`` in a hundred."""

    def __init__(self, percent: int):
        self.percent = percent

    def prefix(self, n):
        """How many of its rarest shingles a set of size n must be listed under."""
        return n - -(-self.percent * n // 100) + 1

    def overlap(self, n, m):
        """Shingles that similar sets of sizes n and m share at least."""
        return -(-self.percent * (n + m) // (100 + self.percent))

    def sizes_fit(self, n, m):
        return 100 * np.minimum(n, m) >= self.percent * np.maximum(n, m)

    def subset_sizes(self, n: int) -> list[int]:
        partners = range(-(-self.percent * n // 100), 100 * n // self.percent + 1)
        return sorted({self.overlap(n, m) for m in partners})

    def small_sets(self, list_length: float) -> int:
        """The largest size whose subsets cost no more than scanning lists of that mean length."""
        best = 0
        for n in range(1, LARGEST_SMALL_SET + 1):
            if sum(comb(n, c) for c in self.subset_sizes(n)) > self.prefix(n) * (1 + list_length):
                break
            best = n
        return best


def set_node(s: np.ndarray) -> int:
    """One number for a whole set: equal sets, and only they, have the same."""
    with np.errstate(over="ignore"):
        return int(signed(mix(mix(s + _U(len(s))).sum(keepdims=True) ^ mix(s * _U(3)).sum(keepdims=True)))[0])


def _summaries(width: int):
    """Per document its set's size and node; per batch, codes of its lower-hashed shingles by part."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingles(t, width) for t in texts(batch.column(1))]
            n = len(sets)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(map(len, sets), pa.int64()),
                 pa.array([set_node(s) if len(s) else None for s in sets], pa.int64()),
                 pa.nulls(n, pa.int32()), pa.nulls(n, pa.binary())], ["doc_id", "n_shingles", "node", "part", "codes"])
            low = [s[:int(len(s) * COUNTED_SHARE) + 1] for s in sets]
            codes = np.sort(np.concatenate(low or [np.empty(0, _U)]) & _U((1 << CODE_BITS) - 1))
            rest = CODE_BITS - PART_BITS
            edges = np.searchsorted(codes, np.arange((1 << PART_BITS) + 1).astype(_U) << _U(rest))
            short = (codes & _U((1 << rest) - 1)).astype("<u4").view(np.uint8).reshape(-1, 4)[:, :rest // 8]
            parts = np.flatnonzero(np.diff(edges))
            yield pa.RecordBatch.from_arrays(
                [pa.nulls(len(parts), pa.int64()), pa.nulls(len(parts), pa.int64()), pa.nulls(len(parts), pa.int64()),
                 pa.array(parts, pa.int32()), pa.array([short[edges[i]:edges[i + 1]].tobytes() for i in parts], pa.binary())],
                ["doc_id", "n_shingles", "node", "part", "codes"])

    return run


def _frequent(part: pa.Table) -> pa.Table:
    """Codes of one part found in more than FREQUENT documents; under code -1, sums over the others."""
    data = np.frombuffer(b"".join(part["codes"].to_pylist()), np.uint8).reshape(-1, (CODE_BITS - PART_BITS) // 8)
    codes = np.zeros((len(data), 4), np.uint8)
    codes[:, :data.shape[1]] = data
    codes, counts = np.unique(codes.view("<u4").ravel(), return_counts=True)
    often = counts > FREQUENT
    high = int(part["part"][0].as_py()) << (CODE_BITS - PART_BITS)
    rare = counts[~often]
    return pa.table({"code": np.append(codes[often].astype(np.int64) + high, [-1, -2]),
                     "n": np.append(counts[often], [rare.sum(), (rare * rare).sum()])})


def _postings(width: int, threshold: Threshold, codes: np.ndarray, counts: np.ndarray, small: int, parts: int):
    """Each set's list entries, per batch and part of the key space as packed arrays.

    ``codes`` are the frequent shingles in ascending order, which come last among a set's
    rarest. ``subset`` holds the size of the subset that a key stands for, 0 for a shingle.
    """
    def keys_of(s: np.ndarray) -> tuple[list[np.ndarray], list[int]]:
        n, keys, subset = len(s), [], []
        if n <= small:
            for c in threshold.subset_sizes(n):
                if c <= n:
                    keys.append(mix(np.array([mix(s[list(i)]).sum() for i in combinations(range(n), c)]) + _U(c)))
                    subset.append(c)
        if 100 * n >= threshold.percent * (small + 1):
            rank = np.zeros(n, np.int64)
            if len(codes):
                code = (s & _U((1 << CODE_BITS) - 1)).astype(np.int64)
                at = np.minimum(np.searchsorted(codes, code), len(codes) - 1)
                rank = np.where(codes[at] == code, counts[at], 0)
            first = s if not rank.any() else s[np.argsort(rank, kind="stable")]
            keys.append(first[:threshold.prefix(n)])
            subset.append(0)
        return keys, subset

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: set[int] = set()
            keys, nodes, sizes, subsets = [], [], [], []
            for text in texts(batch.column(0)):
                s = shingles(text, width)
                node = set_node(s) if len(s) else None
                if node is None or node in seen:
                    continue
                seen.add(node)
                for k, c in zip(*keys_of(s)):
                    keys.append(k)
                    nodes.append(np.full(len(k), node))
                    sizes.append(np.full(len(k), len(s), np.int32))
                    subsets.append(np.full(len(k), c, np.int8))
            if not keys:
                continue
            columns = [np.concatenate(c) for c in (keys, nodes, sizes, subsets)]
            yield packed_postings(columns, parts)

    return run


def packed_postings(columns: list[np.ndarray], parts: int) -> pa.RecordBatch:
    """List entries (key, node, set size, subset size) as one row of packed arrays per part of the keys."""
    part = (columns[0] % _U(parts)).astype(np.int64)
    order = np.argsort(part, kind="stable")
    edges = np.searchsorted(part[order], np.arange(parts + 1))
    full = np.flatnonzero(np.diff(edges))
    return pa.RecordBatch.from_arrays(
        [pa.array(full, pa.int32()), *[pa.array([c[order][edges[i]:edges[i + 1]].tobytes() for i in full], pa.binary())
                                       for c in columns]], ["part", "keys", "nodes", "sizes", "subsets"])


def meetings(postings: DataFrame, percent: int, all_counted: bool = True) -> DataFrame:
    """Pairs of sets that meet in a list, and the entries of long lists, from packed postings.

    ``all_counted`` says that every set is listed under its rarest shingles, so that the number
    of lists a pair shares bounds its similarity.
    """
    return stage(postings.groupBy("part").applyInArrow(
        _meetings(Threshold(percent), all_counted), "x long, y long, shared long, missing long, list long"), "meetings")


def _meetings(threshold: Threshold, all_counted: bool):
    """Pairs of sets that meet in a list, and the entries of long lists.

    A pair row has x < y and how many lists of this part they share. An entry has y null, its
    list's key and the set's size as ``shared``.
    """
    def run(part: pa.Table) -> pa.Table:
        keys, nodes, sizes, subsets = [np.frombuffer(b"".join(part[c].to_pylist()), kind) for c, kind in
                                       (("keys", _U), ("nodes", np.int64), ("sizes", np.int32), ("subsets", np.int8))]
        order = np.lexsort((nodes, sizes, keys))
        new = np.ones(len(order), bool)
        new[1:] = (keys[order][1:] != keys[order][:-1]) | (nodes[order][1:] != nodes[order][:-1])
        order = order[new]
        keys, nodes, sizes, subsets = keys[order], nodes[order], sizes[order].astype(np.int64), subsets[order]
        starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
        lengths = np.diff(np.r_[starts, len(keys)])
        lefts, rights, shared = [], [], []
        is_subset = subsets[starts] > 0
        for length in np.unique(lengths[(lengths > 1) & (lengths <= LONG_LIST) & ~is_subset]):
            lists = starts[(lengths == length) & ~is_subset]
            i, j = np.triu_indices(length, 1)
            lefts.append((lists[:, None] + i).ravel())
            rights.append((lists[:, None] + j).ravel())
        shared = [np.ones(len(x), np.int64) for x in lefts]
        # Lists in ascending order of size: whatever fits a later member also fits the first.
        star = (lengths > 1) & (is_subset | (lengths > LONG_LIST))
        firsts = np.repeat(starts[star], lengths[star] - 1)
        others = firsts + 1 + (np.arange(len(firsts)) - np.repeat(np.cumsum(lengths[star] - 1) - (lengths[star] - 1),
                                                                  lengths[star] - 1))
        enough = (subsets[firsts] == 0) | (subsets[firsts] >= threshold.overlap(sizes[firsts], sizes[others]))
        lefts.append(firsts[enough])
        rights.append(others[enough])
        shared.append(np.full(int(enough.sum()), PROVEN))
        left, right, shared = (np.concatenate(c).astype(np.int64) for c in (lefts, rights, shared))
        fit = threshold.sizes_fit(sizes[left], sizes[right])
        left, right, shared = left[fit], right[fit], shared[fit]
        x, y = np.minimum(nodes[left], nodes[right]), np.maximum(nodes[left], nodes[right])
        long = np.repeat((lengths > LONG_LIST) & ~is_subset, lengths)
        none = pa.nulls(int(long.sum()), pa.int64())
        # An upper bound of what a pair may share outside its common lists, and the least it must share.
        outside = np.maximum(*(sizes[s] - threshold.prefix(sizes[s]) for s in (left, right)))
        missing = (threshold.overlap(sizes[left], sizes[right]) - outside) * all_counted
        column = lambda a, b: pa.chunked_array([pa.array(a, pa.int64()), b])
        return pa.table({"x": column(x, pa.array(nodes[long])), "y": column(y, none), "shared": column(shared, pa.array(sizes[long])),
                         "missing": column(missing, none), "list": column(np.zeros(len(x), np.int64), pa.array(signed(keys[long])))})

    return run


def _sets(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = zip(batch.column(0).to_pylist(), (shingles(t, width) for t in texts(batch.column(1))))
            # Where rows repeat an id with another text, only one of them has the wanted set.
            found = [(node, s.tobytes()) for node, s in sets if len(s) and set_node(s) == node]
            yield pa.RecordBatch.from_arrays(
                [pa.array([k for k, _ in found], pa.int64()), pa.array([v for _, v in found], pa.binary())],
                ["node", "shingles"])

    return run


def _sets_of(nodes: DataFrame, docs: DataFrame, firsts: DataFrame, width: int) -> DataFrame:
    """node and its shingles, made from the text of one document each."""
    wanted = stage(nodes.join(firsts, "node").select("node", F.col("first_doc").alias("doc_id")), "compared-sets")
    side = F.broadcast(wanted) if wanted.count() <= MOST_BROADCAST else wanted.hint("shuffle_hash")
    found = docs.select("doc_id", "text").join(side, "doc_id").select("node", "text")
    return stage(found.mapInArrow(_sets(width), "node long, shingles binary"), "sets")


def similar_pairs(pairs: DataFrame, docs: DataFrame, firsts: DataFrame, width: int, percent: int) -> DataFrame:
    """Those of the (x, y) pairs of nodes whose sets are similar, by their exact Jaccard similarity."""
    @F.arrow_udf("boolean")
    def similar(a: pa.Array, b: pa.Array) -> pa.Array:
        out = []
        for x, y in zip(a.to_pylist(), b.to_pylist()):
            x, y = np.frombuffer(x, _U), np.frombuffer(y, _U)
            both = np.concatenate([x, y])
            both.sort()
            common = int((both[1:] == both[:-1]).sum())
            out.append(100 * common >= percent * (len(both) - common))
        return pa.array(out, pa.bool_())

    nodes = pairs.select(F.explode(F.array("x", "y")).alias("node")).distinct()
    sets = _sets_of(nodes, docs, firsts, width)
    sides = [sets.select(F.col("node").alias(c), F.col("shingles").alias(f"of_{c}")) for c in ("x", "y")]
    return pairs.join(sides[0], "x").join(sides[1], "y").where(similar("of_x", "of_y")).select("x", "y")


def similar_documents(docs: DataFrame, width: int = 5, percent: int = 75) -> DataFrame:
    """One row per document: doc_id, n_shingles and component_id.

    Documents whose sets of distinct ``width``-word shingles have a Jaccard similarity of
    ``percent`` in a hundred or more are linked, and ``component_id`` is the smallest doc_id
    reachable by links. Letter case of A-Z doesn't count. A text with fewer words is one
    shingle; one without words, or a null, has none and stays alone. Repeated rows are equal
    texts. Only doc_id and text are read.
    """
    spark, threshold = docs.sparkSession, Threshold(percent)
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    summaries = stage(docs.mapInArrow(_summaries(width), "doc_id long, n_shingles long, node long, part int, codes binary"),
                      "set-summaries")
    counted = (summaries.where("part is not null").select("part", "codes").groupBy("part")
               .applyInArrow(_frequent, "code long, n long").groupBy("code").agg(F.sum("n").alias("n")))
    counted = stage(counted, "frequent-shingles")
    rare = {r["code"]: r["n"] for r in counted.where("code < 0").collect()}
    frequent = counted.where("code >= 0").orderBy(F.desc("n"), "code").limit(MOST_FREQUENT).toArrow()
    codes, counts = frequent["code"].to_numpy(), frequent["n"].to_numpy()
    small = threshold.small_sets(rare.get(-2, 0) / max(1, rare.get(-1, 0)))
    parts = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))

    order = np.argsort(codes)
    postings = docs.select("text").mapInArrow(
        _postings(width, threshold, codes[order], counts[order], small, parts),
        POSTINGS)
    met = meetings(postings, percent)

    sets = summaries.where("part is null").select("doc_id", "n_shingles", "node")
    firsts = stage(sets.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("first_doc")), "first-documents")
    groups = groups_of_similar(met, docs, firsts, width, percent)
    discard(met)
    rooted = firsts.join(groups, "node", "left").select("node", "first_doc", F.coalesce("root", "node").alias("root"))
    lowest = rooted.groupBy("root").agg(F.min("first_doc").alias("component_id"))
    ids = rooted.join(lowest, "root").select("node", "component_id")
    return sets.join(ids, "node", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def groups_of_similar(met: DataFrame, docs: DataFrame, firsts: DataFrame, width: int, percent: int) -> DataFrame:
    """Join the nodes that ``meetings`` brought together and that are similar: node and root.

    ``docs`` has doc_id and text, and ``firsts`` names for each node one document with its set.
    """
    pairs = (met.where("y is not null").groupBy("x", "y").agg(F.sum("shared").alias("shared"), F.min("missing").alias("missing"))
             .where("shared >= missing").select("x", "y"))
    pairs = stage(pairs, "pairs")
    links = stage(similar_pairs(pairs, docs, firsts, width, percent), "links")
    groups = components(links)
    discard(pairs, links)
    entries = met.where("y is null").select("list", F.col("x").alias("node"), F.col("shared").alias("size"))
    more = _links_between_groups(entries, groups, docs, firsts, width, percent)
    if more is None:
        return groups
    return components(groups.select(F.col("node").alias("x"), F.col("root").alias("y")).unionByName(more))


def _links_between_groups(entries: DataFrame, groups: DataFrame, docs: DataFrame, firsts: DataFrame,
                          width: int, percent: int) -> DataFrame | None:
    """Links among the members of long lists that still lie in different groups.

    Members that such lists connect form a cluster. Its sets are dealt into blocks of near-equal
    size, and every two blocks whose sizes can match are compared as a whole, in one matrix of
    common shingles. What comes out is one link per member, not the similar pairs.
    """
    rooted = entries.join(groups, "node", "left").select("list", "node", "size", F.coalesce("root", "node").alias("root"))
    mixed = (rooted.groupBy("list").agg(F.min("root").alias("a"), F.max("root").alias("b"), F.min("node").alias("first"))
             .where("a <> b").select("list", "first"))
    rooted = stage(rooted.join(mixed, "list"), "mixed-lists")
    if rooted.isEmpty():
        return None
    clusters = components(rooted.select("first", "node").distinct())
    # Sizes of similar sets lie in one band or in two neighbouring ones.
    band = F.floor(F.log(F.col("size")) / F.lit(np.log(100 / percent) * 1.000001)).cast("int")
    members = stage(rooted.select("node", "root", band.alias("band")).distinct()
                    .join(clusters.withColumnRenamed("root", "cluster"), "node", "left")
                    .withColumn("cluster", F.coalesce("cluster", "node")), "cluster-members")
    blocks = members.groupBy("cluster", "band").agg(F.ceil(F.count("*") / F.lit(BLOCK)).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    members = members.join(blocks, ["cluster", "band"]).withColumn("block", own)
    near = [blocks.select("cluster", (F.col("band") - step).alias("band"), F.lit(step).alias("step"),
                          F.col("blocks").alias("others")) for step in (-1, 0, 1)]
    pairs = members.join(near[0].unionByName(near[1]).unionByName(near[2]), ["cluster", "band"])
    mine, other = F.struct("band", "block"), F.struct((F.col("band") + F.col("step")).alias("band"), F.col("other").alias("block"))
    pairs = (pairs.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("others") - 1)))
             .select("node", "root", "cluster", F.least(mine, other).alias("a"), F.greatest(mine, other).alias("b")))
    sets = _sets_of(members.select("node").distinct(), docs, firsts, width)
    links = pairs.join(sets, "node").groupBy("cluster", "a", "b").applyInArrow(_links_in_blocks(percent), "x long, y long")
    return stage(links, "links-between-groups")


def _links_in_blocks(percent: int):
    def run(rows: pa.Table) -> pa.Table:
        nodes, roots = rows["node"].to_numpy(), rows["root"].to_numpy()
        sets = [np.frombuffer(s, _U) for s in rows["shingles"].to_pylist()]
        sizes = np.array([len(s) for s in sets])
        owner = np.repeat(np.arange(len(sets)), sizes)
        _, shingle, found = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        owner, shingle = owner[found[shingle] > 1], shingle[found[shingle] > 1]
        shingle = np.unique(shingle, return_inverse=True)[1]
        order = np.argsort(shingle, kind="stable")
        owner, shingle = owner[order], shingle[order]
        common = np.zeros((len(sets), len(sets)), np.float32)
        for low in range(0, int(shingle[-1]) + 1 if len(shingle) else 0, COLUMNS):
            a, b = np.searchsorted(shingle, [low, low + COLUMNS])
            has = np.zeros((len(sets), COLUMNS), np.float32)
            has[owner[a:b], shingle[a:b] - low] = 1
            common += has @ has.T
        linked = 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)
        linked |= roots[:, None] == roots[None, :]
        lowest = np.arange(len(sets))
        while True:
            lower = np.where(linked, lowest[None, :], len(sets)).min(1)
            lower = lower[lower]
            if (lower == lowest).all():
                return pa.table({"x": nodes, "y": nodes[lowest]})
            lowest = lower

    return run
