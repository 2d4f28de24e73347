"""Groups of documents that share most of their word shingles.

A set-similarity join along chosen paths. Each document is described by 64
minwise values of its shingle set, which decide its way, and by a sketch, which
tells how alike two documents are. A tree sends documents to child nodes by
the values at positions that the node picks, so that similar documents tend to
stay together and others part. Small nodes are compared exhaustively; large
ones branch again. Independent trees are repeated until a pair at the threshold
is found with the recall wanted.

Many copies of one text stay together however often their node branches. So
they are found first: in crowded nodes every document is compared with a few
others and follows one that it is confirmed to be linked with. What is left
outside the largest group of a node is mostly little, and is compared with the
whole node, which takes time in proportion to its size. Links are confirmed on
the full sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import reduce
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, functions as F

from fleetlens.llm.batches import mix, shingles, texts
from fleetlens.llm.common import stored
from fleetlens.llm.exact_dedup import may_repeat, repeated_bits
from fleetlens.operators.graph import Graph
from fleetlens.operators.graph_algorithms import connected_components

#: Minwise values of a set; bytes of its sketch; trees; documents that may be
#: compared with all others of their node; values that documents must share to go
#: to the same first node, and to the same child of a large one; documents of a
#: crowded node that all others in it are compared with; documents of a large node
#: that are compared with these in one go; documents outside a large node's largest
#: group up to which comparing them with the whole node takes less than branching.
VALUES, SKETCH, TREES, LEAF, STEP, LATER_STEP, PIVOTS, PART, OTHERS = 64, 1024, 10, 32, 3, 6, 8, 1024, 1024

_FACTORS = mix(np.arange(1, VALUES + 1, dtype=np.uint64)) | np.uint64(1)


def _signature(values: np.ndarray) -> bytes:
    """Minwise values and sketch of sorted hashes: a byte of the smallest hash in each range, 0 where there is none."""
    low = [np.multiply.outer(values[i:i + 2048], _FACTORS).min(axis=0) for i in range(0, len(values), 2048)]
    ranges = (values >> np.uint64(64 - SKETCH.bit_length() + 1)).astype(np.int64)
    smallest = np.flatnonzero(np.diff(ranges, prepend=-1))
    sketch = np.zeros(SKETCH, np.uint8)
    sketch[ranges[smallest]] = values[smallest] % np.uint64(255) + np.uint64(1)
    return (mix(reduce(np.minimum, low)) >> np.uint64(48)).astype("<u2").tobytes() + sketch.tobytes()


def _count(flags: np.ndarray) -> np.ndarray:
    """How many are true in each row."""
    return np.bitwise_count(np.packbits(flags, axis=-1).view(np.uint64)).sum(axis=-1, dtype=np.int64)


def _alike(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Estimated similarity of the sets behind two arrays of sketches, and the ranges that it rests on."""
    used = (a | b) > 0
    ranges = _count(used)
    return _count((a == b) & used) / ranges, ranges


def _error(similarity: float) -> float:
    """Standard error of the estimate for large sets."""
    return (similarity * (1 - similarity) / SKETCH) ** 0.5


def _doubt(ranges: np.ndarray, similarity: float) -> np.ndarray:
    """Four standard errors of the estimate, and one hash.

    Most hashes of a small set have a range of their own, so little is left to chance.
    """
    hashes = -SKETCH * np.log1p(-np.minimum(ranges, SKETCH - 0.5) / SKETCH)
    return 4 * np.sqrt(similarity * (1 - similarity) * np.maximum(1 - ranges / hashes, 0) / ranges) + 1 / ranges


def _may_reach(agree: np.ndarray, ranges: np.ndarray, similarity: float) -> np.ndarray:
    """Whether sets may have the similarity."""
    return agree >= similarity - _doubt(ranges, similarity)


def shingle_sets(docs: DataFrame, words: int) -> DataFrame:
    """(doc_id, n_shingles, set_key, signature); documents without words have null in the last two."""
    def sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in texts(batches):
            begins, ends, first = piece.words()
            found = list(shingles(piece.hashes(begins, ends), first, words))
            yield pa.RecordBatch.from_arrays([
                piece.rows.column("doc_id"), pa.array([len(s) for s in found], pa.int64()),
                pa.array([blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in found], pa.binary()),
                pa.array([_signature(s) if len(s) else None for s in found], pa.binary())],
                ["doc_id", "n_shingles", "set_key", "signature"])

    return docs.mapInArrow(sets, "doc_id long, n_shingles long, set_key binary, signature binary")


def _matrix(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The minwise values and the sketches of signatures."""
    both = np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, 2 * VALUES + SKETCH)
    return np.ascontiguousarray(both[:, :2 * VALUES]).view("<u2"), both[:, 2 * VALUES:]


def _children(nodes: np.ndarray, values: np.ndarray, count: int, step: int = STEP) -> Iterator[np.ndarray]:
    """Child nodes of every row, `count` times.

    A node picks `step` positions for each child, and rows that agree in all
    of them meet there.
    """
    for k in range(count):
        child = mix(nodes + np.uint64(k + 1))
        for _ in range(step):
            at = (child >> np.uint64(20)) % np.uint64(VALUES)
            child = mix(mix(child) + values[np.arange(len(nodes)), at.astype(int)])
        yield child


def _first_nodes(trees: int, count: int):
    """Arrow function from (id, signature) to the first nodes of every tree."""
    def first(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, _ = _matrix(batch.column("signature"))
            for root in mix(np.arange(1, trees + 1, dtype=np.uint64)):
                for children in _children(np.full(len(values), root), values, count):
                    yield pa.RecordBatch.from_arrays([pa.array(children.view(np.int64)), batch.column("id")], ["node", "id"])
    return first


def _pivots(rows: DataFrame, rank: Column) -> DataFrame:
    """Of each node the document of the highest rank in each of some random parts."""
    h = F.xxhash64("id", "node")
    return (rows.groupBy("node", F.pmod(h, F.lit(PIVOTS)).alias("part"))
            .agg(F.max(F.struct(rank.alias("rank"), h.alias("h"), *[c for c in rows.columns if c != "node"])).alias("pivot"))
            .select("node", "pivot.*").select(*rows.columns))


def _before_rows(pivots: DataFrame, rows: DataFrame) -> DataFrame:
    """Rows of large nodes in parts, sorted so that all `pivots` of its node come before each part.

    Both have the node's size `n`. No row repeats the pivots' signatures, and a
    node of any size is dealt to many tasks.
    """
    parts = F.ceil(F.col("n") / PART)
    pivots = pivots.select("*", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)).alias("part"), F.lit(True).alias("pivot"))
    rows = rows.select("*", F.pmod(F.xxhash64("id"), parts).alias("part"), F.lit(False).alias("pivot"))
    return pivots.unionByName(rows).repartition("node", "part").sortWithinPartitions("node", "part", F.desc("pivot"))


def _beside_others(rows: DataFrame) -> DataFrame:
    """Rows of large nodes in parts as `_before_rows` gives them, with all documents outside the group `main` as pivots.

    `nodes` are all nodes among these rows that hold the document.
    """
    parts = F.ceil(F.col("n") / PART)
    place = lambda part, pivot: F.struct(part.alias("part"), F.lit(pivot).alias("pivot"))
    own = F.array(place(F.pmod(F.xxhash64("id"), parts), False))
    every = F.transform(F.sequence(F.lit(0).cast("long"), parts - 1), lambda part: place(part, True))
    places = F.when(F.col("group") == F.col("main"), own).otherwise(F.concat(own, every))
    nodes = F.collect_set("node").over(Window.partitionBy("id"))
    return (rows.withColumn("nodes", nodes).select("node", "id", "signature", "group", "nodes", F.inline(places))
            .repartition("node", "part").sortWithinPartitions("node", "part", F.desc("pivot")))


class _Meetings:
    """Some rows of a node, `own`, with its pivots, `other`: their columns, and how alike they are as [row, pivot]."""

    def __init__(self, rows: pa.RecordBatch, pivots: pa.RecordBatch):
        self.own, self.other = ({c: x.column(c).to_numpy(zero_copy_only=False) for c in x.schema.names if c != "signature"} for x in (rows, pivots))
        self.signatures = rows.column("signature")
        (self.values, sketches), (_, others) = _matrix(self.signatures), _matrix(pivots.column("signature"))
        self.agree, self.ranges = (np.stack(x, axis=1) for x in zip(*[_alike(sketches, other) for other in others]))

    def pairs(self, found: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Row's id, pivot's id and likeness where `found`."""
        row, pivot = np.nonzero(found)
        return self.own["id"][row], self.other["id"][pivot], self.agree[row, pivot]


def _meetings(batches: Iterable[pa.RecordBatch]) -> Iterator[_Meetings]:
    """What `_before_rows` has sorted, a part at a time."""
    pivots = None
    for batch in batches:
        keys = [batch.column(c).to_numpy(zero_copy_only=False) for c in ("node", "part", "pivot")]
        ends = np.flatnonzero(reduce(np.logical_or, [k[1:] != k[:-1] for k in keys])) + 1
        for begin, end in zip([0, *ends], [*ends, len(batch)]):
            run = batch.slice(begin, end - begin)
            if end == begin:
                continue
            if not keys[2][begin]:
                yield _Meetings(run, pivots)
            elif begin == 0 and pivots is not None and pivots.column("node")[0] == run.column("node")[0] and pivots.column("part")[0] == run.column("part")[0]:
                # The batch before ended among the pivots.
                pivots = pa.concat_batches([pivots, run])
            else:
                pivots = run


def _leaders(similarity: float):
    """Arrow function from rows after their pivots to the pivots that may be linked with them and are more central."""
    near = similarity - _error(similarity)

    def leaders(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for m in _meetings(batches):
            own, other = m.own["central"][:, None], m.other["central"]
            led = (m.agree >= near) & ((other > own) | ((other == own) & (m.other["id"] > m.own["id"][:, None])))
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (*m.pairs(led), m.other["central"][np.nonzero(led)[1]])], ["a", "b", "agree", "central"])
    return leaders


def copies_of_leaders(docs: DataFrame, rows: DataFrame, similarity: float, words: int) -> DataFrame:
    """(id, root): groups of documents in crowded nodes that follow each other, confirmed on the full sets.

    A document that shares crowded nodes with many others is central, as an
    original is among its copies. Each document follows a more central one,
    so no circles arise.
    """
    part = F.pmod(F.xxhash64("id", "node"), F.lit(PIVOTS))
    crowded = rows.filter(F.col("n") > LEAF)
    pivots = _pivots(crowded, F.when(part < PIVOTS // 2, F.col("central")).otherwise(0))
    clear = F.least("agree", F.lit(similarity + _error(similarity)))
    best = (_before_rows(pivots, crowded).mapInArrow(_leaders(similarity), "a long, b long, agree double, central long")
            .groupBy("a").agg(F.max_by("b", F.struct(clear.alias("clear"), "central", "b")).alias("b")))
    return _roots(confirmed(docs, stored(best, "leaders"), similarity, words).select(F.col("a").alias("id"), F.col("b").alias("root")))


def _branch(similarity: float, count: int):
    """Arrow function from the rows of large nodes, after their pivots, to their children and to pairs.

    A row that follows no other yet joins the group of a pivot that is clearly
    like it, and is paired with that pivot. In the child nodes it can still meet
    documents of other groups.
    """
    clear, none = similarity + 3 * _error(similarity), np.iinfo(np.int64).max

    def branch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for m in _meetings(batches):
            ids, groups, theirs = m.own["id"], m.own["group"], m.other["group"]
            # Only towards smaller groups' names, so that two pivots can't trade places.
            joins = np.where((m.agree >= clear) & (theirs < groups[:, None]) & (groups == ids)[:, None], theirs, none)
            least = joins.min(axis=1)
            a, b, agree = m.pairs((joins == least[:, None]) & (joins < none))
            yield _rows(a, other=b, agree=agree)
            group = np.minimum(groups, least)
            for children in _children(m.own["node"].view(np.uint64), m.values, count, LATER_STEP):
                yield _rows(ids, node=children.view(np.int64), signature=m.signatures, group=group)
    return branch


def _rows(ids: np.ndarray, **columns) -> pa.RecordBatch:
    kinds = {"node": pa.int64(), "signature": pa.binary(), "group": pa.int64(), "other": pa.int64(), "agree": pa.float64()}
    return pa.RecordBatch.from_arrays(
        [pa.array(ids), *[pa.array(columns[c]) if c in columns else pa.nulls(len(ids), kind) for c, kind in kinds.items()]],
        ["id", *kinds])


def _visit(similarity: float):
    """Arrow function from rows after the others of their node to the pairs that may reach the similarity.

    A pair that shares several of the nodes is reported by the first. Where two
    groups have pairs that are clearly links, one of these is enough to join them.
    """
    def visit(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for m in _meetings(batches):
            doubt = _doubt(m.ranges, similarity)
            row, pivot = np.nonzero((m.own["group"][:, None] != m.other["group"]) & (m.agree >= similarity - doubt))
            node, (own, other) = m.own["node"][0], ([set(x.tolist()) for x in side["nodes"]] for side in (m.own, m.other))
            first = np.array([min(own[i] & other[k]) == node for i, k in zip(row.tolist(), pivot.tolist())], bool)
            row, pivot = row[first], pivot[first]
            a, b, surplus = m.own["group"][row], m.other["group"][pivot], (m.agree - similarity - doubt)[row, pivot]
            low, high = np.minimum(a, b), np.maximum(a, b)
            order = np.lexsort((-surplus, high, low))
            first = np.diff(low[order], prepend=-1).astype(bool) | np.diff(high[order], prepend=-1).astype(bool)
            first[:1] = True
            most = surplus[order][first][np.cumsum(first) - 1]
            row, pivot = row[order], pivot[order]
            row, pivot = (x[first | (most < 0)] for x in (row, pivot))
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (m.own["id"][row], m.other["id"][pivot], m.agree[row, pivot])], ["a", "b", "agree"])
    return visit


def _whole_nodes(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rows sorted by node, cut only between nodes, and where nodes begin and end in them."""
    left = []
    for batch in batches:
        if len(batch):
            batch = pa.concat_batches([*left, batch])
            nodes = batch.column("node").to_numpy()
            bounds = np.append(0, np.flatnonzero(nodes[1:] != nodes[:-1]) + 1)
            left = [batch.slice(bounds[-1])]
            yield batch.slice(0, bounds[-1]), bounds
    for batch in left:
        yield batch, np.array([0, len(batch)])


def _compare(similarity: float):
    """Arrow function from the sorted rows of small nodes to the pairs (a, b, agree) that may reach the similarity.

    Documents that are in one group already need no pair.
    """
    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, bounds in _whole_nodes(batches):
            ids, groups = (batch.column(c).to_numpy() for c in ("id", "group"))
            _, sketches = _matrix(batch.column("signature"))
            begins, sizes = bounds[:-1], np.diff(bounds)
            for size in np.unique(sizes[sizes > 1]):
                one, two = np.triu_indices(size, 1)
                same_size = begins[sizes == size]
                for i in range(0, len(same_size), step := max(1, (1 << 13) // len(one))):
                    at = same_size[i:i + step, None]
                    a, b = (at + one).ravel(), (at + two).ravel()
                    apart = groups[a] != groups[b]
                    a, b = a[apart], b[apart]
                    agree, ranges = _alike(sketches[a], sketches[b])
                    found = _may_reach(agree, ranges, similarity)
                    yield pa.RecordBatch.from_arrays([pa.array(x[found]) for x in (ids[a], ids[b], agree)], ["a", "b", "agree"])
    return compare


def tree_rows(sets: DataFrame, similarity: float, trees: int) -> DataFrame:
    """(node, id, n, signature, central): documents in the first nodes that they share with others, `n` in all."""
    count = math.ceil(similarity ** -STEP)
    nodes = stored(sets.mapInArrow(_first_nodes(trees, count), "node long, id long"), "tree-nodes")
    shared = stored(nodes.join(nodes.groupBy("node").agg(F.count("*").alias("n")).filter("n > 1"), "node"), "shared-nodes")
    central = shared.groupBy("id").agg(F.sum("n").alias("central"))
    return stored(shared.join(sets.join(central, "id"), "id").select("node", "id", "n", "signature", "central"), "node-members")


def likely_pairs(rows: DataFrame, similarity: float) -> DataFrame:
    """Pairs (a, b, agree), a < b, that meet in a tree, are in different groups and have sketches that are alike.

    `rows` (node, id, signature, group) are the first nodes' documents.
    """
    # So many children that a pair at the similarity can expect to meet in one.
    count = math.ceil(similarity ** -LATER_STEP)
    small, pairs = [], []
    while True:
        sizes = stored(rows.groupBy("node", "group").agg(F.count("*").alias("n")).groupBy("node").agg(
            F.sum("n").alias("n"), F.max(F.struct("n", "group")).alias("largest")).filter(F.col("n") > LEAF)
            .select("node", "n", F.col("largest.group").alias("main"), (F.col("n") - F.col("largest.n")).alias("others")), "large-nodes")
        small.append(rows.join(sizes.select("node"), "node", "left_anti"))
        visited = rows.join(sizes.filter(F.col("others").between(1, OTHERS)).select("node", "main", "n"), "node")
        pairs.append(_beside_others(visited).mapInArrow(_visit(similarity), "a long, b long, agree double"))
        large = sizes.filter(F.col("others") > OTHERS).select("node", "n")
        if large.isEmpty():
            break
        crowded = rows.join(large, "node")
        found = stored(_before_rows(_pivots(crowded, F.lit(0)), crowded).mapInArrow(
            _branch(similarity, count), "id long, node long, signature binary, group long, other long, agree double"), "branched-nodes")
        pairs.append(found.filter("other is not null").select(F.col("id").alias("a"), F.col("other").alias("b"), "agree"))
        rows = found.filter("node is not null").select(*rows.columns)
    met = (reduce(DataFrame.unionByName, small).repartition("node").sortWithinPartitions("node", "id")
           .mapInArrow(_compare(similarity), "a long, b long, agree double"))
    return (reduce(DataFrame.unionByName, pairs, met).groupBy(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
            .agg(F.max("agree").alias("agree")))


def confirmed(docs: DataFrame, pairs: DataFrame, similarity: float, words: int) -> DataFrame:
    """The pairs whose full shingle sets reach the similarity, in whole per cent."""
    percent = round(100 * similarity)

    def check(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in texts(batches, "text"):
            a = list(_sets(piece, words))
            b = [s for other in texts([piece.rows], "other", 1 << 40) for s in _sets(other, words)]
            common = np.array([len(np.intersect1d(x, y, assume_unique=True)) for x, y in zip(a, b)])
            union = np.array([len(x) + len(y) for x, y in zip(a, b)]) - common
            yield piece.rows.select(["a", "b"]).filter(pa.array(100 * common >= percent * union))

    # Texts that are in no pair are left out before anything is shuffled.
    ids = pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct().select(F.xxhash64("id").alias("key"))
    # Each id counts twice, so its bits are in the filter for certain.
    docs = may_repeat(docs, F.xxhash64("doc_id"), stored(repeated_bits(ids.union(ids)), "paired-bits")).filter("may_repeat")
    of = lambda x, name: docs.select(F.col("doc_id").alias(x), F.col("text").alias(name))
    return pairs.join(of("a", "text"), "a").join(of("b", "other"), "b").mapInArrow(check, "a long, b long")


def _sets(piece, words: int) -> Iterator[np.ndarray]:
    begins, ends, first = piece.words()
    return shingles(piece.hashes(begins, ends), first, words)


def _roots(links: DataFrame) -> DataFrame:
    """(id, root): where each document ends that follows `links` (id, root), one for each id and without circles."""
    while True:
        further = links.select(F.col("id").alias("root"), F.col("root").alias("further"))
        jumped = stored(links.join(further, "root", "left").select(
            "id", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "link-roots")
        links = jumped.select("id", "root")
        if jumped.filter("moved").isEmpty():
            return links


def _renamed(pairs: DataFrame, groups: DataFrame) -> DataFrame:
    """Pairs of groups src < dst after some have got new roots; those within one group are left out."""
    of = lambda x: groups.select(F.col("id").alias(x), F.col("root").alias(f"{x}_root"))
    src, dst = F.coalesce("src_root", "src"), F.coalesce("dst_root", "dst")
    return (pairs.join(of("src"), "src", "left").join(of("dst"), "dst", "left").filter(src != dst)
            .select("a", "b", "agree", F.least(src, dst).alias("src"), F.greatest(src, dst).alias("dst")))


def connect(docs: DataFrame, likely: DataFrame, groups: DataFrame, similarity: float, words: int) -> DataFrame:
    """(id, root) of the groups that arise from `groups` (id, root) and the confirmed ones of the likely pairs.

    Each group is first tried with one that seems clearly alike, the smallest
    of these, or else with the one most like it. A pair within a group that
    this has made can't change the groups; all other pairs are compared then.
    A group without a link to another may be missing.
    """
    clear = F.least("agree", F.lit(similarity + _error(similarity)))
    pairs = stored(_renamed(likely.withColumns({"src": F.col("a"), "dst": F.col("b")}), groups), "group-pairs")
    first = stored(pairs.groupBy("dst").agg(F.max_by(F.struct("a", "b", "src"), F.struct(clear.alias("clear"), -F.col("src"), "a", "b")).alias("best"))
                   .select("dst", "best.*"), "first-pairs")
    joined = _roots(first.join(confirmed(docs, first.select("a", "b"), similarity, words), ["a", "b"]).select(
        F.col("dst").alias("id"), F.col("src").alias("root")))
    apart = stored(_renamed(pairs, joined).join(first, ["a", "b"], "left_anti"), "pairs-apart")
    links = stored(apart.join(confirmed(docs, apart.select("a", "b"), similarity, words), ["a", "b"]).select("src", "dst").distinct(), "group-links")
    steps = [joined]
    if not links.isEmpty():
        ends = links.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
        steps.append(stored(connected_components(Graph(ends, links)), "joined-groups").withColumnRenamed("component", "root"))
    for step in steps:
        new = step.select(F.col("id").alias("root"), F.col("root").alias("new"))
        # A root that joins another group has no row of its own yet.
        groups = stored(groups.join(new, "root", "left").select("id", F.coalesce("new", "root").alias("root"))
                        .unionByName(step.join(groups.select("id"), "id", "left_anti")), "grown-groups")
    return groups


def near_copies(docs: DataFrame, words: int = 5, similarity: float = 0.8, trees: int = TREES,
                id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with the group of near copies it belongs to.

    Two documents are linked when their sets of distinct `words`-word shingles
    (A-Z folded, split at white space) have at least this Jaccard similarity;
    groups are what links connect. Returns doc_id, n_shingles, component_id
    (the group's smallest doc_id) and kept (true for that document). A shorter
    text is one shingle. A text that is null or has no words is linked with
    nothing. Rows that repeat an id are kept or dropped together.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    sets = stored(shingle_sets(docs, words), "shingle-sets")
    # Documents with the same set are one vertex, whatever their number.
    classes = stored(sets.filter("n_shingles > 0 and doc_id is not null").groupBy("set_key").agg(
        F.min("doc_id").alias("id"), F.min("signature").alias("signature")), "set-classes")
    rows = tree_rows(classes.select("id", "signature"), similarity, trees)
    groups = copies_of_leaders(docs, rows, similarity, words)
    grouped = stored(rows.join(groups, "id", "left").select("node", "id", "signature", F.coalesce("root", "id").alias("group")), "grouped-members")
    groups = connect(docs, stored(likely_pairs(grouped, similarity), "likely-pairs"), groups, similarity, words)
    named = classes.select("set_key", "id").join(groups, "id", "left").withColumn("root", F.coalesce("root", "id"))
    smallest = named.groupBy("root").agg(F.min("id").alias("component"))
    of_set = stored(named.join(smallest, "root").select("set_key", "component"), "set-components")
    return (sets.select("doc_id", "n_shingles", "set_key").join(of_set, "set_key", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))
