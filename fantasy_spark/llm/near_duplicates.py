"""Groups of near-duplicate documents by the Jaccard similarity of their word shingles.

1. One pass over the texts gives each its SuperMinHash signature, cut into bands,
   and a key of its shingle set.  Documents with equal sets collapse to one node.
2. Nodes that agree in a whole band are candidates.  Each band's smallest node is its
   hub.  A node is linked to the smallest of its hubs, and so are its other hubs, which
   leaves about one link a node.  A union-find turns these links into candidate groups.
   With 42 bands of 6 slots, two sets of similarity 0.8 miss each other in every
   band with a chance of 3 in a million.
3. Inside a candidate group, the full shingle sets are compared: the products of
   the sets' incidence matrix give every exact intersection size at once, without a
   row per pair.  A group too large for one task is cut into blocks that have one node in
   common, so near copies find together in one linear pass.
4. Where such a group still falls apart, all nodes outside its largest part are compared
   with the whole group, block by block.  Only links between different parts are returned.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fantasy_spark.llm.components import components
from fantasy_spark.llm.super_minhash import band_keys, overlap, set_keys, shingle_sets, signatures
from fantasy_spark.llm.text_arrays import text_slices
from fantasy_spark.plans.storage import run_dir

SHINGLE = 5
SIMILAR_PERCENT = 80
#: Bounds of a block of a candidate group: shingles and documents that one task holds twice.
BLOCK_SHINGLES = 2_000_000
BLOCK_NODES = 1500
#: Rows of (document id, group) that are sent to every task; more are joined by a shuffle.
BROADCAST_ROWS = 1_000_000


def _sketch(docs: DataFrame, size: int) -> DataFrame:
    """(doc_id, text_hash, n_shingles, node, bands) of every row; node and bands are null without shingles."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_slices(batch, "text"):
                shingles, first = shingle_sets(data, offsets, size)
                n = np.diff(first)
                bands = band_keys(signatures(shingles, first)).astype(np.int64)
                lists = pa.FixedSizeListArray.from_arrays(pa.array(bands.reshape(-1)), bands.shape[1])
                yield pa.record_batch(
                    {
                        "doc_id": rows.column("doc_id"),
                        "text_hash": rows.column("text_hash"),
                        "n_shingles": n,
                        "node": pa.array(set_keys(shingles, first).astype(np.int64), mask=n == 0),
                        "bands": lists.cast(pa.list_(pa.int64())),
                    }
                )

    return docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), "text").mapInArrow(
        sketch, "doc_id long, text_hash long, n_shingles long, node long, bands array<long>"
    )


def linked(groups: np.ndarray, sizes: np.ndarray, shingles: np.ndarray, percent: int) -> np.ndarray:
    """Which sets are similar: a square matrix of booleans.

    ``shingles`` holds the sets one after another and ``groups`` the set of each.
    A shingle of one set only is in no intersection and is left out.
    """
    n = len(sizes)
    order = np.argsort(shingles, kind="stable")
    ordered, owner = shingles[order], groups[order]
    new = np.concatenate(([True], ordered[1:] != ordered[:-1]))
    number = np.cumsum(new) - 1
    shared = np.bincount(number)[number] > 1
    number, owner = number[shared], owner[shared]
    number = np.cumsum(np.concatenate(([0], number[1:] != number[:-1]))) if len(number) else number
    common = np.zeros((n, n), np.float32)
    width = 2048
    cuts = np.searchsorted(number, np.arange(0, (number[-1] if len(number) else -1) + 1 + width, width))
    for a, b in zip(cuts[:-1], cuts[1:], strict=True):
        part = np.zeros((n, width), np.float32)
        part[owner[a:b], number[a:b] % width] = 1
        common += part @ part.T
    common = common.astype(np.int64)
    return 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)


def _spanning_links(similar: np.ndarray, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each node that is similar to others, with one node of its connected group."""
    root = np.full(len(nodes), -1)
    for start in range(len(nodes)):
        if root[start] < 0:
            front = np.array([start])
            root[start] = start
            while len(front):
                front = np.flatnonzero(similar[front].any(0) & (root < 0))
                root[front] = start
    joined = root != np.arange(len(nodes))
    return nodes[joined], nodes[root[joined]]


def _confirm(percent: int):
    """Exact links between the parts of a candidate group whose sets stand in one block."""

    def confirm(table: pa.Table) -> pa.Table:
        nodes, once = np.unique(table["node"].to_numpy(), return_index=True)
        part = table["part"].to_numpy()[once]
        sets = [np.frombuffer(s, "<u8") for s in table["shingles"].take(pa.array(once)).to_pylist()]
        sizes = np.array([len(s) for s in sets])
        if len(nodes) == 2:
            common = overlap(*sets)
            found = 100 * common >= percent * (sizes.sum() - common)
            links = part.reshape(1, 2) if found else part[:0].reshape(0, 2)
        elif len(nodes) < 2:
            links = part[:0].reshape(0, 2)
        else:
            similar = linked(np.repeat(np.arange(len(sets)), sizes), sizes, np.concatenate(sets), percent)
            links = np.stack(_spanning_links(similar, part), 1)
        links = np.unique(links[links[:, 0] != links[:, 1]], axis=0)
        return pa.table({"a": links[:, 0], "b": links[:, 1]})

    return confirm


def _shingle_bytes(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, data, offsets in text_slices(batch, "text"):
            shingles, first = shingle_sets(data, offsets, size)
            own = pa.array([shingles[a:b].astype("<u8").tobytes() for a, b in zip(first[:-1], first[1:], strict=True)], pa.binary())
            same = set_keys(shingles, first).astype(np.int64) == rows.column("node").to_numpy()
            kept = pa.record_batch({**{c: rows.column(c) for c in rows.schema.names if c != "text"}, "shingles": own})
            yield kept.filter(pa.array(same))


def _blocks(members: DataFrame, by: list[str], name: str) -> DataFrame:
    """The blocks that each group of ``members`` needs, as ``name``."""
    needed = F.greatest(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES), F.ceil(F.count("*") / BLOCK_NODES))
    return members.groupBy(*by).agg(needed.cast("int").alias(name))


def _block(count: str) -> Column:
    return F.pmod(F.xxhash64("node"), count).cast("int")


def _every(count: str) -> Column:
    return F.sequence(F.lit(0), F.col(count) - 1)


def _links(docs: DataFrame, members: DataFrame, places: Column, size: int, percent: int) -> DataFrame:
    """Links between parts of ``members(node, doc_id, part, group_no)``, compared in the blocks that ``places`` lists."""
    wanted = members.select("node", "doc_id", "part", "group_no", places.alias("places")).checkpoint()
    if wanted.count() <= BROADCAST_ROWS:
        wanted = F.broadcast(wanted)
    texts = docs.select(F.col("doc_id").cast("long"), "text").join(wanted, "doc_id").select("group_no", "places", "part", "node", "text")
    sets = texts.mapInArrow(lambda it: _shingle_bytes(it, size), "group_no long, places array<string>, part long, node long, shingles binary")
    dealt = sets.select("group_no", "part", "node", "shingles", F.explode("places").alias("place"))
    return dealt.groupBy("group_no", "place").applyInArrow(_confirm(percent), "a long, b long").distinct().checkpoint()


def _candidates(nodes: DataFrame) -> DataFrame:
    """(node, root): candidate groups of nodes that agree in a band."""
    bands = nodes.select("node", F.explode("bands").alias("band"))
    hubs = bands.groupBy("band").agg(F.min("node").alias("hub"), F.max("node").alias("top")).filter("hub < top")
    own = bands.join(hubs.select("band", "hub"), "band").groupBy("node").agg(F.collect_set("hub").alias("hubs"))
    ends = F.explode(F.array_distinct(F.array_append("hubs", F.col("node")))).alias("a")
    return components(own.select(ends, F.array_min("hubs").alias("b")).filter("a <> b").distinct())


def _similar(docs: DataFrame, nodes: DataFrame, size: int, percent: int) -> DataFrame:
    """(node, root) of the nodes that are similar to others."""
    group = _candidates(nodes).select("node", F.col("root").alias("group_no"))
    members = group.join(nodes.select("node", "doc_id", "n_shingles"), "node")
    members = members.join(_blocks(members, ["group_no"], "blocks"), "group_no").withColumn("part", F.col("node")).checkpoint()
    # The group's smallest node, after which it is named, stands in every block.
    shared = F.when(F.col("node") == F.col("group_no"), _every("blocks")).otherwise(F.array(_block("blocks")))
    first = components(_links(docs, members, shared.cast("array<string>"), size, percent))

    large = members.filter("blocks > 1").drop("part").join(first, "node", "left").withColumn("part", F.coalesce("root", "node")).drop("root").checkpoint()
    parts = large.groupBy("group_no", "part").agg(F.count("*").alias("n"))
    largest = parts.groupBy("group_no").agg(F.max_by("part", F.struct("n", "part")).alias("largest"), F.count("*").alias("parts")).filter("parts > 1")
    split = large.join(largest, "group_no").withColumn("outside", F.col("part") != F.col("largest"))
    split = split.join(_blocks(split.filter("outside"), ["group_no"], "rest_blocks"), "group_no").checkpoint()
    if split.isEmpty():
        return first
    # A place is a block of the nodes outside the largest part and one of the whole group.
    among = F.transform(_every("rest_blocks"), lambda rest: F.concat_ws("/", rest.cast("string"), _block("blocks").cast("string")))
    outside = F.transform(_every("blocks"), lambda every: F.concat_ws("/", _block("rest_blocks").cast("string"), every.cast("string")))
    places = F.when(F.col("outside"), F.array_union(among, outside)).otherwise(among)
    joined = components(_links(docs, split, places, size, percent)).select(F.col("node").alias("part"), F.col("root").alias("onward"))
    # A part may be a single node that the first pass linked to nothing.
    alone = joined.join(first, joined["part"] == first["node"], "left_anti").select(F.col("part").alias("node"), F.col("part").alias("root"))
    every = first.unionByName(alone).withColumnRenamed("root", "part")
    return every.join(joined, "part", "left").select("node", F.coalesce("onward", "part").alias("root")).checkpoint()


def _groups(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """(doc_id, text_hash, n_shingles, group_key, linked_id) of every row of ``docs``.

    Rows of one group share ``group_key``, and ``linked_id`` is their smallest id; both are
    null for a null id and a text without words.
    """
    spark = docs.sparkSession
    path = run_dir(spark, "sketches")
    _sketch(docs, size).write.parquet(path)
    rows = spark.read.parquet(path)
    first = F.min(F.struct("doc_id", "n_shingles", "bands")).alias("first")
    nodes = rows.filter("node is not null and doc_id is not null").groupBy("node").agg(first)
    nodes.select("node", "first.*").write.parquet(f"{path}-nodes")
    nodes = spark.read.parquet(f"{path}-nodes")

    root = _similar(docs, nodes, size, percent).join(nodes.select("node", "doc_id"), "node")
    smallest = root.groupBy("root").agg(F.min("doc_id").alias("linked_id"))
    joined = root.join(smallest, "root").select("node", "root", "linked_id")
    own = nodes.select("node", F.col("doc_id").alias("own_id")).join(joined, "node", "left")
    own = own.select("node", F.coalesce("root", "node").alias("group_key"), F.coalesce("linked_id", "own_id").alias("linked_id"))
    found = rows.drop("bands").join(own, "node", "left")
    known = F.col("doc_id").isNotNull()
    return found.select("doc_id", "text_hash", "n_shingles", *(F.when(known, F.col(c)).alias(c) for c in ("group_key", "linked_id")))


def find_groups(docs: DataFrame, size: int = SHINGLE, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row of ``docs(doc_id, text)``.

    Two documents are linked when at least ``percent`` in a hundred of their distinct
    ``size``-word shingles are common to both; words are separated by ASCII white
    space and ASCII letters count in lower case.  ``component_id`` is the smallest id
    that links lead to, and ``kept`` marks the document with that id.  A text without
    words is linked with nothing.  Rows that share an id are judged by their own
    texts.  A row with a null id keeps a null ``component_id`` and is kept.
    """
    found = _groups(docs, size, percent).select("doc_id", "n_shingles", F.coalesce("linked_id", "doc_id").alias("component_id"))
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def drop_near_duplicates(docs: DataFrame, size: int = SHINGLE, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """One row of each group of near-duplicate ``docs``, with all columns.

    The row with the smallest id of a group stays.  Rows that share an id but not their
    text are judged apart; of rows equal in both, one stays.  Texts without words and rows with a
    null id stay.
    """
    texts = _groups(docs, size, percent).filter("group_key is not null").groupBy("group_key", "doc_id", "text_hash").agg(F.count("*").alias("copies"))
    texts = texts.checkpoint()
    first = texts.groupBy(F.col("group_key").alias("of")).agg(F.min(F.struct("doc_id", "text_hash")).alias("first"))
    stays = F.struct("doc_id", "text_hash") == F.col("first")
    # Most rows stay untouched, so only those that go, or that stand for their own copies, are looked up.
    moved = texts.join(first, F.col("group_key") == F.col("of")).filter(~stays | (F.col("copies") > 1))
    moved = moved.select(F.col("doc_id").alias("moved_id"), F.col("text_hash").alias("moved_hash"), stays.alias("stays")).checkpoint()
    copied = moved.filter("stays").checkpoint()

    def same(rows: DataFrame) -> Column:
        return (docs["doc_id"].cast("long") == rows["moved_id"]) & (F.xxhash64(docs["text"]) == rows["moved_hash"])

    left = docs.join(moved, same(moved), "left_anti")
    return left if copied.isEmpty() else left.unionByName(docs.join(copied, same(copied), "left_semi").dropDuplicates(["doc_id", "text"]))
