"""A Merkle manifest of a document table: one root digest vouches for every document.

Each document is a leaf, the digest of its fields. Documents of a language form a tree in the
order of their ids, with eight digests to a node, and the languages' roots form one more tree.
The manifest stores each node once, as its digest and its children's digests. A document's
proof is found from the root down: the digits of its rank name the child to follow at each
node, and the other children are collected. Requests that pass through the same node descend
as one row, so neither the root nor any other node is a hot key.

With the proof and the root alone, anyone can check a copy of a document.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tallyframe.session import materialize

FAN_OUT = 8
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
_PATH = "array<struct<before: string, after: string>>"


def digest(values: Column) -> Column:
    return F.sha2(values.cast("binary"), 256)


def document_digest(**replaced: Column) -> Column:
    """Digest of a document's fields, each written as its UTF-8 byte count, ``:`` and its value,
    or ``-`` for NULL. ``replaced`` gives other columns in place of fields."""
    fields = [replaced.get(f, F.col(f)).cast("string") for f in FIELDS]
    return digest(F.concat(*[F.coalesce(F.concat(F.octet_length(f).cast("string"), F.lit(":"), f), F.lit("-")) for f in fields]))


@dataclass
class Manifest:
    """``levels[i]`` holds the nodes ``i + 1`` levels above the leaves: (tree, rank, height, digest,
    children). ``top`` does the same for the tree over the languages' roots. ``leaves`` are the
    documents with their tree and rank, ``trees`` the languages' roots."""

    root: str
    leaves: DataFrame
    trees: DataFrame
    levels: list[DataFrame]
    top: list[DataFrame]

    def records(self) -> DataFrame:
        """(digest, children) of every node, each digest once: the table to store."""
        nodes = [level.select("digest", "children") for level in self.levels + self.top]
        if not nodes:
            return self.leaves.select("digest", F.array("digest").alias("children")).where("false")
        out = nodes[0]
        for level in nodes[1:]:
            out = out.unionByName(level)
        return out.dropDuplicates(["digest"])


def _height(n: Column) -> Column:
    """Levels above the leaves of a tree of ``n`` leaves."""
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(20)), F.lit(0), lambda h, i: h + F.when(F.pow(F.lit(float(FAN_OUT)), i - 1) < n, 1).otherwise(0)
    )


def _ranked(leaves: DataFrame) -> DataFrame:
    """``leaves`` with ``tree``, the number of their language, ``rank`` in it by doc_id, and the
    tree's ``height``.

    Rows are sorted in ranges and numbered inside each; only one row for each range and
    language is counted further, so a language with most of the documents makes no large task.
    """
    spark = leaves.sparkSession
    order = [F.col("lang").asc_nulls_first(), F.col("doc_id").asc_nulls_first(), F.col("digest")]
    parts = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    rows = leaves.repartitionByRange(parts, *order).sortWithinPartitions(*order)
    rows = materialize(rows.withColumn("place", F.monotonically_increasing_id()), spark, "manifest_leaves")

    part = F.shiftright("place", 33)
    runs = rows.groupBy(part.alias("part"), F.col("lang").alias("run_lang")).agg(F.min("place").alias("start"), F.count("*").alias("n"))
    within = Window.partitionBy("run_lang")
    before = F.sum("n").over(within.orderBy("part")) - F.col("n")
    runs = runs.select(
        "part",
        "run_lang",
        (F.col("start") - before).alias("start"),
        _height(F.sum("n").over(within)).alias("height"),
        (F.dense_rank().over(Window.orderBy(F.col("run_lang").asc_nulls_first())) - 1).cast("long").alias("tree"),
    )
    runs = materialize(runs, spark, "manifest_runs")
    joined = rows.join(runs, (part == F.col("part")) & F.col("lang").eqNullSafe(F.col("run_lang")))
    return joined.withColumn("rank", F.col("place") - F.col("start")).drop("part", "run_lang", "start", "place")


def _grow(nodes: DataFrame, height: int) -> list[DataFrame]:
    """The levels above ``nodes`` (tree, rank, height, digest), written one by one."""
    levels: list[DataFrame] = []
    for level in range(height):
        runs = nodes.where(F.col("height") > level).groupBy("tree", "height", F.expr(f"rank div {FAN_OUT}").alias("run"))
        children = F.array_sort(F.collect_list(F.struct("rank", "digest")))["digest"].alias("children")
        grown = runs.agg(children).withColumnRenamed("run", "rank").withColumn("digest", digest(F.concat_ws("", "children")))
        nodes = materialize(grown, nodes.sparkSession, "manifest_nodes")
        levels.append(nodes)
    return levels


def build(docs: DataFrame, *carried: str) -> Manifest:
    """The manifest of ``docs``; the ``carried`` columns stay with the leaves.

    Repeated rows are separate leaves, NULL ids come first, and ids that repeat are ordered by
    digest. An empty table has the digest of nothing as its root.
    """
    spark = docs.sparkSession
    leaves = materialize(docs.select("doc_id", "lang", document_digest().alias("digest"), *carried), spark, "manifest_digests")
    leaves = _ranked(leaves)
    height = leaves.agg(F.max("height")).first()[0] or 0
    columns = ["tree", "rank", "height", "digest"]
    levels = _grow(leaves.select(columns), height)
    roots = leaves.select(columns).where("height = 0")
    for i, level in enumerate(levels, 1):
        roots = roots.unionByName(level.select(columns).where(F.col("height") == i))
    trees = materialize(roots.select("tree", "height", "digest"), spark, "manifest_trees")

    n_trees = trees.count()
    top_height = spark.range(1).select(_height(F.lit(n_trees))).first()[0]
    subroots = trees.select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("rank"), F.lit(top_height).alias("height"), "digest")
    top = _grow(subroots, top_height)
    last = (top[-1] if top else trees).select("digest").first()
    return Manifest(last[0] if last else spark.range(1).select(digest(F.lit(""))).first()[0], leaves, trees, levels, top)


def _descend(levels: list[DataFrame], roots: DataFrame, requests: DataFrame) -> DataFrame:
    """(request, digest, path) of each request (tree, rank, request), from ``roots`` (tree,
    height, digest, path) down; the path runs from the root to the leaf.

    The requests below a node travel as one row, so the growing paths are moved once for eight
    leaves, not for each.
    """

    def reached(level: int) -> DataFrame:
        return roots.where(F.col("height") == level).select("tree", F.lit(0).cast("long").alias("rank"), "digest", "path")

    leaf = requests.where("rank = 0").join(reached(0), ["tree", "rank"]).select("request", "digest", "path")
    if not levels:
        return leaf
    front = reached(len(levels))
    for level in range(len(levels), 0, -1):
        below = requests.select("tree", F.expr(f"rank div {FAN_OUT ** (level - 1)}").alias("below"), *(["request"] if level == 1 else []))
        below = below if level == 1 else below.distinct()
        asked = F.collect_list(F.struct(*below.columns[1:])).alias("asked")
        asked = below.groupBy("tree", F.expr(f"below div {FAN_OUT}").alias("rank")).agg(asked)
        nodes = levels[level - 1].select("digest", "children").dropDuplicates(["digest"])
        split = front.join(asked, ["tree", "rank"]).join(nodes, "digest")
        split = split.select("tree", "children", "path", F.inline("asked"))
        at = F.pmod("below", F.lit(FAN_OUT)).cast("int")
        others = F.struct(
            F.concat_ws("", F.slice("children", F.lit(1), at)).alias("before"),
            F.concat_ws("", F.slice("children", at + 2, F.lit(FAN_OUT))).alias("after"),
        )
        found = [F.get("children", at).alias("digest"), F.concat("path", F.array(others)).alias("path")]
        if level > 1:
            front = split.select("tree", F.col("below").alias("rank"), *found).unionByName(reached(level - 1))
    return split.select("request", *found).unionByName(leaf)


def proofs(manifest: Manifest, requests: DataFrame) -> DataFrame:
    """(request, digest, subroot, path) for each request (tree, rank, request), one for a leaf.

    ``path`` holds the sibling digests ``before`` and ``after`` the node at each level, from the
    leaf up to the root.
    """
    trees = manifest.trees.select(
        F.lit(0).cast("long").alias("tree"), F.col("tree").alias("rank"), F.struct("tree", "height").alias("request")
    )
    top = manifest.trees.sparkSession.range(1).select(
        F.lit(0).cast("long").alias("tree"),
        F.lit(len(manifest.top)).alias("height"),
        F.lit(manifest.root).alias("digest"),
        F.array().cast(_PATH).alias("path"),
    )
    roots = materialize(_descend(manifest.top, top, trees).select("request.*", "digest", "path"), trees.sparkSession, "manifest_roots")
    found = _descend(manifest.levels, roots, requests.withColumn("request", F.struct("tree", "request")))
    subroots = roots.select("tree", F.col("digest").alias("subroot"))
    found = found.select("request.tree", "request.request", "digest", F.reverse("path").alias("path"))
    return found.join(F.broadcast(subroots), "tree").drop("tree")


def fold(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf's digest and the digests beside its way up."""
    return F.aggregate(path, leaf, lambda below, level: digest(F.concat(level["before"], below, level["after"])))


def verify_copies(docs: DataFrame, received: str) -> DataFrame:
    """Checks for each document whether the text received in column ``received`` is the one in
    the manifest of ``docs``.

    Returns doc_id, the document's ``leaf``, ``subroot`` and ``root``, ``proof_sha256`` (of all
    digests in its proof, from the leaf up), the ``folded_root`` that the received text leads to,
    and ``verified``, whether that is the root.
    """
    copy = document_digest(text=F.col(received)).alias("_copy")
    manifest = build(docs.select(*FIELDS, copy), "_copy")
    requests = manifest.leaves.select("tree", "rank", F.struct("doc_id", "_copy").alias("request"))
    siblings = F.concat_ws("", F.transform("path", lambda level: F.concat(level["before"], level["after"])))
    found = proofs(manifest, requests).select(
        "request.doc_id",
        F.col("digest").alias("leaf"),
        "subroot",
        F.lit(manifest.root).alias("root"),
        digest(siblings).alias("proof_sha256"),
        fold(F.col("request._copy"), F.col("path")).alias("folded_root"),
    )
    return found.withColumn("verified", F.col("folded_root") == F.col("root"))
