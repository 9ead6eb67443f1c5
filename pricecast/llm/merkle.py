"""Hash trees over the documents of each source, and proofs that a document belongs to a data set."""
from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from pricecast.llm.sharding import numbered
from pricecast.llm.staging import stage

WIDTH = 16
WHOLE = -1  # number of the tree whose leaves are the subroots; sources count from 0
LEAF_FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]


def _digest(*fields: Column) -> Column:
    """SHA-256 in hex of the fields, each ``-`` if null, else its UTF-8 length, a colon and its value."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def leaves(docs: DataFrame, tampered: Column) -> DataFrame:
    """``doc_id`` and ``source`` of each document, its ``leaf`` hash, and ``altered``: that of the text with small letters where ``tampered``."""
    fields = {c: F.col(c) for c in LEAF_FIELDS}
    small = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    rows = docs.select("doc_id", "source", _digest(*fields.values()).alias("leaf"),
                       F.when(tampered, _digest(*{**fields, "text": small}.values())).alias("altered"))
    return rows.withColumn("altered", F.coalesce("altered", "leaf"))


def _above(size: str) -> Column:
    """Number of parents of ``size`` nodes."""
    return F.expr(f"({size} + {WIDTH - 1}) div {WIDTH}")


def _runs(nodes: DataFrame) -> DataFrame:
    """Parents of ``nodes`` (``tree``, ``size``, ``place``, ``hash``): every ``WIDTH`` consecutive ones of a tree, hashed in order."""
    members = F.sort_array(F.collect_list(F.struct("place", "hash")))  # at most WIDTH
    runs = nodes.groupBy("tree", "size", F.expr(f"place div {WIDTH}").alias("place")).agg(members.alias("members"))
    return runs.select("tree", _above("size").alias("size"), "place", F.col("members.hash").alias("members"),
                       F.sha2(F.concat_ws("", "members.hash"), 256).alias("hash"))


def _build(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """All levels above ``nodes`` and the last node of each tree (``tree``, ``level``, ``hash``).

    ``size`` is the number of nodes of a ``tree``, which grows until one node remains.
    """
    levels, top, level = [], None, 0
    while True:
        last = nodes.where("size = 1").select("tree", F.lit(level).alias("level"), "hash")
        top = last if top is None else top.unionByName(last)
        nodes = nodes.where("size > 1")
        if nodes.isEmpty():
            return levels, top
        level += 1
        nodes = stage(_runs(nodes), "tree-level")
        levels.append(nodes.select("tree", "place", "members", F.lit(level).alias("level")))


def _node(tree: Column, level: Column, place: Column) -> Column:
    return F.concat_ws("/", tree.cast("string"), level.cast("string"), place.cast("string"))


CLIMB_SQL = """
WITH RECURSIVE climb (run, parent, position, folded, siblings) AS (
  SELECT run, parent, position, folded, CAST('' AS BINARY) FROM {start}
  UNION ALL
  SELECT c.run, n.parent, n.position,
         transform(c.folded, f -> sha2(concat_ws('', slice(n.members, 1, c.position), f, slice(n.members, c.position + 2, 16)), 256)),
         concat(c.siblings, unhex(concat_ws('', slice(n.members, 1, c.position), slice(n.members, c.position + 2, 16))))
  FROM climb c JOIN {nodes} n ON c.parent = n.node
)
SELECT run, folded, siblings FROM climb WHERE parent IS NULL
"""


def _climb(spark: SparkSession, start: DataFrame, nodes: DataFrame) -> DataFrame:
    """Fold all leaves of every run of ``start`` with their siblings up to the root, one level per step of a recursive query.

    Leaves of a run share all siblings above it, so these are kept once per run.
    """
    limit = "spark.sql.cteRecursionRowLimit"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")  # the query makes a row for each run and level
    try:
        return stage(spark.sql(CLIMB_SQL, start=start, nodes=nodes), "climbed")
    finally:
        spark.conf.set(limit, before)


def manifest(docs: DataFrame, tampered: Column) -> DataFrame:
    """Hash tree of all documents and, for each, whether its proof still leads to the root.

    Within a source, leaves are in order of ``doc_id`` (null first, equal ones by hash);
    every 16 consecutive nodes become one until a single node, the source's ``subroot``,
    remains. Subroots in order of ``source`` (null first, then by bytes) give ``root``
    likewise. Returns ``doc_id``, ``leaf``, ``subroot``, ``root``, ``proof_sha256`` (hash
    of all siblings on the way up), ``folded_root`` (what the siblings make of the leaf,
    altered where ``tampered``) and ``verified``. Repeated rows are leaves of their own;
    other columns are ignored; an empty table has no rows.
    """
    spark = docs.sparkSession
    rows = numbered(leaves(docs, tampered), ["source", "doc_id", "leaf"])
    sources = rows.groupBy("source").agg(F.min("row").alias("first"), F.count("*").alias("size"))
    sources = stage(numbered(sources, ["source"], "tree"), "trees")
    placed = rows.join(sources.withColumnRenamed("source", "_s"), F.col("source").eqNullSafe(F.col("_s")))
    place = F.col("row") - F.col("first")
    members = F.sort_array(F.collect_list(F.struct(place.alias("place"), "doc_id", "leaf", "altered")))  # at most WIDTH
    runs = placed.groupBy("tree", "size", F.floor(place / WIDTH).alias("place")).agg(members.alias("docs"))
    joined = F.sha2(F.concat_ws("", "docs.leaf"), 256)
    runs = stage(runs.withColumn("hash", F.when(F.col("size") > 1, joined).otherwise(F.col("docs")[0]["leaf"])), "runs")

    inner, subroots = _build(runs.select("tree", _above("size").alias("size"), "place", "hash"))
    subroots = stage(subroots, "subroots")
    outer, root = _build(subroots.select(F.lit(WHOLE).cast("long").alias("tree"), F.lit(subroots.count()).alias("size"),
                                         F.col("tree").alias("place"), "hash"))
    found = root.first()
    top, root = (found["level"], found["hash"]) if found else (0, None)

    # A subroot continues as the node of the upper tree that stands at its source's place.
    heights = subroots.select("tree", F.col("level").alias("height"), F.col("hash").alias("subroot"))

    def linked(nodes: DataFrame) -> DataFrame:
        ends = F.col("level") == F.col("height")
        tree = F.when(ends, F.lit(WHOLE)).otherwise(F.col("tree"))
        level = F.when(ends, F.lit(0)).otherwise(F.col("level"))
        place = F.when(ends, F.col("tree")).otherwise(F.col("place"))
        parent = F.when((tree != WHOLE) | (level != top), _node(tree, level + 1, F.floor(place / WIDTH)))
        return nodes.join(heights, "tree", "left").withColumns({
            "node": _node(F.col("tree"), F.col("level"), F.col("place")), "parent": parent,
            "position": F.pmod(place, F.lit(WIDTH)).cast("int")})

    nodes = spark.createDataFrame([], "tree bigint, place bigint, members array<string>, level int")
    for built in [*inner, *outer]:
        nodes = nodes.unionByName(built)
    nodes = stage(linked(nodes).select("node", "parent", "position", "members"), "nodes")

    def fold(doc: Column, k: Column) -> Column:
        return F.sha2(F.concat_ws("", F.slice("docs.leaf", F.lit(1), k), doc["altered"], F.slice("docs.leaf", k + 2, F.lit(WIDTH))), 256)

    start = linked(runs.withColumn("level", F.lit(0)))
    folded = F.when(F.col("size") > 1, F.transform("docs", fold)).otherwise(F.col("docs.altered"))
    climbed = _climb(spark, start.select(F.col("node").alias("run"), "parent", "position", folded.alias("folded")), nodes)
    leaf = (start.select(F.col("node").alias("run"), "subroot", "docs").join(climbed, "run")
            .select("subroot", "docs", "folded", "siblings", F.posexplode("docs").alias("k", "doc")))
    siblings = F.concat_ws("", F.slice("docs.leaf", F.lit(1), F.col("k")), F.slice("docs.leaf", F.col("k") + 2, F.lit(WIDTH)), F.lower(F.hex("siblings")))
    return (leaf.withColumn("folded_root", F.col("folded")[F.col("k")])
            .select("doc.doc_id", "doc.leaf", "subroot", F.lit(root).alias("root"), F.sha2(siblings, 256).alias("proof_sha256"),
                    "folded_root", (F.col("folded_root") == F.lit(root)).alias("verified")))
