"""A Merkle manifest of a dataset: one root digest vouches for every row, and each row has a proof of its own.

Rows are leaves of a tree per source, whose roots are leaves of one more tree. Every three neighbours have a parent, the
digest of their joined digests. Nodes are kept in aligned blocks. A block holds each of its levels as one hex string:
substrings of fixed width give the parents of the next level, and those that flank a node are its siblings. The roots of
all blocks form the next sequence, until one root is left.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerworks.llm.places import numbered
from ledgerworks.llm.texts import store

ARITY = 3
#: Levels of a block, which thus holds up to 3 ** 6 nodes.
LEVELS = 6
BLOCK = ARITY ** LEVELS
_HEX = 64

DOCUMENT_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")


def digest(*parts: Column) -> Column:
    """Lowercase hex SHA-256 of joined texts."""
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def row_digest(values: list[Column]) -> Column:
    """Digest of a row: each value as its length in UTF-8 bytes, a colon and itself; `-` for NULL."""
    texts = [v.cast("string") for v in values]
    return digest(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts))


def _parents(level: str) -> str:
    width = ARITY * _HEX
    runs = f"sequence(0, cast(ceil(length({level}) / {width}) AS int) - 1)"
    return f"array_join(transform({runs}, i -> sha2(cast(substring({level}, i * {width} + 1, {width}) AS binary), 256)), '')"


def _blocks(nodes: DataFrame) -> DataFrame:
    """Blocks of (tree, place, node, item) rows with all levels up to the block's root.

    A tree has a parent level as long as several nodes are left in all of its blocks together, so a last block of one
    node rises with the others.
    """
    sizes = nodes.groupBy("tree").agg(F.count(F.lit(1)).alias("n"))
    number = F.floor(F.col("place") / BLOCK).alias("block")
    blocks = nodes.groupBy("tree", number).agg(
        F.sort_array(F.collect_list(F.struct((F.col("place") % BLOCK).cast("int").alias("at"), "node", "item"))).alias("members"))
    blocks = blocks.join(sizes, "tree").withColumn("level0", F.array_join("members.node", ""))
    for i in range(LEVELS):
        blocks = blocks.withColumn(f"level{i + 1}", F.expr(f"CASE WHEN n > {ARITY ** i} THEN {_parents(f'level{i}')} ELSE level{i} END"))
    return store(blocks.withColumnRenamed(f"level{LEVELS}", "root"), "manifest-blocks")


def _grown(nodes: DataFrame) -> list[DataFrame]:
    """Blocks of the nodes, blocks of these blocks' roots, and so on until each tree has one root."""
    heights = [_blocks(nodes)]
    while heights[-1].where("block > 0").head(1):
        heights.append(_blocks(heights[-1].select("tree", F.col("block").alias("place"), F.col("root").alias("node"),
                                                  F.lit(None).cast("string").alias("item"))))
    return heights


def _path(at: str) -> str:
    """Left and right siblings of a block's node on its way up, within the block and then above it."""
    steps = []
    for i in range(LEVELS):
        node = f"cast({at} div {ARITY ** i} AS int)"
        left = f"substring(level{i}, ({node} - {node} % {ARITY}) * {_HEX} + 1, {node} % {ARITY} * {_HEX})"
        right = f"substring(level{i}, ({node} + 1) * {_HEX} + 1, ({ARITY - 1} - {node} % {ARITY}) * {_HEX})"
        steps.append(f"CASE WHEN n > {ARITY ** i} THEN named_struct('left', {left}, 'right', {right}) END")
    return f"concat(array_compact(array({', '.join(steps)})), above)"


_NO_PATH = "array<struct<left:string,right:string>>"


def _paths(heights: list[DataFrame], above: DataFrame | None = None) -> DataFrame:
    """The lowest blocks, each with the path from its root to the top; `above` holds the paths of whole trees."""
    top = heights[-1]
    if above is None:
        found = top.withColumn("above", F.array().cast(_NO_PATH))
    else:
        found = top.join(above, "tree")
    for blocks in reversed(heights[:-1]):
        inner = found.selectExpr("tree", f"inline(transform(members, m -> named_struct('block', block * {BLOCK} + m.at, 'above', {_path('m.at')})))")
        found = blocks.join(inner, ["tree", "block"])
    return found


def dataset_manifest(docs: DataFrame, columns: tuple[str, ...] = DOCUMENT_COLUMNS, key: str = "doc_id", within: str = "source",
                     received: dict[str, Column] | None = None) -> DataFrame:
    """Digest, tree root, overall root and proof of every row, and whether the row as received still leads to the root.

    Rows of a source are leaves in ascending order of `key`, sources follow each other in byte order, and NULL comes first
    in both. `received` gives the values that a copy holds in place of some columns; a row is verified if the copy's digest
    and the row's siblings give the root. Without it, the table is checked against itself. Returns `key`, leaf, subroot (of
    the source), root, proof_sha256 (of all siblings, from left to right and from the leaf up), folded_root and verified.
    Rows that repeat a key are leaves of their own, ordered by digest. An empty table has no row and thus no root. Other
    columns are ignored.
    """
    copy = {**{c: F.col(c) for c in columns}, **(received or {})}
    leaves = docs.select(F.coalesce(F.concat(F.lit("="), F.col(within).cast("string")), F.lit("")).alias("tree"), F.col(key).alias("key"),
                         row_digest([F.col(c) for c in columns]).alias("node"), row_digest(list(copy.values())).alias("copy"))
    placed = numbered(leaves, ["tree"], ["key", "node", "copy"], "manifest-leaves")
    trees = _grown(placed.select("tree", "place", "node", F.struct("key", "copy").alias("item")))
    subroots = trees[-1].select("tree", F.col("root").alias("node"))
    forest = _grown(numbered(subroots, [], ["tree"], "manifest-subroots").select(
        F.lit("").alias("tree"), "place", "node", F.col("tree").alias("item")))
    root = forest[-1].select("root").first()
    tops = _paths(forest).selectExpr(
        f"inline(transform(members, m -> named_struct('tree', m.item, 'subroot', m.node, 'above', {_path('m.at')})))")
    subroot_of = tops.select(F.col("tree").alias("top_tree"), "subroot")
    rows = _paths(trees, tops.select("tree", "above")).join(subroot_of, F.col("tree") == F.col("top_tree")).selectExpr(
        "subroot", f"inline(transform(members, m -> named_struct('key', m.item.key, 'leaf', m.node, 'copy', m.item.copy, 'path', {_path('m.at')})))")
    folded = F.aggregate("path", F.col("copy"), lambda node, s: digest(s["left"], node, s["right"]))
    siblings = F.array_join(F.transform("path", lambda s: F.concat(s["left"], s["right"])), "")
    return rows.select(F.col("key").alias(key), "leaf", "subroot", F.lit(root[0] if root else None).cast("string").alias("root"),
                       digest(siblings).alias("proof_sha256"), folded.alias("folded_root")).withColumn(
        "verified", F.col("folded_root") == F.col("root"))
