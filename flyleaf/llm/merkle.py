"""A Merkle manifest of a corpus: one digest that stands for all rows, and a short proof for each of them.

Rows are the leaves, ranked by source and id. Each source has its own tree, and the trees' roots are
the leaves of one more. Every node is labelled with the interval of leaf ranks that it covers, and
those labels nest. A node's parent is thus the node of the next level whose interval contains its own,
and its siblings are what remains of that interval on either side. Built-in functions only.

A digest is the lower-case hexadecimal SHA-256 of its inputs, strung together as text.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    expr,
    lit,
    octet_length,
    posexplode,
    reverse,
    sha2,
    sort_array,
    struct,
    transform,
    when,
)

from flyleaf.llm.ranking import with_rank
from flyleaf.operators.scaling import lookup_join, materialize
from flyleaf.sources.folders import new_output
from flyleaf.sources.tables import write_texts

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_NODES_PER_TASK = 1 << 15
_DIGEST_LENGTH = 64
_PROOF_TYPE = "array<struct<left array<string>, right array<string>>>"


@dataclass(frozen=True)
class Manifest:
    """The stored levels of a tree, from the leaves to the root. Level ``n_source_levels`` has the sources' roots.

    A node covers the ranks from ``low`` up to but excluding ``high``. It is number ``place`` of the ``width``
    nodes that its ``tree`` has on its level. The root of a small source is handed up unchanged.
    """

    levels: tuple[DataFrame, ...]
    n_source_levels: int
    arity: int

    def root(self) -> str | None:
        """The digest of the whole corpus; null if it has no rows."""
        row = self.levels[-1].first()
        return row and row.digest

    def nodes(self) -> DataFrame:
        """``(level, low, high, digest)`` for every node."""
        labelled = (
            nodes.selectExpr(f"{i} AS level", "low", "high", "digest")
            for i, nodes in enumerate(self.levels)
        )
        return reduce(DataFrame.union, labelled)

    def proofs(self) -> DataFrame:
        """Each leaf's ``doc_id``, ``rank``, ``leaf``, ``subroot``, ``root``, ``proof`` and ``payload``.

        The proof has a step for each ancestor, nearest first, with the siblings ``left`` and ``right``.
        Ancestors are attached from the root down, a level at a time, so no node joins more than
        ``arity`` others, however many leaves it covers.
        """
        top = self.levels[-1]
        known = top.selectExpr(
            "*",
            "digest AS root",
            "digest AS subroot",
            f"CAST(array() AS {_PROOF_TYPE}) AS proof",
        )
        for level in reversed(range(len(self.levels) - 1)):
            known = _with_parent_proofs(self.levels[level], known, self.arity)
            if level == self.n_source_levels:
                known = known.withColumn("subroot", col("digest"))
        return known.selectExpr(
            "doc_id",
            "low AS rank",
            "digest AS leaf",
            "subroot",
            "root",
            "proof",
            "payload",
        )

    def write(self, output: str) -> None:
        """Write the tables ``nodes`` and ``proofs`` and the file ``ROOT`` into a new folder."""
        with new_output(self.levels[0].sparkSession, output) as folder:
            write_texts(self.nodes(), folder / "nodes", "level")
            self.proofs().drop("payload").write.parquet(str(folder / "proofs"))
            (folder / "ROOT").write_text(self.root() or "")


def leaf_digest(fields: Sequence[str] = FIELDS) -> Column:
    """The digest of a row. A field is ``-`` if null, and else its number of UTF-8 bytes, ``:`` and its text."""
    texts = (col(name).cast("string") for name in fields)
    return _digest(
        *(
            coalesce(concat(octet_length(text), lit(":"), text), lit("-"))
            for text in texts
        )
    )


def build(
    docs: DataFrame,
    arity: int = 3,
    fields: Sequence[str] = FIELDS,
    payload: Column | None = None,
) -> Manifest:
    """Build the manifest of a corpus. The texts are read once and never shuffled.

    Sources ascend by their bytes and a source's rows by ``doc_id``, both with nulls first. While a
    tree has several nodes, every ``arity`` consecutive ones become their digest, and so does a shorter
    last run, even of one. Rows that share source and id are ordered by their digests, and a repeated
    row is a leaf each time. Null and empty fields differ. A ``payload`` travels with each leaf, and
    other columns are ignored. An empty table has no nodes.
    """
    if arity < 2:
        raise ValueError("arity must be at least 2")
    carried = lit(False) if payload is None else payload
    hashed = docs.select(
        "source",
        "doc_id",
        leaf_digest(fields).alias("digest"),
        carried.alias("payload"),
    )
    ranked = with_rank(hashed, "source", "doc_id", "digest").withColumn(
        "source", struct("source")
    )
    trees = materialize(
        ranked.groupBy("source").agg(
            F.min("rank").alias("tree"), count("*").alias("width")
        )
    )
    n_trees, n_leaves, widest = (
        n or 0 for n in trees.agg(count("*"), F.sum("width"), F.max("width")).first()
    )

    leaves = lookup_join(ranked, trees, ["source"], "rank").selectExpr(
        "doc_id",
        "payload",
        "digest",
        "tree",
        "width",
        "rank - tree AS place",
        "rank AS low",
        "rank + 1 AS high",
    )
    *lower, subroots = _build_levels(
        materialize(leaves), arity, n_leaves, n_trees, widest
    )

    # To their children the sources' roots keep their addresses; in the top tree they get new ones.
    address = {"tree": lit(0), "width": lit(n_trees), "place": col("rank")}
    upper = _build_levels(
        with_rank(subroots, "low").withColumns(address), arity, n_trees, 1, n_trees
    )
    return Manifest((*lower, *upper), len(lower), arity)


def root_from_proof(leaf: Column, proof: Column) -> Column:
    """The root to which a proof leads from a leaf digest."""
    return aggregate(
        proof, leaf, lambda digest, step: _digest(step["left"], digest, step["right"])
    )


def audit_rows(
    docs: DataFrame,
    received: Mapping[str, str],
    arity: int = 3,
    fields: Sequence[str] = FIELDS,
) -> DataFrame:
    """Check a received copy of each row against the manifest of the originals.

    ``received`` names, for some fields, the column with the copy's value. Returns the proofs of
    ``build``, the ``folded_root`` to which each leads from the copy's digest, and whether that is
    the root: ``verified``. A changed row fails alone.
    """
    copy = leaf_digest([received.get(name, name) for name in fields])
    folded = (
        build(docs, arity, fields, copy)
        .proofs()
        .withColumn("folded_root", root_from_proof(col("payload"), col("proof")))
    )
    return folded.withColumn("verified", col("folded_root") == col("root")).drop(
        "payload"
    )


def verify_copy(
    docs: DataFrame, proofs: DataFrame, root: str | None, fields: Sequence[str] = FIELDS
) -> DataFrame:
    """Check a whole copy of a corpus against the ``proofs`` of a written manifest and a trusted ``root``.

    One row per ``doc_id`` on either side, null being one id. It has ``n_listed`` rows in the manifest and
    ``n_found`` in the copy, and ``n_verified`` of those are paired with a proof that leads to the root.
    Its ``status`` is ``missing``, ``added``, ``intact`` if all three are equal, and else ``changed``.

    A forged proof verifies nothing. Rows that were taken out of the proofs too are found by
    ``withheld_subtrees``. The originals are not needed, and no text is shuffled.
    """
    is_proven = root_from_proof(col("leaf"), col("proof")) == lit(root)
    listed = proofs.select(
        "doc_id", "leaf", lit(False).alias("is_copy"), is_proven.alias("is_proven")
    )
    found = docs.select("doc_id", leaf_digest(fields), lit(True), lit(False))
    leaves = (
        listed.union(found)
        .groupBy("doc_id", "leaf")
        .agg(
            expr("count_if(NOT is_copy) AS n_listed"),
            expr("count_if(is_copy) AS n_found"),
            expr("least(count_if(is_copy), count_if(is_proven)) AS n_verified"),
        )
    )
    status = """CASE WHEN n_found = 0 THEN 'missing' WHEN n_listed = 0 THEN 'added'
        WHEN n_verified = greatest(n_listed, n_found) THEN 'intact' ELSE 'changed' END AS status"""
    totals = (F.sum(name).alias(name) for name in ("n_listed", "n_found", "n_verified"))
    return leaves.groupBy("doc_id").agg(*totals).selectExpr("*", status)


def find_missing_subtrees(proofs: DataFrame, root: str | None) -> DataFrame:
    """The largest parts of the tree under a trusted ``root`` that no valid row of ``proofs`` comes from.

    Each has its ``digest`` and its ``path``: the places, from 0, of the children that lead to it from
    the root. The proofs that remain name it as a sibling, so it cannot be hidden. A copy is complete if
    there is none, and ``verify_copy`` finds every id intact.

    Forged, null and repeated proofs add nothing, and of two equal rows each needs its own. Without a
    valid proof the root itself is withheld; a null root has no tree. Other columns are ignored.
    """

    def spelled(step: Column) -> Column:
        # A digest fixes only the text of its children, so they are counted in characters and not in entries.
        return struct(
            *(concat_ws("", step[side]).alias(side) for side in ("left", "right"))
        )

    trusted = lit(root).cast("string")
    proven = proofs.filter(root_from_proof(col("leaf"), col("proof")) == trusted)
    descents = proven.select(
        transform(reverse("proof"), spelled).alias("steps")
    ).withColumn(
        "places",
        expr(f"transform(steps, step -> int(length(step.left) div {_DIGEST_LENGTH}))"),
    )
    visits = descents.select(
        "places", posexplode("steps").alias("depth", "step")
    ).selectExpr(
        "slice(places, 1, depth) AS parent",
        "places[depth] AS place",
        f"step.left || space({_DIGEST_LENGTH}) || step.right AS children",
    )
    parents = visits.groupBy("parent").agg(
        collect_set("place").alias("visited"), F.max("children").alias("children")
    )
    unvisited = f"explode(array_except(sequence(0, int(length(children) div {_DIGEST_LENGTH}) - 1), visited))"
    parts = parents.withColumn("place", expr(unvisited)).selectExpr(
        "parent || array(place) AS path",
        f"substr(children, place * {_DIGEST_LENGTH} + 1, {_DIGEST_LENGTH}) AS digest",
    )
    unproven = (
        proven.limit(1)
        .groupBy()
        .count()
        .filter((col("count") == 0) & trusted.isNotNull())
    )
    return parts.union(unproven.select(array().cast("array<int>"), trusted))


def proof_digest(proof: Column) -> Column:
    """The digest of a proof's siblings, step by step and from left to right."""
    return _digest(
        transform(proof, lambda step: concat_ws("", step["left"], step["right"]))
    )


def _digest(*parts: Column) -> Column:
    return sha2(concat_ws("", *parts), 256)


def _parent_bucket(arity: int) -> Column:
    """Where on the next level a node looks for its parent. A tree is named by its first rank, so none overlap."""
    return expr(f"tree + place div {arity}")


def _build_levels(
    leaves: DataFrame, arity: int, n_leaves: int, n_trees: int, widest: int
) -> list[DataFrame]:
    """Store level upon level until every tree is one node."""
    levels = [leaves]
    while widest > 1:
        widest = -(-widest // arity)
        n_leaves = n_leaves // arity
        children = sort_array(collect_list(struct("low", "high", "digest"))).alias(
            "children"
        )
        runs = (
            levels[-1]
            .groupBy("tree", "width", _parent_bucket(arity).alias("bucket"))
            .agg(children)
        )
        digests = col("children.digest")
        parents = runs.select(
            "bucket",
            "children",
            "tree",
            expr(f"(width + {arity - 1}) div {arity} AS width"),
            expr("bucket - tree AS place"),
            array_min("children.low").alias("low"),
            array_max("children.high").alias("high"),
            when(col("width") > 1, _digest(digests))
            .otherwise(digests[0])
            .alias("digest"),
        )
        levels.append(
            materialize(
                parents.coalesce(math.ceil((n_leaves + n_trees) / _NODES_PER_TASK))
            )
        )
    return levels


def _with_parent_proofs(nodes: DataFrame, parents: DataFrame, arity: int) -> DataFrame:
    """Give each node the ``root``, ``subroot`` and ``proof`` of the parent that contains it, and its own siblings."""
    above = parents.select(
        struct("bucket", "low", "high", "children", "proof").alias("parent"),
        "root",
        "subroot",
    )
    contains = expr("parent.low <= low AND high <= parent.high")
    step = """struct(
        filter(parent.children, other -> other.high <= low).digest AS left,
        filter(parent.children, other -> other.low >= high).digest AS right)"""
    proof = expr(f"IF(width > 1, array({step}) || parent.proof, parent.proof)")
    joined = nodes.join(
        above, (col("parent.bucket") == _parent_bucket(arity)) & contains
    )
    return joined.withColumn("proof", proof).drop("parent")
