"""Groups of similar items, from buckets of candidates, without listing the pairs inside a group.

Both near-duplicate operators end the same way: items that can be similar share a bucket, a cheap test
rules most pairs out, and a costly one decides. Built-in functions only.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_set,
    count_if,
    explode,
    first,
    floor,
    lag,
    lit,
    min_by,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from flyleaf.llm.components import connected_components, contract_edges, rename
from flyleaf.operators.scaling import broadcast_bytes, lookup_join, materialize, salt

# A large bucket is worked on in tiles of about this many items a side, and is crowded beyond as many meetings.
_TILE = 256

# A further pass over a bucket pays only if its groups would take more meetings than this for each member.
_COMPARISONS_PER_MEMBER = 8

PairFilter = Callable[[Column, Column], Column]
Transform = Callable[[DataFrame], DataFrame]


def find_similar_groups(
    postings: DataFrame,
    may_link: PairFilter,
    verify: Transform,
    split: Transform,
    n_tries: int,
) -> DataFrame:
    """For each ``node`` with a link, its ``group``: one of the nodes that links lead it to.

    ``postings`` is a stored table of ``bucket``, ``bucket_size`` (an upper bound), ``is_host`` and
    ``item``, a struct with ``node``, ``rank`` and whatever the symmetric test ``may_link`` needs. Two
    nodes link if they pass that test in a bucket where at least one is a host, and ``verify`` keeps
    them as a pair ``(a, b)``. No such link is lost in any of the steps:

    1. Each node tries ``n_tries`` likely partners, which joins up most of any dense group.
    2. Buckets that are still crowded go to ``split``. It gets their postings, each with its ``group``
       so far, and posts them anew, so that those that can link still meet.
    3. While the densest buckets hold more meetings than there are postings, they repeat the first
       step, for as long as that halves their meetings.
    4. All members of a bucket that are in different groups meet.
    """
    alone = postings.withColumn("group", col("item.node"))
    groups = connected_components(
        verify(_select_top_candidates(alone, may_link, n_tries))
    )
    members = _find_multi_group_buckets(_relabel_postings(postings, groups))

    is_crowded = col("meetings_per_member") * col("bucket_size") > _TILE
    if members.filter(is_crowded).count():
        finer = _find_multi_group_buckets(
            materialize(split(members.filter(is_crowded)))
        )
        n_postings, n_before = postings.count(), math.inf
        for turn in count():
            dense = finer.filter(col("meetings_per_member") > _COMPARISONS_PER_MEMBER)
            n_meetings = dense.agg(F.sum(floor("meetings_per_member"))).first()[0] or 0
            if not n_postings < n_meetings <= n_before / 2:
                break
            reshuffled = dense.withColumn(
                "item", col("item").withField("rank", xxhash64("item.node", lit(turn)))
            )
            groups = _merge_groups(
                groups, verify(_select_top_candidates(reshuffled, may_link, n_tries))
            )
            finer = _find_multi_group_buckets(_relabel_postings(finer, groups))
            n_before = n_meetings
        members = members.filter(~is_crowded).unionByName(finer)

    plausible = _meetings(members).filter(may_link(col("x"), col("y")))
    pairs = plausible.selectExpr(
        "least(x.node, y.node) AS a", "greatest(x.node, y.node) AS b"
    ).distinct()
    return _merge_groups(groups, verify(materialize(pairs)))


def distinct_nodes(pairs: DataFrame) -> DataFrame:
    """Store each ``node`` that occurs in pairs ``(a, b)``."""
    return materialize(pairs.select(explode(array("a", "b")).alias("node")).distinct())


def join_pair_values(pairs: DataFrame, values: DataFrame, *parts: str) -> DataFrame:
    """Give pairs ``(a, b)`` the ``value`` of each node, as ``a_value`` and ``b_value``.

    A node's value may be stored in ``parts``; the result then has a row for each part that both
    nodes have. A node with many partners is copied once per salt and joined in many tasks.
    """
    salted = pairs.withColumns({"a_salt": salt("b"), "b_salt": salt("a")})

    def copies(side: str) -> DataFrame:
        own = values.withColumnsRenamed({"node": side, "value": f"{side}_value"})
        return salted.select(side, f"{side}_salt").distinct().join(own, side)

    return salted.join(copies("a"), ["a", "a_salt"]).join(
        copies("b"), ["b", "b_salt", *parts]
    )


def _relabel_postings(postings: DataFrame, groups: DataFrame) -> DataFrame:
    return rename(
        postings.withColumn("group", col("item.node")), "group", groups, "bucket"
    )


def _merge_groups(groups: DataFrame, links: DataFrame) -> DataFrame:
    """The groups after further links between their nodes or new ones."""
    merged = connected_components(
        contract_edges(materialize(links), groups, broadcast_bytes(groups))
    )
    return materialize(
        rename(groups, "group", merged, "node").unionByName(merged).distinct()
    )


def _assign_tile(n_items: Column) -> Column:
    return pmod(xxhash64("item.node", "bucket"), ceil(n_items / _TILE))


def _explode_tiles(n_items: Column) -> Column:
    return explode(sequence(lit(0), ceil(n_items / _TILE) - 1))


def _select_top_candidates(
    members: DataFrame, may_link: PairFilter, n_tries: int
) -> DataFrame:
    """Offer each item the leader of its bucket and its predecessor in its tile, and store the best-ranked offers.

    A partial aggregate finds the leader of a large bucket, which then visits every tile.
    """
    size = col("bucket_size")
    order = ["item.rank", "item.node"]
    items = members.select(
        "bucket", size, col("item").withField("group", col("group")).alias("item")
    )
    leaders = (
        items.filter(size > _TILE)
        .groupBy("bucket", size)
        .agg(min_by("item", struct(*order)).alias("item"))
    )
    tiled = items.withColumn("tile", _assign_tile(size)).unionByName(
        leaders.withColumn("tile", _explode_tiles(size))
    )

    ranked = Window.partitionBy("bucket", "tile").orderBy(*order)
    neighbours = tiled.withColumn(
        "others", array(first("item").over(ranked), lag("item").over(ranked))
    )
    offers = neighbours.select("item", explode("others").alias("other"))
    plausible = offers.filter(
        (col("item.group") != col("other.group")) & may_link(col("item"), col("other"))
    )
    best = F.slice(
        sort_array(collect_set(struct("other.rank", "other.node"))), 1, n_tries
    )
    chosen = plausible.groupBy(col("item.node").alias("a")).agg(best.alias("best"))
    return materialize(chosen.select("a", explode("best.node").alias("b")))


def _find_multi_group_buckets(members: DataFrame) -> DataFrame:
    """Store the members of the buckets in which different groups meet, with the counts that size the tiles.

    Those outside a bucket's largest group are counted as ``n_outer_hosts`` and ``n_outer_guests``.
    """
    members = members.select("bucket", "is_host", "group", "item")
    groups = members.groupBy("bucket", "group").agg(
        F.count("*").alias("size"), count_if("is_host").alias("n_hosts")
    )
    totals = groups.groupBy("bucket").agg(
        F.max(struct("size", "group", "n_hosts")).alias("top"),
        F.sum("size").alias("bucket_size"),
        F.sum("n_hosts").alias("n_hosts"),
    )
    buckets = totals.selectExpr(
        "bucket",
        "bucket_size",
        "top.group AS largest",
        "top.n_hosts AS n_inner_hosts",
        "n_hosts - n_inner_hosts AS n_outer_hosts",
        "bucket_size - top.size - n_outer_hosts AS n_outer_guests",
        "n_outer_hosts + n_outer_guests / bucket_size * n_inner_hosts AS meetings_per_member",
    )
    found = lookup_join(
        members,
        materialize(buckets.filter("meetings_per_member > 0")),
        ["bucket"],
        "item.node",
    )
    return materialize(found.filter("meetings_per_member > 0"))


def _meetings(members: DataFrame) -> DataFrame:
    """The items ``x`` and ``y`` of each pair with a host from different groups of a bucket.

    ``x`` is outside the largest group. If it is a host it meets everyone, and otherwise that group's hosts.
    """
    is_inner = col("group") == col("largest")
    n_rows = when(col("x_is_host"), col("n_outer_hosts")).otherwise(
        col("n_outer_guests")
    )
    n_columns = when(col("x_is_host"), col("bucket_size")).otherwise(
        col("n_inner_hosts")
    )

    outer = (
        members.filter(~is_inner)
        .withColumn("x_is_host", col("is_host"))
        .filter(n_columns > 0)
    )
    rows = outer.select(
        "bucket",
        "x_is_host",
        _assign_tile(n_rows).alias("tile_row"),
        _explode_tiles(n_columns).alias("tile_column"),
        col("group").alias("x_group"),
        col("item").alias("x"),
    )
    kinds = when(
        is_inner & col("is_host") & (col("n_outer_guests") > 0), lit([True, False])
    )
    columns = (
        members.withColumn("x_is_host", explode(kinds.otherwise(lit([True]))))
        .filter(n_rows > 0)
        .select(
            "bucket",
            "x_is_host",
            _explode_tiles(n_rows).alias("tile_row"),
            _assign_tile(n_columns).alias("tile_column"),
            col("group").alias("y_group"),
            col("item").alias("y"),
            (col("is_host") & ~is_inner).alias("is_mutual"),
        )
    )
    met = rows.join(columns, ["bucket", "x_is_host", "tile_row", "tile_column"])
    return met.filter("IF(is_mutual, x_group < y_group, x_group != y_group)").select(
        "x", "y"
    )
