"""Exact Jaccard similarity self-join on word n-grams (shingles), using vertical partitioning.

Shingles are ordered by a 64-bit hash, and the hash range is split into fragments. A pair's overlap is
counted per fragment and then summed (Rong et al., "Fast and Scalable Distributed Set Similarity
Joins for Big Data Analytics", 2017). Three filters prune candidate pairs without false negatives:

1. Prefilter: drop sets with too many shingles that occur in no other set. This needs only the leading fragments.
2. Prefix and positional filter: join sets only on their rarest shingles, and only if enough shingles remain, with a
   stricter bound for the smaller set (Xiao et al., 2008). This avoids pairing sets that are all just below the threshold.
3. Bitmap filter: per-set bitmaps give a lower bound on the symmetric difference (Sandes et al., "Bitmap Filter", 2020).
"""

from __future__ import annotations

import math
from functools import partial, reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bit_count,
    bit_xor,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    flatten,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from flyleaf.llm import batches
from flyleaf.llm.components import with_group_min
from flyleaf.llm.documents import (
    join_document_results,
    document_key,
    unique_column_name,
)
from flyleaf.llm.linking import distinct_nodes, find_similar_groups, join_pair_values
from flyleaf.operators.scaling import (
    broadcast_if_small,
    lookup_join,
    materialize,
    materialize_and_clean_shuffles,
    temporary_table,
)

_N_FRAGMENTS = 10
_FRAGMENT_BOUNDS = np.array(
    [(i << 64) // _N_FRAGMENTS for i in range(1, _N_FRAGMENTS)], np.uint64
)
_BITMAP_WORDS = 16
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHINGLE_SET_SCHEMA = (
    "digest binary, size long, fragments array<array<long>>, bitmap array<long>"
)

# The prefilter reads this multiple of the fraction of a set's shingles that a matching set may lack.
_PREFILTER_MARGIN = 1.5

_INVERSE_SAMPLE_RATE = 32


def find_groups(docs: DataFrame, width: int = 5, min_percent: int = 80) -> DataFrame:
    """Group near-duplicates, returning ``doc_id``, ``n_shingles`` and ``component_id`` for each input row.

    Each document is represented by its distinct shingles of ``width`` words, with A-Z lowercased; a
    shorter text is a single shingle. Two documents match if ``100 * intersection >= min_percent * union``.
    ``component_id`` is the smallest id in the document's connected component, including its own.

    Null, empty and blank texts have no shingles and no matches. Rows that share an id are compared by
    text like any others. ``component_id`` is null only if every id in the component is null. Other columns
    are ignored. A text of n words takes O(n log n) time. Empty input returns no rows.
    """
    members = _assign_groups(docs, width, min_percent)
    return members.select(
        "doc_id",
        col("size").alias("n_shingles"),
        col("first.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, min_percent: int = 80
) -> DataFrame:
    """Keep the first document of each group, unchanged. Rows with the same id and text are deduplicated."""
    members = _assign_groups(docs, width, min_percent)
    first_counts = members.groupBy("doc").agg(
        count_if(col("doc") == col("first.doc")).alias("n_first")
    )
    count_col = unique_column_name(docs)
    duplicates = materialize(first_counts.filter("n_first != 1"))
    with_counts = join_document_results(
        docs.withColumn(count_col, lit(1)),
        duplicates,
        lambda result: struct(
            coalesce(result["n_first"], col(count_col)).alias(count_col)
        ),
    )
    deduplicated = with_counts.filter(col(count_col) == 1)
    if not duplicates.filter("n_first > 1").isEmpty():
        deduplicated = deduplicated.union(
            with_counts.filter(col(count_col) > 1).dropDuplicates(["doc_id", "text"])
        )
    return deduplicated.drop(count_col)


def shingle_hashes(text: bytes, width: int) -> np.ndarray:
    """Return the hashes of a text's distinct shingles in ascending order."""
    words = text.lower().split()
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    n_shingles = max(len(words) - width + 1, min(len(words), 1))
    shingles = np.zeros(n_shingles, np.uint64)
    for offset in range(min(width, len(words))):
        shingles = (shingles + hashes[offset : offset + n_shingles]) * _HASH_MULTIPLIER
        shingles ^= shingles >> 32
    shingles.sort()
    return np.append(shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]])


def _assign_groups(docs: DataFrame, width: int, min_percent: int) -> DataFrame:
    """Return each row's ``doc`` key, ``doc_id`` and ``size``, plus the key and id of its group's ``first`` document."""
    if width < 1 or not 0 < min_percent <= 100:
        raise ValueError("width must be positive, and min_percent from 1 to 100")
    texts = docs.select(document_key().alias("doc"), "doc_id", "text")
    doc_ref = struct("doc", "doc_id")

    # Collapse identical sets into one node, identified by its first document, before generating pairs.
    n_leading = min(
        math.ceil(_PREFILTER_MARGIN * (100 - min_percent) * _N_FRAGMENTS / 100),
        _N_FRAGMENTS,
    )
    with temporary_table(
        _build_shingle_sets(texts, width, n_leading).drop("bitmap")
    ) as leading_fragments:
        doc_digests = materialize(leading_fragments.drop("fragments"))
        by_digest = doc_digests.filter("size > 0").groupBy("digest", "size")
        nodes = materialize(
            by_digest.agg(F.min(doc_ref).alias("node"), count("*").alias("n_rows"))
        )
        candidate_keys = materialize_and_clean_shuffles(
            _prefilter_nodes(nodes, leading_fragments, min_percent)
        )

    candidate_texts = texts.join(broadcast_if_small(candidate_keys), "doc")
    full_sets = _build_shingle_sets(candidate_texts, width, _N_FRAGMENTS).select(
        doc_ref.alias("node"), "size", "fragments", "bitmap"
    )
    sets = materialize_and_clean_shuffles(
        full_sets.distinct().withColumn("number", monotonically_increasing_id())
    )
    groups = find_similar_groups(
        materialize_and_clean_shuffles(_build_prefix_postings(sets, min_percent)),
        partial(_is_candidate_pair, min_percent),
        partial(_verify_pairs, sets, min_percent),
        partial(_prune_large_buckets, min_percent),
        n_tries=2,
    )
    duplicate_nodes = nodes.join(with_group_min(groups, "node"), "node", "left").filter(
        "n_rows > 1 OR least IS NOT NULL"
    )
    representatives = materialize(
        duplicate_nodes.select("digest", coalesce("least", "node").alias("first"))
    )
    return lookup_join(doc_digests, representatives, ["digest"], "doc").withColumn(
        "first", coalesce("first", doc_ref)
    )


def _build_shingle_sets(texts: DataFrame, width: int, n_fragments: int) -> DataFrame:
    signature = batches.map_texts(
        lambda: partial(_compute_set_signatures, width, n_fragments),
        _SHINGLE_SET_SCHEMA,
    )
    return texts.select("doc", "doc_id", signature.alias("set")).select(
        "doc", "doc_id", "set.*"
    )


def _compute_set_signatures(width: int, n_fragments: int, texts: pa.Array) -> pa.Array:
    """Return the digest, size and parity bitmap of each full set, plus its first ``n_fragments`` fragments."""
    sets = [shingle_hashes(text, width) for text in batches.as_bytes(texts)]
    fragments, bitmaps = [], []
    for shingles in sets:
        signed = shingles.view(np.int64)
        bounds = [0, *shingles.searchsorted(_FRAGMENT_BOUNDS).tolist(), len(shingles)]
        fragments.append(
            [signed[bounds[i] : bounds[i + 1]] for i in range(n_fragments)]
        )
        bit_counts = np.bincount(
            signed & (64 * _BITMAP_WORDS - 1), minlength=64 * _BITMAP_WORDS
        )
        bitmaps.append(np.packbits(bit_counts & 1 > 0).view(np.int64))
    return batches.to_struct_array(
        digest=pa.array([xxh3_128_digest(shingles) for shingles in sets]),
        size=pa.array(map(len, sets), pa.int64()),
        fragments=pa.array(fragments, pa.list_(pa.list_(pa.int64()))),
        bitmap=batches.to_list_array(bitmaps),
    )


def _prefilter_nodes(
    nodes: DataFrame, leading_fragments: DataFrame, min_percent: int
) -> DataFrame:
    """Return the ``doc`` key of each node that could still match, given its unshared shingles in the leading fragments."""
    set_id = xxhash64("digest").alias("owner")
    postings = leading_fragments.select(
        set_id, explode(flatten("fragments")).alias("shingle")
    )
    set_id_bounds = postings.groupBy("shingle").agg(
        F.min("owner").alias("owner"), F.max("owner").alias("other")
    )
    unshared_counts = set_id_bounds.filter("owner = other").groupBy("owner").count()
    with_counts = nodes.select("node.doc", "size", set_id).join(
        unshared_counts, "owner", "left"
    )
    return with_counts.filter(
        100 * zeroifnull("count") <= (100 - min_percent) * col("size")
    ).select("doc")


def _with_shingle_buckets(sets: DataFrame) -> DataFrame:
    """Return a row per set and shingle, with the count (``bucket_size``) and hash (``bucket``) of the sets containing it.

    Sampling detects hot shingles that would fill over a quarter of a task; there are at most four per task.
    Their statistics use partial aggregation and are broadcast. Only the remaining rows are partitioned by shingle alone.
    """
    shingle = explode(flatten("fragments")).alias("shingle")
    sample = sets.filter(pmod(xxhash64("node"), lit(_INVERSE_SAMPLE_RATE)) == 0)
    n_tasks = int(sets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    skew_threshold = (sample.agg(F.sum("size")).first()[0] or 0) / (4 * n_tasks)
    hot_shingles = (
        sample.select(shingle)
        .groupBy("shingle")
        .count()
        .filter(col("count") > skew_threshold)
    )

    postings = sets.select("number", shingle)
    bucket_aggs = {"bucket_size": count("*"), "bucket": bit_xor(xxhash64("number"))}
    by_hot_shingle = postings.join(
        broadcast(hot_shingles), "shingle", "left_semi"
    ).groupBy("shingle")
    hot_stats = by_hot_shingle.agg(
        *(agg.alias(name) for name, agg in bucket_aggs.items())
    )
    with_hot_stats = postings.join(broadcast(hot_stats), "shingle", "left")
    salted_window = Window.partitionBy("shingle", "apart")
    return with_hot_stats.withColumn(
        "apart", when(col("bucket").isNotNull(), col("number"))
    ).select(
        "number",
        *(
            coalesce(name, agg.over(salted_window)).alias(name)
            for name, agg in bucket_aggs.items()
        ),
    )


def _build_prefix_postings(sets: DataFrame, min_percent: int) -> DataFrame:
    """Index each set by its prefix: enough of its rarest shared shingles that any match must contain one.

    Shingles that occur in exactly the same sets form one bucket, so a shared passage is indexed once.
    ``rest`` counts the set's shingles from that bucket onward. Sets with the highest mean shingle frequency rank first.
    ``is_host`` means enough shingles remain to match a set of equal size, which holds for the smaller set of any match.
    """
    shared_postings = _with_shingle_buckets(sets).filter("bucket_size > 1")
    buckets = shared_postings.groupBy("number", "bucket_size", "bucket").count()

    set_window = Window.partitionBy("number")
    with_stats = buckets.withColumns(
        {
            "rest": F.sum("count").over(
                set_window.orderBy(desc("bucket_size"), desc("bucket"))
            ),
            "company": F.sum(col("count") * col("bucket_size")).over(set_window),
        }
    ).join(sets.drop("fragments"), "number")
    item = struct(
        "node", (-col("company") / col("size")).alias("rank"), "size", "rest", "bitmap"
    )
    prefixes = with_stats.filter(100 * col("rest") >= min_percent * col("size"))
    is_host = _meets_jaccard_threshold(min_percent, col("rest"), 2 * col("size"))
    return prefixes.select(
        "bucket", "bucket_size", is_host.alias("is_host"), item.alias("item")
    )


def _prune_large_buckets(min_percent: int, crowded: DataFrame) -> DataFrame:
    """Keep the members of large buckets with enough remaining shingles to match the smallest ``is_host`` set."""
    min_host_sizes = materialize(
        crowded.filter("is_host")
        .groupBy("bucket")
        .agg(F.min("item.size").alias("smallest"))
    )
    members = lookup_join(crowded, min_host_sizes, ["bucket"], "item.node")
    return members.filter(
        _meets_jaccard_threshold(
            min_percent, col("item.rest"), col("item.size") + col("smallest")
        )
    )


def _meets_jaccard_threshold(
    min_percent: int, overlap: Column, total_size: Column
) -> Column:
    return 100 * overlap >= min_percent * (total_size - overlap)


def _is_candidate_pair(min_percent: int, a: Column, b: Column) -> Column:
    """Apply the positional and bitmap filters. A matching pair always passes in its first shared bucket."""
    total_size = a["size"] + b["size"]
    hamming_distance = reduce(
        add,
        (
            bit_count(a["bitmap"][i].bitwiseXOR(b["bitmap"][i]))
            for i in range(_BITMAP_WORDS)
        ),
    )
    passes_positional_filter = _meets_jaccard_threshold(
        min_percent, least(a["rest"], b["rest"]), total_size
    )
    return passes_positional_filter & _meets_jaccard_threshold(
        min_percent, total_size - hamming_distance, 2 * total_size
    )


def _verify_pairs(sets: DataFrame, min_percent: int, pairs: DataFrame) -> DataFrame:
    """Sum each pair's overlap across fragments and keep the pairs that meet the Jaccard threshold."""
    paired_sets = sets.join(
        broadcast_if_small(distinct_nodes(pairs)), "node", "left_semi"
    )
    fragments = paired_sets.select(
        "node", posexplode("fragments").alias("fragment", "value")
    )
    totals = (
        join_pair_values(pairs, fragments, "fragment")
        .groupBy("a", "b")
        .agg(
            F.sum(size(array_intersect("a_value", "b_value"))).alias("overlap"),
            F.sum(size("a_value") + size("b_value")).alias("total_size"),
        )
    )
    return totals.filter(
        _meets_jaccard_threshold(min_percent, col("overlap"), col("total_size"))
    ).select("a", "b")
