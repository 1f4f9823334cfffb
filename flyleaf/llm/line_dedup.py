"""Fuzzy line deduplication with SimHash blocking and word-level edit distance. Uses only built-in Spark functions."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_except,
    array_join,
    array_size,
    bit_count,
    bit_xor,
    bitwise_not,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    log2,
    octet_length,
    posexplode,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftrightunsigned,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from flyleaf.functions.text import lower_case
from flyleaf.llm import line_keys
from flyleaf.llm.components import with_group_min
from flyleaf.llm.documents import join_document_results, document_key, let
from flyleaf.llm.edit_distance import is_within_edit_distance
from flyleaf.llm.linking import distinct_nodes, find_similar_groups, join_pair_values
from flyleaf.operators.scaling import (
    broadcast_if_small,
    freeing_shuffles,
    filter_without_pushdown,
    lookup_join,
    materialize,
    temporary_table,
)

_WORD_PATTERN = r"[\p{LD}\p{M}]+"

# Each word sets one bit in its line's 256-bit sketch.
_SKETCH_COLUMNS = [f"bits_{part}" for part in range(4)]

_INVERSE_SAMPLE_RATE = 64
_LENGTH_CLASSES_PER_DOUBLING = 3


def remove_repeated_lines(
    docs: DataFrame, min_percent: int = 80, exhaustive: bool = False
) -> DataFrame:
    """Deduplicate lines across the corpus, keeping the first occurrence in each group of similar lines.

    Texts are split on line feeds, and each line is tokenised into lowercase runs of letters and digits. Two
    lines match if their edit similarity, 1 - word edits / words in the longer line, is at least
    ``min_percent``, and matches are grouped transitively. Identical lines are always found, as are similar
    lines that share a SimHash block. This misses a few matches, mostly lines under ten words or right at
    80 percent similarity, and more at lower thresholds. An ``exhaustive`` search has no false negatives,
    but its cost grows superlinearly with corpus size.

    Replaces ``text`` and adds ``n_lines`` and ``n_lines_removed``. Lines without a letter or digit are never
    removed. Every row is kept, even if all its lines are removed. A null text stays null and has zero lines.
    Rows with the same id and text count as one document and get the same result. Empty input returns no rows.
    Very long lines take roughly linear time, unless a pair of them is close to the threshold.
    """
    if not 0 < min_percent <= 100:
        raise ValueError("min_percent must be from 1 to 100")

    with freeing_shuffles(docs.sparkSession):
        texts = docs.select(document_key().alias("doc"), "text")
        lines = _explode_nonempty_lines(texts)
        keyed = (
            line_keys.rarest_bigrams(lines, min_percent)
            if exhaustive
            else line_keys.simhash_blocks(lines)
        )
        with temporary_table(
            keyed.selectExpr("node", "bucket", "IF(nth = 0, place, NULL) AS place")
        ) as postings:
            first_occurrences = materialize(
                postings.filter("place IS NOT NULL")
                .groupBy("node")
                .agg(F.min("place").alias("place"))
            )
            shared_buckets = materialize(_find_shared_buckets(postings.drop("place")))

        candidate_nodes = broadcast_if_small(
            materialize(
                shared_buckets.groupBy("node").agg(
                    F.sum("bucket_size").alias("company")
                )
            )
        )
        with temporary_table(
            _load_line_features(
                texts, materialize(first_occurrences.join(candidate_nodes, "node"))
            )
        ) as candidates:
            groups = find_similar_groups(
                materialize(
                    shared_buckets.join(
                        candidates.select("node", "item", lit(True).alias("is_host")),
                        "node",
                    )
                ),
                partial(_is_candidate_pair, min_percent),
                partial(_verify_pairs, candidates, min_percent),
                partial(_split_large_buckets, candidates, min_percent),
                n_tries=2,
            )
            with_positions = materialize(
                groups.join(candidates.select("node", "place"), "node")
            )

        duplicate_nodes = materialize(
            with_group_min(with_positions, "place")
            .filter("place != least")
            .select("node")
        )
        retained_lines = first_occurrences.join(
            broadcast_if_small(duplicate_nodes), "node", "left_anti"
        )
        retained_by_doc = materialize(
            retained_lines.groupBy("place.doc").agg(
                collect_list("place.line").alias("lines")
            )
        )
    return join_document_results(docs, retained_by_doc, _rebuild_text)


def _tokenise_line(line: Column) -> Column:
    return regexp_extract_all(lower_case(line), lit(_WORD_PATTERN), 0)


def _hash_word(word: Column) -> Column:
    """Return a non-negative word hash that sorts short, typically common words last."""
    return shiftleft(greatest(8 - octet_length(word), lit(0)), 28) + shiftrightunsigned(
        F.hash(word), 4
    )


def _explode_nonempty_lines(texts: DataFrame) -> DataFrame:
    """Return a row per line that has words, with its position (``place``), ``words`` and their 64-bit hash (``node``)."""
    lines = texts.select("doc", posexplode(split("text", "\n")).alias("line", "text"))
    tokenised = lines.select(
        struct("doc", "line").alias("place"), _tokenise_line(col("text")).alias("words")
    )
    return filter_without_pushdown(tokenised, F.size("words") > 0).withColumn(
        "node", xxhash64("words")
    )


def _find_shared_buckets(postings: DataFrame) -> DataFrame:
    """Return each ``node`` that shares a ``bucket`` with another, merging buckets with identical members.

    Sampling detects hot buckets that would fill over a quarter of a task; there are at most four per task.
    Their statistics use partial aggregation and are broadcast. Only the remaining rows are partitioned by bucket.
    """
    n_tasks = int(postings.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sample_counts = (
        postings.sample(1 / _INVERSE_SAMPLE_RATE, seed=0).groupBy("bucket").count()
    )
    skew_threshold = postings.count() / _INVERSE_SAMPLE_RATE / (4 * n_tasks)
    hot_buckets = broadcast(
        materialize(
            sample_counts.filter(col("count") > skew_threshold).select("bucket")
        )
    )

    bucket_aggs = {
        "bucket_size": count("*"),
        "low": F.min("node"),
        "high": F.max("node"),
        "mix": bit_xor("node"),
    }
    hot_postings, cold_postings = (
        postings.join(hot_buckets, "bucket", how) for how in ("left_semi", "left_anti")
    )
    hot_postings = hot_postings.distinct()
    hot_stats = hot_postings.groupBy("bucket").agg(
        *(agg.alias(name) for name, agg in bucket_aggs.items())
    )
    cold_with_stats = cold_postings.withColumns(
        {
            name: agg.over(Window.partitionBy("bucket"))
            for name, agg in bucket_aggs.items()
        }
    )
    members = cold_with_stats.unionByName(
        hot_postings.join(broadcast(hot_stats), "bucket")
    ).filter("low < high")
    return members.select(
        xxhash64(*bucket_aggs).alias("bucket"), "bucket_size", "node"
    ).distinct()


def _load_line_features(texts: DataFrame, candidate_lines: DataFrame) -> DataFrame:
    """Re-read the candidate lines, returning their word hashes as ``value`` and their matching features as ``item``.

    The line with the largest total bucket size (``company``) is the most representative and ranks first.
    """
    by_document = candidate_lines.groupBy("place.doc").agg(
        expr("collect_list(struct(node, place.line, company)) AS own")
    )

    def extract_lines(lines: Column) -> Column:
        def with_word_hashes(candidate: Column) -> Column:
            return candidate.withField(
                "value", transform(_tokenise_line(lines[candidate["line"]]), _hash_word)
            )

        return transform("own", with_word_hashes)

    candidate_texts = texts.join(broadcast_if_small(materialize(by_document)), "doc")
    hashed_lines = candidate_texts.select(
        "doc", inline(let(split("text", "\n"), extract_lines))
    ).distinct()
    sketch_exprs = [
        f"aggregate(value, 0L, (seen, word) -> IF(word & 192 = {64 * part}, seen | shiftleft(1L, word), seen)) {name}"
        for part, name in enumerate(_SKETCH_COLUMNS)
    ]
    size_exprs = [f"bigint(size(value)) AS {name}" for name in ("n_words", "rest")]
    item_expr = f"struct(node, -company AS rank, {', '.join(size_exprs + sketch_exprs)}) AS item"
    return hashed_lines.selectExpr(
        "node", "struct(doc, line) AS place", "value", item_expr
    )


def _is_candidate_pair(min_percent: int, a: Column, b: Column) -> Column:
    """Check whether two lines could share enough words. Each bit set in only one sketch implies an unshared word."""

    def has_enough_overlap(line: Column, other: Column) -> Column:
        n_missing = sum(
            bit_count(line[name].bitwiseAND(bitwise_not(other[name])))
            for name in _SKETCH_COLUMNS
        )
        max_overlap = least(line["n_words"] - n_missing, line["rest"])
        return 100 * max_overlap >= min_percent * greatest(a["n_words"], b["n_words"])

    return has_enough_overlap(a, b) & has_enough_overlap(b, a)


def _join_pair_words(candidates: DataFrame, pairs: DataFrame) -> DataFrame:
    paired_lines = candidates.select("node", "value").join(
        broadcast_if_small(distinct_nodes(pairs)), "node", "left_semi"
    )
    return join_pair_values(pairs, paired_lines)


def _verify_pairs(
    candidates: DataFrame, min_percent: int, pairs: DataFrame
) -> DataFrame:
    a, b = col("a_value"), col("b_value")
    max_edits = greatest(F.size(a), F.size(b)).cast("long") * (100 - min_percent) / 100
    return (
        _join_pair_words(candidates, pairs)
        .filter(is_within_edit_distance(a, b, max_edits.cast("int")))
        .select("a", "b")
    )


def _split_large_buckets(
    candidates: DataFrame, min_percent: int, crowded: DataFrame
) -> DataFrame:
    """Split large buckets by line length and by how each line differs from a pivot, the bucket's top-ranked line.

    A line's keys are its words missing from the pivot, longest first, then one sentinel for all words in the pivot.
    From the first key that two similar lines share, the remaining words (``rest``) of each cover ``min_percent``
    of the longer line. Indexing only a prefix of the keys therefore keeps similar lines together. A line is indexed
    in its own length class with ``is_host`` set, and without it in the longer classes that it could match.
    Buckets with the same pivot contain mostly the same lines, so they are merged.
    """
    pivots = materialize(
        crowded.groupBy("bucket").agg(
            expr("min(struct(item.rank, item.node)).node AS b")
        )
    )
    with_pivots = lookup_join(crowded, pivots, ["bucket"], "item.node")
    members = materialize(
        with_pivots.selectExpr("item.node AS a", "b", "group", "item").distinct()
    )

    keys = array_append(sort_array(array_except("a_value", "b_value")), -1)
    prefix_keys = F.slice(
        keys, 1, expr(f"item.n_words * {100 - min_percent} div 100 + 1")
    )
    keyed = _join_pair_words(candidates, members).select(
        "*", posexplode(prefix_keys).alias("nth", "key")
    )

    length = col("item.n_words")
    max_match_length = expr(f"100 * (item.n_words - nth) div {min_percent}")
    length_class, max_length_class = (
        floor(_LENGTH_CLASSES_PER_DOUBLING * log2(size))
        for size in (length, max_match_length)
    )
    postings = keyed.withColumn(
        "class", explode(sequence(length_class, max_length_class))
    )
    return postings.select(
        xxhash64("b", "key", "class").alias("bucket"),
        (col("class") == length_class).alias("is_host"),
        "group",
        col("item").withField("rest", length - col("nth")).alias("item"),
    )


def _rebuild_text(kept: Column) -> Column:
    def filter_lines(lines: Column) -> Column:
        wordless_indices = array_compact(
            transform(
                lines, lambda line, index: when(~line.rlike(_WORD_PATTERN), index)
            )
        )
        retained_indices = sort_array(
            concat(coalesce(kept["lines"], array()), wordless_indices)
        )

        def build_result(indices: Column) -> Column:
            return struct(
                array_join(transform(indices, lambda index: lines[index]), "\n").alias(
                    "text"
                ),
                zeroifnull(array_size(lines)).cast("long").alias("n_lines"),
                zeroifnull(array_size(lines) - array_size(indices))
                .cast("long")
                .alias("n_lines_removed"),
            )

        return let(retained_indices, build_result)

    return let(split("text", "\n"), filter_lines)
