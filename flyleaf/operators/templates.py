"""Discover the templates behind the editors' headers and footers, without relying on markers.

Templates reuse the same legal sentences, so single words cannot distinguish them, but word n-grams
can. Boilerplate is text shared by many books: a book's header and footer are the spans at its start
and end with a high density of frequent n-grams. Each span is reduced to a MinHash signature of those
n-grams, and the signatures are clustered k-modes style: a template is the per-slot mode of its members'
signatures, which smooths out the editors' changes. Sections are only compared with the few templates,
never with each other, and the result does not depend on how the data is partitioned.
"""

from __future__ import annotations

import json
import math
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark import Broadcast
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_max,
    array_min,
    broadcast,
    col,
    collect_list,
    count,
    explode,
    expr,
    from_json,
    lit,
    posexplode,
    size,
    sort_array,
    split,
    transform,
    xxhash64,
)

from flyleaf.operators import run_scan
from flyleaf.operators.frequent import find_frequent_candidates
from flyleaf.operators.scaling import (
    broadcast_if_small,
    repartition_for_compute,
    filter_without_pushdown,
    materialize,
    small_arrow_batches,
)
from flyleaf.operators.sections import find_section_markers
from flyleaf.settings import DEFAULT_ARCHIVE, Archive

_MINHASH_SIZE = 64
_LSH_BAND_SIZE = 4

# Maps each section type to its template signatures, in descending order of support.
Templates = dict[str, list[tuple[int, ...]]]


@dataclass(frozen=True)
class TemplateSearchConfig:
    """Thresholds for template discovery.

    A template must cover at least ``min_books`` books and ``min_share`` of all books, and a frequent n-gram needs
    as many occurrences. A gap of fewer than ``min_story`` words without a frequent n-gram is treated as a title
    or an edit, not body text. Two templates are merged if their similarity is at least ``same_from``, and a
    section is left unassigned if its similarity to every template is below ``member_from``.
    """

    words_per_run: int = 6
    min_books: int = 3
    min_share: float = 0.01
    min_story: int = 25
    same_from: float = 0.3
    member_from: float = 0.25


def _broadcast_ngrams(ngrams: DataFrame) -> Broadcast:
    """Broadcast the integer columns of a frequent n-gram table as NumPy arrays.

    Each n-gram covers a minimum share of the positions near the books' edges, so the table does not grow with the corpus.
    """
    return ngrams.sparkSession.sparkContext.broadcast(
        [column.to_numpy() for column in ngrams.toArrow().columns]
    )


def _find_frequent_ngrams(
    books: DataFrame, archive: Archive, ngram_size: int, n_books: int, min_support: int
) -> DataFrame:
    """Return ``(key, run, words)`` per frequent n-gram. Tasks look it up by ``key``; signatures use its hash ``run``.

    Body text has common phrases too. These are excluded based on how often they occur outside the
    header and footer windows, so over 90% of a retained n-gram's occurrences are near the start or end
    of a book. A first pass finds candidates that may have enough occurrences there, and only those are
    counted exactly. N-grams that occur once, which make up nearly all body text, are never shuffled.
    """
    texts = books.selectExpr(
        "xxhash64(path) AS book", "length(text) AS n_chars", "binary(text) AS text"
    )
    windows = (archive.header_window, archive.footer_window)
    min_count = max(9 * min_support // 10 + 1, 2)
    candidates = _broadcast_ngrams(
        find_frequent_candidates(
            texts,
            n_books,
            min_count,
            lambda batches: run_scan.extract_edge_ngrams(batches, ngram_size, windows),
        )
    )
    counts = texts.mapInArrow(
        lambda batches: run_scan.count(batches, ngram_size, windows, *candidates.value),
        run_scan.COUNT_SCHEMA,
    )

    n_occurrences = F.sum("n_places")
    words = split("words", " ")
    is_frequent = (n_occurrences >= min_support) & (
        F.min("least_book") != F.max("greatest_book")
    )
    flagged = counts.groupBy("key", "words").agg(
        (is_frequent & (10 * F.sum("n_deep") < n_occurrences)).alias("is_common")
    )
    # Exclude n-grams of a single repeated word, which are filler rather than template text.
    frequent_ngrams = flagged.filter(
        col("is_common") & (array_min(words) != array_max(words))
    )
    return materialize(
        frequent_ngrams.select("key", xxhash64(words).alias("run"), "words")
    )


def _compute_section_signatures(
    books: DataFrame, frequent_ngrams: DataFrame, ngram_size: int, min_body_words: int
) -> DataFrame:
    """Return ``(path, section, signature, border)``, where ``border`` is the n-gram adjacent to the body.

    Each book is split at its longest gap without a frequent n-gram; a book with no body is all header.
    Scanning inwards from each end, a frequent n-gram scores 2 and any other scores -1. A section extends to
    the peak cumulative score before the first drop large enough to indicate body text. The positions of a
    book's frequent n-grams are shuffled as a single row.
    """
    ngram_broadcast = _broadcast_ngrams(frequent_ngrams.select("key", "run"))
    texts = books.selectExpr("path", "binary(text) AS text")
    located = texts.mapInArrow(
        lambda batches: run_scan.locate_ngrams(
            batches, ngram_size, *ngram_broadcast.value
        ),
        run_scan.POSITIONS_SCHEMA,
    )
    positions = (
        repartition_for_compute(located, "path")
        .groupBy("path")
        .agg(collect_list("places").alias("places"))
    )
    sections = positions.mapInArrow(
        lambda batches: run_scan.extract_section_ngrams(batches, min_body_words),
        run_scan.SECTION_SCHEMA,
    )

    minhash_exprs = ", ".join(
        f"min(xxhash64(run, {slot}))" for slot in range(_MINHASH_SIZE)
    )
    section_ngrams = sections.select(
        "path", "section", "border", explode("runs").alias("run")
    )
    signatures = section_ngrams.groupBy("path", "section", "border").agg(
        expr(f"array({minhash_exprs}) AS signature")
    )
    border_lookup = broadcast_if_small(
        frequent_ngrams.select(col("run").alias("border"), "words")
    )
    return repartition_for_compute(
        signatures.join(border_lookup, "border"), "path"
    ).selectExpr("path", "section", "signature", "words AS border")


def _find_lsh_seeds(sections: DataFrame, min_support: int) -> list[Row]:
    """Collect one representative signature from each LSH bucket with at least ``min_support`` sections.

    The threshold is a share of all books, so the number of buckets collected does not grow with the corpus.
    """
    band_starts = f"sequence(1, {_MINHASH_SIZE}, {_LSH_BAND_SIZE})"
    band_hashes = f"transform({band_starts}, first -> xxhash64(slice(signature, first, {_LSH_BAND_SIZE})))"
    return (
        sections.selectExpr("section", "signature", f"explode({band_hashes}) AS band")
        .groupBy("section", "band")
        .agg(count("*").alias("support"), F.min("signature").alias("signature"))
        .filter(col("support") >= min_support)
        .groupBy("section", "signature")
        .agg(F.max("support").alias("support"))
        .collect()
    )


def _select_templates(
    candidates: Iterable[Row], min_support: int, merge_threshold: float
) -> Templates:
    """Merge each candidate into a similar, more frequent one, and keep those that reach ``min_support``."""
    support_by_section: dict[str, Counter] = {}
    for row in sorted(candidates, key=lambda row: (-row.support, row.signature)):
        template_support, hashes = support_by_section.setdefault(
            row.section, Counter()
        ), set(row.signature)
        similar = (
            other
            for other in template_support
            if len(hashes.intersection(other)) >= merge_threshold * _MINHASH_SIZE
        )
        template_support[next(similar, tuple(row.signature))] += row.support
    return {
        section: [
            signature
            for signature, n_books in template_support.most_common()
            if n_books >= min_support
        ]
        for section, template_support in support_by_section.items()
    }


def _match_to_templates(
    sections: DataFrame, templates: Templates, min_similarity: float
) -> DataFrame:
    """Return the sections that match a template, with the nearest ``template`` (1-based) and its ``similarity``."""
    template_map = from_json(
        lit(json.dumps(templates)), "map<string, array<array<bigint>>>"
    )
    overlap_counts = transform(
        template_map[col("section")],
        lambda template: size(array_intersect(template, "signature")),
    )
    best_matches = sections.withColumn("shared", overlap_counts).selectExpr(
        *sections.columns,
        "int(array_position(shared, array_max(shared))) AS template",
        f"array_max(shared) / {_MINHASH_SIZE} AS similarity",
    )
    return filter_without_pushdown(best_matches, col("similarity") >= min_similarity)


def _compute_signature_modes(members: DataFrame) -> list[Row]:
    """Collect each template's member count and the per-slot mode of its members' signatures."""
    template_keys = ["section", "template"]
    return (
        members.select(*template_keys, posexplode("signature").alias("slot", "value"))
        .groupBy(*template_keys, "slot", "value")
        .count()
        .groupBy(*template_keys, "slot")
        .agg(
            expr("min(struct(-count, value)).value AS value"),
            F.sum("count").alias("support"),
        )
        .groupBy(*template_keys, "support")
        .agg(sort_array(collect_list("value")).alias("signature"))
        .collect()
    )


def assign_templates(
    books: DataFrame,
    archive: Archive = DEFAULT_ARCHIVE,
    config: TemplateSearchConfig = TemplateSearchConfig(),
) -> DataFrame:
    """Return a header row and a footer row for every book, with the matching ``template`` or null.

    ``similarity`` estimates the Jaccard similarity between the section's and the template's n-grams, and
    ``n_books`` is the template's member count. ``marker`` is the known marker found in the book for this
    section, if any, and ``border`` is the template's most frequent n-gram adjacent to the body.
    A large template whose books have no marker needs a new one, and its border is the candidate.
    """
    n_books = books.count()
    min_support = max(config.min_books, math.ceil(config.min_share * n_books))
    with small_arrow_batches(books.sparkSession):
        frequent_ngrams = _find_frequent_ngrams(
            books, archive, config.words_per_run, n_books, min_support
        )
        sections = materialize(
            _compute_section_signatures(
                books, frequent_ngrams, config.words_per_run, config.min_story
            )
        )

    # Only some of a template's members share an LSH bucket, so seeds use a lower support threshold.
    templates = _select_templates(
        _find_lsh_seeds(sections, max(2, min_support // 4)), 0, config.same_from
    )
    seen_templates = []
    while templates not in seen_templates:
        seen_templates.append(templates)
        members = _match_to_templates(sections, templates, config.member_from)
        templates = _select_templates(
            _compute_signature_modes(members), min_support, config.same_from
        )

    members = _match_to_templates(sections, templates, config.member_from)
    border_counts = members.groupBy("section", "template", "border").count()
    # Safe to broadcast: one row per template, and each template covers at least `min_share` of the books.
    template_stats = border_counts.groupBy("section", "template").agg(
        F.sum("count").alias("n_books"),
        expr("max(struct(count, border)).border AS border"),
    )
    return (
        find_section_markers(books, archive)
        .join(members.drop("border"), ["path", "section"], "left")
        .join(broadcast(template_stats), ["section", "template"], "left")
        .select(
            "path", "section", "template", "similarity", "marker", "n_books", "border"
        )
    )
