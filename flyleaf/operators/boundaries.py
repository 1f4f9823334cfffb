"""Detect a book's body boundaries using only the word model, without markers.

A book is modelled as header tokens, then body tokens, then footer tokens, and the two boundaries are
chosen by maximum likelihood. The search is a sequential scan, which window functions could only
express by sorting one row per token. Instead, books are grouped into small shards whose tokens are
dictionary-encoded against a per-shard vocabulary. Spark joins only those vocabularies to the model,
and a NumPy scan segments each book. The length filter caps the size of a book, and hence of a shard.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    inline,
    lag,
    lit,
    max_by,
    monotonically_increasing_id,
    struct,
)

from flyleaf.functions import markers, sql
from flyleaf.functions.text import (
    has_bytes_for_words,
    lower_case,
    normalize,
    term_pattern,
    terms,
)
from flyleaf.operators import cut_search
from flyleaf.operators.lengths import filter_by_length
from flyleaf.operators.lookup import build_log_likelihood_lookup
from flyleaf.operators.scaling import (
    broadcast_if_small,
    filter_without_pushdown,
    materialize,
    materialize_partitioned,
    temporary_table,
)
from flyleaf.operators.sections import STATUS_OK, segment_books, explode_sections
from flyleaf.operators.training import TermCounts, merge_term_counts, fit
from flyleaf.settings import (
    DEFAULT_ARCHIVE,
    MODEL,
    Archive,
    ModelSettings,
    require_positive,
)


def _build_shards(books: DataFrame, settings: ModelSettings) -> DataFrame:
    """Tokenise lower-cased books once and materialise them as shards with unique ids."""
    tokenized_df = books.select(
        "path", terms(col("text"), settings.min_length).alias("tokens")
    )
    shards = tokenized_df.mapInArrow(cut_search.encode_shards, cut_search.SHARD_SCHEMA)
    return materialize(shards.withColumn("shard", monotonically_increasing_id()))


def _cut(shards: DataFrame, model: TermCounts, settings: ModelSettings) -> DataFrame:
    """Return each shard's predicted boundaries (``cuts``) and its header, body and footer term ``counts``."""
    vocab_df = shards.selectExpr(
        "shard AS owner", "posexplode(vocabulary) AS (code, term)"
    )
    scored_vocab_df = build_log_likelihood_lookup(model, settings.floor).add_to(
        vocab_df
    )
    books = shards.selectExpr("shard AS owner", "paths", "codes")
    cogrouped = books.groupBy("owner").cogroup(scored_vocab_df.groupBy("owner"))
    return cogrouped.applyInArrow(cut_search.cut_shard, cut_search.RESULT_SCHEMA)


def _token_byte_offset(text: str, number: str, settings: ModelSettings) -> str:
    """Build SQL for the starting byte offset of the token at index ``number`` in a lower-cased text."""
    token_regex = term_pattern(settings.min_length)
    pattern = sql.quote_literal(
        rf"(?s)\A(?:.*?{token_regex}){{%d}}+.*?(?={token_regex})"
    )
    return (
        f"octet_length(regexp_extract({text}, format_string({pattern}, {number}), 0))"
    )


def _with_predicted_boundaries(
    books: DataFrame, model: TermCounts, archive: Archive, settings: ModelSettings
) -> DataFrame:
    """Return the predicted boundaries and raw ``text`` of each book that passes the length filter."""
    filtered_df = filter_by_length(books, archive.band).withColumn(
        "text", lower_case("text")
    )
    boundaries_df = materialize(
        _cut(_build_shards(filtered_df, settings), model, settings).select(
            inline("cuts")
        )
    )
    candidates_df = books.filter(has_bytes_for_words(col("text"), archive.band.low))
    return candidates_df.join(broadcast_if_small(boundaries_df), "path").select(
        *boundaries_df.columns, "text"
    )


def model_boundaries(
    books: DataFrame,
    model: TermCounts,
    archive: Archive = DEFAULT_ARCHIVE,
    settings: ModelSettings = MODEL,
) -> DataFrame:
    """Return the most likely boundaries and normalised ``body`` of each raw book that passes the length filter.

    ``body_from`` and ``body_to`` are token offsets, and ``loglik`` is the log-likelihood of that segmentation.
    """
    start = _token_byte_offset("text", "body_from", settings)
    end = f"octet_length(text) - {_token_byte_offset('reverse(text)', 'n_tokens - body_to', settings)}"
    body = normalize(
        expr(f"IF(body_from < body_to, {markers.slice_bytes('text', start, end)}, '')")
    )
    lowercased_df = _with_predicted_boundaries(
        books, model, archive, settings
    ).withColumn("text", lower_case("text"))
    return lowercased_df.withColumn("body", body).drop("text")


def body_margins(
    books: DataFrame,
    model: TermCounts,
    archive: Archive = DEFAULT_ARCHIVE,
    settings: ModelSettings = MODEL,
) -> DataFrame:
    """Return each book's normalised ``text`` and the number of characters before and after its body.

    Only books in which ``model_boundaries`` finds a non-empty body are included.
    """

    def chars_before_token(text: str, number: str) -> str:
        return markers.char_offset(text, _token_byte_offset(text, number, settings))

    with_body_df = _with_predicted_boundaries(books, model, archive, settings).filter(
        "body_from < body_to"
    )
    return with_body_df.withColumn("text", normalize(col("text"))).selectExpr(
        "path",
        "text",
        f"{chars_before_token('text', 'body_from')} AS chars_before",
        f"{chars_before_token('reverse(text)', 'n_tokens - body_to')} AS chars_after",
    )


def _split_at_markers(books: DataFrame, archive: Archive) -> DataFrame:
    """Return the ``segment_books`` rows for all books that pass the length filter, with or without markers."""
    return filter_without_pushdown(
        segment_books(books.select("path", "text"), archive), col("text").isNotNull()
    )


def marker_errors(
    books: DataFrame,
    model: TermCounts,
    archive: Archive = DEFAULT_ARCHIVE,
    settings: ModelSettings = MODEL,
) -> DataFrame:
    """Count the tokens on which the markers and the model disagree, per book that passes the length filter.

    ``story_lost`` counts tokens in the predicted body but not in the marker-based body, for example when
    "pretext" in a first chapter is mistaken for a marker or the book is rejected. ``boilerplate_kept``
    counts the reverse.
    """
    token_regex = sql.quote_literal(term_pattern(settings.min_length))
    boilerplate_exprs = {
        "before": markers.slice_bytes("text", 0, "body_start"),
        "after": markers.slice_bytes("text", "body_end", "octet_length(text)"),
    }
    with temporary_table(_split_at_markers(books, archive)) as segmented_df:
        count_exprs = [
            f"regexp_count({text}, {token_regex}) AS {name}"
            for name, text in boilerplate_exprs.items()
        ]
        marker_counts_df = materialize(
            segmented_df.selectExpr("path", "status", *count_exprs)
        )
        boundaries_df = _cut(
            _build_shards(segmented_df, settings), model, settings
        ).select(inline("cuts"))
    return (
        boundaries_df.join(marker_counts_df, "path")
        .selectExpr(
            "*",
            f"IF(status = '{STATUS_OK}', before, 0) AS marked_from",
            f"IF(status = '{STATUS_OK}', greatest(n_tokens - after, before), 0) AS marked_to",
            "greatest(least(body_to, marked_to) - greatest(body_from, marked_from), 0) AS agreed",
        )
        .selectExpr(
            "path",
            "status",
            "n_tokens",
            "body_to - body_from - agreed AS story_lost",
            "marked_to - marked_from - agreed AS boilerplate_kept",
        )
    )


def refine_boundaries(
    books: DataFrame,
    archive: Archive = DEFAULT_ARCHIVE,
    settings: ModelSettings = MODEL,
    max_passes: int = 5,
) -> DataFrame:
    """Refine the marker-based boundaries by alternately fitting the model and re-segmenting the books.

    Stops after ``max_passes`` or when no boundary changes. ``last_moved`` is the last pass in which a
    book's boundaries changed, or 1. The encoded books are shuffled once; each pass moves only the
    vocabularies.
    """
    require_positive("max_passes", max_passes)
    with temporary_table(_split_at_markers(books, archive)) as segmented_df:
        model, shards = fit(explode_sections(segmented_df), settings), _build_shards(
            segmented_df, settings
        )
    shards = materialize_partitioned(shards, "shard")

    pass_dfs: list[DataFrame] = []
    for pass_number in range(1, max_passes + 1):
        result_df = materialize(_cut(shards, model, settings))
        pass_dfs.append(result_df.select(inline("cuts")).drop("loglik"))
        if pass_number == max_passes or (
            pass_number > 1 and pass_dfs[-1].exceptAll(pass_dfs[-2]).isEmpty()
        ):
            break
        model = TermCounts.store(merge_term_counts(result_df.select(inline("counts"))))

    numbered_dfs = (
        df.withColumn("number", lit(pass_number))
        for pass_number, df in enumerate(pass_dfs, 1)
    )
    boundaries = struct("n_tokens", "body_from", "body_to")
    is_unchanged = boundaries.eqNullSafe(
        lag(boundaries).over(Window.partitionBy("path").orderBy("number"))
    )
    return (
        reduce(DataFrame.unionByName, numbered_dfs)
        .withColumn("stayed", is_unchanged)
        .filter("NOT stayed")
        .groupBy("path")
        .agg(
            max_by(boundaries, "number").alias("place"),
            F.max("number").alias("last_moved"),
        )
        .select("path", "place.*", "last_moved")
    )
