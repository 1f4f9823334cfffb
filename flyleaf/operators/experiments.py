"""Experiments on classifier variants, each using one pass over the training set and one over the test set.

However many models an experiment compares, it counts the training tokens once, into one count
column per model and class, and scores the test texts against that single table.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import replace
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    posexplode,
    row_number,
    trim,
)

from flyleaf.functions import keys
from flyleaf.functions.decisions import predict
from flyleaf.functions.stemming import stem
from flyleaf.functions.text import lower_case, terms
from flyleaf.operators.confusion import (
    matrix_rows,
    confusion_counts,
    confusion_counts_grid,
    binary_matrix_rows,
)
from flyleaf.operators.lookup import (
    SCORE_COLUMNS,
    TermLookup,
    build_log_likelihood_lookup,
    log_prob_array_expr,
    model_log_prob_expr,
)
from flyleaf.operators.scaling import (
    build_parameter_grid,
    lookup_join,
    materialize,
    temporary_table,
    top_n_per_group,
)
from flyleaf.operators.scoring import classify_blocks, score_blocks, sum_lookup_values
from flyleaf.operators.sections import label_sections
from flyleaf.operators.splits import get_labelled_passages, split_books, split_passages
from flyleaf.operators.tokens import explode_tokens
from flyleaf.operators.training import (
    LABEL_CONDITIONS,
    TermCounts,
    count_book_terms,
    count_terms,
    fit,
)
from flyleaf.settings import (
    DEFAULT_ARCHIVE,
    BLOCK_SIZE,
    BODY,
    LABELS,
    MODEL,
    SWEEP_BLOCK_SIZES,
    Archive,
    ModelSettings,
)


def _tokenize_text(settings: ModelSettings) -> Column:
    return terms(col("text"), settings.min_length)


def _with_prediction(scored: DataFrame, block_size: int) -> DataFrame:
    return scored.withColumn("predicted", predict(SCORE_COLUMNS, block_size))


def _build_confusion_matrix(scored: DataFrame, block_size: int) -> DataFrame:
    return matrix_rows(confusion_counts(_with_prediction(scored, block_size)))


def _replicate_per_model(
    test: DataFrame, tokens: Column, param_name: str, param_values: Sequence[int]
) -> DataFrame:
    """Tokenize each text, then replicate it for every parameter value, with the value's index in ``model``."""
    exploded_params = posexplode(lit(list(param_values))).alias("model", param_name)
    return test.withColumn("text", tokens).select("*", exploded_params)


def _evaluate_models(
    test: DataFrame,
    models: TermCounts,
    param_name: str,
    param_values: Sequence[int],
    settings: ModelSettings,
    block_size: int,
) -> DataFrame:
    """Return a confusion matrix per parameter value. ``models`` holds the count columns of one model per value."""
    texts = _replicate_per_model(
        test, _tokenize_text(settings), param_name, param_values
    )
    lookup = build_log_likelihood_lookup(models, settings.floor, model_column="model")
    scored = score_blocks(texts, col("text"), lookup, [block_size])
    return matrix_rows(
        confusion_counts_grid(
            _with_prediction(scored, block_size), **{param_name: param_values}
        )
    )


def _with_class_totals(
    matrices: DataFrame,
    param_values: Sequence[int],
    output_col: str,
    models: TermCounts,
) -> DataFrame:
    """Add the token total of the corresponding model and class to each confusion matrix row."""
    param_col, actual_col, *count_cols = matrices.columns
    cases = " ".join(
        f"WHEN {param_col} = {value} AND {actual_col} = {label} THEN {total}L"
        for (value, label), total in zip(product(param_values, LABELS), models.totals)
    )
    return matrices.selectExpr(
        param_col, actual_col, f"CASE {cases} END AS {output_col}", *count_cols
    )


def evaluate_binary_classifier(
    books: DataFrame,
    archive: Archive = DEFAULT_ARCHIVE,
    settings: ModelSettings = MODEL,
    block_sizes: Sequence[int] = SWEEP_BLOCK_SIZES,
) -> DataFrame:
    """Evaluate a binary classifier with header and footer merged into class 0 and the body as class 1."""
    binary_conditions = (f"label != {BODY}", f"label = {BODY}")
    model = TermCounts.store(
        count_book_terms(books, archive, settings, binary_conditions)
    )
    test = label_sections(split_books(books, archive, settings.holdout).test, archive)
    lookup = build_log_likelihood_lookup(model, settings.floor)
    scored = score_blocks(
        test.select("path", "label", "text"),
        _tokenize_text(settings),
        lookup,
        block_sizes,
    )
    predictions = scored.select(
        "block_size",
        expr(f"int(label = {BODY}) AS actual"),
        predict(SCORE_COLUMNS[:2], "block_size", tie_label=0).alias("predicted"),
    )
    return binary_matrix_rows(
        confusion_counts_grid(predictions, labels=(0, 1), block_size=block_sizes)
    )


def cross_validate(
    books: DataFrame,
    archive: Archive = DEFAULT_ARCHIVE,
    settings: ModelSettings = MODEL,
    n_folds: int = 5,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Run k-fold cross-validation over the books, segmenting each book only once."""
    key = keys.doc_key(col("path"), archive.path_prefix)
    books_with_fold = books.select(
        "path",
        keys.assign_fold(key, n_folds, settings.holdout.seed).alias("fold"),
        "text",
    )
    folds = range(n_folds)
    conditions = [
        f"fold != {fold} AND {condition}"
        for fold in folds
        for condition in LABEL_CONDITIONS
    ]
    with temporary_table(label_sections(books_with_fold, archive)) as sections:
        lookup = build_log_likelihood_lookup(
            fit(sections, settings, conditions), settings.floor, model_column="fold"
        )
        test = sections.withColumnRenamed("label", "actual")
        scored = score_blocks(test, _tokenize_text(settings), lookup, [block_size])
        return matrix_rows(
            materialize(
                confusion_counts_grid(_with_prediction(scored, block_size), fold=folds)
            )
        )


def evaluate_add_one_smoothing(
    passages: DataFrame, settings: ModelSettings = MODEL, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Evaluate add-one (Laplace) smoothing over the joint training vocabulary in place of the probability floor."""
    train, test = split_passages(passages, settings.holdout)
    model = fit(train, settings)
    per_term, per_token = {}, {}
    for label, total in zip(LABELS, model.totals):
        smoothed_total = max(total + model.n_terms, 1)
        per_term[f"log_{label}"] = f"ln((cnt_{label} + 1) / {smoothed_total}D)"
        per_token[f"loglik_{label}"] = (
            f"coalesce(log_{label}, ln(1 / {smoothed_total}D))"
        )
    lookup = TermLookup(model, per_term, per_token)
    return _build_confusion_matrix(
        score_blocks(test, _tokenize_text(settings), lookup, [block_size]), block_size
    )


def evaluate_stop_word_removal(
    passages: DataFrame,
    stop_words: DataFrame,
    settings: ModelSettings = MODEL,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Evaluate with no minimum token length, removing stop words before counting and splitting into blocks."""
    stop_terms = stop_words.select(lower_case(trim("word")).alias("term"))
    stop_word_flags = stop_terms.distinct().withColumn("listed", lit(True))
    tokens = terms(col("text"), min_length=1)
    train, test = split_passages(passages, settings.holdout)
    model = TermCounts.store(
        count_terms(train, tokens).join(stop_word_flags, "term", "left_anti")
    )
    lookup = build_log_likelihood_lookup(model, settings.floor)
    position = row_number().over(Window.partitionBy("passage_id").orderBy("pos")) - 1
    token_rows = explode_tokens(test.repartition("passage_id"), tokens)
    filtered_tokens = lookup_join(
        token_rows, stop_word_flags, ["term"], salt_by="passage_id"
    ).filter("listed IS NULL")
    blocks = (
        lookup.add_to(filtered_tokens)
        .withColumn("pos", position)
        .groupBy("passage_id", "actual", expr(f"pos div {block_size}"))
        .agg(count("*").alias("n_tokens"), *sum_lookup_values(lookup))
    )
    return _build_confusion_matrix(
        blocks.filter(f"n_tokens = {block_size}"), block_size
    )


def evaluate_stemming(
    passages: DataFrame, settings: ModelSettings = MODEL, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Score every token by the counts of its stem, and report the reduction in vocabulary size.

    Only distinct terms are stemmed. Test terms are included with a count of zero so that they
    also resolve to their stem's counts. The suffix rules keep each stem's window partition small.
    """
    held_out = keys.is_held_out(col("book_id"), settings.holdout)
    examples = get_labelled_passages(passages).withColumn("held_out", held_out)
    counts = count_terms(
        examples,
        _tokenize_text(settings),
        [f"NOT held_out AND {condition}" for condition in LABEL_CONDITIONS],
    )
    stem_window = "OVER (PARTITION BY stem)"
    model = TermCounts.store(
        counts.withColumn("stem", stem(col("term"))).selectExpr(
            *counts.columns,
            *(f"sum(cnt_{c}) {stem_window} AS stem_cnt_{c}" for c in LABELS),
            *(
                f"term = min(IF(cnt_{c} > 0, term, NULL)) {stem_window} AS leads_{c}"
                for c in LABELS
            ),
        )
    )
    stem_log_probs = {
        f"log_{c}": f"ln(stem_cnt_{c} / {model.totals[c] or 1}D)" for c in LABELS
    }
    lookup = replace(
        build_log_likelihood_lookup(model, settings.floor), per_term=stem_log_probs
    )
    test = split_passages(passages, settings.holdout).test
    matrix = _build_confusion_matrix(
        score_blocks(test, _tokenize_text(settings), lookup, [block_size]), block_size
    )

    size_structs = ", ".join(
        f"struct({c} AS actual, count_if(cnt_{c} > 0) AS n_terms, count_if(leads_{c}) AS n_stems)"
        for c in LABELS
    )
    vocab_sizes = model.table.selectExpr(f"array({size_structs}) AS sizes").selectExpr(
        "inline_outer(sizes)"
    )
    predicted_cols = matrix.columns[1:]
    return matrix.join(broadcast(vocab_sizes), "actual").selectExpr(
        "actual",
        f"{' + '.join(predicted_cols)} AS n_blocks",
        "n_terms",
        "n_stems",
        *predicted_cols,
    )


def compare_priors(
    passages: DataFrame,
    settings: ModelSettings = MODEL,
    block_sizes: Sequence[int] = SWEEP_BLOCK_SIZES,
) -> DataFrame:
    """Compare uniform priors with priors equal to each class's share of the training tokens."""
    train, test = split_passages(passages, settings.holdout)
    model = fit(train, settings)
    scores_with_priors = [
        (
            f"{score} + {math.log(total / sum(model.totals))!r}D"
            if total
            else "double('-inf')"
        )
        for score, total in zip(SCORE_COLUMNS, model.totals)
    ]
    blocks = classify_blocks(test, model, settings, block_sizes).select(
        "block_size",
        "actual",
        "predicted",
        predict(scores_with_priors, "block_size + 1").alias("learned"),
    )
    grid = build_parameter_grid(
        passages.sparkSession, block_size=block_sizes, actual=LABELS
    )
    agg_exprs = [
        "count(predicted) AS n_blocks",
        "count_if(predicted = actual) AS correct_flat",
        "count_if(learned = actual) AS correct_learned",
        "count_if(learned != predicted) AS n_changed",
    ]
    padded = blocks.unionByName(grid, allowMissingColumns=True)
    return padded.groupBy("block_size", "actual").agg(*map(expr, agg_exprs))


def parameter_grid(
    passages: DataFrame,
    settings: ModelSettings = MODEL,
    min_lengths: Sequence[int] = (3, 4, 5, 6),
    floor_exponents: Sequence[int] = (-6, -8, -10, -12),
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return a confusion matrix for each minimum token length and power-of-ten probability floor.

    Each block is scored once per length, giving the log-likelihood of its seen terms and the count
    of its unseen terms. The score for every floor is derived from those two values.
    """
    train, test = split_passages(passages, settings.holdout)
    tokens = terms(col("text"), min(min_lengths))
    count_exprs = [
        f"IF(length(term) >= {length}, cnt_{label}, 0) AS cnt_{col_idx}"
        for col_idx, (length, label) in enumerate(product(min_lengths, LABELS))
    ]
    models = TermCounts.store(
        count_terms(train, tokens).selectExpr("term", *count_exprs)
    )
    per_token = {}
    for label in LABELS:
        log_prob = model_log_prob_expr("model", label)
        per_token |= {
            f"seen_{label}": f"zeroifnull({log_prob})",
            f"unseen_{label}": f"int({log_prob} IS NULL)",
        }

    variants = _replicate_per_model(test, tokens, "min_length", min_lengths)
    filtered_tokens = expr("filter(text, token -> octet_length(token) >= min_length)")
    lookup = TermLookup(models, log_prob_array_expr(models), per_token)
    scored = score_blocks(variants, filtered_tokens, lookup, [block_size])
    scored_per_floor = scored.withColumn(
        "floor_exp", explode(lit(list(floor_exponents)))
    ).selectExpr(
        "*",
        *(f"seen_{c} + unseen_{c} * floor_exp * ln(10) AS loglik_{c}" for c in LABELS),
    )
    predictions = _with_prediction(scored_per_floor, block_size)
    return matrix_rows(
        confusion_counts_grid(
            predictions, min_length=min_lengths, floor_exp=floor_exponents
        )
    )


def learning_curve(
    passages: DataFrame,
    settings: ModelSettings = MODEL,
    percents: Sequence[int] = (1, 5, 10, 25, 50, 100),
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return a confusion matrix for each percentage of the training books, using nested samples."""
    train, test = split_passages(passages, settings.holdout)
    bucketed = train.withColumn(
        "draw", keys.seeded_hash(col("book_id"), settings.holdout.seed, nth=1) % 100
    )
    models = fit(
        bucketed,
        settings,
        [
            f"draw < {pct} AND {condition}"
            for pct in percents
            for condition in LABEL_CONDITIONS
        ],
    )
    matrices = _evaluate_models(
        test, models, "train_percent", percents, settings, block_size
    )
    return _with_class_totals(matrices, percents, "train_tokens", models)


def _rank_terms_by_count(model: TermCounts, limits: Sequence[int]) -> DataFrame:
    """Return ``(label, term, cnt, place)`` for the most frequent terms, ranked just precisely enough to apply each limit.

    A histogram of the counts gives the rank range shared by the terms with each count. Terms are ranked
    individually only when their range straddles a limit. A class with n tokens has fewer than
    sqrt(2n) distinct counts, which bounds the histogram's window partition and broadcast size.
    """
    counts = model.distributions().drop("prob")
    last_rank = F.sum("count").over(Window.partitionBy("label").orderBy(desc("cnt")))
    rank_ranges = (
        counts.groupBy("label", "cnt")
        .count()
        .select(
            "label",
            "cnt",
            (last_rank - col("count")).alias("ahead"),
            last_rank.alias("last"),
        )
    )
    candidates = counts.join(
        broadcast(rank_ranges.filter(col("ahead") < max(limits))), ["label", "cnt"]
    )
    straddles_limit = expr(
        " OR ".join(f"(ahead < {limit} AND {limit} < last)" for limit in limits)
    )
    ranked_ties = top_n_per_group(
        candidates.filter(straddles_limit), ["label", "cnt"], [], "term", max(limits)
    )
    ranked_by_range = candidates.filter(~straddles_limit).withColumn(
        "place", col("last")
    )
    return ranked_by_range.unionByName(
        ranked_ties.withColumn("place", col("ahead") + col("place"))
    )


def evaluate_pruned_models(
    passages: DataFrame,
    settings: ModelSettings = MODEL,
    term_limits: Sequence[int] = (100, 1_000, 10_000, 100_000),
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return a confusion matrix for each limit on per-class vocabulary size.

    The most frequent terms are retained, and their probabilities are not renormalized.
    """
    train, test = split_passages(passages, settings.holdout)
    full_model = fit(train, settings)
    ranked = _rank_terms_by_count(full_model, term_limits)
    count_exprs = [
        f"sum(IF(label = {label} AND place <= {limit}, cnt, 0)) AS cnt_{col_idx}"
        for col_idx, (limit, label) in enumerate(product(term_limits, LABELS))
    ]
    pruned = TermCounts.store(ranked.groupBy("term").agg(*map(expr, count_exprs)))
    pruned_with_full_totals = replace(
        pruned, totals=full_model.totals * len(term_limits)
    )
    matrices = _evaluate_models(
        test, pruned_with_full_totals, "max_terms", term_limits, settings, block_size
    )
    return _with_class_totals(matrices, term_limits, "kept_tokens", pruned)
