"""Tests for language identification, quality rules and the learned quality ranker."""

import random
import re
from collections import Counter
from itertools import takewhile

import numpy as np
import pytest

from flyleaf.llm import language_id, quality_ranker, quality_rules
from tests.comparing import assert_rows_equal, table_to_rows
from tests.llm import brute_force, made_up
from tests.made_up import make_df

TEXT_WITH_LANG_SCHEMA = "doc_id bigint, text string, lang string"
LABELS_SCHEMA = "doc_id bigint, quality int"


def make_readable_text(rng, n_words):
    return " ".join(
        f"the {word}" if i % 4 == 0 else word
        for i, word in enumerate(made_up.words(rng, n_words))
    )


@pytest.fixture(scope="module")
def filters(spark):
    """Fit language Bloom filters on a corpus where 5% of the rows have a random label."""
    rng, rows = random.Random(9), []
    for doc_id, lang in enumerate(
        rng.choices(list(made_up.SYLLABLES), [6, 2, 1], k=600)
    ):
        label = rng.choice([*made_up.SYLLABLES, None]) if doc_id % 20 == 0 else lang
        rows.append((doc_id, made_up.generate_text(rng, 80, lang), label))
    rows += [(None, None, "xx"), (None, "123", "yy")]
    return language_id.fit(
        made_up.corpus(spark, rows, TEXT_WITH_LANG_SCHEMA), rows_per_language=150
    )


def test_predicts_language_of_unseen_texts_regardless_of_label(spark, filters):
    rng = random.Random(10)
    true_langs = list(made_up.SYLLABLES) * 50
    rows = [
        (i, made_up.generate_text(rng, 5, lang).title(), "en")
        for i, lang in enumerate(true_langs)
    ]
    rows.append(
        (
            150,
            made_up.generate_text(rng, 3000, "en")
            + made_up.generate_text(rng, 6000, "fr"),
            None,
        )
    )
    predictions_df = language_id.identify_language(
        made_up.corpus(spark, rows, TEXT_WITH_LANG_SCHEMA), filters
    )
    assert filters.languages == ("en", "fr", "ru")
    assert_rows_equal(
        made_up.check_extra_columns_and_collect(predictions_df, "doc_id", "lang_pred"),
        enumerate([*true_langs, "fr"]),
    )


def test_only_texts_without_letters_are_undetermined(spark, filters):
    docs_df = made_up.corpus(spark, made_up.odd_texts()).selectExpr(
        "*", "'stale' AS score"
    )
    for text, lang, score in table_to_rows(
        language_id.identify_language(docs_df, filters).select(
            "text", "lang_pred", "score"
        )
    ):
        assert lang in (
            filters.languages if any(map(str.isalpha, text or "")) else ["und"]
        )
        assert 0 <= score <= (lang != "und")


def test_filters_out_texts_in_unknown_languages(spark, filters):
    rows = [
        (0, made_up.generate_text(random.Random(11), 30, "ru")),
        (1, "αυτό είναι άλλο"),
        (2, "12 34"),
        (3, None),
    ]
    filtered_df = language_id.filter_by_language_score(
        made_up.corpus(spark, rows), filters
    )
    assert (
        made_up.check_extra_columns_and_collect(filtered_df, "doc_id", "text")
        == rows[:1]
    )


def test_saturated_bloom_filter_false_positives_do_not_change_prediction(
    spark, filters
):
    rng = random.Random(12)
    noise = (np.random.default_rng(0).random(filters.slots.shape) < 0.9).astype(
        np.uint8
    ) << 3
    saturated_filters = language_id.LanguageBloomFilters(
        (*filters.languages, "noise"), filters.slots | noise
    )
    assert saturated_filters.false_positive_rates()[3] == pytest.approx(0.81, abs=0.01)
    mixed_text = made_up.generate_text(rng, 300, "fr") + "".join(
        rng.choices("αβγδεζηθικλμ ", k=2000)
    )
    prediction = language_id.identify_language(
        made_up.corpus(spark, [(0, mixed_text)]), saturated_filters
    ).first()
    assert prediction.lang_pred == "fr" and prediction.score < 0.7


def test_language_scores_match_set_based_ngram_hit_rates(spark):
    def extract_ngrams(text):
        normalised = re.sub(
            " +", " ", "".join(c if c.isalpha() else " " for c in f" {text.lower()} ")
        )
        return [
            normalised[i : i + n]
            for n in (2, 3, 4)
            for i in range(len(normalised) - n + 1)
        ]

    rng = random.Random(27)
    languages = list(made_up.SYLLABLES)
    rows = [
        (i, made_up.generate_text(rng, 40, lang), lang)
        for i, lang in enumerate(languages * 5)
    ]
    counts = [
        Counter(
            ngram
            for _, text, label in rows
            if label == lang
            for ngram in extract_ngrams(text)
        )
        for lang in languages
    ]
    frequencies = [
        Counter({ngram: n / counter.total() for ngram, n in counter.items()})
        for counter in counts
    ]
    vocabs = [
        {
            ngram
            for ngram in freq
            if freq[ngram] >= 0.25 * max(other[ngram] for other in frequencies)
        }
        for freq in frequencies
    ]

    mixed_texts = [
        ", 7 ".join(
            made_up.generate_text(rng, rng.randint(1, 60), lang) for lang in languages
        )
        for _ in range(60)
    ]
    model = language_id.fit(made_up.corpus(spark, rows, TEXT_WITH_LANG_SCHEMA))
    for row in language_id.identify_language(
        made_up.corpus(spark, list(enumerate(mixed_texts))), model
    ).collect():
        scores = [
            np.mean([ngram in vocab for ngram in extract_ngrams(row.text)])
            for vocab in vocabs
        ]
        assert [row.score, scores[languages.index(row.lang_pred)]] == pytest.approx(
            [max(scores)] * 2, abs=0.002
        )


def test_distinguishes_300_languages(spark):
    rng = random.Random(28)

    def make_text(lang_index):
        return "".join(
            rng.choices(
                [" ", *(chr(0x4E00 + 3 * lang_index + offset) for offset in range(3))],
                k=200,
            )
        )

    model = language_id.fit(
        made_up.corpus(
            spark,
            [(i, make_text(i), f"l{i}") for i in range(300)],
            TEXT_WITH_LANG_SCHEMA,
        )
    )
    predictions_df = language_id.identify_language(
        made_up.corpus(spark, [(i, make_text(i)) for i in range(300)]).coalesce(1),
        model,
    )
    assert_rows_equal(
        predictions_df.select("doc_id", "lang_pred"), [(i, f"l{i}") for i in range(300)]
    )


def test_unlabelled_corpus_warns_and_keeps_texts_with_letters(spark):
    docs_df = made_up.corpus(
        spark,
        [(0, "Some words", None), (1, "12 34", None), (2, None, None)],
        TEXT_WITH_LANG_SCHEMA,
    )
    with pytest.warns(UserWarning, match="no language was learned"):
        filtered_df = language_id.filter_by_language_score(
            docs_df, language_id.fit(docs_df)
        )
    assert made_up.check_extra_columns_and_collect(filtered_df, "doc_id") == [(0,)]


def test_word_and_line_counts_match_reference(spark):
    rng = random.Random(29)
    fragments = [
        "the ",
        "The ",
        "THE ",
        "ÉTÉ, ",
        "A ",
        "aBC ",
        "ABc ",
        "12 ",
        "- ",
        "• ",
        "...",
        "… ",
        "\n",
        "\r\n",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(300)]
    expected = []
    for doc_id, text in enumerate(texts):
        words, lines = text.split(), [line for line in text.split("\n") if line.strip()]
        alpha_prefixes = ["".join(takewhile(str.isalpha, word)) for word in words]
        counts = [
            sum(any(map(str.isalpha, word)) for word in words),
            sum(len(prefix) > 1 and prefix.isupper() for prefix in alpha_prefixes),
            sum(word in ("the", "The", "A") for word in words),
            len(lines),
            sum(line.lstrip().startswith(("- ", "• ")) for line in lines),
            sum(
                (line[:-1] if line[-1].isspace() else line).endswith(("...", "…"))
                for line in lines
            ),
        ]
        expected.append((doc_id, *counts))
    columns = "doc_id n_lettered_words n_capital_words n_stop_words n_lines n_bullet_lines n_ellipsis_lines".split()
    assert_rows_equal(
        quality_rules.apply_rules(made_up.corpus(spark, list(enumerate(texts)))).select(
            columns
        ),
        expected,
    )


def test_quality_counts_match_reference_on_edge_case_and_repetitive_texts(spark):
    rng = random.Random(13)
    repetitive_texts = [
        "".join(rng.choices(["a ", "b ", "c\n", "# "], k=rng.randrange(80)))
        for _ in range(200)
    ]
    rows = [*made_up.odd_texts(), *enumerate(repetitive_texts, 100)]
    expected = []
    for doc_id, text in rows:
        counts = brute_force.compute_quality_counts(text)
        expected.append(
            (doc_id, *counts, counts[0] < 50 or 100 * counts[4] > 50 * counts[0])
        )
    result_df = quality_rules.apply_rules(
        made_up.corpus(spark, rows).selectExpr("*", "'stale' AS n_words")
    )
    columns = "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
    assert_rows_equal(
        made_up.check_extra_columns_and_collect(result_df, *columns), expected
    )


def test_each_quality_rule_flags_its_violation(spark):
    rng = random.Random(14)
    clean_text = make_readable_text(rng, 80)
    cases = [
        (clean_text, []),
        (clean_text + "#" * 10, []),
        (clean_text + "#" * 11, ["symbols"]),
        (make_readable_text(rng, 39), ["too_short"]),
        (f"{clean_text} {clean_text}", ["repeated_words"]),
        (clean_text + "x" * 900, ["word_length"]),
        (clean_text + "".join(f" {n}" for n in range(40)), ["few_letters"]),
        (clean_text.upper().replace("THE ", "the "), ["capitals"]),
        (made_up.generate_text(rng, 80), ["few_stop_words"]),
        (clean_text + "\nmenu" * 9, ["repeated_lines"]),
        ("- " + clean_text.replace(" the", "\n- the", 5), ["bullet_lines"]),
        (clean_text.replace(" the", "...\r\nthe", 5), ["ellipsis_lines"]),
    ]
    docs_df = made_up.corpus(spark, [(i, text) for i, (text, _) in enumerate(cases)])
    result_df = quality_rules.apply_rules(docs_df).select(
        "doc_id", "kept", "failed_rules"
    )
    assert_rows_equal(
        result_df,
        [
            (i, not failed_rules, failed_rules)
            for i, (_, failed_rules) in enumerate(cases)
        ],
    )
    custom_rules = [quality_rules.Rule("many_lines", "n_lines", high=6)]
    assert_rows_equal(
        quality_rules.apply_rules(docs_df, custom_rules)
        .filter("NOT kept")
        .select("doc_id"),
        [(3,), (4,), (9,)],
    )


def test_pairwise_ranker_recovers_true_weights():
    rng = np.random.default_rng(1)
    true_weights = np.array([1.5, -1.0, 0.0])
    differences = rng.normal(size=(20_000, 3))
    is_first_preferred = rng.random(len(differences)) < 1 / (
        1 + np.exp(-differences @ true_weights)
    )
    signed_differences = differences * np.where(is_first_preferred, 1, -1)[:, None]
    assert quality_ranker.fit_pairwise_ranker(signed_differences) == pytest.approx(
        true_weights, abs=0.08
    )


@pytest.fixture(scope="module")
def graded(spark):
    """Return 400 documents, every fourth of them low quality, and labels for the first 200."""
    rng = random.Random(15)
    corruptions = [
        str.upper,
        lambda text: text.replace(" ", "$$ "),
        lambda text: text[:20] * 30,
    ]
    texts = [make_readable_text(rng, rng.randint(30, 200)) for _ in range(400)]
    rows = [
        (i, text if i % 4 else rng.choice(corruptions)(text))
        for i, text in enumerate(texts)
    ]
    edge_case_labels = [(None, 0), (1, None), (999, 0), (201, 0), (201, 1), (2, 1)]
    return made_up.corpus(spark, rows), make_df(
        spark,
        LABELS_SCHEMA,
        [(i, int(i % 4 > 0)) for i in range(200)] + edge_case_labels,
    )


def test_unlabelled_low_quality_documents_score_below_cutoff(graded):
    for row in quality_ranker.classify_quality(
        *graded, pass_score=0.3, rows_per_class=40
    ).collect():
        assert (
            row.kept == (row.doc_id % 4 > 0) == (0.3 <= row.score <= 1)
            and row.cut_quantile == 0.25
        )


def test_raw_scores_and_cutoff_match_gradient_descent_reference(spark):
    rng = random.Random(30)
    texts = [
        make_readable_text(rng, 60) + " $$" * rng.randrange(60) for _ in range(100)
    ]
    scored_df = quality_ranker.classify_quality(
        made_up.corpus(spark, list(enumerate(texts))),
        make_df(spark, LABELS_SCHEMA, [(0, 0), (1, 1), (2, 1)]),
        drop_share=0.3,
    )
    features = np.array(
        [quality_ranker.extract_features(text.encode()) for text in texts]
    )
    differences = features[1:3] - features[0]
    weights = np.zeros(features.shape[1])
    for _ in range(50_000):
        weights += 4 * (
            (1 / (1 + np.exp(differences @ weights))) @ differences / 2 - 1e-4 * weights
        )
    raw_scores, kept_flags = zip(
        *table_to_rows(scored_df.orderBy("doc_id").select("merit", "kept"))
    )
    assert raw_scores == pytest.approx(features @ weights, abs=1e-3)
    assert list(kept_flags) == [
        raw_score >= sorted(raw_scores)[30] for raw_score in raw_scores
    ]


def test_drops_requested_fraction_of_documents(graded):
    rows = (
        quality_ranker.classify_quality(*graded, drop_share=0.6)
        .orderBy("merit")
        .collect()
    )
    kept_flags = [row.kept for row in rows]
    assert kept_flags == sorted(kept_flags) and sum(kept_flags) == pytest.approx(
        160, abs=4
    )


@pytest.mark.parametrize("labels", [[], [(11, 1)]])
def test_keeps_all_documents_without_negative_labels(spark, labels):
    docs_df = made_up.corpus(spark, made_up.odd_texts())
    scored_df = quality_ranker.classify_quality(
        docs_df, make_df(spark, LABELS_SCHEMA, labels)
    )
    assert_rows_equal(
        scored_df.select("doc_id", "merit", "kept"),
        [(row[0], 0.0, True) for row in made_up.odd_texts()],
    )
