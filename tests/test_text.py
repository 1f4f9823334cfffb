"""Tests for word counts, normalization, document keys, tokens, blocks and chunks."""

import random
import re

import pytest
from pyspark.sql.functions import col

from flyleaf.functions import keys, patterns, text
from flyleaf.functions.stemming import stem
from flyleaf.operators import lengths, splits, tokens
from flyleaf.settings import Holdout, LengthBand
from tests import brute_force
from tests.comparing import assert_rows_equal, table_to_rows
from tests.made_up import make_df


def make_text_df(spark, values):
    return make_df(spark, "text string", [(value,) for value in values])


def apply(spark, column_fn, values):
    return [
        row[0]
        for row in table_to_rows(
            make_text_df(spark, values).select(column_fn(col("text")))
        )
    ]


@pytest.fixture(scope="module")
def jumbles():
    """Generate deliberately garbled synthetic texts for fuzz testing."""
    rng = random.Random(3)
    fragments = [
        *"aZ9_' \t\n\x0b\x0c\r.*\\~\x00\x7f\x85\xa0éİ😀",
        "\N{LINE SEPARATOR}",
        "  ",
        "word",
    ]
    random_texts = [
        "".join(rng.choices(fragments, k=rng.choice([0, 1, 2, 9, 2500])))
        for _ in range(300)
    ]
    return random_texts + [
        prefix + "w " * n for n in (255, 256, 257, 512) for prefix in ("", "-")
    ]


def test_word_count_on_known_examples(spark):
    assert apply(
        spark, text.word_count, ["", "!!!", "a b", ".a b.", "café's", None]
    ) == [1, 0, 2, 3, 2, None]


def test_word_count_matches_brute_force(spark, jumbles):
    assert apply(spark, text.word_count, jumbles) == list(
        map(brute_force.word_count, jumbles)
    )


@pytest.mark.parametrize(
    "band", [LengthBand(0, 0), LengthBand(1, 2), LengthBand(2, 256), LengthBand(257)]
)
def test_length_filters_keep_exactly_the_rows_within_band(spark, jumbles, band):
    expected = [
        (value,)
        for value, n_words in zip(jumbles, map(brute_force.word_count, jumbles))
        if band.low <= n_words and (band.high is None or n_words <= band.high)
    ]
    books_df = make_text_df(spark, [*jumbles, None])
    assert_rows_equal(
        lengths.filter_with_word_count(books_df, band).select("text"), expected
    )
    assert_rows_equal(lengths.filter_by_length(books_df, band), expected)


def test_normalize_is_correct_and_idempotent(spark, jumbles):
    assert apply(spark, text.normalize, ["A_b, Don't!", "IÉ", "", None]) == [
        "a b don't ",
        "ié",
        "",
        None,
    ]
    normalized = apply(spark, text.normalize, jumbles)
    assert normalized == list(map(brute_force.normalize, jumbles))
    assert apply(spark, text.normalize, normalized) == normalized


def test_doc_key_removes_all_prefix_and_suffix_occurrences_in_one_pass(spark):
    paths = [
        "file:/Corpus/A.TXT.txt",
        "file:/corpus/x.t.txtxt",
        "other/file:/corpus/É +%20",
    ]
    actual = apply(spark, lambda path: keys.doc_key(path, "file:/corpus/"), paths)
    assert actual == ["a", "x.txt", "other/é +%20"]


@pytest.mark.parametrize("fraction", [0.0, 0.3, 1.0])
def test_train_test_split_is_disjoint_complete_and_matches_fraction(spark, fraction):
    books_df = spark.range(4000).selectExpr("string(id) AS path")
    train, test = (
        set(table_to_rows(split_df))
        for split_df in splits.split_books(books_df, holdout=Holdout(5, fraction))
    )
    assert not train & test and len(train | test) == 4000
    assert len(test) / 4000 == pytest.approx(
        fraction, abs=0.1 * fraction * (1 - fraction)
    )


def test_subtract_keys_preserves_remaining_duplicates_of_skewed_key(spark):
    skewed_df = spark.range(250_003).selectExpr(
        "IF(id = 0, 'rare', 'common') AS doc_key"
    )
    excluded_df = make_df(
        spark,
        "doc_key string",
        [("common",), ("common",), ("rare",), ("rare",), (None,)],
    )
    assert_rows_equal(
        splits.subtract_keys(skewed_df, excluded_df).groupBy("doc_key").count(),
        [("common", 250_000)],
    )


def test_glob_to_regex_matches_naive_translation(spark):
    rng = random.Random(5)
    globs = ["".join(rng.choices("ab/**?.[", k=rng.randrange(6))) for _ in range(150)]
    paths = ["".join(rng.choices("aab/.[\n😀", k=rng.randrange(6))) for _ in range(60)]
    regex_by_wildcard = {"*": "[^/]*", "?": "[^/]"}
    rows = [
        (path, glob, bool(re.fullmatch(pattern, path)))
        for glob in globs
        for pattern in ["".join(regex_by_wildcard.get(c, re.escape(c)) for c in glob)]
        for path in paths
    ]
    pairs_df = make_df(spark, "path string, glob string, matches boolean", rows)
    pairs_df = pairs_df.withColumn("pattern", patterns.glob_to_regex(col("glob")))
    assert sum(row[2] for row in rows) > 100
    assert_rows_equal(pairs_df.filter("(path RLIKE pattern) != matches"), [])


def test_only_related_word_forms_share_a_stem(spark):
    word_families = [
        "letter letters",
        "wander wanders wandered wandering",
        "carry carries carried carrying",
        "hope hoped hoping",
        "shop shopped shopping",
        "glass glasses",
        "kind kindly kindness",
        "proceed proceeds proceeded proceeding",
        "string strings",
        "thing things",
    ]
    stems = [set(apply(spark, stem, family.split())) for family in word_families]
    assert all(len(family_stems) == 1 for family_stems in stems), stems
    assert len(set.union(*stems)) == len(word_families)


def test_blocks_do_not_overlap_and_partial_block_is_dropped(spark):
    texts_df = make_text_df(
        spark, ["alpha to bravo delta gamma omega", "alpha", "", None]
    )
    blocks_df = tokens.split_into_blocks(texts_df, text.words(col("text"), 5), 2)
    assert_rows_equal(blocks_df, [(0, ["alpha", "bravo"]), (1, ["delta", "gamma"])])


@pytest.mark.parametrize("size", [0, -1, 2.5])
def test_block_size_must_be_a_positive_integer(spark, size):
    with pytest.raises(ValueError, match="block_size"):
        tokens.split_into_blocks(
            make_text_df(spark, ["alpha"]), text.words(col("text")), size
        )


@pytest.mark.parametrize(
    ("value", "chunks"),
    [
        ("a b c d e f", ["a", "b c", "d", "e f"]),
        (".A, b!", ["", "A", "", "b"]),
        ("", [""] * 4),
        (None, []),
    ],
)
def test_split_into_equal_chunks(spark, value, chunks):
    expected = [
        (index, len(chunk.split()), chunk) for index, chunk in enumerate(chunks)
    ]
    assert_rows_equal(
        tokens.split_into_equal_chunks(make_text_df(spark, [value]), 4), expected
    )
