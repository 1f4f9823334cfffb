"""Check the Arrow-based tokenizer against tokenization with Spark's built-in functions."""

import sys

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from flyleaf.functions.text import lower_case, terms
from flyleaf.operators import token_scan
from tests.comparing import table_to_rows
from tests.made_up import make_df


def tokens_to_lists(tokens):
    decoded_tokens = tokens.vocabulary.take(tokens.codes).to_pylist()
    return [
        decoded_tokens[start:stop]
        for start, stop in zip(tokens.bounds, tokens.bounds[1:])
    ]


@pytest.mark.parametrize("min_length, lower", [(1, True), (3, True), (2, False)])
def test_tokenizer_matches_spark_for_all_unicode_characters(spark, min_length, lower):
    characters = [
        chr(code_point)
        for code_point in range(sys.maxunicode + 1)
        if not 0xD800 <= code_point < 0xE000
    ]
    texts = [
        "".join(characters),
        "",
        None,
        "ab",
        "cd",
        " ".join(f"Ab{char}c1" for char in characters[:0x2200]),
    ]
    df = make_df(spark, "number int, text string", list(enumerate(texts)))
    expected = sorted(
        table_to_rows(
            df.select(
                "number",
                terms(lower_case("text") if lower else col("text"), min_length),
            )
        )
    )
    actual = token_scan.tokenize_texts(
        pa.array(texts).cast(pa.binary()), min_length, lower
    )
    assert tokens_to_lists(actual) == [
        list(row_tokens or []) for _, row_tokens in expected
    ]
