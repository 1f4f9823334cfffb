"""Generators for small test corpora. All texts, including the malformed ones, are synthetic."""

from __future__ import annotations

import random
from functools import cache
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from flyleaf.operators.scaling import BROADCAST_SETTING
from tests.made_up import make_arrow_table, make_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"

NO_BROADCAST_CONF = {BROADCAST_SETTING: -1, "spark.sql.autoBroadcastJoinThreshold": -1}

# Column names that the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMN_NAMES = (
    "_work",
    "_WORK_",
    "doc",
    "id",
    "version",
    "row",
    "node",
    "lines",
    "spans",
    "count",
    "a.b `c",
)

SYLLABLES = {
    "en": "th er an in on ed st ing tion wh ou ly".split(),
    "fr": "eau oi ç é è ment ier aux que elle ê vi".split(),
    "ru": "ка ло ми ст во ра не зи бо ду".split(),
}


def words(rng: random.Random, n_words: int, lang: str = "en") -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4)))
        for _ in range(n_words)
    ]


def generate_text(rng: random.Random, n_words: int, lang: str = "en") -> str:
    return " ".join(words(rng, n_words, lang))


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    """Return the text with random word substitutions, deletions and insertions."""
    tokens = text.split(" ")
    for _ in range(n_edits):
        index = rng.randrange(len(tokens))
        tokens[index : index + rng.randint(0, 1)] = rng.choice(
            [["the"], words(rng, 1), []]
        )
    return " ".join(tokens)


@cache
def odd_texts() -> list[tuple[int | None, str | None]]:
    """Return ``(doc_id, text)`` rows with null, empty, blank, long and adversarial texts, and null and duplicate ids."""
    rng = random.Random(1)
    base_text = generate_text(rng, 120)
    texts = [
        None,
        "",
        " ",
        " \t\r\n\x0b\x0c\n",
        "x",
        "X",
        "12 345 !!! <> #*$%&|",
        "It's  they'll   we've\n\n\n don't   \u00a0 \u2003a \u3000 \x85b\x1c \x00 ▁ ▁▁x",
        "<s> </s> <unk> <0x41> <|endoftext|> a<|endoftext|>b  <|endoftext|>",
        "İSTANBUL ΟΔΟΣ ǅ ﬁ é 日本語のテキスト 😀👩\u200d👩\u200d👧 \U0010ffff नमस्ते ٣",
        "one two three one two three one\nline\n \nline\nline\r\n",
        base_text,
        base_text,
        base_text.upper(),
        base_text.replace(" ", " \n\t"),
        apply_random_edits(rng, base_text, 1),
        "a" * 30_001,
        " " * 3000 + "=" * 3001,
        "".join(words(rng, 300)),
        "la " * 5000,
        "\n".join(generate_text(rng, 50, "fr") for _ in range(400)),
    ]
    id_edge_cases = [
        (11, base_text),
        (11, generate_text(rng, 60)),
        (None, base_text),
        (None, None),
        (None, generate_text(rng, 70, "ru")),
    ]
    return [*enumerate(texts), *id_edge_cases, (-5, "x"), (2**62, "")]


def edge_case_documents() -> list[tuple]:
    def assign_lang(index: int, text: str | None) -> str | None:
        return None if index % 7 == 0 else "fr" if "eau" in (text or "") else "en"

    return [
        (
            doc_id,
            text,
            assign_lang(index, text),
            [None, "web"][index % 2],
            len(text) if text else None,
        )
        for index, (doc_id, text) in enumerate(odd_texts())
    ]


def edge_case_turns() -> list[tuple]:
    """Return shuffled chat turns covering edge cases.

    Includes every violation type, nulls in every column, duplicate turn numbers, unexpected roles
    and a very long text.
    """
    rng, rows = random.Random(2), []
    for conv_id, n_rows in [
        (None, 6),
        (-1, 30),
        *((index, rng.randint(1, 9)) for index in range(80)),
    ]:
        for turn in range(n_rows):
            role = rng.choice(
                [["user", "assistant"][turn % 2]] * 12
                + ["user", "system", "agent", "User", "", None]
            )
            sentence = generate_text(rng, 3, "fr") + rng.choice(
                [".", ".", "!", "?\r\n ", "", ".\u00a0"]
            )
            text = rng.choice([sentence] * 12 + ["Yes.", "Yes.", "", " \x0b\n", None])
            row = (
                conv_id,
                rng.choice([turn] * 12 + [turn + 1, -5, 2**40, None]),
                role,
                text,
            )
            rows += [row] * rng.choice([1] * 9 + [2])
    rows += [
        (100, None, "user", "la " * 400_000),
        (100, None, "user", "la " * 400_000),
        (101, 0, "system", "Alone."),
    ]
    rng.shuffle(rows)
    return rows


def write_corpus(data_dir: Path, documents: list[tuple]) -> str:
    labels = [
        (row[0], [0, 1, 1, None][index % 4], None)
        for index, row in enumerate(documents)
    ]
    pq.write_table(
        make_arrow_table(DOCUMENTS_SCHEMA, documents), data_dir / "documents.parquet"
    )
    pq.write_table(
        make_arrow_table("doc_id bigint, quality int, toxic int", labels),
        data_dir / "labels.parquet",
    )
    return str(data_dir)


def corpus(
    spark: SparkSession, rows: list[tuple], schema: str = "doc_id bigint, text string"
) -> DataFrame:
    """Build a DataFrame with an extra column for each conflicting name, holding that name as its value."""
    return make_df(spark, schema, rows).select(
        "*", *(lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def check_extra_columns_and_collect(result: DataFrame, *columns: str) -> list[tuple]:
    """Assert that the extra columns added by ``corpus`` are unchanged, then collect ``columns`` as tuples."""
    table = result.toArrow()
    for name in CONFLICTING_COLUMN_NAMES:
        assert table[name].to_pylist() == [name] * table.num_rows
    return list(zip(*(table[name].to_pylist() for name in columns)))
