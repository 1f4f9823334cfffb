"""Small test tables of edge-case rows. All data, including the malformed text, is synthetic."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from functools import cache
from itertools import product

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from flyleaf.settings import DEFAULT_ARCHIVE, Archive, LengthBand
from flyleaf.sources import tables
from flyleaf.sources.tables import Table

PREFIX = DEFAULT_ARCHIVE.path_prefix
START_TIME = datetime(2024, 3, 9, 22)

# Short books are easier to read in a test than books in the default length band.
SHORT_BOOKS_ARCHIVE = Archive(
    header_window=150, footer_window=200, band=LengthBand(20, 2000)
)

HEADER_WORDS = "licence volunteers copyright catalogue notice archive".split()
STORY_WORDS = (
    "whale ocean captain wandered wandering letters letter harbour notice 18475".split()
)
FOOTER_WORDS = "licence donations copyright refund royalty archive".split()

SAMPLE_REPORT = "n-gram length: 3\n     0     2     3\n0: 1 1999 0\n1: 0 0 0\n2: 999999999999999 0 5\n"

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_arrow_table(schema: str, rows: list[tuple]) -> pa.Table:
    arrow_schema = pa.schema(
        (name, _ARROW_TYPES[dtype]) for name, dtype in map(str.split, schema.split(","))
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, schema: str | Table, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(schema.schema if isinstance(schema, Table) else schema, rows)
    )


def write_table(table: Table, rows: list[tuple], path) -> None:
    pq.write_table(make_arrow_table(table.schema, rows), path)


def generate_text(rng: random.Random, vocabulary: list[str], n_words: int) -> str:
    """Generate text from a vocabulary plus a few rare words, with mixed case and varied separators."""
    separators = [" ", " ", " ", ", ", ".\r\n", "_", " é ", "'s ", " a "]
    text = ""
    for _ in range(n_words):
        word = (
            rng.choice(vocabulary)
            if rng.random() < 0.85
            else f"rare{rng.randrange(60)}"
        )
        text += rng.choice([word, word.title()]) + rng.choice(separators)
    return text


def book(rng: random.Random, padding: int = 0, n_story_words: int = 60) -> str:
    """Generate a book with a header, body and footer; ``padding`` adds that many words too short to be tokens."""
    return (
        f"{generate_text(rng, HEADER_WORDS, 9)} Produced by {generate_text(rng, STORY_WORDS, n_story_words)}{' on' * padding}"
        f" End of the Project Quillmere {generate_text(rng, FOOTER_WORDS, 12)}"
    )


def make_short_books(n_books: int, seed: int = 1) -> list[tuple]:
    """Return ``book_files`` rows valid for ``SHORT_BOOKS_ARCHIVE``, followed by one invalid file of each kind."""
    rng = random.Random(seed)
    texts = {f"shelf{i % 3}/book{i}.txt": book(rng) for i in range(n_books)}
    texts |= {
        "no_text": None,
        "too_short": "An eBook",
        "too_long": book(rng, 3000),
        "no_header": generate_text(rng, STORY_WORDS, 40),
        "empty_body": "a " * 30 + "ebook",
    }
    return [(PREFIX + name, None, START_TIME, text) for name, text in texts.items()]


def _make_book_files(rng: random.Random) -> list[tuple]:
    texts = {
        f"{shelf}/book{i}.txt": book(rng, 17_500)
        for i, shelf in enumerate(["fiction", "sea"] * 6)
    }
    texts |= {
        "fiction/BOOK0.TXT": texts["fiction/book0.txt"],
        "sea/a+b %20é.txt.txt": "\N{BYTE ORDER MARK}"
        + book(rng, 36_000).replace("on on", "ön 😀 on", 9000),
        "sea/no footer": "An Etext "
        + generate_text(rng, STORY_WORDS, 50)
        + " on" * 17_500
        + " 😀",
        "sea/bare name": book(rng, 17_500).replace("End of the", "The"),
        "sea/all footer": "a" + " a" * 17_500 + " Project Quillmere text file story",
        "just enough": "ebook" + " on" * 17_499,
        "one short": "ebook" + " on" * 17_498,
        "enough with lead": " ebook" + " on" * 17_498,
        "longest": "ebook" + " a" * 299_999,
        "too long": "ebook" + " a" * 300_000,
        "no header": "A Project Quillmere story" + " on" * 17_500,
        "empty body": "a " * 17_500 + "ebook",
        "banners": "*END THE SMALL PRINT FOR PUBLIC DOMAIN ETEXTS*Ver.04.29*END*\n*** START OF THE"
        " PROJECT QUILLMERE EBOOK X ***\nStory\nThis file should be named 12.zip\N{LINE SEPARATOR}",
        "null": None,
        "empty": "",
        "marks": "!!!",
        "cases": "İSTANBUL \N{KELVIN SIGN}ELVIN ΟΔΟΣ\x0b\x1c\x85Don't",
    }
    shelves = ["fiction", "Fiction", None, ""]
    return [
        (PREFIX + name, shelves[i % 4], START_TIME, text)
        for i, (name, text) in enumerate(texts.items())
    ]


def deliveries(
    rng: random.Random, paths: list[str], n_rows: int, padding: int = 0
) -> list[tuple]:
    """Generate change records with few distinct timestamps, so many tie or are older than the stored file."""
    rows = []
    for delivery_id in range(-3, n_rows - 3):
        withdrawn = rng.random() < 0.25
        text = None if withdrawn or rng.random() < 0.1 else book(rng, padding)
        modified = START_TIME + timedelta(days=rng.randrange(-1, 3))
        rows.append(
            (
                delivery_id,
                rng.choice(paths),
                rng.choice(["sea", None]),
                modified,
                START_TIME,
                withdrawn,
                text,
            )
        )
    rows += rng.choices(rows, k=n_rows // 3)
    rng.shuffle(rows)
    return rows


def passages(rng: random.Random, n_rows: int) -> list[tuple]:
    rows = []
    for i in range(n_rows):
        label = rng.choice([0, 1, 1, 2])
        text = generate_text(
            rng,
            [HEADER_WORDS, STORY_WORDS, FOOTER_WORDS][label],
            rng.choice([0, 2, 7, 30, 60]),
        )
        text = rng.choice(
            [text] * 12 + [None, " ", f"zebra{i} quilt{i} xylem{i}", "ЗИМА"]
        )
        label = rng.choice([label] * 12 + [None, None, None, 0, 1, 2, -1, 9])
        rows.append((i - 5, 7 if i % 3 == 0 else rng.randrange(-2, 40), label, text))
    return rows


def make_prediction_log(rng: random.Random) -> list[tuple]:
    block_indices = [*range(-3, 70), 127, 128, 300_000, 2**40, 2**63 - 1, -(2**63)]
    rows = [(3, 3, 0, 0, 0, None, START_TIME)]
    for run_id, block_size, n_books in [
        (1, 3, 14),
        (1, 5, 1),
        (2, 3, 4),
        (-7, 3, 3),
        (10**12, 3, 2),
    ]:
        for book_id, actual in product(
            range(n_books), [1, 7] if run_id == 2 else [0, 1, 2]
        ):
            for block_idx in rng.sample(block_indices, rng.choice([1, 9, 70])):
                predicted = rng.choice([actual] * 8 + [0, 1, 2, -1, None])
                timestamp = START_TIME + timedelta(
                    minutes=rng.randrange(600), days=rng.choice([0, 0, 0, 30])
                )
                rows.append(
                    (
                        run_id,
                        block_size,
                        book_id,
                        actual,
                        block_idx,
                        predicted,
                        timestamp,
                    )
                )
    rows += rng.choices(rows, k=len(rows) // 2)
    rng.shuffle(rows)
    return rows


@cache
def odd_rows() -> dict[Table, list[tuple]]:
    rng = random.Random(7)
    books = _make_book_files(rng)
    reports = [
        SAMPLE_REPORT,
        SAMPLE_REPORT.replace("\n", "  \r\n\n"),
        "\n".join(SAMPLE_REPORT),
        "\n".join(SAMPLE_REPORT) + "\n",
        SAMPLE_REPORT.replace(" 5", " -5"),
        SAMPLE_REPORT.replace("999 0 5", "9999 0 5"),
        SAMPLE_REPORT.replace("0 0 0", "0  0 0"),
        SAMPLE_REPORT.replace("0 5", "0 5\x85"),
        SAMPLE_REPORT.replace("1:", "2:"),
        SAMPLE_REPORT * 2,
        SAMPLE_REPORT[:40],
        "",
        None,
    ]
    lengths = "0 500 501 17499 17500 20000 25000 30000 150000 150001 300000 1000000 999999999".split()
    dumps = [
        "\r\n\r\n".join(lengths),
        "\r\n\r\n".join(
            [
                "NA",
                "-4",
                " 0045000 ",
                "",
                "12\r\n34",
                "1,200",
                "1e5",
                "1234567890",
                "7\n",
                "٣",
            ]
        ),
        "5\r\n\r\n\r\n6\r\n",
        "",
        None,
    ]
    requests = [
        (PREFIX + "*/*", "all", "1", "3"),
        (PREFIX + "*/*", "all", "02", "003"),
        (PREFIX + "sea/?ook*.txt", "../outside", "1", "7"),
        (PREFIX + "*/*", "/_hidden/.folder", "1", "50"),
        (PREFIX + "sea/a+b*", "all/inner", "1", "1"),
        (PREFIX + "SEA/[a-z]*", "no:match", "1", "999999999"),
        (PREFIX + "*", "", "1", "3"),
        (None, "x", "1", "3"),
        ("*", "x", "one", "3"),
        ("*", "x", "1", "0"),
        ("*", "x", "1", "3\n"),
        ("*", "x", "1", "1234567890"),
    ]
    holdout_keys = [
        "fiction/book0",
        "sea/book1",
        "sea/book1",
        "SEA/BOOK3",
        "sea/book5 ",
        None,
    ]
    changed_paths = [row[0] for row in books[:9]] + [
        f"{PREFIX}new/{i}.txt" for i in range(5)
    ]
    return {
        tables.BOOK_FILES: books,
        tables.BOOK_DELIVERIES: deliveries(rng, changed_paths, 30, padding=17_500),
        tables.HOLDOUT_KEYS: [(key, None) for key in holdout_keys],
        tables.PASSAGES: passages(rng, 300),
        tables.BLOCK_PREDICTIONS: make_prediction_log(rng),
        tables.RUN_REPORTS: [
            (f"report{i}", content) for i, content in enumerate(reports)
        ],
        tables.LENGTH_DUMPS: [(f"dump{i}", content) for i, content in enumerate(dumps)],
        tables.RUN_REQUESTS: [(i - 1, *request) for i, request in enumerate(requests)],
        tables.STOP_WORDS: [
            (word,) for word in ["a", " WHALE ", "whale", "don't", "", None]
        ],
    }
