"""Byte-level BPE encoding and decoding, implemented as DuckDB queries inside each Spark task.

Token IDs are stored in the format training jobs consume: packed little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import base64
from collections.abc import Callable
from functools import partial
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit

from flyleaf.llm import batches
from flyleaf.llm.documents import with_struct_fields

# The pre-tokenisation pattern used to train the GPT-2 family of vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_BATCH_BYTES = 12 << 20
_QUERY_BYTES = 1 << 18
_SHORT_WORD_BYTES = 64

# Each row is one token, with its byte range (`start` to `stop`) and the next token (`follower`). Each
# iteration merges the leftmost lowest-rank pair in every word. A word is done when no pair can be merged.
MERGE_LEFTMOST_PAIR_SQL = """
WITH RECURSIVE state(word, start, stop, token, follower, done) AS (
    SELECT word, start, start + 1, token, follower, false FROM symbols
    UNION ALL (
        WITH best AS (
            SELECT word, min(rank) AS rank,
                   arg_min(start, (rank::BIGINT << 32) + start) AS start,
                   arg_min(stop, (rank::BIGINT << 32) + start) AS seam
            FROM state JOIN merges USING (token, follower)
            WHERE NOT done
            GROUP BY word
        )
        SELECT word, if(s.start = seam, best.start, s.start), stop, if(s.start = seam, rank, token),
               if(stop = best.start, rank, follower), rank IS NULL
        FROM state s LEFT JOIN best USING (word)
        WHERE NOT done AND stop IS DISTINCT FROM seam
    )
)
SELECT start, token FROM state WHERE done
"""

# One merge per iteration is quadratic in word length, so for long words each iteration batches the
# left-to-right merges of the lowest rank. Where pairs overlap, every other one is merged. The batch ends
# at the first merge that creates a pair of even lower rank, because that pair must be merged next.
MERGE_LOWEST_RANK_SQL = """
WITH RECURSIVE state(word, start, token, done) AS (
    SELECT word, start, token, false FROM symbols
    UNION ALL (
        WITH paired AS (
            SELECT word, start, token, row_number() OVER w AS place,
                   if(lead(word) OVER w = word, lead(token) OVER w, NULL) AS follower
            FROM state WHERE NOT done WINDOW w AS (ORDER BY start)
        ), ranked AS (
            SELECT word, start, token, place, rank FROM paired LEFT JOIN merges USING (token, follower)
        ), best AS (
            SELECT word, min(rank) AS rank FROM ranked GROUP BY word
        ), overlapping AS (
            SELECT word, rank, place, place - row_number() OVER (ORDER BY place) AS run
            FROM ranked SEMI JOIN best USING (word, rank)
        ), due AS (
            SELECT word, rank, place FROM overlapping QUALIFY (place - min(place) OVER (PARTITION BY run)) % 2 = 0
        ), formed(word, place, own_rank, token, follower) AS (
            SELECT word, d.place, d.rank, if(d.place - 2 IN (SELECT place FROM due), d.rank, token), d.rank
            FROM due d JOIN ranked r USING (word) WHERE r.place = d.place - 1
            UNION ALL
            SELECT word, d.place, d.rank, d.rank, token
            FROM due d JOIN ranked r USING (word) WHERE r.place = d.place + 2
        ), stops AS (
            SELECT word, min(place) AS stop FROM formed JOIN merges USING (token, follower)
            WHERE rank < own_rank GROUP BY word
        ), chosen AS (
            SELECT place FROM due LEFT JOIN stops USING (word) WHERE place <= coalesce(stop, place)
        )
        SELECT word, start, if(place IN (FROM chosen), best.rank, token), best.rank IS NULL
        FROM ranked JOIN best USING (word)
        WHERE place - 1 NOT IN (FROM chosen)
    )
)
SELECT start, token FROM state WHERE done
"""

WHOLE_WORD_LOOKUP_SQL = "SELECT word, token FROM words JOIN vocabulary USING (bytes)"

# Equivalent to the ordered aggregate `list(bytes ORDER BY place)`, but twice as fast.
DECODE_SQL = """
SELECT list_select(list(coalesce(bytes, error('unknown token id ' || token))), list_grade_up(list(place))) AS parts
FROM tokens LEFT JOIN vocabulary USING (token)
GROUP BY word
ORDER BY word
"""


def encode(docs: DataFrame, ranks_file: str | Path) -> DataFrame:
    """Add ``ids``: the token IDs of each full text, matching tiktoken's ``encode_ordinary``.

    ``ranks_file`` is a tiktoken rank file, read only on the driver. Each match of ``SPLIT_PATTERN``
    is encoded separately, and special token strings are treated as ordinary text. Null and empty
    texts produce no IDs. Rows are encoded independently, without a shuffle. Runtime is linear in text
    length, but a single long word needs an iteration per merge rank: about 20 s for 100,000 letters.
    """
    kernel_factory = _make_kernel_factory(docs.sparkSession, ranks_file, Codec.encode)
    return docs.withColumn(
        "ids", batches.map_texts(kernel_factory, "binary", _BATCH_BYTES)
    )


def decode(df: DataFrame, ranks_file: str | Path) -> DataFrame:
    """Add ``decoded``: the bytes decoded from ``ids``. Null ``ids`` give empty bytes; an unknown ID raises an error."""
    kernel_factory = _make_kernel_factory(df.sparkSession, ranks_file, Codec.decode)
    ids = coalesce("ids", lit(b""))
    return df.withColumn(
        "decoded", batches.map_values(ids, kernel_factory, "binary", _BATCH_BYTES)
    )


def round_trip(docs: DataFrame, ranks_file: str | Path) -> DataFrame:
    """Compute ``decode(encode(docs))`` with one Python worker per task instead of two."""
    kernel_factory = _make_kernel_factory(
        docs.sparkSession, ranks_file, Codec.round_trip
    )
    return with_struct_fields(
        docs,
        batches.map_texts(kernel_factory, "ids binary, decoded binary", _BATCH_BYTES),
    )


def read_ranks(ranks_file: str | Path) -> dict[bytes, int]:
    """Read a tiktoken rank file into a mapping from token to rank. The rank is also the token ID."""
    lines = map(bytes.split, Path(ranks_file).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    if not all(bytes([byte]) in ranks for byte in range(256)):
        raise ValueError(f"{ranks_file} does not have a token for every byte")
    return ranks


def build_vocabulary_tables(ranks: dict[bytes, int]) -> tuple[pa.Table, pa.Table]:
    """Build the vocabulary table and the merge table, which lists every token pair that forms another token."""
    merges = [
        (ranks[token[:split_at]], ranks[token[split_at:]], rank)
        for token, rank in ranks.items()
        for split_at in range(1, len(token))
        if token[:split_at] in ranks and token[split_at:] in ranks
    ]
    columns = np.array(merges, np.int32).reshape(-1, 3).T
    vocabulary = pa.table(
        {"bytes": list(ranks), "token": pa.array(ranks.values(), pa.int32())}
    )
    return vocabulary, pa.table(list(columns), names=["token", "follower", "rank"])


def _make_kernel_factory(
    spark: SparkSession, ranks_file: str | Path, codec_method: Callable
) -> Callable[[], batches.Kernel]:
    broadcast_tables = spark.sparkContext.broadcast(
        build_vocabulary_tables(read_ranks(ranks_file))
    )
    return lambda: partial(codec_method, Codec(*broadcast_tables.value))


class Codec:
    """Per-task BPE encoder and decoder, backed by an in-process DuckDB database."""

    def __init__(self, vocabulary: pa.Table, merges: pa.Table) -> None:
        self.db = duckdb.connect(config={"threads": 1, "temp_directory": ""})
        self.db.from_arrow(vocabulary).create("vocabulary")
        self.db.from_arrow(merges).create("merges")
        byte_tokens_sql = (
            "SELECT token FROM vocabulary WHERE octet_length(bytes) = 1 ORDER BY bytes"
        )
        self.token_of_byte = self._run(byte_tokens_sql).fetchnumpy()["token"]
        word_start_tokens_sql = "SELECT token FROM vocabulary WHERE bytes < 'A'::BLOB"
        self.word_openers = self._run(word_start_tokens_sql).fetchnumpy()["token"]
        self.pattern = regex.compile(SPLIT_PATTERN)

    def _run(self, sql: str, **tables: dict) -> duckdb.DuckDBPyRelation:
        for name, columns in tables.items():
            self.db.register(name, pa.table(columns))
        return self.db.sql(sql)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode texts to packed token IDs. Segments between word boundaries are deduplicated within each batch."""
        segments = batches.split_words(texts, batches.word_openings)
        encoded_chunks = [pa.array([], pa.list_(pa.int32()))]
        for chunk in batches.slice_by_bytes(segments.distinct, _QUERY_BYTES):
            words = self._matches(chunk)
            encoded_chunks.append(words.concatenate(self._encode_words(words.distinct)))
        return segments.packed_ids(pa.concat_arrays(encoded_chunks))

    def _matches(self, texts: pa.Array) -> batches.DictionaryEncodedWords:
        matches_per_text = map(
            self.pattern.findall, texts.to_numpy(zero_copy_only=False)
        )
        matches = pa.array(matches_per_text, pa.list_(pa.binary()))
        words = matches.values.dictionary_encode()
        return batches.DictionaryEncodedWords(
            words.dictionary, words.indices.to_numpy(), matches.offsets.to_numpy()
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        data, offsets = batches.flatten_bytes(words)
        word_ids = np.arange(len(words), dtype=np.int32)
        lengths = np.diff(offsets)
        token_at_offset = np.full(len(data), -1, np.int32)

        exact_matches = self._run(
            WHOLE_WORD_LOOKUP_SQL, words={"word": word_ids, "bytes": words}
        ).fetchnumpy()
        token_at_offset[offsets[exact_matches["word"]]] = exact_matches["token"]
        needs_merge = token_at_offset[offsets[:-1]] < 0
        is_short = lengths <= _SHORT_WORD_BYTES

        byte_word_ids = np.repeat(word_ids, lengths)
        byte_tokens = self.token_of_byte[data]
        next_tokens = np.roll(byte_tokens, -1)
        next_tokens[offsets[1:] - 1] = -1
        for length_mask, sql in (
            (is_short, MERGE_LEFTMOST_PAIR_SQL),
            (~is_short, MERGE_LOWEST_RANK_SQL),
        ):
            positions = np.flatnonzero(
                (needs_merge & length_mask)[byte_word_ids]
            ).astype(np.int32)
            if len(positions):
                symbols = {
                    "word": byte_word_ids[positions],
                    "start": positions,
                    "token": byte_tokens[positions],
                    "follower": next_tokens[positions],
                }
                merged = self._run(sql, symbols=symbols).fetchnumpy()
                token_at_offset[merged["start"]] = merged["token"]

        token_starts = np.flatnonzero(token_at_offset >= 0)
        return pa.ListArray.from_arrays(
            np.searchsorted(token_starts, offsets).astype(np.int32),
            token_at_offset[token_starts],
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode packed token IDs to bytes. Each distinct word is decoded once per batch."""
        words = batches.split_words(ids, self._word_openings, pa.binary())
        decoded_chunks = [pa.array([], pa.binary())]
        decoded_chunks += map(
            self._decode_words, batches.slice_by_bytes(words.distinct, 4 * _QUERY_BYTES)
        )
        data, offsets = batches.flatten_bytes(
            pa.concat_arrays(decoded_chunks).take(words.index)
        )
        return batches.split_buffer(data, offsets[words.bounds], pa.binary())

    def _word_openings(self, data: np.ndarray) -> np.ndarray:
        """Flag tokens that start with a space, digit or punctuation. The split points do not affect the decoded output."""
        is_boundary = np.zeros(len(data), bool)
        is_boundary[::4] = np.isin(data.view("<i4"), self.word_openers)
        return is_boundary

    def _decode_words(self, words: pa.Array) -> pa.Array:
        data, offsets = batches.flatten_bytes(words)
        word_ids = np.repeat(
            np.arange(len(words), dtype=np.int32), np.diff(offsets) // 4
        )
        tokens = {
            "word": word_ids,
            "place": np.arange(len(word_ids), dtype=np.int32),
            "token": data.view("<i4"),
        }
        token_bytes = (
            self._run(DECODE_SQL, tokens=tokens)
            .to_arrow_table()["parts"]
            .combine_chunks()
        )
        decoded, token_offsets = batches.flatten_bytes(token_bytes.values)
        return batches.split_buffer(
            decoded, token_offsets[token_bytes.offsets.to_numpy()], pa.binary()
        )

    def round_trip(self, texts: pa.Array) -> pa.Array:
        ids = self.encode(texts)
        return batches.to_struct_array(ids=ids, decoded=self.decode(ids))
