"""Pack tokenised documents into training sequences using best-two-fit bin packing.

See Friesen and Langston, "Analysis of a Compound Bin Packing Algorithm" (1991), and Ding et al.,
"Fewer Truncations Improve Language Modeling" (2024). Token ids are stored in binary columns as
little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import codecs
import json
import math
import re
from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    floor,
    greatest,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    xxhash64,
)
from tokenizers import Tokenizer

from flyleaf.llm import batches
from flyleaf.llm.documents import unique_column_name, with_struct_fields
from flyleaf.operators.scaling import (
    broadcast_if_small,
    repartition_for_compute,
    materialize,
    small_arrow_batches,
)
from flyleaf.settings import require_positive

CAPACITY = 1024
END_ID = 2

# Processing a batch takes about eight times its size in memory. The per-task word cache has no such overhead.
_BATCH_BYTES = 1 << 20
_KNOWN_BYTES = 12 << 20

_ID_BYTES = 4
_ID_LISTS = pa.list_(pa.int32())
_PLAIN_WORD_PATTERN = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏ]+")

# Byte-level vocabularies map printable bytes to their Latin-1 characters, and the rest to code points from U+0100.
_NON_PRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_SYMBOLS = "".join(
    chr(0x100 + _NON_PRINTABLE_BYTES.index(b) if b in _NON_PRINTABLE_BYTES else b)
    for b in range(256)
)


def tokenise_and_chunk(
    docs: DataFrame,
    tokenizer_file: str | Path,
    capacity: int = CAPACITY,
    end_id: int = END_ID,
) -> DataFrame:
    """Tokenise each text, append ``end_id``, and split documents longer than ``capacity`` into chunks.

    Returns ``doc_id``, ``piece`` (zero-based chunk index), ``start`` (token offset in the document), ``length``
    and ``ids``. Only a document's first chunk can be shorter than ``capacity``. ``tokenizer_file`` defines
    a byte-level tokenizer for the ``tokenizers`` library and is read only on the driver.

    A null or empty text produces one chunk containing only ``end_id``. Every row produces its own chunks,
    even if its id is null or duplicated. Other columns are ignored.
    """
    require_positive("capacity", capacity)
    tokenizer_json = docs.sparkSession.sparkContext.broadcast(
        _read_tokenizer(tokenizer_file)
    )
    ids = batches.map_texts(
        lambda: _CachingEncoder(tokenizer_json.value).encode, "binary", _BATCH_BYTES
    )
    tokenised = docs.select(
        "doc_id", concat(ids, lit(end_id.to_bytes(_ID_BYTES, "little"))).alias("ids")
    )

    last_index = (F.length("ids") / _ID_BYTES).cast("long") - 1

    def build_chunk(chunk_index: Column) -> Column:
        stop = last_index % capacity + 1 + chunk_index * capacity
        start = greatest(stop - capacity, lit(0))
        chunk_ids = substring("ids", start * _ID_BYTES + 1, (stop - start) * _ID_BYTES)
        fields = {
            "piece": chunk_index.cast("int"),
            "start": start,
            "length": stop - start,
            "ids": chunk_ids,
        }
        return struct(*(value.alias(name) for name, value in fields.items()))

    return tokenised.select(
        "doc_id",
        inline(transform(sequence(lit(0), floor(last_index / capacity)), build_chunk)),
    )


def pack(
    chunks: DataFrame, capacity: int = CAPACITY, shard_size: int = 1 << 17
) -> DataFrame:
    """Pack rows contiguously into sequences by ``length``, adding ``sequence_id`` and ``offset``.

    Rows are distributed evenly, regardless of their values, into shards of about ``shard_size`` rows that
    are packed independently; only row ids and lengths are sent to Python. Among equal lengths the earlier
    row is placed first, and duplicate rows are each placed separately. A length outside the range
    1 to ``capacity`` raises an error.
    """

    def pack_shard(table: pa.Table) -> pa.Table:
        return _pack_shard(table, capacity)

    row_id_col = unique_column_name(chunks)
    with small_arrow_batches(chunks.sparkSession):
        indexed = materialize(
            chunks.withColumn(row_id_col, monotonically_increasing_id())
        )
    n_shards = max(1, math.ceil(indexed.count() / shard_size))
    shard = pmod(xxhash64(row_id_col), lit(n_shards)).alias("shard")
    shards = repartition_for_compute(
        indexed.select(shard, col(row_id_col).alias("row"), "length"), "shard"
    ).groupBy("shard")
    assignments = shards.applyInArrow(
        pack_shard, "row long, sequence_id long, offset long"
    )

    assignment_col = unique_column_name(indexed)
    assignments = broadcast_if_small(materialize(assignments))
    assignments = assignments.select(
        col("row").alias(row_id_col),
        struct("sequence_id", "offset").alias(assignment_col),
    )
    return with_struct_fields(
        indexed.join(assignments, row_id_col), col(assignment_col)
    ).drop(row_id_col, assignment_col)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence, with its ``sequence_id``, ordered ``doc_ids`` and token ``ids``."""
    chunks = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces")
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, chunk_ids: concat(acc, chunk_ids)
    )
    sequences = packed.groupBy("sequence_id").agg(chunks)
    return sequences.select(
        "sequence_id", col("pieces.doc_id").alias("doc_ids"), ids.alias("ids")
    )


def best_two_fit(lengths: Sequence[int], capacity: int) -> Iterator[list[int]]:
    """Yield bins as lists of indices into ``lengths``.

    Each bin is filled greedily with the longest items that fit. If it then holds several, the shortest is
    replaced by the best-fitting pair of unpacked items, provided that this leaves less free space.
    """
    unpacked = _LengthIndex(lengths, capacity)
    while unpacked.longest(capacity):
        items, free_space = [], capacity
        while length := unpacked.longest(free_space):
            items.append(unpacked.take(length))
            free_space -= length
        shortest = lengths[items[-1]]
        if len(items) > 1 and (
            pair := unpacked.best_pair(shortest + 1, shortest + free_space)
        ):
            replaced = items.pop()
            items += map(unpacked.take, pair)
            unpacked.put(replaced, shortest)
        yield items


class _LengthIndex:
    """Index of unpacked items by length. Available lengths are tracked in a bitset and a bit-reversed copy."""

    def __init__(self, lengths: Sequence[int], capacity: int) -> None:
        self.capacity = capacity
        self.present = 0
        self.mirrored = 0
        self.items: list[list[int]] = [[] for _ in range(capacity + 1)]
        for item, length in reversed(list(enumerate(lengths))):
            if length is None or not 1 <= length <= capacity:
                raise ValueError(f"a length of {length} is not from 1 to {capacity}")
            self.put(item, length)

    def put(self, item: int, length: int) -> None:
        self.items[length].append(item)
        self.present |= 1 << length
        self.mirrored |= 1 << (self.capacity - length)

    def take(self, length: int) -> int:
        if len(self.items[length]) == 1:
            self.present ^= 1 << length
            self.mirrored ^= 1 << (self.capacity - length)
        return self.items[length].pop()

    def longest(self, limit: int) -> int:
        """Return the largest available length up to ``limit``, or 0 if there is none."""
        return _highest_set_bit(self.present, limit)

    def best_pair(self, low: int, high: int) -> tuple[int, int] | None:
        """Return two lengths with the largest sum in ``[low, high]``, preferring balanced pairs to conserve short items."""
        for total in range(high, low - 1, -1):
            pair_mask = self.present & (self.mirrored >> (self.capacity - total))
            half = total // 2
            if shorter := _highest_set_bit(
                pair_mask, half if len(self.items[half]) > 1 else (total - 1) // 2
            ):
                return total - shorter, shorter
        return None


def _highest_set_bit(bits: int, limit: int) -> int:
    return max((bits & ((2 << limit) - 1)).bit_length() - 1, 0)


def _pack_shard(shard: pa.Table, capacity: int) -> pa.Table:
    shard = shard.sort_by("row")
    lengths = shard["length"].to_pylist()
    sequence_ids, offsets = np.empty((2, len(lengths)), np.int64)
    for sequence_id, items in enumerate(
        best_two_fit(lengths, capacity), shard["shard"][0].as_py() << 32
    ):
        offset = 0
        for item in items:
            sequence_ids[item], offsets[item] = sequence_id, offset
            offset += lengths[item]
    return pa.table(
        {"row": shard["row"], "sequence_id": sequence_ids, "offset": offsets}
    )


def _read_tokenizer(tokenizer_file: str | Path) -> str:
    """Read a tokenizer's JSON definition, validating that it is lossless and can be applied word by word."""
    tokenizer_json = Path(tokenizer_file).read_text("utf-8")
    config = json.loads(tokenizer_json)
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_plain_byte_level = {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "use_regex": True,
    }.items() <= pre_tokenizer.items()
    adds_only_tags = all(
        re.fullmatch("<[^ .,]+>", token["content"])
        and not (token["lstrip"] or token["rstrip"])
        for token in config["added_tokens"]
    )
    if config["normalizer"] or not is_plain_byte_level or not adds_only_tags:
        raise ValueError(f"{tokenizer_file} is not a plain byte-level tokenizer")
    return tokenizer_json


class _CachingEncoder:
    """Encoder that caches the token ids of each distinct word and clears the cache when it exceeds its size limit."""

    def __init__(self, tokenizer_json: str) -> None:
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.merge = self.tokenizer.model.tokenize
        self._forget()

    def encode(self, texts: pa.Array) -> pa.Array:
        words = batches.split_words(texts, batches.word_openings)
        ids = self._ids_of(words.distinct)
        if self.known.nbytes + self.known_ids.nbytes > _KNOWN_BYTES:
            self._forget()
        return words.packed_ids(ids)

    def _forget(self) -> None:
        self.known, self.known_ids = pa.array([], pa.string()), pa.array([], _ID_LISTS)

    def _ids_of(self, distinct_words: pa.Array) -> pa.ListArray:
        # Look up the cached words in the batch, not the reverse, to keep the hash table small.
        batch_indices = pc.index_in(self.known, distinct_words)
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[batch_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            batch_indices.is_valid()
        ).to_numpy()
        is_new = cache_indices < 0
        new_words = distinct_words.filter(is_new)
        cache_indices[is_new] = len(self.known) + np.arange(len(new_words))

        encoded = [self.known_ids]
        for word_slice in batches.slice_by_bytes(new_words, 1 << 16):
            encoded.append(
                pa.array(
                    map(self._encode_word, word_slice.to_numpy(zero_copy_only=False)),
                    _ID_LISTS,
                )
            )
        self.known, self.known_ids = pa.concat_arrays(
            [self.known, new_words]
        ), pa.concat_arrays(encoded)
        return self.known_ids.take(cache_indices)

    def _encode_word(self, word: str) -> list[int]:
        """Encode one word. Pre-tokenisation dominates the tokenizer's runtime, so skip it for words of plain letters."""
        if _PLAIN_WORD_PATTERN.fullmatch(word):
            return [
                token.id
                for token in self.merge(
                    codecs.charmap_decode(word.encode(), "strict", _BYTE_SYMBOLS)[0]
                )
            ]
        return self.tokenizer.encode(word, add_special_tokens=False).ids
