"""Tests for token chunking, best-two-fit bin packing and sequence assembly."""

import random
import tracemalloc
from collections import defaultdict
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, count, expr, lit
from tokenizers import Tokenizer

from flyleaf.llm import batches, packing
from flyleaf.llm.queries import tokenizer_file
from tests.comparing import assert_rows_equal, table_to_rows
from tests.llm import made_up


def pack_lengths(lengths, capacity):
    return [
        [lengths[item] for item in items]
        for items in packing.best_two_fit(lengths, capacity)
    ]


def reference_best_two_fit(lengths, capacity):
    remaining, bins = sorted(lengths, reverse=True), []
    while remaining:
        current_bin = []
        for length in list(remaining):
            if sum(current_bin) + length <= capacity:
                current_bin.append(length)
                remaining.remove(length)
        swap_candidates = [
            pair
            for pair in combinations(remaining, 2)
            if current_bin[-1] < sum(pair) <= capacity - sum(current_bin[:-1])
        ]
        if len(current_bin) > 1 and swap_candidates:
            pair = max(swap_candidates, key=lambda pair: (sum(pair), pair[1]))
            for length in pair:
                remaining.remove(length)
            remaining = sorted([*remaining, current_bin.pop()], reverse=True)
            current_bin += pair
        bins.append(current_bin)
    return bins


def test_pair_swap_uses_fewer_bins_than_greedy_packing():
    assert pack_lengths([4, 4, 3, 3, 3, 3], 10) == [[4, 3, 3], [4, 3, 3]]


def test_best_two_fit_matches_brute_force():
    rng = random.Random(3)
    for _ in range(300):
        capacity = rng.randint(1, 60)
        lengths = [rng.randint(1, capacity) for _ in range(rng.randrange(40))]
        assert pack_lengths(lengths, capacity) == reference_best_two_fit(
            lengths, capacity
        )


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_null_or_out_of_range_length(length):
    with pytest.raises(ValueError, match="not from 1 to 10"):
        pack_lengths([3, length], 10)


def test_chunks_match_reference_tokenizer_and_only_first_chunk_is_partial(spark):
    rng = random.Random(4)
    tokenizer_path = tokenizer_file("byte_bpe_50k.json")
    edge_case_texts = [
        "".join(rng.choices(" \n\u00a0\u2003'sa1.é’", k=30)) for _ in range(300)
    ]
    rows = [
        *made_up.odd_texts(),
        *enumerate([" a" * n for n in (62, 63, 64, 127, 128)] + edge_case_texts, 100),
    ]
    tokenizer = Tokenizer.from_file(str(tokenizer_path))
    expected = []
    for doc_id, text in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        bounds = [0, *range(len(token_ids) % 64 or 64, len(token_ids) + 1, 64)]
        for chunk_index, (start, stop) in enumerate(zip(bounds, bounds[1:])):
            expected.append(
                (
                    doc_id,
                    chunk_index,
                    start,
                    stop - start,
                    token_ids[start:stop].tobytes(),
                )
            )
    assert_rows_equal(
        packing.tokenise_and_chunk(
            made_up.corpus(spark, rows), tokenizer_path, capacity=64
        ),
        expected,
    )


def test_encoding_many_texts_has_bounded_peak_memory():
    encoder = packing._CachingEncoder(
        packing._read_tokenizer(tokenizer_file("byte_bpe_50k.json"))
    )
    texts = pa.array(["the cat sat on a mat, " * 200] * 5000)
    tracemalloc.start()
    try:
        n_texts = sum(
            len(encoder.encode(batch))
            for batch in batches.slice_by_bytes(texts, packing._BATCH_BYTES)
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert n_texts == len(texts) and peak_bytes < 16 << 20


@pytest.mark.parametrize("space", [0, 3000, 1 << 20])
def test_token_ids_do_not_depend_on_cache_size(monkeypatch, space):
    monkeypatch.setattr(packing, "_KNOWN_BYTES", space)
    rng = random.Random(6)
    tokenizer_path = tokenizer_file("byte_bpe_50k.json")
    encoder = packing._CachingEncoder(packing._read_tokenizer(tokenizer_path))
    tokenizer = Tokenizer.from_file(str(tokenizer_path))
    for _ in range(60):
        texts = [
            "".join(rng.choices("  abcé.1", k=rng.choice([0, 80]))) for _ in range(2)
        ]
        expected = [
            np.array(
                tokenizer.encode(text, add_special_tokens=False).ids, "<u4"
            ).tobytes()
            for text in texts
        ]
        assert encoder.encode(pa.array(texts)).to_pylist() == expected
        assert encoder.known.nbytes + encoder.known_ids.nbytes <= max(space, 8)


def test_udf_upstream_of_pack_receives_small_arrow_batches(spark):
    def get_batch_bytes(texts: pa.Array) -> pa.Array:
        return pa.array([texts.nbytes] * len(texts))

    batch_bytes = arrow_udf(get_batch_bytes, "long")(
        expr("repeat(string(id % 10), 4000)")
    )
    packed_df = packing.pack(
        spark.range(0, 5000, 1, 1).select(
            batch_bytes.alias("seen"), lit(1).alias("length")
        )
    )
    n_rows, max_batch_bytes = packed_df.agg(count("*"), F.max("seen")).first()
    assert n_rows == 5000 and max_batch_bytes < 4 << 20


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        packing.tokenise_and_chunk(
            made_up.corpus(spark, []), tokenizer_file("word_bpe_49k.json")
        )


def test_sharded_packing_yields_contiguous_nearly_full_sequences_with_identical_doc_ids(
    spark,
):
    rng = random.Random(5)
    rows = [(7, rng.randint(1, 70)) for _ in range(3000)]
    packed_df = packing.pack(
        made_up.corpus(spark, rows, "doc_id bigint, length bigint"),
        100,
        shard_size=1000,
    )
    sequences = defaultdict(list)
    for sequence_id, *span in sorted(
        made_up.check_extra_columns_and_collect(
            packed_df, "sequence_id", "offset", "length"
        )
    ):
        sequences[sequence_id].append(span)

    assert sorted(
        length for spans in sequences.values() for _, length in spans
    ) == sorted(row[1] for row in rows)
    for spans in sequences.values():
        *offsets, total = accumulate((length for _, length in spans), initial=0)
        assert offsets == [offset for offset, _ in spans] and total <= 100
    assert len({sequence_id >> 32 for sequence_id in sequences}) == 3
    assert len(sequences) <= 1.01 * sum(row[1] for row in rows) / 100


def test_sequences_are_assembled_in_offset_order(spark):
    chunks = [(0, 1, 8, b"bbbb"), (0, 0, 9, b"aaaa"), (1, 0, None, b"cccc")]
    packed_df = spark.createDataFrame(
        chunks, "sequence_id long, offset long, doc_id long, ids binary"
    )
    assert sorted(table_to_rows(packing.assemble_sequences(packed_df))) == [
        (0, [9, 8], b"aaaabbbb"),
        (1, [None], b"cccc"),
    ]
