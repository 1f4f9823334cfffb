"""Count tokens for a SentencePiece BPE model without materialising the tokens."""

from __future__ import annotations

from heapq import heapify, heappop, heappush
from operator import add
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, octet_length
from sentencepiece import SentencePieceProcessor

from flyleaf.llm.batches import SPACE, map_texts, split_words
from flyleaf.llm.documents import text_or_empty

_ESCAPED_SPACE = "▁"

# BPE merges run once per distinct word in a batch, and larger batches have fewer distinct words per byte.
_BATCH_BYTES = 48 << 20


def count_tokens(
    docs: DataFrame, model_file: str | Path, limit: int = 4096
) -> DataFrame:
    """Add ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens).

    ``model_file`` is a SentencePiece BPE model with byte fallback; it is read only on the driver.
    Counts match SentencePiece's without BOS and EOS tokens, so a literal ``<s>`` is treated as
    ordinary text. Null and empty texts have 0 tokens, and a word of n characters takes O(n log n)
    time. Rows are processed independently, in a single pass with no shuffle.
    """
    model = docs.sparkSession.sparkContext.broadcast(Path(model_file).read_bytes())
    n_tokens = map_texts(
        lambda: MergeCounter(model.value).count_texts, "long", _BATCH_BYTES
    )
    counts_df = docs.withColumns(
        {"n_bytes": octet_length(text_or_empty()).cast("long"), "n_tokens": n_tokens}
    )
    return counts_df.withColumn("over_limit", col("n_tokens") > limit)


class MergeCounter:
    """Counts tokens as the number of initial symbols minus the number of BPE merges.

    SentencePiece is used only to load the model and normalise text.
    """

    def __init__(self, model: bytes) -> None:
        self.model = processor = SentencePieceProcessor(model_proto=model)
        ids = list(range(processor.get_piece_size()))
        reserved_mask = map(
            any,
            zip(
                processor.is_byte(ids),
                processor.is_control(ids),
                processor.is_unknown(ids),
            ),
        )
        self.ranks = {
            piece.replace(_ESCAPED_SPACE, " "): -score
            for piece, score, is_reserved in zip(
                processor.id_to_piece(ids), processor.get_score(ids), reserved_mask
            )
            if not is_reserved
        }
        if not any(processor.is_byte(ids)) or any(
            " " in piece.lstrip(" ") for piece in self.ranks
        ):
            raise ValueError(
                "the model must fall back to bytes and have no piece that spans two words"
            )
        self.alphabet = frozenset(piece for piece in self.ranks if len(piece) == 1)

    def count_texts(self, texts: pa.Array) -> pa.Array:
        """Count the tokens of each distinct word in the batch once, then sum the counts per text."""
        normalised = (
            self.model.normalize(text.as_py()).replace(_ESCAPED_SPACE, " ")
            for text in texts
        )
        words = split_words(pa.array(normalised, pa.string()), _find_space_run_starts)
        counts = np.fromiter(
            map(self.count_word, words.distinct.to_numpy(zero_copy_only=False)),
            np.int32,
        )
        return pa.array(words.sum(counts))

    def count_word(self, word: str) -> int:
        """Count a word's tokens by repeatedly merging the lowest-ranked adjacent pair, leftmost on ties.

        Symbols are identified by their start position and form a doubly linked list through ``next_pos``
        and ``prev_pos``. A heap entry is stale once its two symbols no longer span ``left`` to ``end``.
        """
        size, get_rank = len(word), self.ranks.get
        pair_ranks = enumerate(map(get_rank, map(add, word, word[1:])))
        heap = [(rank, left, left + 2) for left, rank in pair_ranks if rank is not None]
        heapify(heap)
        next_pos = list(range(1, size + 2))
        prev_pos = list(range(-1, size))
        n_merges = 0
        while heap:
            _, left, end = heappop(heap)
            right = next_pos[left]
            if next_pos[right] != end:
                continue
            n_merges += 1
            next_pos[left], prev_pos[end], next_pos[right] = end, left, size
            if left and (rank := get_rank(word[prev_pos[left] : end])) is not None:
                heappush(heap, (rank, prev_pos[left], end))
            if (
                end < size
                and (rank := get_rank(word[left : next_pos[end]])) is not None
            ):
                heappush(heap, (rank, left, next_pos[end]))
        return self._n_initial_symbols(word) - n_merges

    def _n_initial_symbols(self, word: str) -> int:
        """Count symbols before merging. Out-of-vocabulary characters are one symbol per byte and never merge."""
        if self.alphabet.issuperset(word):
            return len(word)
        return sum(
            1 if character in self.alphabet else len(character.encode())
            for character in word
        )


def _find_space_run_starts(data: np.ndarray) -> np.ndarray:
    is_run_start = data == SPACE
    is_run_start[1:] &= data[:-1] != SPACE
    return is_run_start
