"""Document keys and deterministic hashing for train/test splits, folds and sampling."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql.functions import concat, conv, lit, md5, replace, substring

from flyleaf.functions.text import lower_case
from flyleaf.settings import DEFAULT_ARCHIVE, MODEL, Holdout

_HASH_HEX_DIGITS = 8


def doc_key(path: Column, prefix: str = DEFAULT_ARCHIVE.path_prefix) -> Column:
    """Build a book's key by lower-casing its path and removing the archive prefix and every ``.txt``."""
    return replace(replace(lower_case(path), lit(prefix.lower())), lit(".txt"))


def seeded_hash(key: Column, seed: int, nth: int = 0) -> Column:
    """Return the ``nth`` of four independent 32-bit hashes taken from the MD5 of ``seed:key``.

    The hash depends only on the seed and key, so it is stable across repartitioning, task retries
    and the addition of other books.
    """
    digest = md5(concat(lit(f"{seed}:"), key.cast("string")))
    return conv(
        substring(digest, nth * _HASH_HEX_DIGITS + 1, _HASH_HEX_DIGITS), 16, 10
    ).cast("long")


def is_held_out(key: Column, holdout: Holdout = MODEL.holdout) -> Column:
    """Return whether the key belongs to the test set."""
    return seeded_hash(key, holdout.seed) < math.ceil(
        holdout.fraction * 16**_HASH_HEX_DIGITS
    )


def assign_fold(key: Column, n_folds: int, seed: int = MODEL.holdout.seed) -> Column:
    """Return the key's zero-based cross-validation fold."""
    return (seeded_hash(key, seed) % n_folds).cast("int")
