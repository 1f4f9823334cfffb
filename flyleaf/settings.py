"""Class labels, archive configuration and model settings."""

from __future__ import annotations

from dataclasses import dataclass

HEADER, BODY, FOOTER = LABELS = (0, 1, 2)

# Display names of the three classes in metric reports.
CLASS_NAMES = ("header", "novel", "footer")

# Tokens per block for evaluation, block size sweeps and whole-book scoring, respectively.
BLOCK_SIZE = 3
SWEEP_BLOCK_SIZES = (3, 5, 10, 15, 20, 25)
SPAN_BLOCK_SIZE = 15

WORDS_PER_PAGE = 300
CHUNKS_PER_BOOK = 245
HISTOGRAM_BINS = 500


def require_positive(name: str, value: int) -> None:
    """Raise ``ValueError`` unless ``value`` is a positive integer."""
    if not isinstance(value, int) or value < 1:
        raise ValueError(f"{name} must be a positive integer, not {value!r}")


@dataclass(frozen=True)
class LengthBand:
    """An inclusive range of book lengths in words. ``high=None`` means no upper bound."""

    low: int = 0
    high: int | None = None


CLASSIFY_BAND = LengthBand(17_500, 300_000)
COMPARE_BAND = LengthBand(35_000, 150_000)
PAGE_COUNT_BAND = LengthBand(30_000, 150_000)

# Overlapping length ranges for the histograms in a length profile.
HISTOGRAM_BANDS = {
    "all": LengthBand(),
    "over_500": LengthBand(501),
    "to_25000": LengthBand(0, 25_000),
    "to_20000": LengthBand(0, 20_000),
    "over_150000_to_1000000": LengthBand(150_001, 1_000_000),
}

# Placeholder for the archive name in a marker.
NAME_PLACEHOLDER = "<name>"

# Phrases that mark the end of a header, in priority order.
HEADER_PHRASES = (
    "online distributed proofreading team",
    "distributed proofreaders",
    "produced by",
    NAME_PLACEHOLDER,
    "ebook",
    "etext",
    "text file",
)


@dataclass(frozen=True)
class Archive:
    """Naming and markup conventions for the books in an archive.

    ``name`` is the lowercase archive name as it appears in the books. A header marker must start
    within the first ``header_window`` characters, and a footer marker must be followed by at most
    ``footer_window`` characters. The notice that names a ``.txt`` file can start a footer up to
    ``notice_window`` characters from the end. Only books within ``band`` are split into sections.
    """

    name: str = "project quillmere"
    path_prefix: str = "hdfs://archive.example:8020/corpus/"
    header_phrases: tuple[str, ...] = HEADER_PHRASES
    header_window: int = 40_000
    footer_window: int = 20_000
    notice_window: int = 25_000
    band: LengthBand = CLASSIFY_BAND


@dataclass(frozen=True)
class Holdout:
    """A deterministic train/test split that holds out approximately ``fraction`` of the books."""

    seed: int = 123
    fraction: float = 0.3

    def __post_init__(self) -> None:
        if not 0 <= self.fraction <= 1:
            raise ValueError(
                f"fraction must lie between 0 and 1, not {self.fraction!r}"
            )


@dataclass(frozen=True)
class ModelSettings:
    """Minimum token length, probability floor for unseen terms, and holdout configuration."""

    min_length: int = 5
    floor: float = 1e-8
    holdout: Holdout = Holdout()

    def __post_init__(self) -> None:
        require_positive("min_length", self.min_length)
        if not 0 < self.floor <= 1:
            raise ValueError(f"floor must be a probability above 0, not {self.floor!r}")


DEFAULT_ARCHIVE = Archive()
MODEL = ModelSettings()
