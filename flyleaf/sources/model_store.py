"""Model persistence: term counts stored as a Parquet table, along with their training settings."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import asdict, dataclass
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession

from flyleaf.operators.training import TermCounts
from flyleaf.settings import LABELS, Archive, Holdout, LengthBand, ModelSettings
from flyleaf.sources.folders import StoragePath
from flyleaf.sources.versions import Manifest, VersionedStore

_SCHEMA = ", ".join(["term string", *(f"cnt_{label} bigint" for label in LABELS)])

# Manifest keys that describe a single model.
_MODEL_MANIFEST_KEYS = (
    "counts",
    "totals",
    "n_terms",
    "term_bytes",
    "settings",
    "archive",
    "corpus_version",
)


@dataclass(frozen=True)
class SavedModel:
    """A model loaded from the store. ``corpus_version`` is set if it was trained on a stored corpus."""

    counts: TermCounts
    settings: ModelSettings
    archive: Archive
    corpus_version: int | None
    entries: Manifest


class EvaluatedModel(NamedTuple):
    """A model and its JSON-serializable evaluation result."""

    model: SavedModel
    result: Any


class ModelStore:
    """A versioned model store with one active model. Saving never modifies earlier versions."""

    def __init__(self, spark: SparkSession, root: str | StoragePath) -> None:
        self._versions = VersionedStore(spark, root)

    def _read_counts(self, folder: str) -> DataFrame:
        return self._versions.spark.read.schema(_SCHEMA).parquet(
            self._versions.path(folder)
        )

    def _write_counts(self, counts: DataFrame, folder: str) -> DataFrame:
        counts.write.parquet(self._versions.path(folder))
        return self._read_counts(folder)

    def _open(self, manifest: Manifest) -> SavedModel:
        settings = {
            **manifest["settings"],
            "holdout": Holdout(**manifest["settings"]["holdout"]),
        }
        archive = {
            name: tuple(value) if isinstance(value, list) else value
            for name, value in manifest["archive"].items()
        }
        archive["band"] = LengthBand(**archive["band"])
        counts = TermCounts(
            self._read_counts(manifest["counts"]),
            tuple(manifest["totals"]),
            manifest["n_terms"],
            manifest["term_bytes"],
        )
        entries = {name: manifest[name] for name in _MODEL_MANIFEST_KEYS}
        return SavedModel(
            counts,
            ModelSettings(**settings),
            Archive(**archive),
            manifest["corpus_version"],
            entries,
        )

    def exists(self) -> bool:
        return self._versions.latest() is not None

    def load(self) -> SavedModel:
        """Load the active model: the latest one committed by ``save`` or promoted by ``record_trial``."""
        return self._open(self._versions.require_latest())

    def add_candidate(
        self,
        counts: DataFrame,
        settings: ModelSettings,
        archive: Archive,
        corpus_version: int | None = None,
    ) -> SavedModel:
        """Write counts ``(term, cnt_0, cnt_1, cnt_2)`` and load them as a model without promoting it."""
        folder = self._versions.new_folder()
        term_counts = TermCounts.measure(
            counts, lambda df: self._write_counts(df, folder)
        )
        stats = term_counts.totals, term_counts.n_terms, term_counts.term_bytes
        manifest_values = (
            folder,
            *stats,
            asdict(settings),
            asdict(archive),
            corpus_version,
        )
        return self._open(dict(zip(_MODEL_MANIFEST_KEYS, manifest_values, strict=True)))

    def save(
        self,
        counts: DataFrame,
        settings: ModelSettings,
        archive: Archive,
        corpus_version: int | None = None,
    ) -> SavedModel:
        """Write a model with ``add_candidate`` and promote it without evaluation."""
        previous = self._versions.latest()
        model = self.add_candidate(counts, settings, archive, corpus_version)
        self._versions.commit(previous, **model.entries)
        return model

    def record_trial(
        self, candidates: Mapping[str, EvaluatedModel], promoted_name: str
    ) -> None:
        """Record each candidate's settings and result, and promote ``promoted_name``, in a single commit."""
        trial = {
            name: {**model.entries, "result": result}
            for name, (model, result) in candidates.items()
        }
        self._versions.commit(
            self._versions.latest(),
            **candidates[promoted_name].model.entries,
            trial=trial,
        )

    def last_trial(self) -> dict[str, EvaluatedModel]:
        """Return the models from the latest trial, including rejected ones, or an empty dict if none has run."""
        trial = self._versions.require_latest().get("trial", {})
        return {
            name: EvaluatedModel(self._open(entries), entries["result"])
            for name, entries in trial.items()
        }
