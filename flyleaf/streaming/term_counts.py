"""Incrementally update the term distributions from a stream of labelled passages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col
from pyspark.sql.streaming import StreamingQuery

from flyleaf.functions.text import terms
from flyleaf.operators.scaling import repartition_if_small
from flyleaf.operators.splits import get_labelled_passages
from flyleaf.settings import LABELS, MODEL, ModelSettings
from flyleaf.sources.folders import StoragePath
from flyleaf.sources.tables import PASSAGES
from flyleaf.sources.versions import VersionedStore
from flyleaf.streaming import batches

_SCHEMA = "label int, term string, cnt bigint, n_passages bigint"


def _sum_term_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("label", "term").agg(
        *(F.sum(name).alias(name) for name in ("cnt", "n_passages"))
    )


class TermCountStream:
    """Maintain term counts per class.

    Each batch appends only its own counts, so its cost does not depend on the vocabulary size.
    The parts are summed on read, and compacted into one once there are ``max_parts``.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        settings: ModelSettings = MODEL,
        max_parts: int = 32,
    ) -> None:
        self._root = StoragePath(spark, root)
        self._versions = VersionedStore(
            spark, self._root / "counts", batches.MAX_RETAINED_VERSIONS
        )
        self._rejected = batches.BatchTable(self._root / "rejected", PASSAGES.schema)
        self._settings = settings
        self._max_parts = max_parts

    def _read_parts(self, parts: list[str]) -> DataFrame:
        return self._root.spark.read.schema(_SCHEMA).parquet(
            *map(self._versions.path, parts)
        )

    def _count(self, passages: DataFrame) -> DataFrame:
        """Explode each passage into one row per token for ``cnt`` and one per distinct term for ``n_passages``."""
        tokens = terms(col("text"), self._settings.min_length)
        stack_expr = "stack(2, 1L, 0L, tokens, 0L, 1L, array_distinct(tokens)) AS (cnt, n_passages, terms)"
        return (
            get_labelled_passages(repartition_if_small(passages, "passage_id"))
            .select("label", tokens.alias("tokens"))
            .selectExpr("label", stack_expr)
            .selectExpr("label", "explode(terms) AS term", "cnt", "n_passages")
        )

    def apply(self, passages: DataFrame, batch_id: int) -> None:
        """Add the term counts of one micro-batch, unless it was already committed."""
        manifest = self._versions.latest()
        if manifest and manifest["batch_id"] >= batch_id:
            return
        self._rejected.add(passages.filter(f"label NOT IN {LABELS}"), batch_id)

        counts = self._count(passages)
        parts = manifest["parts"] if manifest else []
        if len(parts) >= self._max_parts:
            counts = counts.unionByName(self._read_parts(parts))
            parts = []
        new_part = self._versions.new_folder()
        _sum_term_counts(counts).write.parquet(self._versions.path(new_part))
        self._versions.commit(manifest, parts=[*parts, new_part], batch_id=batch_id)

    def start(
        self, passages: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the streaming query. Without a ``trigger_interval``, it processes the available data and stops."""
        return batches.start(passages, self._root, self.apply, trigger_interval)

    def read(self) -> DataFrame:
        """Return ``(label, term, cnt, n_passages, prob)`` as of the last committed batch."""
        manifest = self._versions.latest()
        partial_counts = self._read_parts(manifest["parts"] if manifest else [])
        label_totals = broadcast(
            partial_counts.groupBy("label").agg(F.sum("cnt").alias("total"))
        )
        return (
            _sum_term_counts(partial_counts)
            .join(label_totals, "label")
            .selectExpr(*partial_counts.columns, "cnt / total AS prob")
        )

    def rejected(self) -> DataFrame:
        """Return the passages whose label is neither null nor a valid class."""
        return self._rejected.read()
