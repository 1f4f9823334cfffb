"""Run a checkpointed, resumable pipeline of stages over a large table."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_xor, xxhash64
from pyspark.sql.types import StructType

from flyleaf.sources.tables import write_texts
from flyleaf.sources.versions import Manifest, VersionedStore

Stage = tuple[str, Callable[[DataFrame], DataFrame]]


def run_stages(source: DataFrame, stages: Sequence[Stage], work_dir: str) -> DataFrame:
    """Apply named stages to a file-backed table, checkpointing each result under ``work_dir``.

    A stage is complete once it is committed to the manifest, and reruns skip completed stages. After
    each commit the stage's input is deleted if this run wrote it, so a run stores at most two of its
    own checkpoints. Raises ``ValueError`` if ``work_dir`` was created from different or modified
    input files, or with different stages.
    """
    store = VersionedStore(source.sparkSession, work_dir, n_kept=1)
    fingerprint = _compute_fingerprint(source)
    manifest = store.latest()
    completed_stages = manifest["finished"] if manifest else []
    stage_names = [name for name, _ in stages]
    if manifest and (
        manifest["origin"] != fingerprint
        or completed_stages != stage_names[: len(completed_stages)]
    ):
        raise ValueError(
            f"{work_dir} holds a run over other input or with other stages"
        )

    for stage_index in range(len(completed_stages), len(stages)):
        _, transform = stages[stage_index]
        result = transform(_read_stage_output(store, manifest) if manifest else source)
        checkpoint_dir = store.new_folder()
        write_texts(result, store.path(checkpoint_dir))
        checkpoint_metadata = {
            "folder": checkpoint_dir,
            "schema": result.schema.jsonValue(),
        }
        manifest = store.commit(
            manifest,
            origin=fingerprint,
            finished=stage_names[: stage_index + 1],
            **checkpoint_metadata,
        )
    return _read_stage_output(store, manifest) if manifest else source


def _read_stage_output(store: VersionedStore, manifest: Manifest) -> DataFrame:
    return store.spark.read.schema(StructType.fromJson(manifest["schema"])).parquet(
        store.path(manifest["folder"])
    )


def _compute_fingerprint(source: DataFrame) -> int | None:
    """Hash the paths, sizes and modification times of a table's files without reading any data columns."""
    file_hashes = source.select(
        xxhash64(
            *(
                f"_metadata.file_{field}"
                for field in ("path", "size", "modification_time")
            )
        )
    )
    return file_hashes.toDF("file").distinct().agg(bit_xor("file")).first()[0]
