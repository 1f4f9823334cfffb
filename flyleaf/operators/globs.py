"""Match paths against a table of globs without a cross join.

Each glob is indexed by its slash count and the literal directory prefix before its first
wildcard. Wildcards never match a slash, so a path can only match globs with the same slash count
and prefix. Candidates are looked up with one equi-join per distinct prefix depth.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    collect_set,
    concat,
    expr,
    ifnull,
    rlike,
    size,
    struct,
)

from flyleaf.functions.patterns import glob_to_regex
from flyleaf.operators.scaling import (
    broadcast_bytes,
    filter_without_pushdown,
    lookup_join,
    materialize,
)

# Longer literal prefixes are truncated to this depth, which bounds the number of joins.
_MAX_KEY_DEPTH = 8


def _build_join_key(col_name: str, depth: str | int) -> Column:
    return expr(
        f"concat_ws(' ', regexp_count({col_name}, '/'), {depth}, substring_index({col_name}, '/', {depth}))"
    )


@dataclass(frozen=True)
class GlobIndex:
    """A materialized ``table`` of globs grouped by join key, with its key ``depths`` and measured size in bytes."""

    table: DataFrame
    depths: tuple[int, ...]
    n_bytes: int

    @classmethod
    def build(cls, df: DataFrame, glob_col: str, value: Column) -> GlobIndex:
        """Index each row's ``value`` by the glob in ``glob_col``. A glob with no wildcard uses its full path as the prefix."""
        depth = expr(
            f"least(regexp_count(regexp_extract({glob_col} || '/', '^[^*?]*', 0), '/'), {_MAX_KEY_DEPTH})"
        )
        entry = struct(
            glob_to_regex(col(glob_col)).alias("regex"), value.alias("value")
        )
        by_key = df.withColumn("depth", depth).groupBy(
            "depth", _build_join_key(glob_col, "depth").alias("_key")
        )
        table = materialize(by_key.agg(collect_list(entry).alias("_globs")))
        return cls(
            table.drop("depth"),
            tuple(table.agg(collect_set("depth")).first()[0]),
            broadcast_bytes(table),
        )

    def with_candidates(self, files: DataFrame) -> DataFrame:
        """Add ``candidates``: the globs that share a join key with each row's ``path``."""
        files = files.withColumn(
            "candidates", array().cast(self.table.schema["_globs"].dataType)
        )
        for depth in self.depths:
            joined = lookup_join(
                files.withColumn("_key", _build_join_key("path", depth)),
                self.table,
                ["_key"],
                "path",
                self.n_bytes,
            )
            merged_candidates = concat("candidates", ifnull("_globs", array()))
            files = joined.withColumn("candidates", merged_candidates).drop(
                "_key", "_globs"
            )
        return files

    def matching(self, files: DataFrame) -> DataFrame:
        """Return each row whose full ``path`` matches a glob once, with all matching globs' values in ``matches``."""
        matches = F.filter("candidates", lambda glob: rlike("path", glob["regex"]))[
            "value"
        ]
        with_matches = (
            self.with_candidates(files)
            .withColumn("matches", matches)
            .drop("candidates")
        )
        return filter_without_pushdown(with_matches, size("matches") > 0)
