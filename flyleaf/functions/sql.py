"""Helpers for Spark SQL expressions.

Expressions that are repeated per class or per marker are built as SQL strings. A string reaches the
JVM in one Py4J call, whereas a ``Column`` takes several calls per expression node.
"""

from __future__ import annotations

from collections.abc import Iterable

from flyleaf.settings import LABELS


def quote_literal(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


def greatest(values: Iterable[str]) -> str:
    """Return SQL for the greatest non-null of one or more values."""
    first, *others = values
    return f"greatest({', '.join([first, *others])})" if others else first


def column_for_label(label: str, prefix: str) -> str:
    """Return SQL that selects ``<prefix>_0``, ``<prefix>_1`` or ``<prefix>_2`` based on the row's label."""
    return f"CASE {label} {' '.join(f'WHEN {c} THEN {prefix}_{c}' for c in LABELS)} END"
