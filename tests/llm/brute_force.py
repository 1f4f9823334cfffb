"""Brute-force reference implementations of the corpus operators, using all-pairs comparison in plain Python."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from collections.abc import Callable, Sequence
from itertools import combinations, pairwise

import regex
import xxhash


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def spark_xxhash64(text: str | None) -> int:
    """Compute Spark's signed ``xxhash64`` of a string."""
    return (
        42
        if text is None
        else (xxhash.xxh64_intdigest(text.encode(), 42) + 2**63) % 2**64 - 2**63
    )


def sort_distinct_documents(rows: Sequence[tuple]) -> list[tuple]:
    """Deduplicate ``(doc_id, text)`` rows and sort them by id (nulls last), then by text hash."""
    return sorted(
        set(rows), key=lambda row: (row[0] is None, row[0] or 0, spark_xxhash64(row[1]))
    )


def find_connected_components(
    n_nodes: int, has_edge: Callable[[int, int], bool]
) -> list[int]:
    """Return, for each node, the lowest index in its connected component."""
    components = list(range(n_nodes))
    for a, b in combinations(range(n_nodes), 2):
        if components[a] != components[b] and has_edge(a, b):
            low, high = sorted([components[a], components[b]])
            components = [
                low if component == high else component for component in components
            ]
    return components


def jaccard_groups(
    rows: Sequence[tuple], shingle_size: int = 5, percent: int = 80
) -> dict[tuple, tuple]:
    """Map each document to its distinct shingle count and the first document in its near-duplicate group."""
    documents = sort_distinct_documents(rows)
    shingles = []
    for _, text in documents:
        tokens = [word.encode().lower() for word in words(text)]
        shingles.append(
            {
                tuple(tokens[i : i + shingle_size])
                for i in range(max(len(tokens) - shingle_size + 1, 1))
            }
            if tokens
            else set()
        )

    def is_similar(a: int, b: int) -> bool:
        return bool(shingles[a]) and 100 * len(
            shingles[a] & shingles[b]
        ) >= percent * len(shingles[a] | shingles[b])

    components = find_connected_components(len(shingles), is_similar)
    return {
        row: (len(shingles[i]), documents[components[i]])
        for i, row in enumerate(documents)
    }


def edit_distance(a: Sequence, b: Sequence) -> int:
    row = list(range(len(b) + 1))
    for i, left in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, right in enumerate(b):
            row.append(
                min(prev_row[j] + (left != right), prev_row[j + 1] + 1, row[j] + 1)
            )
    return row[-1]


def simhash_blocks(tokens: Sequence[str]) -> list[tuple[int, int]]:
    """Return a line's SimHash blocks as ``(index of first word hash, block)``, taking a majority vote per bit."""
    hashes = sorted(
        {spark_xxhash64(word) & ~7 | min(len(word.encode()) - 1, 7) for word in tokens}
    )
    n_buckets = next(
        12 << shift for shift in range(30) if len(hashes) <= 6 * 12 << shift
    )

    def get_bucket(word_hash: int) -> int:
        return (word_hash >> 32) * n_buckets >> 32

    blocks = []
    for start in (
        i
        for i in range(len(hashes))
        if i == 0 or get_bucket(hashes[i]) != get_bucket(hashes[i - 1])
    ):
        features = []
        for word_hash in (hashes[start:] + hashes[:start])[:15]:
            if sum(feature & 7 for feature in features) >= 18 and get_bucket(
                word_hash
            ) != get_bucket(features[-1]):
                break
            features.append(word_hash)
        bits = [
            2 * sum(feature >> bit & 1 for feature in features) > len(features)
            for bit in range(64)
        ]
        blocks.append(
            (
                start,
                sum(value << bit for bit, value in enumerate(bits)) - (bits[-1] << 64),
            )
        )
    return blocks


def remove_repeated_lines(rows: Sequence[tuple], percent: int = 80) -> list[tuple]:
    """Remove near-duplicate lines and return ``(doc_id, text, n_lines, n_lines_removed)`` for each row."""

    def tokenize(line: str) -> tuple[str, ...]:
        return tuple(regex.findall(r"[\p{L}\p{Nd}\p{M}]+", line.lower()))

    documents = {
        row: [] if row[1] is None else row[1].split("\n")
        for row in sort_distinct_documents(rows)
    }
    distinct_lines = list(
        filter(
            None,
            dict.fromkeys(
                tokenize(line) for lines in documents.values() for line in lines
            ),
        )
    )
    word_counts = list(map(Counter, distinct_lines))

    def is_similar(a: int, b: int) -> bool:
        max_length = max(len(distinct_lines[a]), len(distinct_lines[b]))
        # Prefilter on word overlap: only words common to both lines can remain unedited.
        is_candidate = (
            100 * (word_counts[a] & word_counts[b]).total() >= percent * max_length
        )
        return (
            is_candidate
            and 100 * (max_length - edit_distance(distinct_lines[a], distinct_lines[b]))
            >= percent * max_length
        )

    group_by_line = dict(
        zip(distinct_lines, find_connected_components(len(distinct_lines), is_similar))
    )
    seen_groups = set()
    results = {}
    for (doc_id, text), lines in documents.items():
        retained_lines = []
        for line in lines:
            group_id = group_by_line.get(tokenize(line))
            if group_id is None or group_id not in seen_groups:
                retained_lines.append(line)
            seen_groups.add(group_id)
        results[doc_id, text] = (
            doc_id,
            text and "\n".join(retained_lines),
            len(lines),
            len(lines) - len(retained_lines),
        )
    return [results[row] for row in rows]


def compute_quality_counts(text: str | None) -> tuple[int, ...]:
    """Count words, characters in words, symbols, duplicate lines, and words covered by repeated trigrams."""
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    trigram_counts = Counter(trigrams)
    covered_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(covered_positions),
    )


def sha256(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def nulls_first(value: object) -> tuple:
    return (
        (False,)
        if value is None
        else (True, value.encode() if isinstance(value, str) else value)
    )


def leaf_digest(row: tuple) -> str:
    doc_id, text, lang, source, n_chars = row
    fields = (doc_id, source, lang, n_chars, text)
    return sha256(
        *(
            "-" if field is None else f"{len(str(field).encode())}:{field}"
            for field in fields
        )
    )


def build_merkle_tree(digests: list[str], arity: int) -> tuple[str, list[list[tuple]]]:
    """Return the Merkle root and each leaf's proof: its left and right siblings at every level."""
    if len(digests) == 1:
        return digests[0], [[]]
    groups = [digests[start : start + arity] for start in range(0, len(digests), arity)]
    root, parent_proofs = build_merkle_tree([sha256(*group) for group in groups], arity)
    return root, [
        [(group[:i], group[i + 1 :]), *parent_proof]
        for group, parent_proof in zip(groups, parent_proofs)
        for i in range(len(group))
    ]


def build_merkle_proofs(rows: Sequence[tuple], arity: int = 3) -> list[tuple]:
    """Return ``(row, leaf, subroot, root, proof)`` per ``(doc_id, text, lang, source, n_chars)`` row, in leaf order."""
    rows_by_source: dict[str | None, list] = {}
    for row in sorted(
        rows,
        key=lambda row: (nulls_first(row[3]), nulls_first(row[0]), leaf_digest(row)),
    ):
        rows_by_source.setdefault(row[3], []).append(row)
    subtrees = [
        build_merkle_tree(list(map(leaf_digest, source_rows)), arity)
        for source_rows in rows_by_source.values()
    ]
    root, subroot_proofs = (
        build_merkle_tree([subroot for subroot, _ in subtrees], arity)
        if rows
        else (None, [])
    )
    return [
        (row, leaf_digest(row), subroot, root, proof + subroot_proof)
        for source_rows, (subroot, proofs), subroot_proof in zip(
            rows_by_source.values(), subtrees, subroot_proofs
        )
        for row, proof in zip(source_rows, proofs)
    ]


def compute_root_from_proof(digest: str, proof: list[tuple]) -> str:
    for left, right in proof:
        digest = sha256(*left, digest, *right)
    return digest


def find_turn_violations(rows: Sequence[tuple]) -> list[str | None]:
    """Return the first violation of each ``(role, text)`` row, or ``None`` if it has none."""
    violations = []
    for index, (role, text) in enumerate(rows):
        if not words(text):
            violations.append("blank")
        elif (role, text) in rows[:index]:
            violations.append("duplicate")
        else:
            violations.append(None if words(text)[-1][-1] in ".!?" else "truncated")
    return violations


def find_min_cost_repair(rows: Sequence[tuple]) -> tuple[int, str, list[tuple]]:
    """Return the cost, audit string and repaired rows of the minimum-cost edit script for ``(role, text)`` rows.

    The search keeps the best script for each sequence of role initials that is a prefix of a valid
    conversation, and inserts up to three rows at any position.
    """

    def prune(scripts: list[tuple]) -> list[tuple]:
        best_by_initials = {}
        for script in sorted(scripts, reverse=True):
            best_by_initials["".join(role[:1] or "?" for role, _ in script[2])] = script
        return [
            script
            for initials, script in best_by_initials.items()
            if re.fullmatch("s?(ua)*u?", initials)
        ]

    def add_insertions(scripts: list[tuple]) -> list[tuple]:
        for _ in range(3):
            scripts = extend_scripts(
                scripts,
                [
                    (0, "", []),
                    *((3, "I", [(role, "")]) for role in ("user", "assistant")),
                ],
            )
        return scripts

    def extend_scripts(scripts: list[tuple], edits: list[tuple]) -> list[tuple]:
        return prune(
            [
                tuple(acc + delta for acc, delta in zip(script, edit))
                for script in scripts
                for edit in edits
            ]
        )

    scripts = add_insertions([(0, "", [])])
    for (role, text), violation in zip(rows, find_turn_violations(rows)):
        edits, penalty = [(4, "D", [])], 3 * (violation == "truncated")
        if violation not in ("blank", "duplicate"):
            edits += [
                (penalty, "K", [(role, text)]),
                *(
                    (3 + penalty, "R", [(new_role, text)])
                    for new_role in ("user", "assistant")
                ),
            ]
        scripts = add_insertions(extend_scripts(scripts, edits))
    return min(
        script
        for script in scripts
        if re.fullmatch("(s?(ua)+)?", "".join(role[0] for role, _ in script[2]))
    )


def build_conversation_report(turns: Sequence[tuple]) -> tuple:
    """Build the report for one conversation's ``(turn, role, text)`` rows.

    Returns the counts of missing turn numbers, blank, duplicate and truncated turns, and invalid
    role transitions, followed by the cost, audit string and digest of the repair.
    """
    filled_turns = [
        (turn, *(" " if value is None else value for value in fields))
        for turn, *fields in turns
    ]
    rows = [
        row[1:]
        for row in sorted(filled_turns, key=lambda row: list(map(nulls_first, row)))
    ]
    turn_numbers = {turn for turn, _, _ in turns if turn is not None}
    violations = find_turn_violations(rows)
    cost, audit, repaired = find_min_cost_repair(rows)
    return (
        (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        ),
        *map(violations.count, ("blank", "duplicate", "truncated")),
        sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in pairwise(rows)),
        cost,
        audit,
        sha256("\n".join(f"{role}:{text}" for role, text in repaired)),
    )


def cluster_vectors(rows: Sequence[tuple], min_cosine: float) -> list[tuple]:
    """Cluster ``(vec_id, embedding, label)`` rows by cosine similarity into ``(vec_id, n_links, component_id, kept)``."""

    def l2_normalize(vector: list | None) -> list[float] | None:
        if (
            vector
            and all(value is not None and math.isfinite(value) for value in vector)
            and any(vector)
        ):
            return [value / math.hypot(*vector) for value in vector]
        return None

    def is_similar(a: int, b: int) -> bool:
        x, y = unit_vectors[a], unit_vectors[b]
        is_comparable = (
            x
            and y
            and len(x) == len(y)
            and rows[a][2] is not None
            and rows[a][2] == rows[b][2]
        )
        return bool(is_comparable) and (x == y or math.sumprod(x, y) >= min_cosine)

    rows = sorted(rows, key=lambda row: (row[0] is None, row[0] or 0))
    unit_vectors = [l2_normalize(vector) for _, vector, _ in rows]
    edges = {pair for pair in combinations(range(len(rows)), 2) if is_similar(*pair)}
    degrees = Counter(node for edge in edges for node in edge)
    component_ids = (
        rows[root][0]
        for root in find_connected_components(len(rows), lambda a, b: (a, b) in edges)
    )
    return [
        (row[0], degrees[i], component_id, row[0] == component_id)
        for i, (row, component_id) in enumerate(zip(rows, component_ids))
    ]
