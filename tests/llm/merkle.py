"""Pure-Python reference implementation of Merkle tree construction and auditing."""

import hashlib
from collections import defaultdict


def digest(*parts: str) -> str:
    """Return the SHA-256 hex digest of the concatenated strings."""
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row: tuple) -> str:
    """Return the leaf hash of a ``documents`` row."""
    doc_id, text, lang, source, n_chars = row
    values = doc_id, source, lang, n_chars, text
    return digest(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in values
        )
    )


def _levels(nodes: list[str], arity: int) -> list[list[str]]:
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append(
            [
                digest(*levels[-1][i : i + arity])
                for i in range(0, len(levels[-1]), arity)
            ]
        )
    return levels


def _proof_steps(
    levels: list[list[str]], position: int, arity: int
) -> list[tuple[str, str]]:
    steps = []
    for nodes in levels[:-1]:
        group_start = position - position % arity
        steps.append(
            (
                "".join(nodes[group_start:position]),
                "".join(nodes[position + 1 : group_start + arity]),
            )
        )
        position //= arity
    return steps


def expected_audit_rows(
    rows: list[tuple], arity: int, transform=lambda row: row
) -> list[tuple]:
    """Return each row's id, leaf, subroot, root, proof digest, root recomputed after ``transform``, and verified flag."""
    by_source = defaultdict(list)
    for row in sorted(
        rows, key=lambda row: (row[0] is not None, row[0] or 0, leaf_of(row))
    ):
        by_source[row[3]].append(row)
    sources = sorted(
        by_source, key=lambda source: (source is not None, (source or "").encode())
    )
    trees = [
        _levels(list(map(leaf_of, by_source[source])), arity) for source in sources
    ]
    top_tree = _levels([tree[-1][0] for tree in trees], arity)
    result = []
    for tree_index, (source, tree) in enumerate(zip(sources, trees)):
        for position, row in enumerate(by_source[source]):
            steps, computed_hash, root = (
                _proof_steps(tree, position, arity)
                + _proof_steps(top_tree, tree_index, arity),
                leaf_of(transform(row)),
                top_tree[-1][0],
            )
            for left_siblings, right_siblings in steps:
                computed_hash = digest(left_siblings, computed_hash, right_siblings)
            proof_hash = digest(*(part for step in steps for part in step))
            result.append(
                (
                    row[0],
                    leaf_of(row),
                    tree[-1][0],
                    root,
                    proof_hash,
                    computed_hash,
                    computed_hash == root,
                )
            )
    return result
