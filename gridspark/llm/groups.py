"""Streaming over batches that are sorted by a key, one set of whole groups at a time."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Tables of complete groups with the first row of each (one entry more than groups).

    The last group of a batch waits for the next one, so memory holds one batch and the
    longest group.
    """
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch[key].to_numpy(zero_copy_only=False)
        last = int(np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))[-1])
        if held and held[0][key][0].as_py() != keys[0]:
            yield _joined(held, key)
            held = []
        if last:
            yield _joined([*held, batch.slice(0, last)], key)
            held = []
        held.append(batch.slice(last))
    if held:
        yield _joined(held, key)


def _joined(parts: list[pa.RecordBatch], key: str) -> tuple[pa.RecordBatch, np.ndarray]:
    table = pa.concat_batches(parts) if len(parts) > 1 else parts[0]
    keys = table[key].to_numpy(zero_copy_only=False)
    return table, np.append(np.flatnonzero(np.append(True, keys[1:] != keys[:-1])), len(keys))


def pairs_within(starts: np.ndarray, most: int = 200_000) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs of rows ``(i, j)``, ``i < j``, of the same group, about ``most`` at a time."""
    ends = np.repeat(starts[1:], np.diff(starts))
    partners = ends - np.arange(len(ends)) - 1
    total = np.concatenate(([0], np.cumsum(partners)))
    row = 0
    while row < len(ends):
        stop = max(row + 1, int(np.searchsorted(total, total[row] + most, side="right")) - 1)
        counts = partners[row:stop]
        left = np.repeat(np.arange(row, stop), counts)
        if len(left):
            yield left, left + 1 + np.arange(len(left)) - np.repeat(total[row:stop] - total[row], counts)
        row = stop


class Forest:
    """Disjoint sets over the rows of a group; the smallest row leads its set."""

    def __init__(self) -> None:
        self.parent: dict[int, int] = {}

    def find(self, x: int) -> int:
        parent = self.parent
        root = x
        while (up := parent.get(root, root)) != root:
            root = up
        while parent.get(x, x) != root:
            parent[x], x = root, parent.get(x, x)
        return root

    def join(self, a: int, b: int) -> None:
        a, b = self.find(a), self.find(b)
        if a != b:
            self.parent[max(a, b)] = min(a, b)

    def links(self) -> tuple[list[int], list[int]]:
        """Every row that follows another, with the leader of its set."""
        rows = [x for x, up in self.parent.items() if x != up]
        return rows, [self.find(x) for x in rows]
