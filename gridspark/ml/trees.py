"""Regression trees over binned rows, for several samples of the same rows at a time.

These are the steps that a task takes on its share of the rows. Sums over rows go through a
``merge`` function first, which adds up the shares of all tasks, so every task finds the same
splits. A sample is an array of row weights, and its nodes are one more key of the histograms:
the folds of a cross-validation grow side by side in the same pass.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

BINS = 64
#: Adds up the tasks' shares of an array; None where one task has all rows.
Merge = Callable[[np.ndarray], np.ndarray] | None
#: Rows whose histogram cells are numbered at a time.
SLICE = 4096
#: Histogram cells that are scanned for splits at a time.
SCANNED = 1 << 14
#: Room for rounding where a bound on gains rules out a node.
ROUNDING = 1 + 1e-9


@dataclass(frozen=True)
class Growth:
    """Limits and penalties of a tree; ``leaves`` bounds best-first growth."""
    leaves: int = 1 << 30
    depth: int = 64
    min_rows: int = 1
    min_weight: float = 0.0
    min_gain: float = 0.0
    l1: float = 0.0
    l2: float = 0.0


@dataclass
class Tree:
    """Nodes by number: the roots of the samples first. ``feature`` is -1 at leaves; rows whose bin
    is at most ``cut`` go to ``left``, others to the node after it."""
    feature: np.ndarray
    cut: np.ndarray
    left: np.ndarray
    value: np.ndarray
    gain: np.ndarray


def score(total: np.ndarray, weight: np.ndarray, g: Growth) -> np.ndarray:
    """The loss that a leaf with these sums saves."""
    return _score(np.array(total), np.array(weight), g)


def _score(total: np.ndarray, weight: np.ndarray, g: Growth) -> np.ndarray:
    """:func:`score` in the memory of its arguments."""
    if g.l1:
        np.abs(total, out=total)
        total -= g.l1
        np.maximum(total, 0, out=total)
    total *= total
    weight += g.l2 or 1e-12
    total /= weight
    return total


def best_splits(sums: np.ndarray, held: np.ndarray, g: Growth) -> tuple[np.ndarray, ...]:
    """Gain, feature, cut and left-side sums of the best split of each node in ``held``.

    ``sums`` is (gradient, rows, weight) by node, feature and bin; few nodes are scanned at a time,
    in the same memory, so that their sums stay in the processor's cache.
    """
    step = min(max(1, SCANNED // sums[0, 0].size), max(len(held), 1))
    room = np.empty((3, len(sums), step, *sums.shape[2:]))
    found = [_scan(sums[:, held[i:i + step]], g, room[:, :, :len(held) - i]) for i in range(0, max(len(held), 1), step)]
    return tuple(np.concatenate(part, axis=-1) for part in zip(*found))


def _scan(sums: np.ndarray, g: Growth, room: np.ndarray) -> tuple[np.ndarray, ...]:
    left, right, spare = room
    np.cumsum(sums, axis=3, out=left)
    total = left[:, :, :1, -1:].copy()
    np.subtract(total, left, out=right)
    # Nothing is right of the last bin, so the least number of rows rules it out.
    np.minimum(left[1], right[1], out=spare[0])
    barred = spare[0] < max(g.min_rows, 1)
    if g.min_weight > max(g.min_rows, 1) or g.min_weight and len(sums) > 2:
        np.minimum(left[-1], right[-1], out=spare[0])
        barred |= spare[0] < g.min_weight
    np.copyto(spare[0], left[0])
    np.copyto(spare[-1], left[-1])
    gain = _score(spare[0], spare[-1], g)
    gain += _score(right[0], right[-1], g)
    np.copyto(gain, -np.inf, where=barred)
    nodes = np.arange(sums.shape[1])
    best = gain.reshape(len(nodes), -1).argmax(axis=1)
    feature, cut = np.divmod(best, BINS)
    return (gain[nodes, feature, cut] - score(total[0, :, 0, 0], total[-1, :, 0, 0], g), feature, cut,
            left[:, nodes, feature, cut])


def grow(bins: np.ndarray, gradient: np.ndarray, weight: np.ndarray, g: Growth, merge: Merge) -> tuple[Tree, np.ndarray]:
    """One tree for each sample, and the leaf of every (sample, row).

    ``bins`` is (row, feature); ``gradient`` and ``weight`` are (sample, row). Rows of weight 0
    take no part but get a leaf. Trees grow level by level; where a sample's leaves are limited,
    those splits are made that best-first growth reaches, which the gains alone decide.
    """
    samples, rows = weight.shape
    width = bins.shape[1]
    offsets = np.arange(width) * BINS
    of_sample, row = np.nonzero(weight)
    at = of_sample * rows + row
    pull, mass = gradient[of_sample, row], weight[of_sample, row]
    squares = pull * pull / mass
    plain = merge is None and bool((mass == 1).all())
    node = np.repeat(np.arange(samples), rows)

    def add_up(slot: np.ndarray, sums: np.ndarray) -> None:
        """Histograms of the nodes that ``slot`` numbers; it is -1 for the others."""
        mine = slot[node[at]]
        used = np.flatnonzero(mine >= 0)
        used = used[np.argsort(mine[used], kind="stable")]
        ends = np.append(0, np.cumsum(np.bincount(mine[used], minlength=sums.shape[1])))
        first = 0
        while first < sums.shape[1]:
            # Some small nodes or one large node at a time.
            last = max(first + 1, min(first + max(1, SCANNED // (width * BINS)), int(np.searchsorted(ends, ends[first] + SLICE, "right")) - 1))
            size = (last - first) * width * BINS
            for start in range(ends[first], max(ends[last], ends[first] + 1), SLICE):
                now = used[start:min(start + SLICE, ends[last])]
                cell = (bins[row[now]] + (offsets + ((mine[now] - first) * (width * BINS))[:, None])).ravel()
                found = [np.bincount(cell, np.repeat(pull[now], width), size), np.bincount(cell, minlength=size)]
                if not plain:
                    found.append(np.bincount(cell, np.repeat(mass[now], width), size))
                for total, part in zip(sums, found):
                    part = part.reshape(-1, width, BINS)
                    if start == ends[first]:
                        total[first:last] = part
                    else:
                        total[first:last] += part
            first = last
        if merge is not None:
            sums[:] = merge(sums)

    feature, cut, left = ([np.full(samples, fill)] for fill in (-1, 0, 0))
    gains, reach = [np.zeros(samples)], np.full(samples, np.inf)
    open_nodes = np.arange(samples)
    sums, held = np.empty((2 if plain else 3, samples, width, BINS)), open_nodes
    add_up(open_nodes, sums)
    totals = sums[:, :, 0].sum(axis=2)
    all_totals, roots, count = [totals], np.arange(samples), samples
    made: list[np.ndarray] = []
    for level in range(g.depth):
        gain, chosen, place, left_sums = best_splits(sums, held, g)
        reach = np.minimum(reach, gain)
        good = gain > max(g.min_gain, 1e-12)
        made.append(np.stack([roots[open_nodes[good]], reach[good]]))
        least = np.full(samples, max(g.min_gain, 1e-12))
        if g.leaves < count:
            reached = _least_reach(np.concatenate(made, axis=1), samples, g.leaves - 1)
            good &= reach >= reached[roots[open_nodes]]
            least = np.maximum(least, reached * (2 - ROUNDING))
        if not good.any():
            break
        split = open_nodes[good]
        new = count + 2 * np.arange(len(split))
        features, cuts, lefts, all_gains = (np.concatenate(x) for x in (feature, cut, left, gains))
        features[split], cuts[split], lefts[split], all_gains[split] = chosen[good], place[good], new, gain[good]
        moved = features[node] >= 0
        moved &= lefts[node] >= count
        of = node[moved]
        node[moved] = lefts[of] + (bins[np.flatnonzero(moved) % rows, features[of]] > cuts[of])
        pairs = np.stack([left_sums[:, good], totals[:, good] - left_sums[:, good]], axis=2)
        count += 2 * len(split)
        feature, cut, left, gains = ([x, np.full(2 * len(split), fill)] for x, fill in
                                     ((features, -1), (cuts, 0), (lefts, 0), (all_gains, 0.0)))
        roots = np.concatenate([roots, np.repeat(roots[split], 2)])
        all_totals.append(pairs.reshape(len(pairs), -1))
        # Of two siblings only the smaller is summed; the other is what is left of the parent.
        large = pairs[1].argmax(axis=1)
        able = pairs[1] >= 2 * g.min_rows
        if merge is None:
            # No split gains more than the loss that its node has left.
            loss = np.bincount(node[at], squares, count)[new[0]:].reshape(-1, 2)
            able &= loss * ROUNDING - score(pairs[0], pairs[-1], g) > least[roots[split]][:, None]
        wanted = able.any(axis=1)
        if not wanted.any() or level + 1 == g.depth:
            break
        slot = np.full(count, -1)
        slot[new[wanted] + 1 - large[wanted]] = np.arange(wanted.sum())
        parents, summed = held[good][wanted], int(wanted.sum())
        above, sums = sums, np.empty((len(sums), 2 * summed, width, BINS))
        add_up(slot, sums[:, :summed])
        for small, parent in enumerate(parents):
            np.subtract(above[:, parent], sums[:, small], out=sums[:, summed + small])
        open_nodes = np.concatenate([(new + 1 - large)[wanted], (new + large)[wanted]])
        totals = np.concatenate(all_totals, axis=1)[:, open_nodes]
        reach = np.tile(reach[good][wanted], 2)
        able, large = able[wanted], large[wanted][:, None]
        held = np.flatnonzero(np.concatenate([np.take_along_axis(able, 1 - large, 1), np.take_along_axis(able, large, 1)]))
        open_nodes, totals, reach = open_nodes[held], totals[:, held], reach[held]
    pull_sum, _, *rest = totals = np.concatenate(all_totals, axis=1)
    mass_sum = rest[0] if rest else totals[1]
    value = np.sign(pull_sum) * np.maximum(np.abs(pull_sum) - g.l1, 0) / np.maximum(mass_sum + g.l2, 1e-12)
    tree = Tree(*(np.concatenate(x) for x in (feature, cut, left)), value, np.concatenate(gains))
    if g.leaves < count:
        node = _prune(tree, samples, g.leaves - 1)[node]
    return tree, node.reshape(samples, rows)


def _least_reach(made: np.ndarray, samples: int, splits: int) -> np.ndarray:
    """The least gain on the way to a node at which best-first growth may still come to it."""
    least = np.full(samples, -np.inf)
    for sample in range(samples):
        reached = made[1, made[0] == sample]
        if len(reached) > splits:
            least[sample] = np.partition(reached, -max(splits, 1))[-max(splits, 1)] if splits else np.inf
    return least


def _prune(tree: Tree, samples: int, splits: int) -> np.ndarray:
    """Keep the first ``splits`` splits in order of gain; returns where each node's rows belong then."""
    kept = np.zeros(len(tree.feature), bool)
    for sample in range(samples):
        waiting = [(-tree.gain[sample], sample)] if tree.feature[sample] >= 0 else []
        for _ in range(splits):
            if not waiting:
                break
            _, node = heapq.heappop(waiting)
            kept[node] = True
            for child in (tree.left[node], tree.left[node] + 1):
                if tree.feature[child] >= 0:
                    heapq.heappush(waiting, (-tree.gain[child], int(child)))
    home = np.arange(len(kept))
    for node in np.flatnonzero(tree.feature >= 0):
        if not kept[node]:
            home[[tree.left[node], tree.left[node] + 1]] = home[node]
    tree.feature[~kept] = -1
    tree.gain[~kept] = 0
    return home


def grow_fully(bins: np.ndarray, target: np.ndarray, weight: np.ndarray) -> Tree:
    """A tree split until its leaves are pure or hold one row.

    Deep nodes are many and small, so rows are kept sorted by bin within each node and feature,
    and running sums replace histograms: a level costs the same however many nodes it has.
    """
    keep = np.flatnonzero(weight)
    x, y, w = bins[keep].T.astype(np.uint8), target[keep], weight[keep]
    order = np.argsort(x, axis=1, kind="stable")
    node = np.zeros(len(keep), np.int64)
    feature, cut, left, gains = [np.array([-1])], [np.array([0])], [np.array([0])], [np.array([0.0])]
    values, count, first = [np.array([np.average(y, weights=w)])], 1, 0
    every = np.arange(x.shape[0])[:, None]
    while order.shape[1]:
        # Nodes of this level are numbered from ``first``; their rows lie in the same places for all features.
        local = (node - first).astype(np.uint16 if count - first < 65536 else np.int64)
        order = np.take_along_axis(order, np.argsort(local[order], axis=1, kind="stable"), axis=1)
        of = local[order[0]]
        starts = np.flatnonzero(np.append(True, of[1:] != of[:-1]))
        sizes = np.diff(np.append(starts, len(of)))
        seg = np.repeat(np.arange(len(starts)), sizes)
        mass, pull = np.cumsum(w[order], axis=1), np.cumsum((w * y)[order], axis=1)
        ends = starts + sizes - 1
        before_m = np.where(starts > 0, mass[:, starts - 1], 0.0)
        before_p = np.where(starts > 0, pull[:, starts - 1], 0.0)
        total_m, total_p = (mass[:, ends] - before_m)[0], (pull[:, ends] - before_p)[0]
        left_m, left_p = mass - before_m[:, seg], pull - before_p[:, seg]
        right_m = total_m[seg] - left_m
        sorted_x = x[every, order]
        ok = np.zeros(order.shape, bool)
        ok[:, :-1] = sorted_x[:, 1:] != sorted_x[:, :-1]
        ok[:, ends] = False
        gain = np.where(ok, left_p ** 2 / left_m + (total_p[seg] - left_p) ** 2 / np.where(ok, right_m, 1.0), -np.inf)
        best = np.maximum.reduceat(gain, starts, axis=1)
        chosen = best.argmax(axis=0)
        top = best[chosen, np.arange(len(starts))]
        won = top - total_p ** 2 / total_m
        good = won > 1e-12
        if not good.any():
            break
        hit = np.where(gain[chosen[seg], np.arange(len(seg))] == top[seg], np.arange(len(seg)), len(seg))
        place = np.minimum.reduceat(hit, starts)[good]
        split = of[starts[good]].astype(np.int64) + first
        new = count + 2 * np.arange(len(split))
        f, c = chosen[good], sorted_x[chosen[good], place]
        features, cuts, lefts, all_gains = (np.concatenate(a) for a in (feature, cut, left, gains))
        features[split], cuts[split], lefts[split], all_gains[split] = f, c, new, won[good]
        l_m, l_p = left_m[f, place], left_p[f, place]
        children = np.stack([l_p / l_m, (total_p[good] - l_p) / (total_m[good] - l_m)], axis=1).ravel()
        feature, cut, left, gains = ([a, np.full(2 * len(split), fill)] for a, fill in
                                     ((features, -1), (cuts, 0), (lefts, 0), (all_gains, 0.0)))
        values.append(children)
        going = np.zeros(len(keep), bool)
        going[order[0]] = good[seg]
        of = node[going]
        node[going] = lefts[of] + (x[features[of], np.flatnonzero(going)] > cuts[of])
        order = order[going[order]].reshape(len(order), -1)
        first, count = count, count + 2 * len(split)
    return Tree(*(np.concatenate(a) for a in (feature, cut, left)), np.concatenate(values), np.concatenate(gains))


def leaves(bins: np.ndarray, feature: np.ndarray, cut: np.ndarray, left: np.ndarray, root: int = 0) -> np.ndarray:
    """The leaf of each row; ``cut`` may hold bins or, with plain features as ``bins``, their bounds."""
    node = np.full(len(bins), root)
    moving = np.arange(len(bins))
    while len(moving):
        of = node[moving]
        moving = moving[feature[of] >= 0]
        of = node[moving]
        node[moving] = left[of] + ~(bins[moving, feature[of]] <= cut[of])
    return node
