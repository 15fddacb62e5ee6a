"""Groups of similar sets among many, with NumPy inside a task.

Sets are runs of different 64-bit hashes, one after another. Two sets link when their
Jaccard similarity reaches a threshold; groups are what links connect. Every comparison
is exact, but few are needed:

* All sets of a group first meet one of them, which settles groups of near copies.
* Of what is left, only sets that share one of their rarest elements can be similar:
  with a similarity of at least t, some element must be among the rarest 1 - t of both.
  So sets that merely have common passages never meet.
"""

from __future__ import annotations

import numpy as np

from ledgerline.llm.word_arrays import mix

CELLS = 2_000_000  # elements compared at a time
TAG = np.uint64(42)  # pairs are numbered in the bits above; the elements keep these


def connect(label: np.ndarray, x: np.ndarray, y: np.ndarray) -> None:
    """Give places that pairs connect their smallest common label, in place.

    ``label`` holds places, each pointing to itself or a smaller one of its group.
    """
    while len(x):
        a, b = label[x], label[y]
        apart = a != b
        if not apart.any():
            return
        x, y, a, b = x[apart], y[apart], a[apart], b[apart]
        np.minimum.at(label, np.maximum(a, b), np.minimum(a, b))
        while (label[label] != label).any():
            label[:] = label[label]


def distinct(elements: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different elements of each set, told apart by their highest 42 bits, and their numbers."""
    tagged = np.repeat(np.arange(len(counts), dtype=np.uint64) << TAG, counts) | elements >> (np.uint64(64) - TAG)
    tagged.sort()
    new = np.ones(len(tagged), bool)
    new[1:] = tagged[1:] != tagged[:-1]
    tagged = tagged[new]
    return tagged << (np.uint64(64) - TAG), np.bincount((tagged >> TAG).astype(np.int64), minlength=len(counts))


def cells_of(rows: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Places of all elements of ``rows``, row after row."""
    sizes = counts[rows]
    return np.repeat(starts[rows] - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())


def overlaps(elements: np.ndarray, starts: np.ndarray, counts: np.ndarray, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """How many elements the sets ``x`` and ``y`` of each pair have in common."""
    found = np.zeros(len(x), np.int64)
    if not len(x):
        return found
    part = np.cumsum(counts[x] + counts[y]) // CELLS
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(x)]
    for a, b in zip(cuts, cuts[1:]):
        sides = []
        for rows in (x[a:b], y[a:b]):
            tag = np.repeat(np.arange(b - a, dtype=np.uint64) << TAG, counts[rows])
            sides.append(tag | elements[cells_of(rows, starts, counts)] >> (np.uint64(64) - TAG))
        both = np.concatenate(sides)
        both.sort()
        found[a:b] = np.bincount((both[1:][both[1:] == both[:-1]] >> TAG).astype(np.int64), minlength=b - a)
    return found


def linked_groups(elements: np.ndarray, counts: np.ndarray, group: np.ndarray, percent: int) -> np.ndarray:
    """For each set the first one that links of at least ``percent``/100 lead to.

    ``group`` has ascending numbers: only sets with the same one are compared. Empty sets link to nothing.
    """
    label, starts = np.arange(len(counts)), np.cumsum(counts) - counts

    first = np.searchsorted(group, group)
    low, high = np.minimum(counts, counts[first]), np.maximum(counts, counts[first])
    y = np.flatnonzero((np.arange(len(counts)) != first) & (100 * low >= percent * high) & (low > 0))
    shared = overlaps(elements, starts, counts, first[y], y)
    y = y[100 * shared >= percent * (counts[first[y]] + counts[y] - shared)]
    label[y] = first[y]
    apart = np.isin(group, group[(label != first) & (counts > 0)])
    rows = np.flatnonzero(apart & (counts > 0))
    if not len(rows):
        return label

    # Each row's elements, rarest in its group first, and of those the ones that a similar set can't all lack.
    sizes = counts[rows]
    own = np.repeat(np.arange(len(rows)), sizes)
    salted = elements[cells_of(rows, starts, counts)] ^ mix(group[rows].astype(np.uint64))[own]
    _, column, seen = np.unique(salted, return_inverse=True, return_counts=True)
    rarity = np.empty(len(seen), np.int64)
    rarity[np.argsort(seen, kind="stable")] = np.arange(len(seen))
    cells = np.sort(own << 32 | rarity[column])
    own, column = cells >> 32, cells & 0xFFFFFFFF
    all_columns, offsets = column, np.cumsum(sizes) - sizes
    place = np.arange(len(own)) - offsets[own]
    rare = place < (sizes - (percent * sizes + 99) // 100 + 1)[own]
    own, column = own[rare], column[rare]
    held = np.bincount(own, minlength=len(rows))
    # For each of these elements, the rows that have it.
    having = own[np.argsort(column, kind="stable")]
    many = np.bincount(column, minlength=len(seen))
    begins = np.cumsum(many) - many

    done, marked = np.zeros(len(rows), bool), np.zeros(len(seen), bool)
    groups = np.flatnonzero(np.concatenate([[True], group[rows[1:]] != group[rows[:-1]]]))
    widths = np.diff(np.append(groups, len(rows)))
    while True:
        # A group's largest component waits: what it could still link to is compared from the other side.
        labels = label[rows]
        weight = np.bincount(labels, minlength=len(counts))[labels] * len(counts) - labels
        waiting = done | (weight == np.repeat(np.maximum.reduceat(weight, groups), widths))
        if waiting.all():
            return label
        # One row of each group meets all that share one of its rare elements.
        next_rows = np.flatnonzero(~waiting)
        of = np.searchsorted(groups, next_rows, "right")
        next_rows = next_rows[np.concatenate([[True], of[1:] != of[:-1]])]
        done[next_rows] = True
        tokens = column[cells_of(next_rows, np.cumsum(held) - held, held)]
        x = np.repeat(np.repeat(next_rows, held[next_rows]), many[tokens])
        y = having[cells_of(tokens, begins, many)]
        low, high = np.minimum(sizes[x], sizes[y]), np.maximum(sizes[x], sizes[y])
        possible = (labels[x] != labels[y]) & (100 * low >= percent * high)
        pairs = np.unique(y[possible] << 32 | x[possible])
        if not len(pairs):
            continue
        # Groups have no element in common, so the marks of all groups' rows can be set at once.
        y, x = pairs >> 32, pairs & 0xFFFFFFFF
        mine = all_columns[cells_of(next_rows, offsets, sizes)]
        marked[mine] = True
        shared = np.add.reduceat(marked[all_columns[cells_of(y, offsets, sizes)]], np.cumsum(sizes[y]) - sizes[y], dtype=np.int64)
        marked[mine] = False
        near = 100 * shared >= percent * (sizes[x] + sizes[y] - shared)
        connect(label, rows[x[near]], rows[y[near]])
