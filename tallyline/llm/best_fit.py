"""Best-fit-decreasing bin packing within a single task."""

from collections.abc import Sequence
from typing import NamedTuple

# A bin's sort key in the AVL tree: (remaining capacity, bin index).
Bin = tuple[int, int]


def best_fit_decreasing(sizes: Sequence[int], capacity: int) -> list[int]:
    """Return each item's zero-based bin index. An item larger than ``capacity`` gets its own bin.

    Items are placed largest first, with ties in input order, into the fullest bin that fits them.
    Open bins are kept in an AVL tree, so each lookup takes logarithmic time.
    """
    tree = None
    num_bins = 0
    assignments = [0] * len(sizes)
    for item in sorted(range(len(sizes)), key=lambda item: -sizes[item]):
        best_bin, tree = _pop_ceiling(tree, (sizes[item], 0))
        if best_bin is None:
            best_bin = (capacity, num_bins)
            num_bins = num_bins + 1
        remaining, assignments[item] = best_bin
        if remaining > sizes[item]:
            tree = _insert(tree, (remaining - sizes[item], assignments[item]))
    return assignments


class _Node(NamedTuple):
    left: "_Node | None"
    bin: Bin
    right: "_Node | None"
    height: int


def _insert(node: _Node | None, key: Bin) -> _Node:
    if node is None:
        return _join(None, key, None)
    if key < node.bin:
        return _balance(_insert(node.left, key), node.bin, node.right)
    return _balance(node.left, node.bin, _insert(node.right, key))


def _pop_ceiling(
    node: _Node | None, lower_bound: Bin
) -> tuple[Bin | None, _Node | None]:
    """Return the smallest bin at or above ``lower_bound``, if any, and the tree without it."""
    if node is None:
        return None, None
    if node.bin < lower_bound:
        ceiling, right = _pop_ceiling(node.right, lower_bound)
        return ceiling, _balance(node.left, node.bin, right)
    ceiling, left = _pop_ceiling(node.left, lower_bound)
    if ceiling is not None:
        return ceiling, _balance(left, node.bin, node.right)
    successor, right = _pop_ceiling(node.right, lower_bound)
    return node.bin, left if successor is None else _balance(left, successor, right)


def _balance(left: _Node | None, key: Bin, right: _Node | None) -> _Node:
    """Join subtrees whose heights differ by at most two, rotating to restore the AVL invariant."""
    if _height(left) > _height(right) + 1:
        outer, pivot, inner, _ = left
        if _height(outer) >= _height(inner):
            return _join(outer, pivot, _join(inner, key, right))
        return _join(
            _join(outer, pivot, inner.left), inner.bin, _join(inner.right, key, right)
        )
    if _height(right) > _height(left) + 1:
        inner, pivot, outer, _ = right
        if _height(outer) >= _height(inner):
            return _join(_join(left, key, inner), pivot, outer)
        return _join(
            _join(left, key, inner.left), inner.bin, _join(inner.right, pivot, outer)
        )
    return _join(left, key, right)


def _join(left: _Node | None, key: Bin, right: _Node | None) -> _Node:
    return _Node(left, key, right, 1 + max(_height(left), _height(right)))


def _height(node: _Node | None) -> int:
    return node.height if node else 0
