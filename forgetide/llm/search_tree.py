"""An ordered set backed by an AVL tree, with the two operations needed for best-fit bin packing."""

from __future__ import annotations

from typing import NamedTuple

Key = tuple[int, int]


class _Node(NamedTuple):
    left: _Node | None
    key: Key
    right: _Node | None
    height: int


class SearchTree:
    def __init__(self) -> None:
        self._root: _Node | None = None

    @property
    def height(self) -> int:
        return _height(self._root)

    def add(self, key: Key) -> None:
        self._root = _insert(self._root, key)

    def pop_at_least(self, lower_bound: Key) -> Key | None:
        """Remove and return the smallest key greater than or equal to ``lower_bound``, or None if there is none."""
        key, self._root = _pop_at_least(self._root, lower_bound)
        return key


def _insert(node: _Node | None, key: Key) -> _Node:
    if node is None:
        return _Node(None, key, None, 1)
    if key < node.key:
        return _rebalance(_insert(node.left, key), node.key, node.right)
    return _rebalance(node.left, node.key, _insert(node.right, key))


def _pop_at_least(
    node: _Node | None, lower_bound: Key
) -> tuple[Key | None, _Node | None]:
    if node is None:
        return None, None
    if node.key < lower_bound:
        key, right = _pop_at_least(node.right, lower_bound)
        return key, node if key is None else _rebalance(node.left, node.key, right)
    key, left = _pop_at_least(node.left, lower_bound)
    if key is not None:
        return key, _rebalance(left, node.key, node.right)
    successor, right = _pop_at_least(node.right, lower_bound)
    return node.key, left if successor is None else _rebalance(left, successor, right)


def _rebalance(left: _Node | None, key: Key, right: _Node | None) -> _Node:
    """Build a node from a key and two subtrees, rotating if their heights differ by two."""
    if _height(left) > _height(right) + 1:
        outer, pivot, inner, _ = left
        if _height(outer) >= _height(inner):
            return _make_node(outer, pivot, _make_node(inner, key, right))
        return _make_node(
            _make_node(outer, pivot, inner.left),
            inner.key,
            _make_node(inner.right, key, right),
        )
    if _height(right) > _height(left) + 1:
        inner, pivot, outer, _ = right
        if _height(outer) >= _height(inner):
            return _make_node(_make_node(left, key, inner), pivot, outer)
        return _make_node(
            _make_node(left, key, inner.left),
            inner.key,
            _make_node(inner.right, pivot, outer),
        )
    return _make_node(left, key, right)


def _make_node(left: _Node | None, key: Key, right: _Node | None) -> _Node:
    return _Node(left, key, right, max(_height(left), _height(right)) + 1)


def _height(node: _Node | None) -> int:
    return node.height if node else 0
