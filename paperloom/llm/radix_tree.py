"""An adaptive radix tree over byte strings (Leis, Kemper and Neumann 2013), used for one block of keys within a task.

Each node branches on one byte and grows to the next layout when full: 4, 16, 48 and then 256 children.
Non-branching paths are compressed.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator


class SortedLayout:
    """Node4/Node16 layout: parallel arrays of sorted key bytes and up to 4 or 16 children."""

    __slots__ = ("capacity", "_bytes", "_children")

    def __init__(self, capacity: int) -> None:
        self.capacity = capacity
        self._bytes = bytearray()
        self._children = [None] * capacity

    def __iter__(self) -> Iterator[tuple[int, Node]]:
        return zip(self._bytes, self._children)

    def get(self, byte: int) -> Node | None:
        index = self._bytes.find(byte)
        return self._children[index] if index >= 0 else None

    def add(self, byte: int, child: Node) -> Layout:
        if len(self._bytes) == self.capacity:
            return _copy_children(
                self, SortedLayout(16) if self.capacity == 4 else IndexedLayout()
            ).add(byte, child)
        index = bisect_left(self._bytes, byte)
        self._bytes.insert(index, byte)
        self._children[index:] = [child, *self._children[index:-1]]
        return self


class IndexedLayout:
    """Node48 layout: up to 48 children, with a lookup table from key byte to child index."""

    __slots__ = ("_numbers", "_children")
    capacity = 48

    def __init__(self) -> None:
        self._numbers = bytearray(256)
        self._children = [None]

    def __iter__(self) -> Iterator[tuple[int, Node]]:
        return (
            (byte, self._children[index])
            for byte, index in enumerate(self._numbers)
            if index
        )

    def get(self, byte: int) -> Node | None:
        return self._children[self._numbers[byte]]

    def add(self, byte: int, child: Node) -> Layout:
        if len(self._children) > self.capacity:
            return _copy_children(self, DirectLayout()).add(byte, child)
        self._numbers[byte] = len(self._children)
        self._children.append(child)
        return self


class DirectLayout:
    """Node256 layout: an array of children indexed directly by key byte."""

    __slots__ = ("_children",)
    capacity = 256

    def __init__(self) -> None:
        self._children = [None] * self.capacity

    def __iter__(self) -> Iterator[tuple[int, Node]]:
        return ((byte, child) for byte, child in enumerate(self._children) if child)

    def get(self, byte: int) -> Node | None:
        return self._children[byte]

    def add(self, byte: int, child: Node) -> Layout:
        self._children[byte] = child
        return self


Layout = SortedLayout | IndexedLayout | DirectLayout


def _copy_children(source: Layout, target: Layout) -> Layout:
    for byte, child in source:
        target.add(byte, child)
    return target


class Node:
    """The subtree for prefix ``key[:depth]``, with the ``values`` stored at that exact key. ``Node()`` creates a root."""

    __slots__ = ("key", "depth", "values", "children")

    def __init__(self, key: bytes = b"", depth: int = 0) -> None:
        self.key, self.depth, self.values = key, depth, []
        self.children: Layout | None = None

    def insert(self, key: bytes, value: object) -> None:
        """Append a value under a key. The key may already exist or be a prefix of another key."""
        node = self
        while node.depth < len(key):
            child = node.children and node.children.get(key[node.depth])
            if child is None:
                child = Node(key, len(key))
                node._adopt(child)
            elif (
                prefix_len := common_prefix_length(
                    key, child.key, node.depth, child.depth
                )
            ) < child.depth:
                child._split(prefix_len)
            node = child
        node.values.append(value)

    def walk(self) -> Iterator[tuple[Node, Node | None]]:
        """Yield ``(node, parent)`` pairs in pre-order, sorted by key."""
        stack = [(self, None)]
        while stack:
            node, parent = stack.pop()
            yield node, parent
            if node.children:
                stack.extend([(child, node) for _, child in node.children][::-1])

    def _adopt(self, child: Node) -> None:
        self.children = (self.children or SortedLayout(4)).add(
            child.key[self.depth], child
        )

    def _split(self, depth: int) -> None:
        """Split the compressed path at ``depth`` and move the suffix to a new child node."""
        suffix_node = Node(self.key, self.depth)
        suffix_node.values, suffix_node.children = self.values, self.children
        self.depth, self.values, self.children = depth, [], None
        self._adopt(suffix_node)


def common_prefix_length(
    left: bytes, right: bytes, start: int = 0, end: int | None = None
) -> int:
    """Return the common prefix length of two keys, capped at ``end``. Assumes the first ``start`` bytes match."""
    end = min(len(left), len(right), len(left) if end is None else end)
    diff_bits = int.from_bytes(left[start:end]) ^ int.from_bytes(right[start:end])
    return end - (diff_bits.bit_length() + 7) // 8
