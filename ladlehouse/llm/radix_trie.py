"""A compressed radix (Patricia) trie of byte strings, with subtree eviction to bound memory usage."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

# Memory overhead per node, excluding its label.
_NODE_BYTES = 320


class Entry(NamedTuple):
    """A distinct key with its minimum id (`owner`) and occurrence count (`copies`)."""

    key: bytes
    owner: int | None
    copies: int


def min_ignoring_none(left: int | None, right: int | None) -> int | None:
    """Return the smaller id, ignoring None unless both are None."""
    return right if left is None or right is not None and right < left else left


class _Node:
    """A trie node. `label` holds the edge bytes from its parent; nonzero `copies` marks the end of a key."""

    __slots__ = ("label", "children", "owner", "copies")

    def __init__(self, label: bytes) -> None:
        self.label = label
        self.children: dict[int, _Node] = {}
        self.owner: int | None = None
        self.copies = 0


class RadixTrie:
    """A trie that stores shared prefixes once. Only byte-identical keys end at the same node."""

    def __init__(self) -> None:
        self._root = _Node(b"")
        self._subtree_bytes = [0] * 256
        self.size_in_bytes = 0

    def insert(self, key: bytes, min_id: int | None, count: int = 1) -> None:
        """Add `count` occurrences of `key`, whose smallest id is `min_id`."""
        node, depth, added_bytes = self._root, 0, 0
        while depth < len(key):
            child = node.children.get(key[depth])
            if child is None:
                child = node.children[key[depth]] = _Node(key[depth:])
                added_bytes += _NODE_BYTES + len(child.label)
            elif not key.startswith(child.label, depth):
                prefix_length = _common_prefix_length(
                    child.label, key[depth : depth + len(child.label)]
                )
                split_node = node.children[key[depth]] = _Node(
                    child.label[:prefix_length]
                )
                child.label = child.label[prefix_length:]
                split_node.children[child.label[0]] = child
                child = split_node
                added_bytes += _NODE_BYTES
            node, depth = child, depth + len(child.label)
        node.owner = min_ignoring_none(node.owner, min_id)
        node.copies += count
        if added_bytes:
            self._subtree_bytes[key[0]] += added_bytes
            self.size_in_bytes += added_bytes

    def entries(self) -> Iterator[Entry]:
        """Iterate over all entries in ascending key order."""
        return _iter_entries([self._root])

    def evict(self, max_bytes: int) -> Iterator[Entry]:
        """Evict the root's largest subtrees until at most `max_bytes` remain; return their entries in key order."""
        evicted = []
        for first_byte in sorted(
            self._root.children, key=self._subtree_bytes.__getitem__, reverse=True
        ):
            if self.size_in_bytes <= max_bytes:
                break
            evicted.append(self._root.children.pop(first_byte))
            self.size_in_bytes -= self._subtree_bytes[first_byte]
            self._subtree_bytes[first_byte] = 0
        return _iter_entries(sorted(evicted, key=lambda node: node.label))


def _iter_entries(subtrees: list[_Node]) -> Iterator[Entry]:
    path = bytearray()
    stack = [(0, node) for node in reversed(subtrees)]
    while stack:
        depth, node = stack.pop()
        path[depth:] = node.label
        if node.copies:
            yield Entry(bytes(path), node.owner, node.copies)
        stack += [
            (len(path), node.children[first_byte])
            for first_byte in sorted(node.children, reverse=True)
        ]


def _common_prefix_length(left: bytes, right: bytes) -> int:
    length = min(len(left), len(right))
    # When both are read as big-endian integers, the highest set bit of their XOR marks the first difference.
    difference = int.from_bytes(left[:length]) ^ int.from_bytes(right[:length])
    return length - (difference.bit_length() + 7) // 8
