"""Deep-shallow sorting of equally long byte strings.

Multikey quicksort orders strings by their first bytes, a few at a time. Groups that still agree at the
shallow depth have long common prefixes, which it would compare byte by byte; a blind
trie orders those instead. It keeps only the bytes where strings part, so adding one
takes a single full comparison.
"""

from __future__ import annotations

SHALLOW = 12
STEP = 4  # bytes compared at once


def common_prefix(a: bytes, b: bytes) -> int:
    differing = int.from_bytes(a) ^ int.from_bytes(b)
    return len(a) - (differing.bit_length() + 7) // 8


class BlindTrie:
    """Distinct strings of one length, each with the smallest value that was added for it."""

    def __init__(self):
        self.root: list | None = None  # a leaf is [string, value], a branch is [depth, {byte: node}]

    def add(self, string: bytes, value) -> None:
        node = self.root
        if node is None:
            self.root = [string, value]
            return
        while isinstance(node[0], int):  # to any leaf, following the string where it can be followed
            node = node[1].get(string[node[0]]) or next(iter(node[1].values()))
        if node[0] == string:
            node[1] = min(node[1], value)
            return
        depth = common_prefix(node[0], string)
        byte, parent, node = node[0][depth], None, self.root
        while isinstance(node[0], int) and node[0] < depth:
            parent, node = node, node[1][string[node[0]]]
        if isinstance(node[0], int) and node[0] == depth:
            node[1][string[depth]] = [string, value]
            return
        branch = [depth, {byte: node, string[depth]: [string, value]}]
        if parent is None:
            self.root = branch
        else:
            parent[1][string[parent[0]]] = branch

    def ordered(self) -> list[tuple[bytes, object]]:
        out, waiting = [], [self.root] if self.root else []
        while waiting:
            node = waiting.pop()
            if isinstance(node[0], int):
                waiting += [node[1][b] for b in sorted(node[1], reverse=True)]
            else:
                out.append((node[0], node[1]))
        return out


def sort_distinct(strings: list[tuple[bytes, object]]) -> list[tuple[bytes, object]]:
    """Sort (string, value) pairs; of equal strings only the smallest value stays."""
    out, waiting = [], [(strings, 0)]
    while waiting:
        group, depth = waiting.pop()
        if len(group) < 2:
            out += group
        elif depth >= min(SHALLOW, len(group[0][0])):
            trie = BlindTrie()
            for string, value in group:
                trie.add(string, value)
            out += trie.ordered()
        else:
            keys = [string[depth : depth + STEP] for string, _ in group]
            pivot = keys[len(keys) // 2]
            if keys.count(pivot) == len(keys):
                waiting.append((group, depth + STEP))
                continue
            below = [x for x, key in zip(group, keys) if key < pivot]
            same = [x for x, key in zip(group, keys) if key == pivot]
            above = [x for x, key in zip(group, keys) if key > pivot]
            waiting += [(g, d) for g, d in ((above, depth), (same, depth + STEP), (below, depth)) if g]
    return out
