"""Deep-shallow suffix sorting of strings that may share very long beginnings.

Multikey quicksort separates the strings by their first bytes. Groups that
still agree at the shallow depth go into a blind trie: its nodes hold only
the depth and bytes at which strings part, so each insertion walks down
without looking at the text and then compares with a single string.
"""

from __future__ import annotations

from collections.abc import Sequence

SHALLOW = 12


def common_bytes(a: bytes, b: bytes) -> int:
    """The length of the longest common beginning."""
    size = min(len(a), len(b))
    difference = int.from_bytes(a[:size]) ^ int.from_bytes(b[:size])
    return size - (difference.bit_length() + 7) // 8


def _byte(string: bytes, depth: int) -> int:
    """The byte at ``depth``, -1 after the end: a string sorts before those it begins."""
    return string[depth] if depth < len(string) else -1


def suffix_order(strings: Sequence[bytes]) -> list[int]:
    """The positions of ``strings`` in ascending byte order, those of equal strings as they come."""
    order: list[int] = []
    waiting = [(list(range(len(strings))), 0)]
    while waiting:
        group, depth = waiting.pop()
        if len(group) < 2:
            order += group
        elif depth >= SHALLOW:
            order += _trie_order(strings, group)
        else:
            pivot = _byte(strings[group[len(group) // 2]], depth)
            parts: tuple[list[int], ...] = ([], [], [])
            for item in group:
                byte = _byte(strings[item], depth)
                parts[(byte >= pivot) + (byte > pivot)].append(item)
            less, equal, more = parts
            # a pivot of -1 means that the equal strings have ended
            waiting += [(more, depth), (equal, depth + 1 if pivot >= 0 else SHALLOW), (less, depth)]
    return order


def _trie_order(strings: Sequence[bytes], group: list[int]) -> list[int]:
    """A leaf is the list of equal strings' positions, a node the pair of its depth and its children by byte."""
    root: list | tuple[int, dict] = [group[0]]
    for item in group[1:]:
        string = strings[item]
        node = root
        while isinstance(node, tuple):
            depth, children = node
            node = children.get(_byte(string, depth)) or next(iter(children.values()))
        other = strings[node[0]]
        if string == other:
            node.append(item)
            continue
        parting = common_bytes(string, other)
        above, node = None, root
        while isinstance(node, tuple) and node[0] < parting:
            above, node = node, node[1][_byte(string, node[0])]
        if isinstance(node, tuple) and node[0] == parting:
            node[1][_byte(string, parting)] = [item]
            continue
        fork = (parting, {_byte(other, parting): node, _byte(string, parting): [item]})
        if above is None:
            root = fork
        else:
            above[1][_byte(string, above[0])] = fork
    order: list[int] = []
    waiting = [root]
    while waiting:
        node = waiting.pop()
        if isinstance(node, tuple):
            waiting += [node[1][byte] for byte in sorted(node[1], reverse=True)]
        else:
            order += node
    return order
