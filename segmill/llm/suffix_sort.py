"""Deep-shallow suffix sorting (Manzini and Ferragina, 2004).

Multikey quicksort orders the suffixes by their leading bytes. Groups still tied at the shallow
depth limit have long common prefixes, and each is then sorted with a blind trie.
"""

from collections.abc import Sequence

import numpy as np

from segmill.llm.arrays import Ragged, uint64_windows

SHALLOW_BYTES = 112

# Each quicksort digit packs up to this many bytes, followed by the number of valid bytes.
_DIGIT_BYTES = 7


def deep_shallow_sort(
    suffixes: Ragged, bucket_starts: np.ndarray, shallow_bytes: int = SHALLOW_BYTES
) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes within contiguous buckets and return the sort order and the longest common prefix (LCP) array."""
    digits = _Digits(suffixes)
    order, group_starts = _multikey_quicksort(
        digits, len(suffixes.lengths), bucket_starts, shallow_bytes
    )
    group_ends = np.append(group_starts[1:], len(order))
    needs_deep_sort = group_ends - group_starts > 1
    for start, end in zip(
        group_starts[needs_deep_sort].tolist(), group_ends[needs_deep_sort].tolist()
    ):
        group = order[start:end]
        group[:] = group[
            _blind_trie_order([suffixes.at(i).tobytes() for i in group.tolist()])
        ]
    return order, np.append(0, digits.common_bytes(order[:-1], order[1:]))


class _Digits:
    """Reads strings as multi-byte integer digits that preserve lexicographic order."""

    def __init__(self, strings: Ragged):
        self._octets = uint64_windows(strings.values, ">")
        self._offsets = strings.offsets

    def at(self, strings: np.ndarray, depths: np.ndarray | int) -> np.ndarray:
        """Return the digit at the given byte depth for each string index in ``strings``."""
        ends = self._offsets[strings + 1]
        positions = np.minimum(self._offsets[strings] + depths, ends)
        n_valid = np.minimum(ends - positions, _DIGIT_BYTES).view(np.uint64)
        return (
            self._octets[positions] & ~(np.uint64(2**64 - 1) >> 8 * n_valid) | n_valid
        )

    def common_bytes(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the length of the longest common prefix of each pair of strings."""
        lcp = np.zeros(len(left), np.int64)
        active = np.arange(len(left))
        while len(active):
            left_keys = self.at(left[active], lcp[active])
            right_keys = self.at(right[active], lcp[active])
            first_diff = (
                (left_keys ^ right_keys | 1).astype(">u8").view(np.uint8).reshape(-1, 8)
                != 0
            ).argmax(axis=1)
            n_matched = np.minimum(
                first_diff,
                np.minimum(left_keys & 0xFF, right_keys & 0xFF).view(np.int64),
            )
            lcp[active] += n_matched
            active = active[n_matched == _DIGIT_BYTES]
        return lcp


def _multikey_quicksort(
    digits: _Digits, size: int, starts: np.ndarray, limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort order up to depth ``limit`` and the start of each tie group (Bentley and Sedgewick, 1997).

    Each iteration partitions all unresolved groups at once, each around its own pivot. Only the
    partition equal to the pivot advances to the next digit.
    """
    rng = np.random.default_rng(0)
    order = np.arange(size)
    depths = np.zeros(size, np.int64)
    active = np.arange(size)
    is_start = np.zeros(size + 1, bool)
    is_start[starts] = is_start[size] = True
    while len(
        active := active[
            ~(is_start[active] & is_start[active + 1]) & (depths[active] < limit)
        ]
    ):
        keys = digits.at(order[active], depths[active])
        group_starts = np.flatnonzero(is_start[active])
        group_ids = np.cumsum(is_start[active]) - 1
        pivots = keys[
            group_starts + rng.integers(np.diff(group_starts, append=len(active)))
        ][group_ids]
        partition_ids = 3 * group_ids + (keys >= pivots) + (keys > pivots)
        permutation = np.argsort(partition_ids, kind="stable")
        order[active], partition_ids = (
            order[active[permutation]],
            partition_ids[permutation],
        )
        depths[active[partition_ids % 3 == 1]] += _DIGIT_BYTES
        is_start[active[1:][partition_ids[1:] != partition_ids[:-1]]] = True
    return order, np.flatnonzero(is_start[:size])


def _blind_trie_order(strings: Sequence[bytes]) -> list[int]:
    """Return the sort order using a blind trie, which stores only branch positions and the bytes at those positions.

    Each insertion follows those bytes to a leaf, then finds the true branch position with a single comparison.
    An internal node is a ``(position, children)`` tuple; a leaf is a list of the indices of identical strings.
    """
    root = {b"": [0]}
    for index, string in enumerate(strings[1:], 1):
        node = root[b""]
        while isinstance(node, tuple):
            position, children = node
            node = children.get(string[position : position + 1]) or next(
                iter(children.values())
            )
        leaf_string = strings[node[0]]
        if leaf_string == string:
            node.append(index)
            continue
        size = min(len(string), len(leaf_string))
        lcp = (
            size
            - (
                (
                    int.from_bytes(string[:size]) ^ int.from_bytes(leaf_string[:size])
                ).bit_length()
                + 7
            )
            // 8
        )
        siblings, symbol = root, b""
        while isinstance(node := siblings[symbol], tuple) and node[0] < lcp:
            siblings, symbol = node[1], string[node[0] : node[0] + 1]
        if not isinstance(node, tuple) or node[0] > lcp:
            node = siblings[symbol] = (lcp, {leaf_string[lcp : lcp + 1]: node})
        node[1][string[lcp : lcp + 1]] = [index]
    order, stack = [], [root[b""]]
    while stack:
        if isinstance(node := stack.pop(), tuple):
            stack.extend(node[1][symbol] for symbol in sorted(node[1], reverse=True))
        else:
            order.extend(node)
    return order
