"""Constant-time longest common extension queries using a suffix tree and its Euler tour."""

import numpy as np

from wardway.llm.arrays import differs_from_previous
from wardway.session import pickle_module_by_value

pickle_module_by_value(__name__)


class SuffixTree:
    """Computes the longest common prefix of any two suffixes of a sequence of positive integers.

    The prefix length is the depth of the two leaves' lowest common ancestor, which is the
    shallowest node between them on an Euler tour. A sparse table over the tour answers this range
    minimum query with two lookups.

    Attributes:
        ranks: The lexicographic rank of each suffix. The empty suffix is included and ranks first.
    """

    def __init__(self, symbols: np.ndarray):
        text = np.append(symbols, 0)
        parents, depths, starts = _build_tree(text.tolist())
        tour = _euler_tour(parents, text[starts + depths[parents]], root=len(text))
        leaf_positions = np.flatnonzero(tour < len(text))
        self.ranks = np.empty(len(text), np.int64)
        self.ranks[tour[leaf_positions]] = np.arange(len(text))

        # Level k holds the minimum depth on the tour from each leaf to the 2 ** k-th leaf after it.
        self._least = np.zeros((len(text).bit_length(), len(text)), np.int32)
        self._least[0] = np.minimum.reduceat(depths[tour], leaf_positions)
        for level in range(1, len(self._least)):
            previous = self._least[level - 1]
            half = 1 << level - 1
            np.minimum(
                previous[:-half], previous[half:], out=self._least[level, :-half]
            )

    def common_extensions(
        self, left_starts: np.ndarray, right_starts: np.ndarray
    ) -> np.ndarray:
        """Return the common prefix length for each pair of distinct suffix start positions."""
        first, last = np.sort(
            [self.ranks[left_starts], self.ranks[right_starts]], axis=0
        )
        level = np.frexp(last - first)[1] - 1
        return np.minimum(
            self._least[level, first], self._least[level, last - (1 << level)]
        )


def _build_tree(text: list[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build a suffix tree with Ukkonen's algorithm (1995).

    Returns each node's parent, its depth and the start of a suffix in its subtree. The text must
    end with a unique sentinel. Node ``i`` is the leaf of suffix ``i``; the root and the internal
    nodes are numbered after the leaves.
    """
    root = size = len(text)
    alphabet_size = max(text) + 1
    parents = [root] * (size + 1)
    depths = list(range(size, -1, -1))
    starts = [*range(size), 0]
    suffix_links, children = [root] * (size + 1), {}
    node, suffix = root, 0
    for end, symbol in enumerate(text):
        pending_node = None
        while suffix <= end:
            match_length = end - suffix
            edge = node * alphabet_size + text[suffix + depths[node]]
            child = children.get(edge)
            if child is None:
                branch_node = node
            elif depths[child] <= match_length:
                node = child
                continue
            elif (next_symbol := text[starts[child] + match_length]) == symbol:
                if pending_node:
                    suffix_links[pending_node] = node
                break
            else:
                branch_node = len(parents)
                parents.append(node)
                depths.append(match_length)
                starts.append(suffix)
                suffix_links.append(root)
                children[edge] = parents[child] = branch_node
                children[branch_node * alphabet_size + next_symbol] = child
            children[branch_node * alphabet_size + symbol], parents[suffix] = (
                suffix,
                branch_node,
            )
            if pending_node:
                suffix_links[pending_node] = branch_node
            pending_node = None if branch_node == node else branch_node
            node, suffix = suffix_links[node], suffix + 1
    return np.array(parents), np.array(depths), np.array(starts)


def _euler_tour(parents: np.ndarray, symbols: np.ndarray, root: int) -> np.ndarray:
    """Return the nodes in Euler tour order, visiting children in order of their edge symbols."""
    n_nodes = len(parents)
    order = np.lexsort((symbols, parents))
    order = order[order != root]
    is_first_child = differs_from_previous(parents[order])
    # Step v descends to node v, and step n_nodes + v returns to its parent.
    successors = np.concatenate([n_nodes + np.arange(n_nodes), n_nodes + parents])
    successors[parents[order[is_first_child]]] = order[is_first_child]
    successors[n_nodes + order[:-1][~is_first_child[1:]]] = order[1:][
        ~is_first_child[1:]
    ]
    next_steps, step = memoryview(successors), root
    tour_steps = np.fromiter(
        (step := next_steps[step] for _ in range(2 * n_nodes - 2)), np.int64
    )
    return np.concatenate([np.arange(n_nodes), parents])[tour_steps]
