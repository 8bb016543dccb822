"""Suffix sorting by doubling the length of the compared prefixes."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np


def suffix_array(symbols: Sequence[int] | np.ndarray) -> list[int]:
    """Start positions of all suffixes in ascending order.

    A suffix's rank is the number of suffixes whose first ``length`` symbols are lower. Those that still share
    a rank are told apart by the ranks that stand ``length`` symbols behind them, so every pass doubles the length
    and sorts only what is still tied.
    """
    size = len(symbols)
    _, names, counts = np.unique(np.asarray(symbols, np.int64), return_inverse=True, return_counts=True)
    ranks = (np.cumsum(counts) - counts)[names.ravel()]
    tied = np.flatnonzero(counts[names.ravel()] > 1)
    length = 1
    while len(tied):
        # The end of the text comes before any symbol.
        behind = np.where(tied + length < size, ranks[np.minimum(tied + length, size - 1)] + 1, 0)
        keys = ranks[tied] * (size + 1) + behind
        order = np.argsort(keys)
        tied, keys = tied[order], keys[order]
        places = np.arange(len(tied))
        new_key = np.append(True, keys[1:] != keys[:-1])
        new_rank = np.append(True, np.diff(ranks[tied]) != 0)
        first = np.maximum.accumulate(np.where(new_key, places, 0))
        ranks[tied] += first - np.maximum.accumulate(np.where(new_rank, places, 0))
        tied = tied[~(new_key & np.append(new_key[1:], True))]
        length *= 2
    out = np.empty(size, np.int64)
    out[ranks] = np.arange(size)
    return out.tolist()
