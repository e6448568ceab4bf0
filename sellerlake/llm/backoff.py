"""Symbol probabilities that fall back from long contexts to shorter ones, stored as sorted arrays."""

from __future__ import annotations

import numpy as np


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each wanted key stands in sorted ``keys``, and whether it is there."""
    if not len(keys):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


def discounts(times: np.ndarray) -> np.ndarray:
    """What modified Kneser-Ney takes off counts of one, two and more; ``times[k]`` n-grams were seen k times."""
    found = np.array([0, 0.5, 0.75, 0.9])
    if times[1] and times[2]:
        y = times[1] / (times[1] + 2 * times[2])
        found[1:] = [k - (k + 1) * y * times[k + 1] / times[k] if times[k] else found[k] for k in (1, 2, 3)]
    return np.clip(found, [0, 0.05, 0.05, 0.05], [0, 0.95, 1.95, 2.95])


class Backoff:
    """log10 probabilities of n-grams packed as numbers of base ``radix``, the last symbol lowest.

    Level k holds the n-grams of k + 1 symbols that were seen, with the last one's
    probability, and the contexts of k symbols, with the weight that shorter contexts have
    for symbols not seen behind them.  An unknown context leaves all to the shorter ones,
    and below the last level every symbol is equally likely.
    """

    def __init__(self, radix: int):
        self.radix = radix
        self.levels: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]] = []

    def add_level(self, ngrams: np.ndarray, scores: np.ndarray, contexts: np.ndarray, weights: np.ndarray) -> None:
        """Put the next longer level on top; ``ngrams`` and ``contexts`` are sorted."""
        self.levels.append((ngrams, scores, contexts, weights))

    def score(self, ngrams: np.ndarray) -> np.ndarray:
        """log10 probability of each n-gram's last symbol, from the longest context that is known."""
        out, rest = np.zeros(len(ngrams)), np.arange(len(ngrams))
        for k in range(len(self.levels) - 1, -1, -1):
            seen, scores, contexts, weights = self.levels[k]
            keys = ngrams[rest] % self.radix**(k + 1)
            at, hit = _find(seen, keys)
            out[rest[hit]] += scores[at[hit]]
            rest, keys = rest[~hit], keys[~hit]
            at, known = _find(contexts, keys // self.radix)
            out[rest[known]] += weights[at[known]]
        out[rest] -= np.log10(self.radix)
        return out
