"""Connected components of links that fit one task."""

from __future__ import annotations

import numpy as np


def smallest_reachable(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """Smallest node that each of ``n`` nodes reaches over the links (a, b)."""
    roots = np.arange(n)
    while True:
        new = roots.copy()
        np.minimum.at(new, a, roots[b])
        np.minimum.at(new, b, new[a])
        new = new[new]
        if (new == roots).all():
            return roots
        roots = new
