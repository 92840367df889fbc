"""Hashes of the character n-grams of a text."""

from __future__ import annotations

import numpy as np

_STEP, _SPREAD = np.uint32(0x01000193), np.uint32(0x9E3779B1)


def gram_hashes(text: str, lengths: tuple[int, ...]) -> np.ndarray:
    """32-bit hashes of all n-grams of the given lengths in the small-letter text, repeats included."""
    codes = np.frombuffer(text.lower().encode("utf-32-le"), np.uint32)
    out, rolling = [], np.zeros(len(codes), np.uint32)
    for n in range(1, max(lengths) + 1):
        if len(codes) < n:
            break
        rolling = rolling[: len(codes) - n + 1] * _STEP + codes[n - 1 :]
        if n in lengths:
            spread = (rolling ^ (rolling >> np.uint32(15)) ^ np.uint32(n)) * _SPREAD
            out.append((spread ^ (spread >> np.uint32(13))) * _SPREAD)
    return np.concatenate(out) if out else np.zeros(0, np.uint32)
