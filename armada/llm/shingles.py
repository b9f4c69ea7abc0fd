"""Word shingles of whole texts as 64-bit hashes, computed a batch at a time.

Words are runs of characters other than space and tab to carriage return, with
A-Z lower-cased.  Everything works on UTF-8 bytes, where those characters never
occur inside another one.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

BATCH_BYTES = 250_000

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_BYTE_CODES = np.random.default_rng(11).integers(1, 2**63, 256, dtype=np.uint64)
for _upper in range(65, 91):
    _BYTE_CODES[_upper] = _BYTE_CODES[_upper + 32]
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_known_powers: dict[np.uint64, np.ndarray] = {}


def _powers(base: np.uint64, n: int) -> np.ndarray:
    if len(_known_powers.get(base, ())) < n:
        steps = np.full(2 * n, base, dtype=np.uint64)
        steps[0] = 1
        _known_powers[base] = np.cumprod(steps)
    return _known_powers[base][:n]


def word_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start position and hash of every word in an array of UTF-8 bytes."""
    space = _IS_SPACE[data]
    edges = np.diff(np.concatenate(([True], space, [True])).astype(np.int8))
    starts, ends = np.flatnonzero(edges == -1), np.flatnonzero(edges == 1)
    if not len(starts):
        return starts, np.empty(0, dtype=np.uint64)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_CODES[data] * _powers(_BASE, len(data)), out=sums[1:])
    back = _powers(_INVERSE, len(data))
    return starts, mix((sums[ends] - sums[starts]) * back[starts])


def _shingles_of_batch(texts: list[bytes], width: int) -> Iterator[np.ndarray]:
    data = np.frombuffer(b"\n".join(texts), dtype=np.uint8)
    starts, words = word_hashes(data)
    bounds = np.cumsum([0] + [len(t) + 1 for t in texts])
    firsts = np.searchsorted(starts, bounds)
    rolled = np.zeros(max(0, len(words) - width + 1), dtype=np.uint64)
    for k in range(width):
        rolled = rolled * _BASE + words[k : k + len(rolled)]
    rolled = mix(rolled)
    for first, last in zip(firsts[:-1], firsts[1:]):
        if last - first >= width:
            yield np.unique(rolled[first : last - width + 1])
        elif last == first:
            yield np.empty(0, dtype=np.uint64)
        else:
            whole = np.uint64(last - first)
            for word in words[first:last]:
                whole = mix(np.array([whole * _BASE + word]))[0]
            yield np.array([whole], dtype=np.uint64)


def shingle_sets(texts: Iterable[str | None], width: int = 5) -> Iterator[np.ndarray]:
    """For each text, the sorted distinct hashes of its ``width``-word shingles.

    A text with fewer words gives its whole word sequence as one shingle; a
    null text or one without words gives an empty set.  Memory is bounded by
    one batch or one text, whichever is longer.
    """
    batch: list[bytes] = []
    size = 0
    with np.errstate(over="ignore"):
        for text in texts:
            raw = (text or "").encode("utf-8", "surrogatepass")
            if batch and size + len(raw) > BATCH_BYTES:
                yield from _shingles_of_batch(batch, width)
                batch, size = [], 0
            batch.append(raw)
            size += len(raw) + 1
        if batch:
            yield from _shingles_of_batch(batch, width)
