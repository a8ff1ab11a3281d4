"""Texts of a batch laid end to end as bytes, for numpy."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd

# Characters of text worked on at a time: the arrays of a chunk then stay small and in cache.
CHUNK_CHARS = 1 << 18


def chunks(batches: Iterable[pd.DataFrame], column: str = "text", chars: int = CHUNK_CHARS) -> Iterator[pd.DataFrame]:
    """The rows of ``batches`` in frames of about ``chars`` characters; a longer text comes alone."""
    for batch in batches:
        size = batch[column].str.len().fillna(0).to_numpy(np.int64)
        part = (np.cumsum(size) - size) // chars
        cuts = np.flatnonzero(np.diff(part)) + 1
        for a, b in zip([0, *cuts], [*cuts, len(batch)]):
            if b > a:
                yield batch.iloc[a:b].reset_index(drop=True)


def groups(batches: Iterable[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """Each group of rows that share ``keys``, from batches sorted by them; a group may span batches."""
    open_rows, last = [], None
    for batch in batches:
        if batch.empty:
            continue
        new = (batch[keys] != batch[keys].shift()).any(axis=1).to_numpy()
        new[0] = last is None or tuple(batch[keys].iloc[0]) != last
        cuts = np.flatnonzero(new)
        last = tuple(batch[keys].iloc[-1])
        for a, b in zip(np.concatenate([[0], cuts]), np.concatenate([cuts, [len(batch)]])):
            if a in cuts and open_rows:
                yield open_rows[0] if len(open_rows) == 1 else pd.concat(open_rows, ignore_index=True)
                open_rows = []
            if b > a:
                open_rows.append(batch.iloc[a:b])
    if open_rows:
        yield pd.concat(open_rows, ignore_index=True)


def join_texts(texts, gap: bytes = b"") -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(bytes, starts, ends) of the texts in one array; null counts as empty, ``gap`` follows each."""
    encoded = [t.encode() if isinstance(t, str) else b"" for t in texts]
    lengths = np.fromiter(map(len, encoded), np.int64, len(encoded))
    ends = np.cumsum(lengths + len(gap)) - len(gap)
    return np.frombuffer(gap.join(encoded) + gap, np.uint8), ends - lengths, ends


def sums(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sum of ``values[start:end]`` for each range; ranges may be empty."""
    total = np.concatenate([[0], np.cumsum(values, dtype=np.float64 if values.dtype.kind == "f" else np.int64)])
    return total[np.maximum(ends, starts)] - total[starts]


_MIX = np.uint64(0x9E3779B97F4A7C15)
_POWERS = np.uint64(0xD6E8FEB86659FD93) ** np.arange(256, dtype=np.uint64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all 64-bit values."""
    h = (h ^ (h >> np.uint64(32))) * _MIX
    return h ^ (h >> np.uint64(29))


def hash_words(text: np.ndarray, gap: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(hashes, starts, ends) of the words of ``text``: its runs of bytes that aren't ``gap``.

    A word's hash is the sum of its bytes, each times a factor for its place in the word. The last
    byte of ``text`` has to be a gap.
    """
    before = np.concatenate([[True], gap[:-1]])
    starts, ends = np.flatnonzero(~gap & before), np.flatnonzero(gap & ~before)
    if not len(starts):
        return np.zeros(0, np.uint64), starts, ends
    place = np.arange(len(text)) - np.repeat(np.append(0, starts), np.diff(np.concatenate([[0], starts, [len(text)]])))
    factor = _POWERS[place & 255]
    if place.max() > 255:
        factor = factor * ((place >> 8).astype(np.uint64) * np.uint64(2) + np.uint64(1))
    terms = np.where(gap, np.uint64(0), (text + np.uint64(1)) * factor)
    total = np.concatenate([[np.uint64(0)], np.cumsum(terms, dtype=np.uint64)])
    return mix(total[ends] - total[starts]), starts, ends


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` words."""
    n = max(len(words) - size + 1, 0)
    out = np.zeros(n, np.uint64)
    for i in range(size):
        out = mix(out) + words[i : i + n]
    return mix(out)
