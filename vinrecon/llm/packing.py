"""Pack documents into training sequences of a fixed number of tokens, wasting as little as possible.

A document is its token ids and one end token. Only a document longer than a sequence is cut, into
pieces of a whole sequence and a shorter last one. Each task tokenizes its documents and packs their
pieces: longest first, each into the fullest sequence that still has room. Nearly full sequences are
finished. The others are then items themselves: they are dealt to fewer tasks, which merge them by the
same rule, until one task has seen all that are left or merging no longer helps. Texts never leave the
task that reads them, and a task holds a bounded number of pieces.

The tokenizer has to split texts at white space and drop it, as word tokenizers do. Each worker then
tokenizes a stretch of text without white space once and remembers its ids.

Defined cases: a null or empty text is the end token alone; rows with the same ``doc_id``, or none, are
packed one by one; other columns are ignored; an empty table gives no sequences.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ..sources.staging import staged
from .arrays import chunks
from .documents import solid_id, true_id

SEQUENCE_TOKENS = 2048
END_ID = 0
# Sequences with at most this many tokens free are finished.
NEARLY_FULL = 8
# Pieces or sequences that a task packs at a time.
ITEMS_PER_TASK = 100_000
# Merging goes on while it saves at least this share of the unfinished sequences.
LEAST_GAIN = 0.01
# Stretches of text that a worker remembers.
REMEMBERED = 1_000_000

_LATIN_WORD = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+")
_COLUMNS = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long, free long"


class StretchIds(dict):
    """The token ids, as little-endian 32-bit integers, of any UTF-8 text without white space.

    Words of Latin letters go straight to the tokenizer's model, letter by letter in its own alphabet;
    normalising and splitting each of them anew takes most of a tokenizer's time.
    """

    def __init__(self, definition: str):
        super().__init__()
        self.definition = definition
        self.tokenizer = Tokenizer.from_str(definition)
        self.model = self.tokenizer.model
        self.letters = {ord(c): self._in_alphabet(c) for c in map(chr, range(0x100)) if _LATIN_WORD.fullmatch(c)}

    def __reduce__(self):
        return StretchIds, (self.definition,)

    def _in_alphabet(self, letter: str) -> str:
        if self.tokenizer.normalizer:
            letter = self.tokenizer.normalizer.normalize_str(letter)
        return "".join(part for part, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(letter))

    def __missing__(self, stretch: bytes) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        text = stretch.decode()
        if _LATIN_WORD.fullmatch(text):
            found = np.array([t.id for t in self.model.tokenize(text.translate(self.letters))], "<u4").tobytes()
        elif _LATIN_WORD.fullmatch(word := text.rstrip(".,")):  # marks after a word are tokens of their own
            found = self[word.encode()] + self[text[len(word):].encode()]
        else:
            found = np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        self[stretch] = found
        return found

    def of(self, text: str | None) -> bytes:
        return b"".join([self[s] for s in text.encode().split()]) if text else b""


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """(bin, offset) of each item: longest first, each into the fullest bin with room for it."""
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    with_free = [[] for _ in range(capacity + 1)]
    some_free, n_bins = 0, 0  # bit i of some_free: a bin with i free exists
    sizes = lengths.tolist()
    for item in np.argsort(-lengths, kind="stable").tolist():
        size = sizes[item]
        if roomy := some_free >> size:
            free = size + (roomy & -roomy).bit_length() - 1
            at = with_free[free].pop()
            if not with_free[free]:
                some_free ^= 1 << free
        else:
            free, at, n_bins = capacity, n_bins, n_bins + 1
        bins[item], offsets[item] = at, capacity - free
        with_free[free - size].append(at)
        some_free |= 1 << (free - size)
    return bins, offsets


def merge_sequences(rows: pd.DataFrame, capacity: int) -> pd.DataFrame:
    """``rows`` with their sequences merged by best fit; a merged one takes the smallest id of its parts."""
    ids, at = np.unique(rows["sequence_id"], return_inverse=True)
    filled = np.bincount(at, rows["length"]).astype(np.int64)
    bins, offsets = best_fit(filled, capacity)
    names = np.full(bins.max() + 1, np.iinfo(np.int64).max)
    np.minimum.at(names, bins, ids)
    free = capacity - np.bincount(bins, filled).astype(np.int64)
    return rows.assign(sequence_id=names[bins][at], offset=rows["offset"] + offsets[at], free=free[bins][at])


def _cut(batches: Iterator[pd.DataFrame], ids_of: StretchIds, capacity: int) -> Iterator[list[tuple]]:
    """The pieces of each document, every one in a sequence of its own."""
    number = TaskContext.get().partitionId() << 40
    end = np.array([END_ID], "<u4").tobytes()
    for batch in chunks(batches):
        for doc_id, text in zip(batch["doc_id"].tolist(), batch["text"]):
            ids = memoryview(ids_of.of(text) + end)
            yield [(doc_id, k, k * capacity, len(part := ids[at : at + 4 * capacity]) // 4, zlib.crc32(part), number + k, 0, 0)
                   for k, at in enumerate(range(0, len(ids), 4 * capacity))]
            number += -(-len(ids) // (4 * capacity))


def pack_documents(documents: DataFrame, tokenizer_file: str, capacity: int = SEQUENCE_TOKENS,
                   items_per_task: int = ITEMS_PER_TASK) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32, sequence_id, offset) of every piece.

    ``start`` counts the document's tokens before the piece, ``offset`` those before it in its sequence;
    ``ids_crc32`` is the checksum of its ids as little-endian 32-bit integers.
    """
    ids_of = documents.sparkSession.sparkContext.broadcast(StretchIds(Path(tokenizer_file).read_text(encoding="utf-8")))
    names = [c.split()[0] for c in _COLUMNS.split(", ")]

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = []
        for pieces in _cut(batches, ids_of.value, capacity):
            held += pieces
            if len(held) >= items_per_task:
                yield merge_sequences(pd.DataFrame(held, columns=names), capacity)
                held = []
        if held:
            yield merge_sequences(pd.DataFrame(held, columns=names), capacity)

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, n = [], 0
        for batch in batches:  # sorted, so a sequence ends where the next one begins
            held.append(batch)
            n += batch["sequence_id"].nunique()
            if n >= items_per_task:
                rows = pd.concat(held, ignore_index=True)
                last = rows["sequence_id"] == rows["sequence_id"].iloc[-1]
                if not last.all():
                    yield merge_sequences(rows[~last], capacity)
                    held, n = [rows[last]], 1
        if held:
            yield merge_sequences(pd.concat(held, ignore_index=True), capacity)

    packed = staged(documents.select(solid_id(), "text").mapInPandas(pack, _COLUMNS), "sequences")
    done, turn = packed.where(F.col("free") <= NEARLY_FULL), 0
    unfinished, n_left = _unfinished(packed)
    while n_left:
        tasks, turn = -(-n_left // items_per_task), turn + 1
        merged = staged(unfinished.repartition(tasks, F.xxhash64("sequence_id", F.lit(turn)))
                        .sortWithinPartitions("sequence_id").mapInPandas(merge, _COLUMNS), "sequences")
        unfinished, n_now = _unfinished(merged)
        if tasks == 1 or n_now > (1 - LEAST_GAIN) * n_left:
            done = done.unionByName(merged)
            break
        done, n_left = done.unionByName(merged.where(F.col("free") <= NEARLY_FULL)), n_now
    return done.select(true_id(), *names[1:-1])


def _unfinished(packed: DataFrame) -> tuple[DataFrame, int]:
    """The rows of sequences with room, and the number of these sequences."""
    rows = packed.where(F.col("free") > NEARLY_FULL)
    return rows, rows.where("offset = 0").count()
