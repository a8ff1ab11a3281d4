"""Remove passages of 50 bytes or more that an earlier document already has.

Every 50-byte string of a text is a suffix cut at that depth; those that are equal have to meet.
In each string, the 16 bytes with the smallest hash are its anchor, so equal strings have equal
anchors and can be dealt out by them. First only the anchors' hashes travel, about one for 18
strings, to tell which occur in several texts. Those then travel with the bytes of all strings
around them.

A task sorts its share in two steps. The shallow step orders the anchors by their 16 bytes, as two
8-byte characters. Most differ there. The deep step takes the strings at equal places around equal
anchors, which share a long prefix, through a blind trie: it looks at a group's next 8 bytes and
branches only where members differ, so groups of true repeats are never sorted again. The smallest
id of each final group decides which strings are repeats, and they go back to their texts.

Texts travel in chunks of about ``CHUNK`` bytes. Defined cases: a null text counts as empty; a null
id comes after all others; equal ids don't remove each other's text; other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.staging import staged
from .arrays import chunks, groups, join_texts, mix
from .documents import NO_ID, solid_id, true_id

LENGTH = 50
ANCHOR = 16
CHUNK = 1 << 20
# Text whose anchors one task sorts.
BYTES_PER_TASK = 1 << 23
_PLACES = LENGTH - ANCHOR + 1  # where in a string its anchor can be
_LAST = np.iinfo(np.int64).max


def _pack(*arrays: np.ndarray) -> bytes:
    return zstandard.compress(b"".join(np.ascontiguousarray(a).tobytes() for a in arrays), 1)


def _unpack(blob: bytes, n: int, *kinds: str) -> list[np.ndarray]:
    data, at, out = zstandard.decompress(blob), 0, []
    for kind in kinds:
        out.append(np.frombuffer(data, kind, n, at))
        at += n * np.dtype(kind).itemsize
    return [*out, np.frombuffer(data, np.uint8, offset=at)]


def _words(text: np.ndarray) -> np.ndarray:
    """The 8 bytes from every place of ``text`` as one number, in the order of the bytes."""
    return np.ndarray(max(len(text) - 7, 0), ">u8", np.ascontiguousarray(text), strides=(1,))


def _load_chunks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Texts end to end, many in a row."""
    for batch in chunks(batches, chars=CHUNK):
        text, starts, ends = join_texts(batch["text"].tolist())
        yield pd.DataFrame({"chunk": [batch["row"].iloc[0]], "n": [len(batch)], "size": [len(text)],
                            "texts": [_pack(batch["doc_id"].to_numpy(np.int64), ends - starts, text)]})


def _open_chunk(row) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    ids, lengths, text = _unpack(row.texts, int(row.n), "i8", "i8")
    ends = np.cumsum(lengths)
    return ids, ends - lengths, ends, text


def find_anchors(text: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(anchor, first, last, owner): the places of all anchors, the first and last string that each
    has, and the text they are in. Strings that cross texts are left out."""
    counts = np.maximum(ends - starts - LENGTH + 1, 0)
    if not counts.any():
        return (np.zeros(0, np.int64),) * 4
    word = _words(text)
    low = mix(word[: len(text) - ANCHOR + 1].astype(np.uint64) * np.uint64(3) + word[8:].astype(np.uint64))
    low = (low & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(low), dtype=np.uint64)
    reach = 1
    while 2 * reach <= _PLACES:  # the smallest of 2, 4, 8, ... neighbours
        low, reach = np.minimum(low[:-reach], low[reach:]), 2 * reach
    low = np.minimum(low[: len(low) - (_PLACES - reach)], low[_PLACES - reach :])
    owner = np.repeat(np.arange(len(starts)), counts)
    string = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts) + starts[owner]
    anchor = (low[string] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    cut = np.flatnonzero(np.append(True, (anchor[1:] != anchor[:-1]) | (owner[1:] != owner[:-1])))
    return anchor[cut], string[cut], string[np.append(cut[1:], len(string)) - 1], owner[cut]


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All numbers of the ranges, one after another."""
    return np.arange(lengths.sum()) + np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)


def _keys(text: np.ndarray, anchor: np.ndarray, owner: np.ndarray, n_tasks: int) -> tuple[np.ndarray, ...]:
    """Each anchor's task, and the distinct (task, text, anchor) with their tasks, hashes and anchors."""
    word = _words(text)
    key = mix(word[anchor].astype(np.uint64) + mix(word[anchor + 8].astype(np.uint64)))
    task = (key % np.uint64(n_tasks)).astype(np.int64)
    order = np.lexsort((key, owner, task))
    new = np.append(True, (np.diff(key[order]) != 0) | (np.diff(owner[order]) != 0))
    which = np.empty(len(order), np.int64)
    which[order] = np.cumsum(new) - 1
    return task, task[order][new], key[order][new] >> np.uint64(24), which


def _by_task(task: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """(task, start, end) of the stretches of ``task``, which is in order."""
    cuts = np.flatnonzero(np.append(True, task[1:] != task[:-1]))
    return zip(task[cuts].tolist(), cuts, np.append(cuts[1:], len(task)))


def _announce(n_tasks: int):
    """The anchors of each chunk as hashes of five bytes, once for each text."""
    def announce(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                _, starts, ends, text = _open_chunk(row)
                anchor, _, _, owner = find_anchors(text, starts, ends)
                if len(anchor):
                    _, task, key, _ = _keys(text, anchor, owner, n_tasks)
                    key = np.ascontiguousarray(key).view(np.uint8).reshape(-1, 8)[:, :5]
                    yield pd.DataFrame([(t, row.chunk, b - a, key[a:b].tobytes()) for t, a, b in _by_task(task)],
                                       columns=["task", "chunk", "n", "keys"])
    return announce


def _find_shared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For each chunk's hashes, a bit each: whether another text has the same one."""
    for group in groups(batches, ["task"]):
        keys = np.zeros((int(group["n"].sum()), 8), np.uint8)
        keys[:, :5] = np.frombuffer(b"".join(group["keys"]), np.uint8).reshape(-1, 5)
        _, which, count = np.unique(keys.view(np.uint64).ravel(), return_inverse=True, return_counts=True)
        shared, ends = count[which] > 1, np.cumsum(group["n"])
        yield pd.DataFrame({"chunk": group["chunk"], "task": group["task"], "n": group["n"],
                            "bits": [np.packbits(shared[b - n : b]).tobytes() for n, b in zip(group["n"], ends)]})


def _deal(n_tasks: int):
    """The anchors that several texts have, with the strings around them."""
    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                if row.answers is None:  # its texts are too short for any anchor
                    continue
                ids, starts, ends, text = _open_chunk(row)
                anchor, first, last, owner = find_anchors(text, starts, ends)
                task, _, _, which = _keys(text, anchor, owner, n_tasks)
                answers = sorted(row.answers, key=lambda x: x["task"])
                shared = np.concatenate([np.unpackbits(np.frombuffer(x["bits"], np.uint8), count=x["n"]) for x in answers])
                chosen = np.flatnonzero(shared[which])
                if not len(chosen):
                    continue
                order, out = chosen[np.argsort(task[chosen], kind="stable")], []
                for t, a, b in _by_task(task[order]):
                    at = order[a:b]
                    around = text[_ranges(first[at], last[at] - first[at] + LENGTH)]
                    out.append((t, row.chunk, len(at), _pack(
                        ids[owner[at]], anchor[at].astype("u4"), (anchor[at] - first[at]).astype("u1"), (last[at] - first[at]).astype("u1"), around)))
                yield pd.DataFrame(out, columns=["task", "chunk", "n", "anchors"])
    return deal


def _split(order: np.ndarray, cls: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One level of the trie: order members within their class by ``keys`` where these differ.

    ``cls`` numbers the class of each member, in order. Members that end up alone drop out.
    """
    cuts = np.flatnonzero(np.append(True, cls[1:] != cls[:-1]))
    branches = np.minimum.reduceat(keys, cuts) != np.maximum.reduceat(keys, cuts)
    new = np.zeros(len(cls), bool)
    new[cuts] = True
    if branches.any():
        moved = np.flatnonzero(np.repeat(branches, np.diff(np.append(cuts, len(cls)))))
        by = moved[np.lexsort((keys[moved], cls[moved]))]
        order, keys = order.copy(), keys.copy()
        order[moved], keys[moved] = order[by], keys[by]
        new[1:] |= keys[1:] != keys[:-1]
    alone = new & np.append(new[1:], True)
    return order[~alone], np.cumsum(new)[~alone]


def repeated_strings(ids: np.ndarray, offset: np.ndarray, n_more: np.ndarray, around: np.ndarray) -> np.ndarray:
    """For each anchor a bit mask: bit d is set if the string that starts d bytes before the anchor
    also starts in a text with a smaller id."""
    lengths = n_more.astype(np.int64) + LENGTH
    at = np.cumsum(lengths) - lengths + offset
    word = _words(around)
    order, cls = np.arange(len(at)), np.zeros(len(at), np.int64)
    for depth in (0, 8):
        if len(order):
            order, cls = _split(order, cls, word[at[order] + depth].astype(np.uint64))
    gone = np.zeros(len(at), np.uint64)
    for before in range(_PLACES):
        has = (offset[order] >= before) & (before >= offset[order].astype(np.int64) - n_more[order])
        members, group = order[has], cls[has]
        for depth in (*range(0, LENGTH - 8, 8), LENGTH - 8):
            if len(members):
                members, group = _split(members, group, word[at[members] - before + depth].astype(np.uint64))
        if len(members):
            cuts = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
            least = np.repeat(np.minimum.reduceat(ids[members], cuts), np.diff(np.append(cuts, len(group))))
            gone[members[ids[members] > least]] |= np.uint64(1 << before)
    return gone


def _sort(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per chunk, the anchors with repeated strings."""
    for group in groups(batches, ["task"]):
        parts = [_unpack(blob, n, "i8", "u4", "u1", "u1") for blob, n in zip(group["anchors"], group["n"])]
        ids, anchor, offset, n_more, around = map(np.concatenate, zip(*parts))
        gone = repeated_strings(np.where(ids == NO_ID, _LAST, ids), offset, n_more, around)
        ends, out = np.cumsum(group["n"].to_numpy(np.int64)), []
        for chunk, a, b in zip(group["chunk"], np.append(0, ends), ends):
            some = a + np.flatnonzero(gone[a:b])
            if len(some):
                out.append((chunk, len(some), _pack(anchor[some], gone[some])))
        yield pd.DataFrame(out, columns=["chunk", "n", "repeats"])


def _remove(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each chunk with its repeats: what is left of its texts."""
    for chunk in (row for batch in batches for row in batch.itertuples()):
        ids, starts, ends, text = _open_chunk(chunk)
        begins = np.zeros(len(text) + 1, np.int64)
        for part in chunk.answers if chunk.answers is not None else []:
            anchor, gone, _ = _unpack(part["repeats"], int(part["n"]), "u4", "u8")
            for before in range(_PLACES):
                begins[anchor[(gone >> np.uint64(before)) & np.uint64(1) == 1].astype(np.int64) - before] = 1
        total = np.cumsum(begins)[:-1]
        covered = total > np.concatenate([np.zeros(min(LENGTH, len(text)), np.int64), total[:-LENGTH]])
        out = []
        for doc_id, a, b in zip(ids, starts, ends):
            hidden = covered[a:b]
            kept = text[a:b][~hidden].tobytes()
            out.append((doc_id, b - a, int(hidden.sum()), int((hidden[1:] & ~hidden[:-1]).sum() + hidden[:1].sum()), kept))
        yield pd.DataFrame(out, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_text"])


def remove_repeats(documents: DataFrame, digests_only: bool = False) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept_text) of every row; ``kept_text`` holds bytes.

    ``n_spans`` counts the removed stretches. With ``digests_only``, ``kept_sha256`` takes the place
    of ``kept_text``.
    """
    rows = documents.select(F.monotonically_increasing_id().alias("row"), solid_id(), "text")
    loaded = staged(rows.mapInPandas(_load_chunks, "chunk long, n long, size long, texts binary"), "chunks")
    n_tasks = max(1, -(-(loaded.agg(F.sum("size")).first()[0] or 0) // BYTES_PER_TASK))
    by_task = lambda rows: rows.repartition("task").sortWithinPartitions("task")
    answers = lambda rows, *columns: rows.groupBy("chunk").agg(F.collect_list(F.struct(*columns)).alias("answers"))
    # Both joins deal the texts out in the same way, so they are shuffled once.
    keys = by_task(loaded.mapInPandas(_announce(n_tasks), "task long, chunk long, n long, keys binary"))
    shared = keys.mapInPandas(_find_shared, "chunk long, task long, n long, bits binary")
    anchors = loaded.join(answers(shared, "task", "n", "bits"), "chunk", "left").mapInPandas(
        _deal(n_tasks), "task long, chunk long, n long, anchors binary")
    repeats = by_task(anchors).mapInPandas(_sort, "chunk long, n long, repeats binary")
    together = loaded.join(answers(repeats, "n", "repeats"), "chunk", "left")
    last, kind = ("kept_sha256", "string") if digests_only else ("kept_text", "binary")

    def finish(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for out in _remove(batches):
            if digests_only:
                out["kept_sha256"] = [hashlib.sha256(t).hexdigest() for t in out.pop("kept_text")]
            yield out

    return together.mapInPandas(finish, f"doc_id long, n_bytes long, n_removed long, n_spans long, {last} {kind}").withColumn("doc_id", true_id())
