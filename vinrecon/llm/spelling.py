"""Group the spelling variants of a corpus: words that differ by one letter, and the common form they stand for.

Every occurrence of a word is counted over all texts. Two words are near if one inserted, deleted or
replaced letter turns one into the other, which is so exactly if their common prefix and common suffix
together reach the longer word's length less one. One of the two is then at least half of that, so
near words share a prefix or a suffix of half their length: words meet only in groups that share one.
Within a group, words are rows of padded matrices of code points, which are compared block by block.
A group that is too large for one task is dealt out as pairs of its parts.

A word's form is its near word of the largest count, if that is ``FORM_RATIO`` times its own or more.
Forms have forms of their own; the last one is the root.

Defined cases: a null text has no words; a null ``doc_id`` is written as nothing in front of the colon;
repeated rows count each time; other columns are ignored; an empty table gives no words.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.staging import staged
from .documents import NO_ID, solid_id

MIN_LETTERS = 7
MIN_COUNT = 2
FORM_RATIO = 10
# One occurrence in so many loses a letter.
TYPO_RATE = 31
# Distinct words that a task counts before it hands them on.
COUNTED_WORDS = 300_000
# Words of a group that one task compares with as many others.
PART_WORDS = 8_192
# Rows of the matrices that are compared at a time.
BLOCK = 256

# Bytes of Latin-1: letters stay, A-Z in lower case, anything else is a gap.
_LETTERS = bytes(b + 32 if 0x41 <= b <= 0x5A else b if 0x61 <= b <= 0x7A or b >= 0xC0 else 0x20 for b in range(256))


def words_of(doc_id: int | None, text: str | None, typo_rate: int = TYPO_RATE) -> Iterator[bytes]:
    """The words of a text of ``MIN_LETTERS`` or more letters, in Latin-1, typing errors included.

    To measure how well variants are found, a checksum of document and word picks occurrences that lose
    one letter.
    """
    if not text:
        return
    before = zlib.crc32(b"%d:" % doc_id if doc_id is not None else b":")
    for word in text.encode("latin-1", "replace").translate(_LETTERS).split():
        if len(word) >= MIN_LETTERS:
            h = zlib.crc32(word if word.isascii() else word.decode("latin-1").encode(), before)
            if h % typo_rate == 0:
                at = h % len(word)
                word = word[:at] + word[at + 1 :]
                if len(word) < MIN_LETTERS:
                    continue
            yield word


def count_words(documents: DataFrame) -> DataFrame:
    """(word, n) of the words that occur at least ``MIN_COUNT`` times."""
    def table(counts: Counter) -> pd.DataFrame:
        return pd.DataFrame({"word": [w.decode("latin-1") for w in counts], "n": list(counts.values())})

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = Counter()
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].tolist(), batch["text"]):
                counts.update(words_of(None if doc_id == NO_ID else doc_id, text))
                if len(counts) >= COUNTED_WORDS:
                    yield table(counts)
                    counts = Counter()
        if counts:
            yield table(counts)

    counted = documents.select(solid_id(), "text").mapInPandas(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= MIN_COUNT)


def _matrices(words: list[bytes], pad: int) -> tuple[np.ndarray, np.ndarray]:
    """The words as columns of code points, padded at their end, and reversed."""
    width = max(map(len, words)) if words else 0
    rows = lambda texts: np.frombuffer(b"".join(t.ljust(width, bytes([pad])) for t in texts), np.uint8).reshape(-1, width).T
    return np.ascontiguousarray(rows(words)), np.ascontiguousarray(rows([w[::-1] for w in words]))


def _shared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Length of the common start of each column of ``a`` with each of ``b``."""
    same = np.ones((a.shape[1], b.shape[1]), bool)
    length = np.zeros(same.shape, np.uint8 if len(a) < 255 else np.int32)
    for at, (x, y) in enumerate(zip(a, b)):
        same &= x[:, None] == y
        if at % 8 == 7 and not same.any():
            break
        length += same
    return length


def near_pairs(words: list[bytes], group: np.ndarray, part: np.ndarray, size: np.ndarray, by_suffix: np.ndarray,
               block: int = BLOCK) -> tuple[np.ndarray, np.ndarray]:
    """(i, j) of the near words within groups, which lie together.

    A group compares words of ``size`` letters with each other and with those of one letter less, and
    only words of different parts, or of part -1. A pair that shares a prefix too is left to its group there.
    """
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.searchsorted(group, group, "right")
    starts = range(0, len(words), block)
    # The padding of one side never equals that of the other.
    lefts, rights = ([_matrices(words[s : s + block], pad) for s in starts] for pad in (0, 1))
    found = [(np.zeros(0, np.int64),) * 2]
    for at, start in enumerate(starts):
        rows = slice(start, min(start + block, len(words)))
        least = (size[rows, None] - 1).astype(np.int32)
        for to in range(at, -(-ends[rows.stop - 1] // block)):
            prefix, suffix = (_shared(a, b) for a, b in zip(lefts[at], rights[to]))
            i, j = np.nonzero(np.add(prefix, suffix, dtype=np.int32) >= least)
            common, i, j = prefix[i, j], i + start, j + to * block
            n = size[i]
            keep = (i < j) & (group[i] == group[j]) & (np.maximum(lengths[i], lengths[j]) == n)
            keep &= ((part[i] < 0) | (part[i] != part[j])) & (~by_suffix[i] | (common < n // 2))
            found.append((i[keep], j[keep]))
    return tuple(map(np.concatenate, zip(*found)))


def _compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For each word of a batch of whole groups: how many near words they hold, and the most frequent one."""
    for rows in _whole_groups(batches):
        words = [w.encode("latin-1") for w in rows["word"]]
        group = rows.groupby(["size", "by_suffix", "affix", "tile"], sort=False).ngroup().to_numpy()
        i, j = near_pairs(words, group, rows["part"].to_numpy(), rows["size"].to_numpy(np.int64), rows["by_suffix"].to_numpy())
        if not len(i):
            continue
        i, j = np.concatenate([i, j]), np.concatenate([j, i])
        n, text = rows["n"].to_numpy(), np.array(words, object)
        order = np.lexsort((pd.factorize(text, sort=True)[0][j], -n[j], i))
        i, j = i[order], j[order]
        first = np.flatnonzero(np.append(True, i[1:] != i[:-1]))
        yield pd.DataFrame({"word": rows["word"].to_numpy()[i[first]], "n_near": np.diff(np.append(first, len(i))),
                            "near": rows["word"].to_numpy()[j[first]], "near_n": n[j[first]]})


def _whole_groups(batches: Iterator[pd.DataFrame], rows: int = 4 * PART_WORDS) -> Iterator[pd.DataFrame]:
    """The batches, cut anew so that no group of rows is split."""
    keys, held = ["size", "by_suffix", "affix", "tile"], None
    for batch in batches:
        held = batch if held is None else pd.concat([held, batch], ignore_index=True)
        if len(held) >= rows:
            last = (held[keys] == held[keys].iloc[-1]).all(axis=1).to_numpy()
            cut = len(held) - np.argmin(last[::-1]) if not last.all() else 0
            if cut:
                yield held.iloc[:cut].reset_index(drop=True)
                held = held.iloc[cut:].reset_index(drop=True)
    if held is not None and len(held):
        yield held


def near_words(words: DataFrame, part_words: int = PART_WORDS) -> DataFrame:
    """(word, n_near, near, near_n) per word and group that holds near words of it; ``words`` has word and n.

    Near words are never paired as rows: each comparison gives a count and the most frequent near word.
    """
    length = F.length("word")
    # As the longer word of a pair, or as long as the other, a word's group has its own size; else one more.
    keys = F.explode(F.array(*[
        F.struct(size.alias("size"), F.lit(suffix).alias("by_suffix"),
                 (F.right("word", F.floor(size / 2)) if suffix else F.left("word", F.floor(size / 2))).alias("affix"))
        for size in (length, length + 1) for suffix in (False, True)]))
    grouped = words.select("word", "n", keys.alias("key")).select("word", "n", "key.*")
    on = ["size", "by_suffix", "affix"]
    large = grouped.groupBy(*on).count().where(F.col("count") > part_words).select(
        *on, F.ceil(F.col("count") / part_words).cast("int").alias("parts"))
    parts = F.coalesce("parts", F.lit(1))
    own = F.pmod(F.xxhash64("word"), parts).cast("int")
    dealt = grouped.join(large, on, "left").select("word", "n", *on, parts.alias("parts"), own.alias("own")).select(
        "*", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
    tiles = dealt.select(
        "word", "n", *on, (F.least("own", "other") * F.col("parts") + F.greatest("own", "other")).alias("tile"),
        F.when(F.col("own") == F.col("other"), -1).otherwise(F.col("own")).alias("part"))
    return tiles.repartition(*on, "tile").sortWithinPartitions(*on, "tile").mapInPandas(
        _compare, "word string, n_near long, near string, near_n long")


def spelling_variants(documents: DataFrame) -> DataFrame:
    """(word, n, n_near, form, form_n, root) of every word."""
    words = staged(count_words(documents), "words")
    near = near_words(words).select(
        "word", F.lit(None).cast("long").alias("n"), "n_near",
        F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("word")).alias("best"))
    alone = words.select("word", "n", F.lit(0).cast("long").alias("n_near"))
    found = alone.unionByName(near, allowMissingColumns=True).groupBy("word").agg(
        F.max("n").alias("n"), F.sum("n_near").alias("n_near"), F.min("best").alias("best"))
    common = -F.col("best.less") >= FORM_RATIO * F.col("n")
    variants = staged(found.select("word", "n", "n_near", F.when(common, F.col("best.word")).alias("form"),
                                   F.when(common, -F.col("best.less")).alias("form_n")), "variants")
    roots = last_forms(variants.where(F.col("form").isNotNull()).select("word", F.col("form").alias("root")))
    return variants.join(roots, "word", "left").select(
        "word", "n", "n_near", "form", "form_n", F.coalesce("root", "word").alias("root"))


def last_forms(forms: DataFrame) -> DataFrame:
    """(word, root) with every root followed to the last form. Each round doubles the steps taken; counts
    grow ``FORM_RATIO`` times with each step, so a handful of rounds is enough for any corpus."""
    while True:
        onward = forms.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        followed = staged(forms.join(onward, "root", "left"), "forms")
        if followed.where(F.col("_next").isNotNull()).isEmpty():
            return forms
        forms = followed.select("word", F.coalesce("_next", "root").alias("root"))
