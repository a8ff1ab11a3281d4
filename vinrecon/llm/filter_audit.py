"""How document filters interact: what each removes, alone and after the others, in every order.

Five filters look at whole texts: too few words (A), too few distinct words (B), too many capitals (C),
symbols of markup and code (D), and a text that a document with a smaller ``doc_id`` has as well (E).

Equal texts are found with radix tries, whose leaves hold the smallest ``doc_id`` of their text. Each
task first puts its own texts into a trie, so that of the copies it holds only the first goes on. The
others are known as copies by then and travel without their text. The remaining texts are dealt to
tasks by ranges of prefixes, each as long as it has to be to cut the corpus evenly, and a second trie
per range settles them. What is left of a document is a mask of the filters that it fails. The audit
counts masks, so its cost doesn't depend on the number of orders.

Defined cases: a null text counts as empty; a null source is the part ``''``; a null ``doc_id`` is
larger than any other; rows with the same ``doc_id`` aren't copies of each other; a document counts as
good or toxic if any of its labels says so; an empty table gives no parts.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from itertools import permutations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.staging import staged
from .documents import NO_ID, solid_id

FILTERS = "ABCDE"
MIN_WORDS = 50
MIN_DISTINCT_PERCENT = 65
MAX_CAPITAL_PERCENT = 5
COPY = 1 << FILTERS.index("E")

# Characters of text in a task's first trie.
TRIE_CHARS = 1 << 25
# Texts sampled for each cut between ranges.
TEXTS_PER_CUT = 16
# Characters of a prefix at first.
PREFIX_CHARS = 64
# Ranges for each shuffle partition: a task works on one at a time.
RANGES_PER_PARTITION = 4

_CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_SYMBOLS = re.compile(r"[#$%&*|]")


def text_mask(text: str) -> int:
    """Which of the filters A to D a text fails, one bit each."""
    data = text.encode()
    words = data.split()  # bytes are split at ASCII white space only
    fails = (
        len(words) < MIN_WORDS,
        100 * len(set(words)) < MIN_DISTINCT_PERCENT * len(words),
        100 * (len(data) - len(data.translate(None, _CAPITALS))) > MAX_CAPITAL_PERCENT * len(text),
        _SYMBOLS.search(text) is not None,
    )
    return sum(fail << bit for bit, fail in enumerate(fails))


class RadixTrie:
    """Texts with the smallest id of each. An edge holds the characters that no branching interrupts."""

    def __init__(self):
        self.root = [None, {}]  # the least id of the text that ends here, and (label, node) by first character

    def add(self, text: str, id_: int) -> list:
        """Insert ``text``; its leaf, whose first item is the smallest id once all texts are in."""
        node, at = self.root, 0
        while at < len(text):
            label, below = node[1].get(text[at], (None, None))
            if label is None:
                below = [None, {}]
                node[1][text[at]] = (text[at:], below)
                at = len(text)
            elif text.startswith(label, at):
                at += len(label)
            else:
                shared = common_prefix(label, text[at : at + len(label)])
                middle = [None, {label[shared]: (label[shared:], below)}]
                node[1][text[at]] = (label[:shared], middle)
                below, at = middle, at + shared
            node = below
        node[0] = id_ if node[0] is None else min(node[0], id_)
        return node


def common_prefix(a: str, b: str) -> int:
    """Length of the common prefix, by halving: long texts are compared at the speed of memory."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


def prefix_cuts(documents: DataFrame, ranges: int) -> list[str]:
    """Up to ``ranges`` prefixes, in order, that cut the texts into about equal ranges.

    They come from a sample of ``TEXTS_PER_CUT`` texts for each cut, which only decides how evenly the
    work is dealt. Prefixes that too many of these texts share grow until they tell the texts apart.
    """
    share = min(1.0, ranges * TEXTS_PER_CUT / max(documents.count(), 1))
    sample = staged(documents.sample(share, seed=1).select(F.coalesce("text", F.lit("")).alias("text")), "text-sample")
    weights, length = {}, PREFIX_CHARS
    while True:
        head = F.left("text", F.lit(length)).alias("head")
        found = {row.head: row["count"] for row in sample.groupBy(head).count().collect()}
        # At most ``ranges`` prefixes can be shared so often.
        shared = [h for h, n in found.items() if n > TEXTS_PER_CUT and len(h) == length]
        weights |= {h: n for h, n in found.items() if h not in shared}
        if not shared:
            break
        often = documents.sparkSession.createDataFrame([(h,) for h in shared], "head string")
        sample = sample.withColumn("head", head).join(F.broadcast(often), "head", "left_semi").select("text")
        length *= 4
    cuts, seen, last = [], 0, ""
    for head in sorted(weights):
        if seen >= TEXTS_PER_CUT:
            cuts.append(head[: common_prefix(last, head) + 1])
            seen = 0
        seen, last = seen + weights[head], head
    return cuts


def failed_filters(documents: DataFrame) -> DataFrame:
    """(doc_id, part, mask) of every document; bit i of the mask is set if it fails the i-th filter."""
    spark = documents.sparkSession
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    shared_cuts = spark.sparkContext.broadcast(prefix_cuts(documents, partitions * RANGES_PER_PARTITION))

    def settled(rows: Iterable[tuple]) -> pd.DataFrame:
        return pd.DataFrame(rows, columns=["range", "doc_id", "part", "mask", "text"]).astype({"text": object})

    def first(held: list[tuple], cuts: list[str]) -> pd.DataFrame:
        # A copy goes anywhere, as nothing is left to compare; its id spreads it over the ranges.
        return settled([(id_ % (len(cuts) + 1), id_, part, mask | COPY, None) if id_ > leaf[0]
                        else (bisect_right(cuts, text), id_, part, mask, text) for id_, part, mask, text, leaf in held])

    def within_task(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        trie, held, chars = RadixTrie(), [], 0
        for batch in batches:
            for id_, part, text in zip(batch["doc_id"].tolist(), batch["part"], batch["text"]):
                held.append((id_, part, text_mask(text), text, trie.add(text, id_)))
                chars += len(text)
            if chars >= TRIE_CHARS:
                yield first(held, shared_cuts.value)
                trie, held, chars = RadixTrie(), [], 0
        yield first(held, shared_cuts.value)

    def across_tasks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Rows sorted by range: one trie at a time."""
        trie, held, now = RadixTrie(), [], None
        done = lambda: pd.DataFrame([(id_, part, mask | COPY * (id_ > leaf[0])) for id_, part, mask, leaf in held],
                                    columns=["doc_id", "part", "mask"])
        for batch in batches:
            for at, id_, part, mask, text in zip(*(batch[c] for c in batch.columns)):
                if at != now:
                    yield done()
                    trie, held, now = RadixTrie(), [], at
                held.append((id_, part, mask, [id_] if text is None else trie.add(text, id_)))
        yield done()

    # Without an id a row comes last, and is no copy of another one without.
    order = F.when(F.col("doc_id") == NO_ID, F.lit(2**63 - 1)).otherwise(F.col("doc_id")).alias("doc_id")
    rows = documents.select(solid_id(), F.coalesce("source", F.lit("")).alias("part"), F.coalesce("text", F.lit("")).alias("text"))
    found = (rows.select(order, "part", "text").mapInPandas(within_task, "range long, doc_id long, part string, mask int, text string")
             .repartitionById(partitions, F.pmod("range", F.lit(partitions)).cast("int")).sortWithinPartitions("range")
             .mapInPandas(across_tasks, "doc_id long, part string, mask int"))
    return found.select(F.nullif("doc_id", F.lit(2**63 - 1)).alias("doc_id"), "part", "mask")


def filter_steps(spark: SparkSession) -> DataFrame:
    """(filter_order, step, mask, outcome flags) for each order of the filters, step and mask: a fixed table."""
    rows = []
    for order in map("".join, permutations(FILTERS)):
        before = 0
        for step, name in enumerate(order, 1):
            bit = 1 << FILTERS.index(name)
            rows += [(order, step, name, mask, not mask & (before | bit), bool(mask & bit) and not mask & before,
                      bool(mask & bit and mask & before), mask == bit) for mask in range(1 << len(FILTERS))]
            before |= bit
    return spark.createDataFrame(
        pd.DataFrame(rows, columns=["filter_order", "step", "filter", "mask", "kept", "removed", "redundant", "unique_fails"]),
        "filter_order string, step int, filter string, mask int, kept boolean, removed boolean, redundant boolean, unique_fails boolean")


def audit_filters(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per part, order of the filters and step, with counts of documents.

    ``kept`` after the step; ``removed`` by its filter there; ``redundant``: failing it, but removed
    earlier; ``unique_fails``: failing no other filter; ``good_lost`` and ``toxic_lost``: removed there
    and labelled so; ``shapley``: removed by this filter over all orders, at any step.
    """
    known = labels.groupBy("doc_id").agg(F.max((F.col("quality") == 1).cast("int")).alias("good"),
                                         F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    counts = failed_filters(documents).join(known, "doc_id", "left").groupBy("part", "mask").agg(
        F.count("*").alias("n"), F.sum(F.coalesce("good", F.lit(0))).alias("good"), F.sum(F.coalesce("toxic", F.lit(0))).alias("toxic"))
    total = lambda when, what, name: F.sum(F.when(F.col(when), F.col(what)).otherwise(0)).alias(name)
    steps = counts.join(F.broadcast(filter_steps(documents.sparkSession)), "mask").groupBy("part", "filter_order", "step", "filter").agg(
        *[total(name, "n", name) for name in ("kept", "removed", "redundant", "unique_fails")],
        total("removed", "good", "good_lost"), total("removed", "toxic", "toxic_lost"))
    every_order = Window.partitionBy("part", "filter")
    return steps.withColumn("shapley", F.sum("removed").over(every_order)).drop("filter")
