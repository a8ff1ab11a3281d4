"""Packing, the filter audit and spelling variants against plain-Python statements, on small rows made up for these tests."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from vinrecon.llm.filter_audit import RadixTrie, audit_filters, common_prefix
from vinrecon.llm.jobs import WORD_TOKENIZER
from vinrecon.llm.packing import StretchIds, best_fit, pack_documents
from vinrecon.llm.spelling import near_pairs, near_words, spelling_variants

# "range", "free" and "near" clash with names that the operators use themselves.
SCHEMA = "doc_id long, text string, lang string, source string, range string, free int, near int"


def _rows():
    rng = random.Random(11)
    syllables = ["ma", "ré", "tion", "ka", "lo", "ñu", "the", "s", "on", "er", "Al", "×y"]
    vocabulary = ["".join(rng.choice(syllables) for _ in range(rng.randrange(2, 6))) for _ in range(150)]
    prose = lambda n: " ".join(rng.choice(vocabulary[: rng.randrange(1, 150)]) for _ in range(n))
    texts = [prose(rng.randrange(1, 200)) for _ in range(60)]
    texts += [prose(9_000), None, "", " \t\n", "SHOUTED " * 60, "a|b " * 55, texts[3], texts[3], texts[3] + "x", texts[5] + " tail", "日本語 ΟΣ İz it's 'll 12a", "x" * 30_000]
    rows = [(i, t) for i, t in enumerate(texts)] + [(3, texts[3]), (None, texts[3]), (None, texts[1] + "!"), (None, texts[1] + "!"), (2**60, texts[7]), (-5, texts[8])]
    return [(i, t, "en", [None, "", "b", "a"][k % 4], "r", k, k) for k, (i, t) in enumerate(rows)]


@pytest.fixture(scope="module")
def rows():
    return _rows()


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], WORD_TOKENIZER)


@pytest.mark.parametrize("items", [100_000, 7])
def test_packing_keeps_every_token(documents, rows, nothing, tokenizer_file, items):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    want = Counter()
    for r in rows:
        ids = np.array(tokenizer.encode(r[1] or "", add_special_tokens=False).ids + [0], "<u4")
        for k, at in enumerate(range(0, len(ids), 2048)):
            part = ids[at : at + 2048]
            want[r[0], k, at, len(part), zlib.crc32(part.tobytes())] += 1
    got = pack_documents(documents, tokenizer_file, items_per_task=items).collect()
    assert Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in got) == want
    sequences = defaultdict(list)
    for r in got:
        sequences[r.sequence_id].append((r.offset, r.length))
    for parts in sequences.values():
        parts.sort()
        assert [at for at, _ in parts] == [sum(n for _, n in parts[:k]) for k in range(len(parts))]
        assert sum(n for _, n in parts) <= 2048
    if items > len(rows):
        assert len(sequences) <= -(-sum(r.length for r in got) // 2048) + 1
    assert pack_documents(nothing, tokenizer_file).count() == 0


@given(st.text())
@settings(max_examples=300, deadline=None)
def test_stretches_have_the_tokenizers_ids(text):
    path = os.path.join(os.environ["TOKENIZER_DIR"], WORD_TOKENIZER)
    ids_of = test_stretches_have_the_tokenizers_ids.__dict__.setdefault("ids", StretchIds(open(path, encoding="utf-8").read()))
    assert np.frombuffer(ids_of.of(text), "<u4").tolist() == ids_of.tokenizer.encode(text, add_special_tokens=False).ids


@given(st.lists(st.integers(1, 50), max_size=80))
def test_best_fit_places_items_side_by_side(lengths):
    bins, offsets = best_fit(np.array(lengths, np.int64), 50)
    for b in set(bins.tolist()):
        parts = sorted((offsets[i], lengths[i]) for i in np.flatnonzero(bins == b))
        assert [at for at, _ in parts] == np.cumsum([0, *[n for _, n in parts[:-1]]]).tolist() and sum(n for _, n in parts) <= 50
    filled = np.bincount(bins, lengths) if lengths else []
    assert sum(2 * f <= 50 for f in filled) <= 1


def _failed(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {name for name, fails in {
        "A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), "D": bool(re.search(r"[#$%&*|]", text))}.items() if fails}


def test_filter_audit(spark, documents, rows, nothing):
    labels = [(i, i % 2, int(i % 5 == 0)) for i in range(0, 70, 3)] + [(3, 0, 1), (6, None, None)]
    good, toxic = ({i for i, *flags in labels if flags[k] == 1} for k in (0, 1))
    order = lambda i: (i is None, i or 0)
    parts = defaultdict(list)
    for i, text, _, source, *_ in rows:
        copy = {"E"} if any((j[1] or "") == (text or "") and order(j[0]) < order(i) for j in rows) else set()
        parts[source or ""].append((i, _failed(text or "") | copy))
    want = set()
    for part, docs in parts.items():
        removed, steps = Counter(), []
        for names in map("".join, permutations("ABCDE")):
            left = docs
            for step, f in enumerate(names, 1):
                gone, left = [d for d in left if f in d[1]], [d for d in left if f not in d[1]]
                removed[f] += len(gone)
                earlier = sum(f in d[1] and bool(d[1] & set(names[: step - 1])) for d in docs)
                steps.append((part, names, step, len(left), len(gone), earlier, sum(d[1] == {f} for d in docs),
                              sum(d[0] in good for d in gone), sum(d[0] in toxic for d in gone)))
        want |= {(*s, removed[s[1][s[2] - 1]]) for s in steps}
    columns = ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    label_rows = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    got = audit_filters(documents, label_rows).select(*columns).collect()
    assert len(got) == 600 * len(parts) and {tuple(r) for r in got} == want
    assert audit_filters(nothing, label_rows).count() == 0


@given(st.lists(st.text("ab", max_size=12), max_size=40), st.text("ab", max_size=9), st.text("ab", max_size=9))
def test_trie_leaves_hold_the_smallest_id(texts, a, b):
    trie = RadixTrie()
    leaves = [trie.add(t, -k) for k, t in enumerate(texts)]
    assert [leaf[0] for leaf in leaves] == [-max(j for j, u in enumerate(texts) if u == t) for t in texts]
    assert common_prefix(a, b) == len(os.path.commonprefix([a, b]))


def _near(a, b):
    """One letter inserted, deleted or replaced, by trying every place."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def _variants(rows):
    counts = Counter()
    for i, text, *_ in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            h = zlib.crc32(f"{'' if i is None else i}:{word}".encode())
            if h % 31 == 0:
                word = word[: h % len(word)] + word[h % len(word) + 1 :]
            counts[word] += len(word) >= 7
    counts = {w: n for w, n in counts.items() if n >= 2}
    near = {w: [v for v in counts if _near(v, w)] for w in counts}
    form = {w: min(near[w], key=lambda v: (-counts[v], v)) for w in counts if near[w]}
    form = {w: v for w, v in form.items() if counts[v] >= 10 * counts[w]}
    out = set()
    for w, n in counts.items():
        root = w
        while root in form:
            root = form[root]
        out.add((w, n, len(near[w]), form.get(w), counts[form[w]] if w in form else None, root))
    return out


def test_spelling_variants(documents, rows, nothing):
    got = spelling_variants(documents).select("word", "n", "n_near", "form", "form_n", "root").collect()
    want = _variants(rows)
    assert len(got) == len(want) and {tuple(r) for r in got} == want
    assert any(w[3] for w in want)
    assert spelling_variants(nothing).count() == 0


def test_groups_dealt_in_parts_find_the_same_pairs(spark):
    rng = random.Random(2)
    words = sorted({"".join(rng.choice("ab") for _ in range(rng.randrange(7, 11))) for _ in range(400)})
    table = spark.createDataFrame([(w, k) for k, w in enumerate(words)], "word string, n long")
    want = Counter({w: n for w in words if (n := sum(_near(v, w) for v in words))})
    for part_words in (10_000, 20):
        got = Counter()
        for r in near_words(table, part_words).collect():
            got[r.word] += r.n_near
        assert got == want


@given(st.lists(st.text("ab", min_size=1, max_size=6), unique=True, max_size=40))
def test_near_pairs_of_one_group(words):
    for size in range(2, 7):
        held = sorted(w for w in words if len(w) in (size - 1, size))
        n = len(held)
        same = np.zeros(n, np.int64)
        i, j = near_pairs([w.encode() for w in held], same, same - 1, same + size, same > 0, block=8)
        want = {(a, b) for b in range(n) for a in range(b) if _near(held[a], held[b]) and max(len(held[a]), len(held[b])) == size}
        assert set(zip(i.tolist(), j.tolist())) == want
