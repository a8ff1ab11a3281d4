"""The text operators against plain-Python statements, on small rows made up for these tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
import textwrap
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from vinrecon.llm.chat import format_conversations, read_back
from vinrecon.llm.documents import take_rows
from vinrecon.llm.exact_copies import PerfectHash, add_to_history, find_copies
from vinrecon.llm.jobs import piece_model
from vinrecon.llm.language import identify_languages, train_languages
from vinrecon.llm.licences import NOTICES, find_licences, train_licences
from vinrecon.llm.mixing import mix_sources
from vinrecon.llm.pieces import decode_documents, encode_documents, hash_of
from vinrecon.llm.quality import judge_quality, keep_good, train_quality
from vinrecon.llm.repeated_passages import remove_repeats
from vinrecon.llm.similar_texts import find_similar
from vinrecon.llm.urls import judge_urls, resolve

# "row", "digest", "kept" and "task" clash with names that the operators use themselves.
SCHEMA = "doc_id long, text string, lang string, source string, row string, digest int, kept int, task string"


def _documents(spark):
    rng = random.Random(4)
    words = ["alpha", "beta", "gamma", "delta", "épsilon", "zeta,", "eta.", "theta", "iota", "kappa"]
    prose = lambda n: " ".join(rng.choice(words) + str(rng.randrange(40)) for _ in range(n))
    long, shared = prose(3_000), prose(30)
    texts = [long, long.replace(" ", "  "), long + " end", shared + " " + prose(40), prose(25) + "\n" + shared, "", " \t\n", None, None,
             "one two", "one  two", "日本語のテキスト", "x" * 3_000, prose(60) + "\n\nReleased under the MIT License.\n", "same line\nsame line\n" * 30]
    rows = [(i, t) for i, t in enumerate(texts)] + [(3, texts[3]), (None, "one two"), (None, "no id"), (2**60 + 1, "far id"), (2**60 + 1, "far id")]
    return [(i, t, "en", [None, "b", "a"][k % 3], "r", k, 0, None) for k, (i, t) in enumerate(rows)]


@pytest.fixture(scope="module")
def rows(spark):
    return _documents(spark)


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def _order(doc_id):
    return (doc_id is None, doc_id or 0)


def test_exact_copies(documents, rows, nothing):
    norm = lambda t: re.sub(r"[\x20\x09-\x0D]+", " ", t or "")
    groups = {}
    for r in rows:
        groups.setdefault(norm(r[1]), []).append(r[0])
    want = Counter((r[0], min(groups[norm(r[1])], key=_order), len(groups[norm(r[1])]), hashlib.sha256(norm(r[1]).encode()).digest()) for r in rows)
    found = find_copies(documents)
    got = found.collect()
    assert Counter((r.doc_id, r.keep_id, r.group_size, bytes(r.digest)) for r in got) == want
    assert sum(r.kept for r in got) == len(groups)
    left = take_rows(documents, found, found["kept"])
    assert left.columns == documents.columns and left.count() == len(groups)
    assert find_copies(nothing).count() == 0


def test_later_tables_are_looked_up_in_the_history(spark, documents, rows, nothing):
    norm = lambda t: re.sub(r"[\x20\x09-\x0D]+", " ", t or "")
    # made up: texts of the first table, with smaller ids too, and new ones, some of them repeated
    tables = [[(r[0], r[1]) for r in rows],
              [(-5, "one\ttwo"), (70, None), (71, "new"), (70, "new"), (None, "new"), (72, "only once"), *[(i, "no id") for i in range(80, 120)]],
              [(200, "only once"), (201, "new "), (202, "new"), (203, "one two")]]
    history, seen = None, {}
    for table in tables:
        batch = {}
        for i, t in table:
            batch.setdefault(norm(t), []).append(i)
        for t, ids in batch.items():
            keep, n = seen.get(t, (min(ids, key=_order), 0))
            seen[t] = keep, n + len(ids)
        new = {t for t in batch if seen[t][1] == len(batch[t])}
        found = find_copies(spark.createDataFrame(table, "doc_id long, text string"), history)
        got = found.collect()
        digest = lambda t: hashlib.sha256(norm(t).encode()).digest()
        assert Counter((r.doc_id, r.keep_id, r.group_size, bytes(r.digest)) for r in got) == Counter((i, *seen[norm(t)], digest(t)) for i, t in table)
        assert sorted(bytes(r.digest) for r in got if r.kept) == sorted(map(digest, new))
        history = add_to_history(found, history)
    assert {bytes(r.digest): (r.keep_id, r.group_size) for r in history.collect()} == {digest(t): k for t, k in seen.items()}
    assert find_copies(nothing, history).count() == 0


def test_perfect_hash_has_a_slot_for_each_key():
    keys = np.random.default_rng(1).integers(0, 2**63, (5_000, 4), dtype=np.uint64)
    assert sorted(PerfectHash.build(keys).slots(keys)) == list(range(5_000))


def test_similar_texts(documents, rows, nothing):
    def shingles(text):
        w = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        return {tuple(w[i : i + 5]) for i in range(max(len(w) - 4, 1))} if w else set()

    sets = [shingles(r[1]) for r in rows]
    links = [sum(i != j and bool(a) and 5 * len(a & b) >= 4 * len(a | b) for j, b in enumerate(sets)) for i, a in enumerate(sets)]
    got = find_similar(documents).collect()
    assert Counter((r.doc_id, r.links) for r in got) == Counter((r[0], n) for r, n in zip(rows, links))
    assert {r.group_id for r in got if r.doc_id in (0, 1, 2)} == {0}
    assert find_similar(nothing).count() == 0


def test_repeated_passages(documents, rows, nothing):
    seen, want = [], Counter()
    strings = lambda b: {b[k : k + 50] for k in range(len(b) - 49)}
    for r in sorted(rows, key=lambda r: _order(r[0])):
        b = (r[1] or "").encode()
        earlier = set().union(*(s for i, s in seen if _order(i) < _order(r[0]))) if r[0] is not None or seen else set()
        gone = {q for k in range(len(b) - 49) if b[k : k + 50] in earlier for q in range(k, k + 50)}
        seen.append((r[0], strings(b)))
        want[r[0], len(b), len(gone), sum(q - 1 not in gone for q in gone), bytes(c for q, c in enumerate(b) if q not in gone)] += 1
    got = remove_repeats(documents).collect()
    assert Counter((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept_text)) for r in got) == want
    assert remove_repeats(nothing).count() == 0


def test_mixing(documents, rows, nothing):
    got = mix_sources(documents, [5, 2, 1], 1.5, block_words=100).collect()
    size = lambda t: len((t or "").encode().split())
    assert Counter((r.doc_id, r.size) for r in got) == Counter((r[0], size(r[1])) for r in rows)
    assert all(0 <= r.taken <= 2 * r.size for r in got)
    taken, target = Counter(), {}
    for r in got:
        taken[r.source_size] += r.taken
        target[r.source_size] = r.target
    assert all(abs(taken[s] - target[s]) <= 1 for s in target)
    assert abs(sum(target.values()) - 1.5 * sum(target)) < 1e-6
    again = mix_sources(documents, [5, 2, 1], 1.5, block_words=100).collect()
    assert Counter(map(tuple, got)) == Counter(map(tuple, again))
    assert mix_sources(nothing, [5, 2, 1], 1.5).count() == 0


def test_quality_counts_and_verdicts(spark, documents, nothing):
    clean = [(100 + i, " ".join(f"word{(i * 7 + k) % 97}" for k in range(40)), 1) for i in range(60)]
    junk = [(200 + i, " ".join(f"w{(i * 5 + k) % 89}###" for k in range(40)), 0) for i in range(60)]
    known = spark.createDataFrame(clean + junk, "doc_id long, text string, quality int")
    model = train_quality(known, known.select("doc_id", "quality"))
    verdicts = {r.doc_id: r.kept for r in judge_quality(known, model).collect()}
    assert np.mean([verdicts[i] == bool(q) for i, _, q in clean + junk]) > 0.95
    counts = {r.doc_id: r for r in judge_quality(documents, model).collect()}
    repeated = counts[14]
    assert (repeated.n_words, repeated.n_dup_lines, repeated.n_repeat_words, repeated.base_failed) == (120, 59, 120, True)
    assert counts[11].word_chars == 8 and counts[7].n_words == 0 and not counts[7].kept
    assert keep_good(documents, model).columns == documents.columns
    assert judge_quality(nothing, None).count() == 0
    assert train_quality(known, known.select("doc_id", "quality").limit(0)) is None


def test_languages(spark, documents, nothing):
    english = "the quick brown fox jumps over the lazy dog and then it sleeps under that old tree".split()
    german = "der schnelle braune fuchs springt über den faulen hund und schläft dann unter dem alten baum".split()
    rng = random.Random(2)
    say = lambda words: " ".join(rng.choices(words, k=60))
    known = spark.createDataFrame([(i, say((english, german)[i % 2]), ("en", "de")[i % 2]) for i in range(80)], "doc_id long, text string, lang string")
    model = train_languages(known)
    test = spark.createDataFrame([(i, say((english, german)[i % 2])) for i in range(40)] + [(40, None), (41, "123 !"), (42, "")], "doc_id long, text string")
    got = {r.doc_id: (r.lang_pred, r.score) for r in identify_languages(test, model).collect()}
    assert np.mean([got[i][0] == ("en", "de")[i % 2] for i in range(40)]) > 0.9
    assert all(got[i] == ("und", 0) for i in (40, 41, 42)) and all(0 <= s <= 1 for _, s in got.values())
    assert train_languages(nothing) is None and identify_languages(documents, None).count() == documents.count()


def test_licences(documents, nothing):
    model = train_licences(documents)
    assert [(r.doc_id, r.family) for r in find_licences(documents, model).collect()] == [(13, "MIT")]
    assert find_licences(nothing, train_licences(nothing)).count() == 0


def test_wrapped_licences(spark, documents):
    mit, gpl = (max(NOTICES[family], key=len) for family in ("MIT", "GPL-3.0"))
    comment = lambda notice, width: "\n".join(" * " + line for line in textwrap.wrap(notice, width))
    # made-up files: a header of its own, and one inside a longer paragraph next to a second notice
    texts = [f"/*\n * Tool\n *\n{comment(mit, 70)}\n */\ncode", f"some tool\n{comment(gpl, 40)}\nmore words\n{comment(mit, 76)}\nend",
             "\n\n".join(textwrap.wrap(mit, 40))]
    files = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = find_licences(files, train_licences(documents)).collect()
    assert sorted((r.doc_id, r.family, r.paragraph) for r in got) == [
        (0, "MIT", comment(mit, 70)), (1, "GPL-3.0", comment(gpl, 40)), (1, "MIT", comment(mit, 76)),
        (2, "unknown", textwrap.wrap(mit, 40)[0])]  # blank lines tear the notice apart


def test_licence_versions_and_unknown_licences(spark, documents):
    gpl2 = max(NOTICES["GPL-3.0"], key=len).replace("version 3", "version 2")
    bsd = NOTICES["BSD"][0] + "\n\n1. Redistributions in binary form must reproduce the above copyright notice.\n"
    # made-up notices
    known = {
        "All rights reserved.": "All-Rights-Reserved", "Licensed under the ISC License.": "ISC", gpl2: "GPL-2.0",
        gpl2.replace("General", "Lesser General").replace("version 2", "version 3"): "LGPL-3.0",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.": "CC-BY-SA-4.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0", bsd: "BSD-2-Clause", bsd + "2. Neither the name of the holder": "BSD-3-Clause",
        "Licensed under the Apache License, Version 1.1.": "unknown", "Released under the Own Tool License.": "unknown",
        "The driver showed his license.": None, "Distributed under the License.": None,
    }
    files = spark.createDataFrame(list(enumerate(known)), "doc_id long, text string")
    got = find_licences(files, train_licences(documents)).collect()
    assert sorted((r.doc_id, r.family) for r in got) == [(i, f) for i, f in enumerate(known.values()) if f]


def test_licence_classifier_decides(spark, documents):
    # made-up mentions in words that no stored notice has
    said = {"MIT License": "MIT", "License: MIT": "MIT", "Apache License 2.0": "Apache-2.0", "Licensed under GPL-3.0": "GPL-3.0",
            "This tool is released under the MIT license by its authors": "MIT", "license = ISC": "ISC", "Code licensed under the Unlicense": "Unlicense",
            "You can use it under the BSD-3-Clause license": "BSD-3-Clause", "Docs: CC-BY-4.0 license": "CC-BY-4.0",
            "He lost his driving license there": None, "Ask for permission to enter": None}
    files = spark.createDataFrame(list(enumerate(said)), "doc_id long, text string")
    model = train_licences(documents)
    got = {r.doc_id: r.family for r in find_licences(files, model).collect()}
    assert sum(got.get(i) == family for i, family in enumerate(said.values())) >= len(said) - 1
    model.weights[:] = 0
    assert find_licences(files, model).count() == 0


def test_pieces_are_the_librarys(documents, rows, nothing):
    library = SentencePieceProcessor(model_file=piece_model())
    encoded = encode_documents(documents, piece_model())
    assert Counter((r.doc_id, tuple(r.pieces)) for r in encoded.collect()) == Counter((r[0], tuple(library.encode(r[1] or ""))) for r in rows)
    decoded = decode_documents(encoded, piece_model())
    assert Counter((r.doc_id, r.text) for r in decoded.collect()) == Counter((r[0], r[1] or "") for r in rows)
    assert decoded.where(hash_of(decoded["text"]) != decoded["text_hash"]).count() == 0
    marked = decode_documents(encode_documents(documents.limit(1).selectExpr("doc_id", "'a\u2581b' AS text"), piece_model()), piece_model())
    assert marked.select("text", hash_of(marked["text"]) == marked["text_hash"]).collect() == [("a b", False)]
    assert encode_documents(nothing, piece_model()).count() == 0


def test_conversations_fold_and_read_back(spark):
    # made-up chat log: conversation 1 has an edit, a regenerated answer, a repeated event and marks in its text
    marked = r"</turn>\<say><\turn> \\"
    log = [(1, 1, 1, "message", "user", "helo"), (1, 2, 1, "edit", "user", marked), (1, 3, 2, "message", "assistant", "first"), (1, 4, 2, "delta", None, " try"),
           (1, 5, 2, "regenerate", None, ""), (1, 6, 2, "delta", None, "sec"), (1, 7, 2, "delta", None, "ond"), (1, 7, 2, "delta", None, "ond"),
           (None, 1, 1, None, None, None)]
    events = spark.createDataFrame(log, "conv_id long, seq long, message long, kind string, role string, text string")
    got = {r.conv_id: r for r in read_back(format_conversations(events)).collect()}
    assert [tuple(t) for t in got[1].turns] == [("user", marked), ("assistant", "second")] and got[1].loss_text == "second"
    assert [tuple(t) for t in got[None].turns] == [("", "")]
    assert got[1].formatted.count("</turn>\n") == 2
    assert format_conversations(events.limit(0)).count() == 0


def test_url_verdicts_follow_redirects(spark):
    rules = [("block", "bad.com/"), ("allow", "bad.com/ok/"), ("allow", "good.org/")]
    urls = ["http://WWW.Bad.com/x?q#f", "http://bad.com/ok/1", "http://a.net/1", "http://b.net/2", "http://c.net/3", "http://notbad.com/", None, "no scheme"]
    html = ["", "", '<link href="http://bad.com/y" rel="canonical">', '<META http-equiv="refresh" content="0; url=http://a.net/1">', "", "", None, ""]
    pages = spark.createDataFrame(list(zip(range(8), urls, html)), "page_id long, url string, html string")
    moved = spark.createDataFrame([("http://c.net/3", "http://b.net/2"), ("http://c.net/3?again", "https://good.org/z"), (None, "x")], "from_url string, to_url string")
    verdicts = lambda redirects: [r.verdict for r in judge_urls(pages, rules, redirects).orderBy("page_id").collect()]
    assert verdicts(moved.limit(0)) == ["block", "allow", "block", "block", "allow", "allow", "allow", "allow"]
    assert verdicts(moved)[2:5] == ["allow"] * 3
    first = judge_urls(pages, rules, moved).where("page_id = 0").first()
    assert (first.host, first.path, first.rule) == ("www.bad.com", "/x", "bad.com/")


def test_relative_links_are_resolved(spark):
    page = "http://a.net/x/y/page.html?q=/z/#f"
    want = {"next.html": "http://a.net/x/y/next.html", "../up.html?a=../b": "http://a.net/x/up.html?a=../b", "../../../../top": "http://a.net/top",
            "./": "http://a.net/x/y/", "..": "http://a.net/x/", "//b.org/1": "http://b.org/1", "/root/./1": "http://a.net/root/1",
            "https://c.org/2": "https://c.org/2", "?p=2": "http://a.net/x/y/page.html?p=2"}
    links = spark.createDataFrame([(page, link) for link in want] + [("http://a.net", "1")], "url string, link string")
    assert [r[0] for r in links.select(resolve(links.url, links.link)).collect()] == [*want.values(), "http://a.net/1"]
    pages = spark.createDataFrame([(1, "http://a.net/x/1", '<link rel="canonical" href="//bad.com/1">'), (2, "http://a.net/x/2", '<link rel="canonical" href="1">'),
                                   (3, "http://a.net/x/y/3", '<meta http-equiv="refresh" content="0; url=../2">')], "page_id long, url string, html string")
    judged = judge_urls(pages, [("block", "bad.com/")], spark.createDataFrame([], "from_url string, to_url string"))
    assert {r.verdict for r in judged.collect()} == {"block"}
