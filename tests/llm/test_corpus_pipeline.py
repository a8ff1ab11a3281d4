"""The stages from raw documents to token ids, one after the other, on documents made up for this test."""

from __future__ import annotations

import random

import corpus_pipeline
from sentencepiece import SentencePieceProcessor

from vinrecon.llm.jobs import piece_model

# "row", "digest" and "kept" clash with names that the stages use themselves.
SCHEMA = "doc_id long, text string, lang string, source string, row string, digest int, kept int"


def _tables(spark, folder, documents, labels):
    rows = [(i, text, None, "web", "r", None, 0) for i, text in documents]
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return str(folder)


def test_stages_drop_junk_and_copies_and_encode_the_rest(spark, tmp_path):
    rng = random.Random(9)
    prose = lambda n: " ".join(f"word{rng.randrange(900)}" for _ in range(n))
    clean = {i: prose(60 if i else 5_000) for i in range(60)}
    junk = {100 + i: " ".join(f"w{rng.randrange(900)}###" for _ in range(60)) for i in range(60)}
    copies = {200: clean[3].replace(" ", "  "), 201: clean[0].replace(" ", "\n", 1), 202: clean[0]}
    near = {300: clean[0] + " end", 301: "start " + clean[4]}
    nothing = {400: None, 401: "", 402: " \n"}
    documents = [*(clean | junk | copies | near | nothing).items(), (5, clean[5]), (None, clean[6]), (None, prose(70))]
    folder = _tables(spark, tmp_path, documents, [(i, int(i < 100), 0) for i in [*clean, *junk]])

    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, left, texts = docs.columns, [], {}
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.staged(stage(spark, docs, folder), name)
        if name != "encoding":
            assert docs.columns == columns
            texts = {r.doc_id: r.text for r in docs.collect()}
        left.append(sorted((r.doc_id is None, r.doc_id or 0) for r in docs.select("doc_id").collect()))
    good, exact, similar, mixed, encoded = left
    named = lambda ids: sorted((False, i) for i in ids)
    unnamed = [(True, 0)]
    assert good == named([*clean, 5, *copies, *near]) + unnamed * 2
    assert exact == named([*clean, *near]) + unnamed
    assert similar == named(clean) + unnamed
    assert set(mixed) <= set(similar) and max(map(mixed.count, mixed)) <= 2 and encoded == mixed
    library = SentencePieceProcessor(model_file=piece_model())
    assert all(list(r.pieces) == library.encode(texts[r.doc_id]) for r in docs.collect())


def test_no_documents_give_no_tokens(spark, tmp_path):
    assert corpus_pipeline.run(spark, _tables(spark, tmp_path, [], [])).count() == 0
