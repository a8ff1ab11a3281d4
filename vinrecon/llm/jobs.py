"""Ready-made jobs of ``(spark, tables_dir)`` over the text tables."""

from __future__ import annotations

import os
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.fs import exists
from ..sources.tables import read_table
from .exact_copies import find_copies
from .filter_audit import audit_filters
from .language import identify_languages, is_held_out, train_languages
from .licences import find_licences, train_licences
from .mixing import mix_sources
from .packing import pack_documents
from .pieces import decode_documents, encode_documents, hash_of
from .quality import judge_quality, train_quality
from .repeated_passages import remove_repeats
from .similar_texts import find_similar
from .spelling import spelling_variants
from .urls import judge_urls

# Sources in name order weigh these in turn, and together give 1.5 times the words of the table.
MIX_WEIGHTS = [5, 2, 1]
MIX_SHARE = 1.5
URL_RULES = [("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/")]
PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality counts and verdict of every document, learnt from the labelled ones."""
    documents = read_table(spark, tables_dir, "documents")
    return judge_quality(documents, train_quality(documents, read_table(spark, tables_dir, "labels")))


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the one that stays of its equal texts."""
    found = find_copies(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document a mix of the sources by weight takes."""
    return mix_sources(read_table(spark, tables_dir, "documents"), MIX_WEIGHTS, MIX_SHARE).drop("text_key")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learnt from those not held out."""
    documents = read_table(spark, tables_dir, "documents")
    held_out = is_held_out(F.col("doc_id"))
    found = identify_languages(documents, train_languages(documents.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def piece_model(tokenizer_dir: str | None = None) -> str:
    """The tokenizer's model file; its folder defaults to TOKENIZER_DIR."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], PIECE_MODEL)


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document as SentencePiece ids, and whether decoding them gives the text back."""
    encoded = encode_documents(read_table(spark, tables_dir, "documents"), piece_model())
    return decode_documents(encoded, piece_model()).select(
        "doc_id", F.size("pieces").cast("long").alias("n_pieces"), "pieces", (hash_of(F.col("text")) == F.col("text_hash")).alias("reads_back"))


def licence_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every licence notice in the documents, with its family."""
    documents = read_table(spark, tables_dir, "documents")
    return find_licences(documents, train_licences(documents))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its group of near copies and its number of similar documents."""
    return find_similar(read_table(spark, tables_dir, "documents")).drop("text_key")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the passages that an earlier one has."""
    return remove_repeats(read_table(spark, tables_dir, "documents"), digests_only=True)


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's pieces with their places in training sequences."""
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], WORD_TOKENIZER)
    return pack_documents(read_table(spark, tables_dir, "documents"), tokenizer)


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each document filter removes from each source, in every order of the filters."""
    return audit_filters(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))


def word_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every longer word of the documents with the common form that it is a variant of."""
    return spelling_variants(read_table(spark, tables_dir, "documents"))


def judged_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page. Decisions follow the pages' own links and, where the folder has a table of
    ``redirects`` (from_url, to_url), moved addresses."""
    redirects = read_table(spark, tables_dir, "redirects") if exists(spark, f"{tables_dir.rstrip('/')}/redirects.parquet") else None
    return judge_urls(read_table(spark, tables_dir, "pages"), URL_RULES, redirects)
