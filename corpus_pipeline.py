"""From raw documents to token ids: clean, remove copies, mix the sources and encode.

Each stage takes ``(spark, docs, tables_dir)`` and works on all documents the one before kept. Its
result is written and read again as the next stage's documents. ``labels`` lies in ``tables_dir``;
the folder of the tokenizer's model comes from TOKENIZER_DIR.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vinrecon.llm.documents import take_rows
from vinrecon.llm.exact_copies import find_copies
from vinrecon.llm.jobs import MIX_SHARE, MIX_WEIGHTS, piece_model
from vinrecon.llm.mixing import mix_sources
from vinrecon.llm.pieces import encode_documents
from vinrecon.llm.quality import keep_good, train_quality
from vinrecon.llm.similar_texts import find_similar
from vinrecon.sources.staging import staged
from vinrecon.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules or the classifier."""
    return keep_good(docs, train_quality(docs, read_table(spark, tables_dir, "labels")))


def exact_dedup(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return take_rows(docs, find_copies(docs), F.col("kept"))


def similar_dedup(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return take_rows(docs, find_similar(docs), F.col("kept"))


def source_mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take whole documents by their source's weight; a document may come up to twice."""
    return take_rows(docs, mix_sources(docs, MIX_WEIGHTS, MIX_SHARE), F.col("copies"))


def encoding(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Each document's token ids."""
    return encode_documents(docs, piece_model())


STAGES = [
    ("quality_rules", quality_rules),
    ("exact_dedup", exact_dedup),
    ("similar_dedup", similar_dedup),
    ("source_mix", source_mix),
    ("encoding", encoding),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents of ``tables_dir``."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, tables_dir), name)
    return docs
