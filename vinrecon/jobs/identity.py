"""Customer identity jobs: identity clusters and the person-type classifier."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators.classifier import predict_missing_person_type
from ..operators.identity import identity_clusters
from ..sources.tables import read_table


def customer_identity_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer code with the smallest code of its group (shared id, e-mail or mobile)."""
    return identity_clusters(read_table(spark, tables_dir, "customers"))


def person_type_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted person type, with its score, for customers whose type is missing."""
    return predict_missing_person_type(read_table(spark, tables_dir, "customers"))
