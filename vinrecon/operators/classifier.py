"""Predict natural or legal person from the name text, with Spark ML.

Word tokens and character trigrams of the name and surname are hashed into a sparse vector and
a logistic regression learns legal forms (SAS, LTDA, BANCO ...) and personal names. Training and
scoring are distributed; nothing is collected to the driver but the model coefficients.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram, RegexTokenizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .identity import name_text

LEGAL_PERSON = 2
NATURAL_PERSON = 1


def person_type_pipeline(num_features: int = 1 << 14, reg_param: float = 0.01, max_iter: int = 25) -> Pipeline:
    words = RegexTokenizer(inputCol="text", outputCol="words", pattern=r"[^\w.]+", minTokenLength=1)
    chars = RegexTokenizer(inputCol="text", outputCol="chars", pattern="", minTokenLength=1)
    trigrams = NGram(n=3, inputCol="chars", outputCol="trigrams")
    word_tf = HashingTF(inputCol="words", outputCol="word_tf", numFeatures=num_features)
    gram_tf = HashingTF(inputCol="trigrams", outputCol="gram_tf", numFeatures=num_features)
    features = VectorAssembler(inputCols=["word_tf", "gram_tf"], outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param, maxIter=max_iter)
    return Pipeline(stages=[words, chars, trigrams, word_tf, gram_tf, features, model])


def labelled_rows(customers: DataFrame) -> DataFrame:
    """Customers with a known person type, as (text, label) with label 1.0 for a legal person."""
    known = customers.where(F.col("person_type").isin(NATURAL_PERSON, LEGAL_PERSON))
    return known.select("customer_code", name_text().alias("text"),
                        (F.col("person_type") == LEGAL_PERSON).cast("double").alias("label"))


def train_person_type(customers: DataFrame) -> PipelineModel:
    return person_type_pipeline().fit(labelled_rows(customers))


def score_person_type(model: PipelineModel, customers: DataFrame) -> DataFrame:
    """(customer_code, predicted_type, score): score is the chance of a legal person."""
    scored = model.transform(customers.select("customer_code", name_text().alias("text")))
    score = vector_to_array("probability")[1]
    return scored.select(
        "customer_code",
        F.when(score >= 0.5, F.lit(LEGAL_PERSON)).otherwise(F.lit(NATURAL_PERSON)).cast("int").alias("predicted_type"),
        score.cast("double").alias("score"),
    )


def predict_missing_person_type(customers: DataFrame) -> DataFrame:
    """Train on customers with a person type, predict those without one."""
    model = train_person_type(customers)
    return score_person_type(model, customers.where(F.col("person_type").isNull()))
