"""Classify questions by language, using Naive Bayes on text with the language names masked."""

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, regexp_replace

from askmill.functions.terms import LANGUAGES, build_term_pattern
from askmill.models.texts import fit_on_words, word_presence

PREDICTION_SCHEMA = (
    "question_id bigint, stated_language string, predicted_language string"
)


def train(texts: DataFrame, model_dir: str, terms: Sequence[str] = LANGUAGES) -> None:
    """Train on the ``question_texts`` that state a single language, and save the model to a new directory."""
    labeled = texts.filter(col("stated_language").isNotNull()).select(
        "question_id", "stated_language", "text"
    )
    label_indexer = StringIndexer(inputCol="stated_language", outputCol="label")
    # Complement Naive Bayes avoids bias towards the majority classes. Smoothing is low because most hashed
    # features are unused.
    classifier = NaiveBayes(modelType="complement", smoothing=0.05)
    fit_on_words(
        _mask_language_names(labeled, terms), label_indexer, word_presence(), classifier
    ).save(model_dir)


def predict(
    texts: DataFrame, model_dir: str, terms: Sequence[str] = LANGUAGES
) -> DataFrame:
    """Apply the saved model and return each question's ``stated_language`` and ``predicted_language``."""
    tokenizer, label_indexer, *stages = PipelineModel.load(model_dir).stages
    language = lit(list(label_indexer.labels))[col("prediction").cast("int")]
    predictions = PipelineModel([tokenizer, *stages]).transform(
        _mask_language_names(texts, terms)
    )
    return predictions.select(
        "question_id", "stated_language", language.alias("predicted_language")
    )


def _mask_language_names(texts: DataFrame, terms: Sequence[str]) -> DataFrame:
    """Mask language names to prevent label leakage, since the model is meant for questions that lack them."""
    return texts.withColumn(
        "text", regexp_replace("text", lit(build_term_pattern(terms)), lit(" "))
    )
