"""Predict whether a question will be closed, using logistic regression on the words in its title and body."""

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from askmill.models.texts import (
    OPENING_WORD,
    UNTIL_CONVERGED,
    fit_on_words,
    or_else,
    word_presence,
)

PREDICTION_SCHEMA = "question_id bigint, closed boolean, probability double"


def train(texts: DataFrame, folder: str) -> None:
    """Train on ``question_texts`` output and save the model to a new directory. With no examples, it predicts 0.5."""
    examples = texts.select(
        "question_id", "text", col("closed").cast("double").alias("label")
    )
    fallback_rows = (
        {"question_id": label, "text": OPENING_WORD, "label": float(label)}
        for label in (0, 1)
    )
    # Few words predict closure. Elastic net drops the rest, rare words first because features are not standardized.
    classifier = LogisticRegression(
        family="binomial",
        regParam=0.004,
        elasticNetParam=0.5,
        standardization=False,
        **UNTIL_CONVERGED
    )
    fit_on_words(or_else(examples, *fallback_rows), word_presence(), classifier).save(
        folder
    )


def predict(texts: DataFrame, folder: str) -> DataFrame:
    """Return each question's actual ``closed`` label and its closure ``probability`` from the saved model."""
    scored = PipelineModel.load(folder).transform(texts)
    return scored.select(
        "question_id",
        "closed",
        vector_to_array(col("probability"))[1].alias("probability"),
    )
