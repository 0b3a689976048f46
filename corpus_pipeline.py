"""Build a training mix from raw documents: filter by quality, strip boilerplate, deduplicate, decontaminate and mix.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the ``documents``,
``labels`` and ``benchmark`` tables. Every stage except the last preserves the document schema.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from askmill.llm.boilerplate import drop_boilerplate
from askmill.llm.cli import main
from askmill.llm.decontamination import drop_leaks
from askmill.llm.jobs import (
    MIX_BUDGET,
    SOURCE_WEIGHTS,
    read_table,
    read_training_labels,
)
from askmill.llm.mixing import mix_sources
from askmill.llm.near_duplicates import drop_near_duplicates
from askmill.llm.quality import drop_low_quality, train_quality_model
from askmill.llm.steps import checkpoint
from askmill.sources.files import write_once


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labelled documents and drop the documents it rejects.

    Null and empty texts are scored too, and duplicate rows are kept or dropped together. Without usable labels,
    nothing is dropped.
    """
    return drop_low_quality(
        docs, train_quality_model(docs, read_training_labels(spark, sf_dir))
    )


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many sources, and drop documents that contain only such lines.

    Null and empty texts and duplicate rows are kept. Null counts as one source, and exact and near-duplicate
    documents count once.
    """
    return drop_boilerplate(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each near-duplicate cluster, linking documents that share 80% of five-word shingles.

    Rows with no words or a null id are not clustered and are kept. Duplicate rows are reduced to one.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a benchmark item. Null and empty texts are kept; duplicate rows are treated alike."""
    return drop_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the training stream: document chunks with their text, to be read in ``slot`` and ``offset`` order.

    Texts with no words produce no chunks. Null is treated as a regular source, and each duplicate row as a
    separate document.
    """
    return mix_sources(docs, SOURCE_WEIGHTS, MIX_BUDGET).texts(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", strip_boilerplate),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("source_mixing", mix),
]


def run(spark: SparkSession, sf_dir: str, *, output: str | None = None) -> DataFrame:
    """Apply the stages to the documents. Each result is written as Parquet and read back by the next stage.

    With ``output``, each result is kept in that directory under its stage name, and a restarted run resumes after
    the last completed stage, so different input tables need a different directory. Without it, results are written
    to the shared checkpoint directory, and each is deleted as soon as the next is written.
    """
    docs = read_table(spark, sf_dir, "documents")
    current_checkpoint = None
    for name, stage in STAGES:
        if output:
            docs = _materialize_stage(stage, docs, sf_dir, f"{output}/{name}")
        else:
            current_checkpoint, previous_checkpoint = (
                checkpoint(stage(spark, docs, sf_dir)),
                current_checkpoint,
            )
            docs = current_checkpoint.frame
            if previous_checkpoint:
                previous_checkpoint.discard()
    return docs


def _materialize_stage(
    stage: Callable[..., DataFrame], docs: DataFrame, sf_dir: str, folder: str
) -> DataFrame:
    spark = docs.sparkSession

    def write_stage(path: str) -> None:
        stage(spark, docs, sf_dir).write.parquet(path, compression="zstd")

    return spark.read.parquet(write_once(spark, folder, write_stage))


if __name__ == "__main__":
    main(program="corpus_pipeline.py", offered=[run])
