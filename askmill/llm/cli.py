"""CLI for training data preparation: one subcommand per job, with the job's parameters exposed as options."""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from askmill.cli import build_job_parser, run_command
from askmill.llm import jobs

JOBS = (
    jobs.formatted_chats,
    jobs.language_model_scores,
    jobs.page_texts,
    jobs.benchmark_leaks,
    jobs.archived_pages,
    jobs.near_duplicate_groups,
    jobs.texts_without_boilerplate,
    jobs.quality_scores,
    jobs.source_mix,
    jobs.embedding_neighbours,
)


def main(
    argv: Sequence[str] | None = None,
    program: str = "askmill.llm",
    offered: Sequence[Callable[..., DataFrame]] = JOBS,
) -> None:
    """Parse ``argv``, run the selected job from ``offered``, and print or save its result."""
    input_parser = argparse.ArgumentParser(add_help=False)
    input_parser.add_argument(
        "--source",
        metavar="FOLDER",
        required=True,
        help="folder with documents.parquet, ...",
    )
    jobs_by_name = {job.__name__: job for job in offered}
    args = build_job_parser(
        program,
        "Prepare data for training language models.",
        jobs_by_name,
        input_parser,
    ).parse_args(argv)
    run_command(args, args.source)
