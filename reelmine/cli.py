"""Command-line interface. Each command is a job function whose parameters become CLI arguments."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from reelmine.incremental.ingest import FILE_KINDS
from reelmine.jobs import (
    averages,
    exports,
    graphs,
    itemsets,
    maintenance,
    models,
    prediction,
    similarity,
    streams,
)
from reelmine.jobs.result import JobResult
from reelmine.operators.graph.betweenness import CREDIT_RULES
from reelmine.operators.itemsets.baskets import ORIENTATIONS
from reelmine.operators.itemsets.mining import METHODS
from reelmine.plans.staging import scratch_scope
from reelmine.queries.catalog import QUERIES
from reelmine.sources import writers


def run_query(spark: SparkSession, query: str, data_dir: str, output: str) -> JobResult:
    """Run a predefined query on a data directory and write its result as Parquet."""
    result_df = writers.write_parquet(QUERIES[query](spark, data_dir), output)
    return JobResult(result_df, [f"Rows: {result_df.count()}"])


COMMANDS: dict[str, Callable[..., JobResult]] = {
    "movie-means": averages.movie_means,
    "tag-means": averages.tag_means,
    "frequent-sets": itemsets.frequent_sets,
    "rule-recommendations": itemsets.rule_recommendations,
    "split-ratings": prediction.split_ratings,
    "als": prediction.als_predictions,
    "item-cf": prediction.item_cf_predictions,
    "blend": prediction.blended_predictions,
    "ranking-report": prediction.ranking_report,
    "train-model": models.train_model,
    "score-pairs": models.score_pairs,
    "score-by-weights": models.score_by_weights,
    "recommend": models.recommend,
    "similar-movies": similarity.similar_movies,
    "betweenness": graphs.edge_betweenness,
    "estimate-betweenness": graphs.estimated_betweenness,
    "suggest-links": graphs.link_suggestions,
    "divisive-communities": graphs.divisive_communities,
    "structural-communities": graphs.structural_communities,
    "modularity-communities": graphs.modularity_communities,
    "ingest": maintenance.ingest,
    "merge-ratings": maintenance.merge_ratings,
    "refresh-similar-movies": maintenance.refresh_similar_movies,
    "refresh-weights": maintenance.refresh_weights,
    "export-ratings": exports.export_ratings,
    "export-tags": exports.export_tags,
    "stream": streams.run_stream,
    "query": run_query,
}

# Allowed values, keyed by parameter name.
_CHOICES = {
    "by": ORIENTATIONS,
    "credit": CREDIT_RULES,
    "kind": FILE_KINDS,
    "method": METHODS,
    "query": QUERIES,
    "stream": streams.STREAMS,
}


def build_parser() -> argparse.ArgumentParser:
    """Build one subcommand per job. Required parameters are positional; the rest are options."""
    parser = argparse.ArgumentParser(
        prog="reelmine", description="Mine movie ratings on Spark."
    )
    parser.add_argument(
        "--verbose", action="store_true", help="log how the work is divided"
    )
    subcommands = parser.add_subparsers(
        dest="command", required=True, metavar="command"
    )
    for command, job in COMMANDS.items():
        doc = inspect.getdoc(job)
        subparser = subcommands.add_parser(
            command, help=doc.splitlines()[0], description=doc
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_argument(subparser, parameter)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, print its summary and clean up its staging tables."""
    arguments = vars(build_parser().parse_args(argv))
    command = arguments.pop("command")
    if arguments.pop("verbose"):
        logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
        logging.getLogger("reelmine").setLevel(logging.INFO)
    spark = SparkSession.builder.appName(f"reelmine {command}").getOrCreate()
    with scratch_scope(spark):
        for line in COMMANDS[command](spark, **arguments).summary:
            print(line)


def _add_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    name = parameter.name
    default = parameter.default
    arg_type = parameter.annotation
    option = f"--{name.replace('_', '-')}"
    choices = _CHOICES.get(name)
    if default is parameter.empty:
        choices_help = choices and f"one of: {', '.join(choices)}"
        parser.add_argument(
            name, type=arg_type, choices=choices, metavar=name, help=choices_help
        )
    elif arg_type is bool:
        parser.add_argument(option, action="store_true")
    else:
        help_text = f"default: {default}" if default else None
        parser.add_argument(
            option, type=arg_type, choices=choices, default=default, help=help_text
        )
