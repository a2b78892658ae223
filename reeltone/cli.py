"""Sentiment classification of film reviews on Apache Spark."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession

from reeltone.functions.cleaning import NO_CLEANING, Cleaner
from reeltone.operators.examples import Examples
from reeltone.operators.families import FAMILIES, LOGISTIC
from reeltone.operators.features import DEFAULT_MODE, FEATURE_MODES
from reeltone.operators.search import StoredSearch, tune_refitting_features
from reeltone.plans.catalog import discover_jobs
from reeltone.plans.classification import classify_sentences, score_messages
from reeltone.plans.files import classify_converted, convert_folder
from reeltone.plans.inputs import load_external_scorer, split_reviews
from reeltone.plans.own_classes import classify_table
from reeltone.plans.study import run_study
from reeltone.runtime import start_session
from reeltone.sources.deliveries import stream_deliveries
from reeltone.sources.ingestion import ReviewLoader
from reeltone.sources.models import load_model, save_model
from reeltone.sources.stored import OutputFolder, publish
from reeltone.sources.tables import (
    collect_stop_words,
    read_cleaner,
    read_reviews,
    stream_table,
)
from reeltone.streaming.files import FileIngestion
from reeltone.streaming.frequencies import DocumentFrequencies
from reeltone.streaming.job import StreamingJob
from reeltone.streaming.scores import (
    AccuracyWatch,
    CurrentScores,
    DailySentiment,
    MessagePredictions,
)

Options = argparse.Namespace

STOP_WORDS_HELP = "text file with one word per line; by default Spark's English list"

# The options that each streaming job requires in addition to --inbox and --folder.
WATCH_REQUIRED_OPTIONS = {
    "files": [],
    "predictions": ["model"],
    "scores": ["tables"],
    "daily": ["tables"],
    "accuracy": ["tables", "labels"],
    "frequencies": ["tables"],
}


def run(spark: SparkSession, options: Options) -> DataFrame:
    """Run a built-in job on a directory of input tables."""
    job = discover_jobs()[options.job]
    if not options.output:
        return job(spark, options.tables)
    if "output" in inspect.signature(job).parameters:
        return publish(
            job(spark, options.tables, output=options.output),
            f"{options.output}/_result",
        )
    return publish(job(spark, options.tables), options.output)


def locate(spark: SparkSession, options: Options) -> None:
    """Print the path to an output directory's current files, for use by other tools."""
    print(OutputFolder(spark, options.folder).current())


def _load_stop_words(spark: SparkSession, options: Options) -> Sequence[str]:
    if options.stop_words:
        return collect_stop_words(spark.read.text(options.stop_words))
    return StopWordsRemover.loadDefaultStopWords("english")


def study(spark: SparkSession, options: Options) -> DataFrame:
    """Profile CSV files of labelled reviews, then train, compare and tune classifiers on them."""
    stop_words = _load_stop_words(spark, options)
    families = [FAMILIES[name] for name in options.families]
    return run_study(
        spark,
        options.locations,
        options.output,
        stop_words,
        options.features,
        options.cleaning,
        families,
    )


def convert(spark: SparkSession, options: Options) -> DataFrame:
    """Convert CSV files of reviews to TSV."""
    return convert_folder(spark, options.source, options.target)


def classify_tsv(spark: SparkSession, options: Options) -> DataFrame:
    """Train the hashed logistic model on converted files and score all their labelled records."""
    return publish(classify_converted(spark, options.source), options.output)


def ingest(spark: SparkSession, options: Options) -> DataFrame:
    """Load new CSV files into a review table."""
    loader = ReviewLoader(spark, options.table)
    loader.load(*options.locations)
    return loader.report()


def _load_tokenized_examples(spark: SparkSession, options: Options) -> Examples:
    cleaner = read_cleaner(spark, options.tables) if options.cleaning else NO_CLEANING
    return split_reviews(read_reviews(spark, options.tables)).with_terms(cleaner)


def search(spark: SparkSession, options: Options) -> DataFrame:
    """Start or resume a grid search that saves results incrementally. Features are fitted only at the start."""
    grid_search = StoredSearch(spark, options.folder, FAMILIES[options.family])
    config = {
        "tables": options.tables,
        "features": options.features,
        "cleaning": options.cleaning,
    }
    grid_search.prepare(
        lambda: _load_tokenized_examples(spark, options).with_features(
            FEATURE_MODES[options.features]
        ),
        config,
    )
    grid_search.run(options.max_trials)
    return grid_search.standings()


def train(spark: SparkSession, options: Options) -> DataFrame:
    """Train a model on the corpus and save it with its cleaning and feature stages."""
    tokenized = _load_tokenized_examples(spark, options)
    fit_features = FEATURE_MODES[options.features]
    family = FAMILIES[options.family]
    if options.tune:
        examples, tuning_result = tune_refitting_features(
            tokenized, fit_features, family
        )
        classifier = tuning_result.model
    else:
        examples = tokenized.with_features(fit_features)
        classifier = examples.fit(family.estimator())
    save_model(spark, examples.pipeline(classifier), options.model)
    return examples.confusion(classifier)


def classify(spark: SparkSession, options: Options) -> DataFrame:
    """Train on any Parquet table with custom class labels, save the model, and score every row."""
    df = spark.read.parquet(options.table)
    cleaner = Cleaner(_load_stop_words(spark, options))
    scored_df = classify_table(
        df, options.id, options.text, options.class_column, cleaner, options.model
    )
    return publish(scored_df, options.output) if options.output else scored_df


def score(spark: SparkSession, options: Options) -> DataFrame:
    """Classify a table of messages with a saved model."""
    return score_messages(
        spark.read.parquet(options.messages), options.model, options.output
    )


def predict(spark: SparkSession, options: Options) -> DataFrame:
    """Classify sentences with a saved model."""
    return classify_sentences(
        spark, load_model(spark, options.model), options.sentences
    )


def _build_streaming_job(spark: SparkSession, options: Options) -> StreamingJob:
    match options.kind:
        case "files":
            return FileIngestion(spark, options.folder)
        case "predictions":
            return MessagePredictions(
                spark, options.folder, load_model(spark, options.model)
            )
        case "frequencies":
            job = DocumentFrequencies(
                spark, options.folder, read_cleaner(spark, options.tables)
            )
            return job.begin_with(read_reviews(spark, options.tables))
    job_class = {
        "scores": CurrentScores,
        "daily": DailySentiment,
        "accuracy": AccuracyWatch,
    }[options.kind]
    return job_class(spark, options.folder, load_external_scorer(spark, options.tables))


def watch(spark: SparkSession, options: Options) -> DataFrame:
    """Start or resume a streaming job."""
    if options.kind == "files":
        streams = [stream_deliveries(spark, options.inbox)]
    else:
        streams = [stream_table(spark, options.inbox, "review_feed")]
    if options.kind == "accuracy":
        streams.append(stream_table(spark, options.labels, "late_labels"))
    job = _build_streaming_job(spark, options)
    job.start(*streams, every=options.every).awaitTermination()
    return job.result()


def _docstring_summary(function) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _add_feature_options(command: argparse.ArgumentParser) -> None:
    command.add_argument("--features", choices=FEATURE_MODES, default=DEFAULT_MODE)
    command.add_argument(
        "--cleaning", action=argparse.BooleanOptionalAction, default=True
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="reeltone", description=__doc__)
    subparsers = parser.add_subparsers(required=True, dest="command")
    subparsers.add_parser("jobs", help="List the ready-made jobs.")

    def add_command(action) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            action.__name__.replace("_", "-"), help=_docstring_summary(action)
        )
        subparser.set_defaults(action=action)
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="N",
            help="rows of the result to print",
        )
        return subparser

    command = add_command(run)
    command.add_argument("job", choices=discover_jobs(), metavar="job")
    command.add_argument("--tables", required=True)
    command.add_argument(
        "--output", help="folder for the job's files and tables, and for its result"
    )

    add_command(locate).add_argument("folder")

    command = add_command(study)
    command.add_argument(
        "locations", nargs="+", help="the first one that exists is read"
    )
    command.add_argument("--output", required=True)
    command.add_argument("--stop-words", help=STOP_WORDS_HELP)
    command.add_argument(
        "--families", nargs="+", choices=FAMILIES, default=list(FAMILIES)
    )
    _add_feature_options(command)

    command = add_command(convert)
    command.add_argument("source")
    command.add_argument("target")

    command = add_command(classify_tsv)
    command.add_argument("source")
    command.add_argument("--output", required=True)

    command = add_command(ingest)
    command.add_argument(
        "locations", nargs="+", help="the first one that exists is read"
    )
    command.add_argument("--table", required=True)

    command = add_command(search)
    command.add_argument("family", choices=FAMILIES)
    command.add_argument("--tables", required=True)
    command.add_argument(
        "--folder",
        required=True,
        help="where the search keeps its features and results",
    )
    command.add_argument(
        "--max-trials", type=int, metavar="N", help="stop after this many shared fits"
    )
    _add_feature_options(command)

    command = add_command(train)
    command.add_argument("--tables", required=True)
    command.add_argument("--model", required=True)
    command.add_argument("--family", choices=FAMILIES, default=LOGISTIC.name)
    command.add_argument(
        "--tune",
        action="store_true",
        help="search the family's grid, refitting features per fold",
    )
    _add_feature_options(command)

    command = add_command(classify)
    command.add_argument("table")
    command.add_argument("--id", required=True, help="a column with a unique key")
    command.add_argument("--text", required=True)
    command.add_argument("--class", required=True, dest="class_column")
    command.add_argument("--model", required=True)
    command.add_argument("--output", help="folder to publish the scored rows in")
    command.add_argument("--stop-words", help=STOP_WORDS_HELP)

    command = add_command(score)
    command.add_argument(
        "messages", help="Parquet with message_id, review_id and review"
    )
    command.add_argument("--model", required=True)
    command.add_argument("--output", required=True)

    command = add_command(predict)
    command.add_argument("sentences", nargs="+")
    command.add_argument("--model", required=True)

    command = add_command(watch)
    command.add_argument("kind", choices=WATCH_REQUIRED_OPTIONS)
    command.add_argument(
        "--inbox",
        required=True,
        help="where CSV deliveries or Parquet files of messages arrive",
    )
    command.add_argument(
        "--folder", required=True, help="where the job keeps its tables and progress"
    )
    command.add_argument("--labels", help="where Parquet files of labels arrive")
    command.add_argument("--tables")
    command.add_argument("--model")
    command.add_argument(
        "--every",
        help="an interval such as '1 minute'; without it, the job ends when caught up",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_parser()
    options = parser.parse_args(argv)
    if options.command == "jobs":
        for name, job in discover_jobs().items():
            print(f"{name:33}{_docstring_summary(job)}")
        return
    if options.command == "watch":
        for name in WATCH_REQUIRED_OPTIONS[options.kind]:
            if getattr(options, name) is None:
                parser.error(f"watch {options.kind} needs --{name}")

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("reeltone").setLevel(logging.INFO)
    result = options.action(start_session(), options)
    if result is not None:
        result.show(options.show, truncate=100)
