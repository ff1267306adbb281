"""Command-line interface: ``python -m weirstone COMMAND`` or ``spark-submit weirstone/__main__.py COMMAND``."""

import inspect
import json
import logging
import pkgutil
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import UTC, datetime, timedelta
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from weirstone import plans
from weirstone.functions.pitch import Pitch
from weirstone.operators.alerts import AlertPolicy
from weirstone.operators.backups import BackupVault
from weirstone.operators.keyed_table import KeyedTable
from weirstone.operators.result_cache import ResultCache
from weirstone.operators.supplied_model import SuppliedModel
from weirstone.plans.enrichment import archive, images, speech
from weirstone.plans.enrichment.archive import SpeechArchive
from weirstone.plans.lake.discovery import Lake
from weirstone.plans.lake.runs import run_discovery
from weirstone.plans.lake.tables import LakeTables
from weirstone.plans.monitoring import definitions
from weirstone.plans.shop.queries import answer_request
from weirstone.plans.soccer.analysis import MatchFiles, run_match_analysis
from weirstone.plans.tables.csv_imports import import_manifest, import_manifest_file
from weirstone.plans.tables.wide_imports import import_cell_files
from weirstone.session import build_session
from weirstone.sources.bucket import open_bucket
from weirstone.sources.catalog import create_database
from weirstone.sources.datasets import stream_dataset
from weirstone.sources.folder_lines import get_line_reader
from weirstone.sources.lines import read_file_lines
from weirstone.sources.loads import load_csv, load_ndjson
from weirstone.streaming.alerts import maintain_outbox
from weirstone.streaming.deliveries import DeliveryLog
from weirstone.workspace import scratch_scope

logger = logging.getLogger(__name__)

Job = Callable[[SparkSession, Namespace], DataFrame | None]


@scratch_scope()
def main(arguments: Sequence[str] | None = None) -> None:
    """Run a command. Write any result to ``--output`` as Parquet, or show its first rows if no output is set."""
    options = _build_parser().parse_args(arguments)
    if options.command == "list":
        print(
            "\n".join(
                f"{name}: {inspect.getdoc(query)}"
                for name, query in find_queries().items()
            )
        )
        return
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("weirstone").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(
        settings=_parse_key_values(options.conf)
    )
    catalog_options = vars(options).keys() & {"database", "table"}
    if (
        catalog_options
        and spark.conf.get("spark.sql.catalogImplementation") == "in-memory"
    ):
        logger.warning(
            "Tables will be forgotten after this run; keep them with spark.sql.catalogImplementation=hive"
        )
    result = options.job(spark, options)
    if result is not None and options.output:
        result.write.parquet(options.output)
    elif result is not None:
        result.show(truncate=60)


def find_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions in each ``queries`` module that require only ``spark`` and ``data_dir``."""
    queries = {}
    for package in pkgutil.iter_modules(plans.__path__):
        module = import_module(f"{plans.__name__}.{package.name}.queries")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            parameters = inspect.signature(function).parameters.values()
            required = [
                parameter.name
                for parameter in parameters
                if parameter.default is parameter.empty
            ]
            if (
                function.__module__ == module.__name__
                and required == ["spark", "data_dir"]
                and not name.startswith("_")
            ):
                queries[name] = function
    return queries


def _query(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run one of the listed queries on a data directory."""
    models = {
        name: _model(loader)
        for name, loader in _parse_key_values(options.model).items()
    }
    folder_kwargs = {"folder": options.folder} if options.folder else {}
    return find_queries()[options.name](spark, options.data, **models, **folder_kwargs)


def _explore(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run a JSON query request specifying dimensions, measures and filters."""
    cache = ResultCache(spark, options.cache) if options.cache else None
    return answer_request(spark, options.data, json.loads(options.request), cache)


def _match_analysis(spark: SparkSession, options: Namespace) -> DataFrame:
    """Load match files, train the expected goals model and save the reports."""
    paths = [
        options.events,
        options.matches,
        options.competitions,
        options.players,
        options.tag_names,
        options.teams,
    ]
    files = MatchFiles(*paths)
    pitch = Pitch(*options.scales)
    return run_match_analysis(
        spark, files, options.database, model_name=options.model_name, pitch=pitch
    )


def _load(spark: SparkSession, options: Namespace) -> DataFrame:
    """Append NDJSON, or CSV with headers, to a table using an inferred schema. Return the rejected lines."""
    if options.format == "json":
        return load_ndjson(
            spark, options.path, options.table, options.load_id
        ).rejects.read()
    lines = read_file_lines(spark, options.path)
    return load_csv(
        lines, options.table, options.load_id, as_text=options.as_text
    ).rejects.read()


def _import_manifest(spark: SparkSession, options: Namespace) -> None:
    """Load the CSV files listed in a manifest into existing keyed tables."""
    if options.bucket:
        bucket = open_bucket(spark, options.bucket)
        import_manifest(
            bucket, options.manifest, options.database, get_line_reader(options.bucket)
        )
    else:
        import_manifest_file(spark, options.manifest, options.database)


def _import_cells(spark: SparkSession, options: Namespace) -> None:
    """Import SequenceFiles into a wide-column table."""
    import_cell_files(spark, options.pattern, options.table, options.families)


def _back_up(spark: SparkSession, options: Namespace) -> DataFrame:
    """Create a named backup of all tables in a database."""
    store = BackupVault(spark, options.vault)
    retention = None if options.days is None else timedelta(days=options.days)
    store.back_up_database(options.name, options.database, retention)
    return store.record(options.name)


def _restore(spark: SparkSession, options: Namespace) -> None:
    """Verify a backup and restore it into another database."""
    BackupVault(spark, options.vault).restore_database(options.name, options.database)


def _expire_backups(spark: SparkSession, options: Namespace) -> DataFrame:
    """Expire backups past their retention period. Return the orphaned copies, which must be dropped manually."""
    store = BackupVault(spark, options.vault)
    logger.info("Expired backups: %s", list(store.delete_expired()))
    return store.leftovers()


def _traffic_alerts(spark: SparkSession, options: Namespace) -> DataFrame:
    """Update the traffic alert outbox from the available metric samples."""
    trigger_interval = (
        None if options.every is None else timedelta(seconds=options.every)
    )
    samples_df = stream_dataset(spark, options.data, "metric_samples")
    maintain_outbox(
        samples_df, _policy(options), options.channels, options.table, trigger_interval
    ).awaitTermination()
    return spark.table(options.table)


def _deliver_alerts(spark: SparkSession, options: Namespace) -> DataFrame:
    """Append new, closed, corrected and retracted incidents to the delivery log, as of the current time."""
    delivery_log = DeliveryLog(spark, options.table)
    samples_df = stream_dataset(spark, options.data, "metric_samples")
    delivery_log.catch_up(
        samples_df, datetime.now(UTC), _policy(options), options.channels
    )
    return delivery_log.read()


def _image_text(spark: SparkSession, options: Namespace) -> DataFrame:
    """Extract text from a bucket's images and append it to a table. Specify models as MODULE:LOADER."""
    KeyedTable.create(spark, options.table, images.IMAGE_TEXT_SPEC)
    return images.append_image_text(
        spark, options.bucket, options.table, _build_image_reader(options)
    )


def _record_images(spark: SparkSession, options: Namespace) -> DataFrame:
    """Incrementally process a bucket's new images and record each result in a table."""
    reader = _build_image_reader(options)
    images.record_new_images(
        spark, options.bucket, options.table, reader, retry_errors=options.retry_errors
    )
    return spark.table(options.table)


def _synthesise(spark: SparkSession, options: Namespace) -> DataFrame:
    """Synthesise speech from the text in a Parquet table and save the audio to a directory."""
    speech_archive = SpeechArchive(spark, options.folder)
    texts_df = spark.read.parquet(options.input)
    speech_archive.synthesise(
        texts_df,
        options.key,
        options.text,
        _model(options.model),
        speech.Voice(*options.voice),
    )
    return speech.summarise_audio(speech_archive.results(archive.SYNTHESIS))


def _transcribe(spark: SparkSession, options: Namespace) -> DataFrame:
    """Transcribe a bucket's recordings and save the transcripts to a directory."""
    speech_archive = SpeechArchive(spark, options.folder)
    recording_format = speech.RecordingFormat(
        options.encoding, options.sample_rate, options.language
    )
    speech_archive.transcribe(options.bucket, _model(options.model), recording_format)
    return speech_archive.results(archive.TRANSCRIPTION)


def _translate(spark: SparkSession, options: Namespace) -> DataFrame:
    """Translate the text in a Parquet table and save the translations to a directory."""
    speech_archive = SpeechArchive(spark, options.folder)
    texts_df = spark.read.parquet(options.input)
    source_lang = col(options.source) if options.source else None
    speech_archive.translate(
        texts_df,
        options.key,
        options.text,
        options.target,
        _model(options.model),
        source_lang,
    )
    return speech_archive.results(archive.TRANSLATION)


def _detect_language(spark: SparkSession, options: Namespace) -> DataFrame:
    """Detect the languages in a Parquet table, training on the text and label columns of an examples table."""
    speech_archive = SpeechArchive(spark, options.folder)
    texts_df = spark.read.parquet(options.input)
    speech_archive.detect_languages(
        texts_df, options.key, options.text, spark.read.parquet(options.examples)
    )
    return speech_archive.results(archive.DETECTION)


def _export_audio(spark: SparkSession, options: Namespace) -> DataFrame:
    """Export audio files from the speech responses stored in a bucket."""
    return speech.export_audio(open_bucket(spark, options.bucket), options.folder)


def _discover_lake(spark: SparkSession, options: Namespace) -> DataFrame:
    """Rebuild the inventory of a lake's datasets and their schemas."""
    create_database(spark, options.database)
    lake = Lake(options.name, options.root, options.database)
    bucket = open_bucket(spark, options.bucket)
    lake.discover_schemas(bucket, get_line_reader(options.bucket))
    return lake.discover_assets(bucket)


def _update_lake(spark: SparkSession, options: Namespace) -> DataFrame:
    """Incrementally update a lake's inventory, reading only new files. Intended to run hourly."""
    return run_discovery(
        spark, Lake(options.name, options.root, options.database), options.bucket
    )


def _load_lake(spark: SparkSession, options: Namespace) -> DataFrame:
    """Load a lake's CSV and JSON datasets into a directory as typed tables. Return the quarantined lines."""
    bucket = open_bucket(spark, options.bucket)
    return LakeTables.load(
        bucket, options.root, options.folder, get_line_reader(options.bucket)
    ).quarantine()


def _model(loader: str) -> SuppliedModel:
    return SuppliedModel(pkgutil.resolve_name(loader))


def _build_image_reader(options: Namespace) -> images.ImageReader:
    return images.ImageReader(
        _model(options.recogniser), _model(options.translator), options.target
    )


def _policy(options: Namespace) -> AlertPolicy:
    conditions = [replace(definitions.HIGH_TRAFFIC, threshold=options.threshold)]
    if options.request_threshold is not None:
        conditions.append(
            replace(definitions.MANY_REQUESTS, threshold=options.request_threshold)
        )
    return AlertPolicy(
        tuple(conditions),
        options.trigger_count,
        options.combiner,
        enabled=not options.disabled,
    )


def _parse_key_values(pairs: Sequence[str]) -> dict[str, str]:
    return dict(pair.split("=", 1) for pair in pairs)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="weirstone", description="Run a job on Spark.")
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="List the queries that run on a data folder.")

    def add_command(name: str, job: Job, *required_options: str) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for option in required_options:
            subparser.add_argument(option, required=True)
        subparser.add_argument("--output", help="a new folder for the result")
        subparser.add_argument(
            "--conf",
            action="append",
            default=[],
            metavar="KEY=VALUE",
            help="a Spark setting",
        )
        return subparser

    query = add_command("query", _query, "--data")
    query.add_argument("name", choices=list(find_queries()), metavar="NAME")
    query.add_argument(
        "--model",
        action="append",
        default=[],
        metavar="PARAMETER=MODULE:LOADER",
        help="a model to use for a stand-in",
    )
    query.add_argument(
        "--folder",
        help="the folder of a query that works on one, instead of scratch space",
    )
    add_command("explore", _explore, "--data", "--request").add_argument(
        "--cache", help="a folder in which results are kept"
    )

    input_options = [
        "--events",
        "--matches",
        "--competitions",
        "--players",
        "--tag-names",
    ]
    analysis = add_command(
        "match-analysis", _match_analysis, *input_options, "--database"
    )
    analysis.add_argument(
        "--teams", help="needed only if the matches do not name their teams"
    )
    analysis.add_argument("--model-name", default="expected_goals_model")
    analysis.add_argument(
        "--scales",
        type=float,
        nargs=4,
        default=(),
        metavar=("LENGTH", "X", "WIDTH", "Y"),
    )

    load = add_command("load", _load, "--path", "--table")
    load.add_argument("--format", choices=["json", "csv"], required=True)
    load.add_argument(
        "--load-id", help="a name for this load, under which it is never done twice"
    )
    load.add_argument(
        "--as-text",
        nargs="+",
        default=(),
        help="CSV columns whose type is not to be detected",
    )

    manifest = add_command(
        "import-manifest", _import_manifest, "--manifest", "--database"
    )
    manifest.add_argument(
        "--bucket", help="the bucket of which the manifest and its files are objects"
    )
    add_command("import-cells", _import_cells, "--pattern", "--table").add_argument(
        "--families", nargs="+", required=True
    )
    add_command("back-up", _back_up, "--database", "--vault", "--name").add_argument(
        "--days", type=float, help="retention"
    )
    add_command("restore", _restore, "--vault", "--name", "--database")
    add_command("expire-backups", _expire_backups, "--vault")

    alerts = add_command("traffic-alerts", _traffic_alerts, "--data", "--table")
    alerts.add_argument(
        "--every", type=float, help="keep running, with a batch after this many seconds"
    )
    for cmd in (
        alerts,
        add_command("deliver-alerts", _deliver_alerts, "--data", "--table"),
    ):
        cmd.add_argument(
            "--threshold",
            type=float,
            default=definitions.HIGH_TRAFFIC.threshold,
            help="bytes a second",
        )
        cmd.add_argument(
            "--request-threshold",
            type=float,
            help="a second condition, in requests a second",
        )
        cmd.add_argument(
            "--trigger-count",
            type=int,
            default=1,
            help="how many servers must breach a condition",
        )
        cmd.add_argument("--combiner", choices=["OR", "AND"], default="OR")
        cmd.add_argument("--channels", nargs="+", default=definitions.CHANNELS)
        cmd.add_argument(
            "--disabled", action="store_true", help="track incidents but notify nobody"
        )

    image_options = ["--bucket", "--table", "--recogniser", "--translator"]
    record_images = add_command("record-images", _record_images, *image_options)
    record_images.add_argument(
        "--retry-errors",
        action="store_true",
        help="also read the images that failed before",
    )
    for cmd in (record_images, add_command("image-text", _image_text, *image_options)):
        cmd.add_argument(
            "--target", default="fr", help="the language to translate into"
        )

    text_options = ["--input", "--key", "--text", "--folder"]
    synthesise = add_command("synthesise", _synthesise, *text_options, "--model")
    synthesise.add_argument(
        "--voice",
        nargs=4,
        default=(),
        metavar=("LANGUAGE", "NAME", "GENDER", "ENCODING"),
    )
    translate = add_command(
        "translate", _translate, *text_options, "--model", "--target"
    )
    translate.add_argument(
        "--source", help="the column that holds each text's language"
    )
    add_command("detect-language", _detect_language, *text_options, "--examples")
    transcribe = add_command(
        "transcribe", _transcribe, "--bucket", "--folder", "--model"
    )
    transcribe.add_argument("--encoding", default=speech.RecordingFormat.encoding)
    transcribe.add_argument(
        "--sample-rate", type=int, default=speech.RecordingFormat.sample_rate_hertz
    )
    transcribe.add_argument("--language", default=speech.RecordingFormat.language_code)
    add_command("export-audio", _export_audio, "--bucket", "--folder")

    for cmd in (
        add_command(
            "discover-lake", _discover_lake, "--bucket", "--name", "--database"
        ),
        add_command("update-lake", _update_lake, "--bucket", "--name", "--database"),
        add_command("load-lake", _load_lake, "--bucket", "--folder"),
    ):
        cmd.add_argument(
            "--root", default="", help="the lake's folder within the bucket"
        )
    return parser
