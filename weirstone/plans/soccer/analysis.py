"""End-to-end match analysis pipeline, from input files to result tables."""

import hashlib
import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from weirstone.functions.pitch import Pitch
from weirstone.operators.logistic import LogisticModel, deduplicate_examples
from weirstone.plans.soccer import expected_goals, reports
from weirstone.plans.soccer.shots import (
    STANDARD_PITCH,
    describe_fixtures,
    select_penalties,
    select_shots,
)
from weirstone.sources.catalog import (
    create_database,
    publish_table,
    set_table_property,
    table_properties,
)
from weirstone.sources.datasets import SCHEMAS, conform_to_schema
from weirstone.sources.lines import read_file_lines
from weirstone.sources.loads import load_csv, load_ndjson
from weirstone.workspace import run_concurrently, scratch_scope

_SCHEMAS = SCHEMAS | {"soccer_teams": "wy_id bigint, name string"}
_RESULT_TABLES = (
    "penalty_success",
    "shot_distance_histogram",
    "expected_goals_train",
    "unlikely_goals",
)
_LINEAGE_PROPERTY = "weirstone.made_from"


@dataclass(frozen=True)
class MatchFiles:
    """Input file paths. ``tag_names`` is CSV with a header; the others are newline-delimited JSON.

    ``soccer_teams`` is required only if the match data does not include team names.
    """

    match_events: str
    soccer_matches: str
    soccer_competitions: str
    soccer_players: str
    tag_names: str
    soccer_teams: str | None = None


@scratch_scope()
def run_match_analysis(
    spark: SparkSession,
    files: MatchFiles,
    database: str,
    *,
    model_name: str = "expected_goals_model",
    pitch: Pitch = STANDARD_PITCH,
    table_names: Mapping[str, str] | None = None,
) -> DataFrame:
    """Load the files, train the goal model, and write four report tables to ``database``.

    Returns ``output_name``, ``stage`` and ``row_count`` for every table. Table names default to the output name and
    can be overridden with ``table_names``. A failed step raises. Each step writes its table atomically, so rerunning
    with the same arguments skips completed steps and resumes. Raises ``ValueError`` if existing results were built
    from different files or settings, such as the pitch scale.
    """

    def resolve_table(output: str) -> str:
        return f"{database}.{(table_names or {}).get(output, output)}"

    paths = {name: path for name, path in asdict(files).items() if path}
    model_table = f"{database}.{model_name}"
    lineage = json.dumps([paths, asdict(pitch), model_name])
    create_database(spark, database)
    missing_tables = _find_missing_tables(
        spark, [model_table, *map(resolve_table, _RESULT_TABLES)], lineage
    )

    def write_if_missing(
        table: str, write_fn: Callable[[DataFrame, str], object], df: DataFrame
    ) -> None:
        if table in missing_tables:
            write_fn(df, table)
            set_table_property(spark, table, _LINEAGE_PROPERTY, lineage)

    input_dfs = run_concurrently(
        spark,
        lambda name: _load_input(spark, name, paths[name], resolve_table(name)),
        paths,
    )
    inputs = dict(zip(paths, input_dfs, strict=True))
    events = inputs["match_events"]
    players = inputs["soccer_players"]
    teams = inputs.get("soccer_teams")

    shots = select_shots(events, pitch)
    fixtures = describe_fixtures(
        inputs["soccer_matches"], inputs["soccer_competitions"]
    )
    training_shots = deduplicate_examples(
        expected_goals.select_labelled_shots(shots, fixtures, "train")
    )
    write_if_missing(model_table, expected_goals.train_goal_model, training_shots)
    model = LogisticModel.load(spark, model_table)

    results = {
        "penalty_success": reports.rank_penalty_takers(
            select_penalties(events), players
        ),
        "shot_distance_histogram": reports.goals_by_distance(shots),
        "expected_goals_train": expected_goals.evaluate_by_shot_type(
            model, training_shots
        ),
        "unlikely_goals": expected_goals.rank_unlikely_goals(
            model, events, fixtures, players, teams, pitch
        ),
    }
    run_concurrently(
        spark,
        lambda output: write_if_missing(
            resolve_table(output), publish_table, results[output]
        ),
        _RESULT_TABLES,
    )

    stages = dict.fromkeys(paths, "load") | dict.fromkeys(_RESULT_TABLES, "result")
    row_counts = [
        spark.table(resolve_table(output)).agg(
            lit(output).alias("output_name"),
            lit(stage).alias("stage"),
            count("*").alias("row_count"),
        )
        for output, stage in stages.items()
    ]
    return reduce(DataFrame.unionByName, row_counts)


def _find_missing_tables(
    spark: SparkSession, tables: Sequence[str], lineage: str
) -> list[str]:
    """Return the tables that do not exist yet. Raise ``ValueError`` if an existing table has different lineage."""
    existing_tables = [table for table in tables if spark.catalog.tableExists(table)]
    for table in existing_tables:
        if json.loads(
            table_properties(spark, table).get(_LINEAGE_PROPERTY, lineage)
        ) != json.loads(lineage):
            raise ValueError(
                f"{table} was made from other files or settings; choose another database or name"
            )
    return [table for table in tables if table not in existing_tables]


def _load_input(spark: SparkSession, name: str, path: str, table: str) -> DataFrame:
    """Load an input into ``table`` and return the table's contents. Loads are idempotent per path."""
    load_id = hashlib.sha256(path.encode()).hexdigest()[:16]
    if name == "tag_names":
        return load_csv(read_file_lines(spark, path), table, load_id).table.read()
    return conform_to_schema(
        load_ndjson(spark, path, table, load_id).table.read(), _SCHEMAS[name]
    )
