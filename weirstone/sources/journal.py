"""File-based journal of numbered runs. It needs no catalog, so runs persist across Spark sessions."""

import json
import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from weirstone.workspace import hadoop_path, unique_token

_RECORD_FILE_NAME = "_record.json"


@dataclass
class Run:
    """A directory of named outputs, with run metadata in ``notes``. Visible to readers only after commit."""

    spark: SparkSession
    folder: str
    outputs: dict[str, dict] = field(default_factory=dict)
    notes: Mapping[str, object] = field(default_factory=dict)

    def write(
        self,
        name: str,
        rows: DataFrame,
        file_format: str = "parquet",
        by: Sequence[str] = (),
        **options: str,
    ) -> DataFrame:
        """Write an output partitioned on the ``by`` columns and read it back. ``options`` are passed to the writer."""
        rows.write.partitionBy(*by).format(file_format).options(**options).save(
            f"{self.folder}/{name}"
        )
        self.outputs[name] = {"format": file_format, "schema": rows.schema.jsonValue()}
        return self.read(name)

    def read(self, name: str) -> DataFrame:
        output = self.outputs[name]
        return self.spark.read.load(
            f"{self.folder}/{name}",
            output["format"],
            StructType.fromJson(output["schema"]),
        )

    def commit(self, **notes: object) -> None:
        """Atomically make the run and all its outputs visible."""
        self.notes = notes
        fs, temp_path = hadoop_path(
            self.spark, f"{self.folder}/{_RECORD_FILE_NAME}.part"
        )
        stream = fs.create(temp_path, False)
        try:
            stream.write(json.dumps({"outputs": self.outputs, "notes": notes}).encode())
        finally:
            stream.close()
        if not fs.rename(
            temp_path, hadoop_path(self.spark, f"{self.folder}/{_RECORD_FILE_NAME}")[1]
        ):
            raise OSError(f"{self.folder} could not be committed")


@dataclass(frozen=True)
class RunJournal:
    """Append-only journal of the runs under ``folder``. Supports one writer at a time."""

    spark: SparkSession
    folder: str

    def begin(self) -> Run:
        """Start a new run. If it is interrupted before commit, its outputs are ignored."""
        last_run_no = max(
            (int(name.partition("-")[0]) for name in self._names()), default=0
        )
        return Run(self.spark, f"{self.folder}/{last_run_no + 1:08}-{unique_token()}")

    def newest_first(self) -> Iterator[Run]:
        """Yield the committed runs, newest first."""
        for name in sorted(self._names(), reverse=True):
            fs, record_path = hadoop_path(
                self.spark, f"{self.folder}/{name}/{_RECORD_FILE_NAME}"
            )
            if fs.exists(record_path):
                stream = fs.open(record_path)
                try:
                    content = stream.readAllBytes()
                finally:
                    stream.close()
                yield Run(self.spark, f"{self.folder}/{name}", **json.loads(content))

    def latest(self) -> Run | None:
        return next(self.newest_first(), None)

    def _names(self) -> list[str]:
        fs, journal_path = hadoop_path(self.spark, self.folder)
        names = (
            [status.getPath().getName() for status in fs.listStatus(journal_path)]
            if fs.exists(journal_path)
            else []
        )
        return [name for name in names if re.fullmatch(r"\d{8}-[0-9a-f]+", name)]
