"""Resumable jobs for expensive per-item processing. A rerun processes only failed or missing items."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull, isnull, lit, min_by, struct

from weirstone.operators.joins import join_summary, filter_new_rows
from weirstone.sources.journal import RunJournal, Run
from weirstone.workspace import scratch_scope

RESULTS = "results"


@dataclass(frozen=True)
class ResumableJob:
    """A job whose runs each write a ``results`` output to the journal: one row per item, with ``error`` on failure."""

    journal: RunJournal

    @scratch_scope()
    def run(
        self, items: DataFrame, key: str, process_fn: Callable[[DataFrame, Run], object]
    ) -> None:
        """Call ``process_fn`` to write outputs for items that have not yet succeeded. Outputs must retain ``key``."""
        if self.journal.latest():
            items = filter_new_rows(
                items, key, self._all_results().filter(isnull("error")).select(key)
            )
            if items.select(key).isEmpty():
                return
        run = self.journal.begin()
        process_fn(items, run)
        run.commit(key=key)

    def results(self) -> DataFrame:
        """Return each item's successful result, or else its latest failure. Only failures and keys are shuffled."""
        results, key = self._all_results(), self.key
        successes = results.filter(isnull("error")).drop("runs_ago")
        failures = results.filter(isnotnull("error")).groupBy(key)
        latest = failures.agg(
            min_by(struct(*successes.columns), "runs_ago").alias("latest")
        ).select("latest.*")
        return successes.unionByName(
            join_summary(latest, successes.select(key), [key], "left_anti")
        )

    @property
    def key(self) -> str:
        return self.journal.latest().notes["key"]

    def _all_results(self) -> DataFrame:
        dfs = [
            run.read(RESULTS).withColumn("runs_ago", lit(n))
            for n, run in enumerate(self.journal.newest_first())
        ]
        if not dfs:
            raise FileNotFoundError(f"No run has finished in {self.journal.folder}")
        return reduce(DataFrame.unionByName, dfs)
