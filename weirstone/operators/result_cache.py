"""A persistent result cache, invalidated when the source data changes or a TTL expires."""

import hashlib
import json
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta
from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from weirstone.functions.times import HOUR
from weirstone.sources.journal import RunJournal, Run

CacheAction = Literal["built", "trigger_changed", "expired", "reused"]


@dataclass(frozen=True)
class FreshnessPolicy:
    """A result is stale after ``max_age``, or when the scalar query ``trigger`` returns a different value."""

    trigger: DataFrame | None = None
    max_age: timedelta = HOUR


@dataclass(frozen=True)
class CacheResult:
    """The result rows, the reason they were built or reused, and the trigger value at request time."""

    rows: DataFrame
    action: CacheAction
    trigger_value: object


@dataclass(frozen=True)
class ResultCache:
    """A cache that persists results under ``folder`` across sessions. Use a separate folder for each set of tables.

    An entry becomes visible only once its request, trigger value and build time are committed alongside its rows,
    so an interrupted refresh leaves the previous entry in use.
    """

    spark: SparkSession
    folder: str

    def serve(
        self,
        request: Mapping[str, object],
        build_fn: Callable[[], DataFrame],
        freshness: FreshnessPolicy,
        now: datetime | None = None,
    ) -> CacheResult:
        """Return the cached result for ``request``, calling ``build_fn`` first if it is missing or stale.

        ``request`` is the cache key and must be plain data covering everything the result depends on. ``now`` must
        be timezone-aware.
        """
        now = now or datetime.now(UTC)
        request_json = json.dumps(request, sort_keys=True, default=repr)
        journal = RunJournal(
            self.spark,
            f"{self.folder}/{hashlib.sha256(request_json.encode()).hexdigest()}",
        )
        trigger_value = (
            None if freshness.trigger is None else freshness.trigger.first()[0]
        )
        entry = journal.latest()
        action = _choose_cache_action(
            entry, repr(trigger_value), now - freshness.max_age
        )
        if action != "reused":
            entry = journal.begin()
            entry.write("rows", build_fn())
            entry.commit(
                request=json.loads(request_json),
                trigger_value=repr(trigger_value),
                built_at=now.isoformat(),
            )
        return CacheResult(entry.read("rows"), action, trigger_value)


def _choose_cache_action(
    entry: Run | None, trigger_value: str, expiry_cutoff: datetime
) -> CacheAction:
    if entry is None:
        return "built"
    if entry.notes["trigger_value"] != trigger_value:
        return "trigger_changed"
    if datetime.fromisoformat(entry.notes["built_at"]) < expiry_cutoff:
        return "expired"
    return "reused"
