"""Interface for user-supplied models, and the batching and retry logic used to call them from Spark tasks.

A model is a callable that takes a list of ``Request`` and returns one JSON string or exception per request. Jobs
receive a *loader*, a zero-argument callable that returns the model, so weights or clients are initialised once per
task and need not be serialisable. Spark may rerun a task, so the same request can be sent more than once.
"""

import time
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa

from weirstone.workspace import register_pickle_by_value

register_pickle_by_value(__name__)

RESPONSE_TYPE = pa.struct(
    [("response", pa.string()), ("error", pa.string()), ("attempts", pa.int32())]
)


class Request(NamedTuple):
    """A model request with a JSON ``body`` and an optional binary ``payload`` (image or audio)."""

    body: str
    payload: bytes | None


Model = Callable[[Sequence[Request]], Sequence[str | Exception]]
ModelLoader = Callable[[], Model]


@dataclass(frozen=True)
class SuppliedModel:
    """A model loader with its batching, retry and parallelism settings.

    A call that raises is attempted up to ``max_attempts`` times with exponential backoff. If it still fails, the
    batch is bisected recursively without further delay, so a bad input fails only its own row. Exceptions that the
    model *returns* are not retried. ``task_count`` sets the number of tasks that call the model, either to stay
    within a quota or to parallelise an expensive model over a small input.

    Each call contains up to ``batch_size`` requests. A task buffers about ``batch_bytes`` of requests at a time,
    unless the session overrides the Arrow batch size. Increase it if large payloads lead to undersized calls.
    """

    load: ModelLoader
    batch_size: int = 64
    max_attempts: int = 3
    first_pause_seconds: float = 1.0
    task_count: int | None = None
    batch_bytes: int = 4 << 20

    def answer_batches(
        self, batches: Iterator[tuple[pa.Array, pa.Array]]
    ) -> Iterator[pa.Array]:
        """Run batched inference on one task's bodies and payloads. Empty partitions do not load the model."""
        model = None
        for bodies, payloads in batches:
            model = self.load() if model is None else model
            for start in range(0, len(bodies), self.batch_size):
                columns = [
                    column.slice(start, self.batch_size).to_pylist()
                    for column in (bodies, payloads)
                ]
                yield pa.array(
                    self._ask(model, list(map(Request, *columns))), RESPONSE_TYPE
                )

    def _ask(
        self, model: Model, requests: list[Request], attempt: int = 1
    ) -> list[tuple]:
        try:
            results = list(model(requests))
            if len(results) != len(requests):
                raise ValueError(
                    f"The model gave {len(results)} answers to {len(requests)} requests"
                )
        except Exception as error:
            if attempt < self.max_attempts:
                time.sleep(self.first_pause_seconds * 2 ** (attempt - 1))
                return self._ask(model, requests, attempt + 1)
            if mid := len(requests) // 2:
                return self._ask(model, requests[:mid], attempt + 1) + self._ask(
                    model, requests[mid:], attempt + 1
                )
            results = [error]
        return [
            (
                (result, None, attempt)
                if isinstance(result, str)
                else (None, f"{type(result).__name__}: {result}", attempt)
            )
            for result in results
        ]


def make_batch_model(predict: Callable[[Request], str]) -> Model:
    """Wrap a single-request function as a batch model. A ``ValueError`` signals invalid input and is not retried."""

    def try_predict(request: Request) -> str | Exception:
        try:
            return predict(request)
        except ValueError as error:
            return error

    return lambda requests: [try_predict(request) for request in requests]
