"""Wrapping a model so that a test can see the requests that reached it in any task."""

import json
import uuid
from pathlib import Path

from weirstone.operators.supplied_model import ModelLoader, SuppliedModel


def recording(load: ModelLoader, folder: Path, **settings) -> SuppliedModel:
    folder.mkdir(exist_ok=True)

    def load_recording_model():
        model = load()

        def call(requests):
            seen = [request.body for request in requests]
            (folder / uuid.uuid4().hex).write_text(json.dumps(seen))
            return model(requests)

        return call

    return SuppliedModel(load_recording_model, first_pause_seconds=0, **settings)


def read_calls(folder: Path) -> list[list[str]]:
    """The request bodies of each call."""
    return [json.loads(path.read_text()) for path in folder.iterdir()]


def read_request_bodies(folder: Path) -> list[str]:
    return sorted(body for call in read_calls(folder) for body in call)
