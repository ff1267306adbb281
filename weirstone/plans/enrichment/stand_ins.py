"""Stub models for dry runs and tests. They document the request and response formats of the real models.

They perform no real inference. A stub image consists of "locale TAB text" lines and a stub recording is its
transcript; either may be followed by a null byte and arbitrary bytes.
"""

import base64
import json

from weirstone.operators.supplied_model import Model, Request, make_batch_model
from weirstone.workspace import register_pickle_by_value

register_pickle_by_value(__name__)


def text_recogniser() -> Model:
    """Return a stub OCR model that annotates each line containing a tab and rejects non-UTF-8 images."""

    def annotate(request: Request) -> str:
        regions = [
            line.split("\t", 1)
            for line in _decode_text_prefix(request).split("\n")
            if "\t" in line
        ]
        return json.dumps(
            {
                "textAnnotations": [
                    {"locale": locale, "description": text} for locale, text in regions
                ]
            }
        )

    return make_batch_model(annotate)


def translator() -> Model:
    """Return a stub translator that prefixes the text with e.g. '[de>en] ', or '[en] ' without a source language."""
    return make_batch_model(lambda request: _translate(**json.loads(request.body)))


def strict_translator() -> Model:
    """Return a stub like ``translator`` that rejects requests with missing or empty text."""

    def translate(request: Request) -> str:
        body = json.loads(request.body)
        _require_text(body.get("q"))
        return _translate(**body)

    return make_batch_model(translate)


def speech_recogniser() -> Model:
    """Return a stub speech-to-text model that echoes the recording's text, if any, and rejects non-UTF-8 input."""

    def transcribe(request: Request) -> str:
        transcript = _decode_text_prefix(request)
        return json.dumps(
            {
                "results": (
                    [{"alternatives": [{"transcript": transcript}]}]
                    if transcript
                    else []
                )
            }
        )

    return make_batch_model(transcribe)


def speech_synthesiser() -> Model:
    """Return a stub text-to-speech model whose audio is the voice name, encoding and text on separate lines."""

    def synthesise(request: Request) -> str:
        body = json.loads(request.body)
        parts = [
            body["voice"]["name"],
            body["audioConfig"]["audioEncoding"],
            _require_text(body["input"].get("text")),
        ]
        return json.dumps(
            {"audioContent": base64.b64encode("\n".join(parts).encode()).decode()}
        )

    return make_batch_model(synthesise)


def _translate(q: str, target: str, source: str | None = None) -> str:
    direction = target if source is None else f"{source}>{target}"
    return json.dumps({"translatedText": f"[{direction}] {q}"}, ensure_ascii=False)


def _decode_text_prefix(request: Request) -> str:
    return request.payload.partition(b"\0")[0].decode()


def _require_text(text: str | None) -> str:
    if not text:
        raise ValueError("The request has no text")
    return text
