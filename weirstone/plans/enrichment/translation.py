"""Translation of a text column.

The model receives ``{"q": text, "source": language, "target": language}``, with ``source`` omitted if unknown, and
returns ``{"translatedText": text}``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    struct,
    to_json,
    when,
)

from weirstone.operators.inference import answer_distinct, parse_response
from weirstone.operators.supplied_model import SuppliedModel
from weirstone.workspace import materialize


def translate(
    df: DataFrame,
    text_col: str,
    target: str,
    model: SuppliedModel,
    source: Column | None = None,
    only: Sequence[str] = (),
) -> DataFrame:
    """Add ``translated_text`` and the model's ``response``, ``error`` and ``attempts``. Requests are deduplicated.

    Pass the columns to keep, such as a key, as ``only`` to avoid shuffling responses that belong to a single row.
    """
    source_language = lit(None).cast("string") if source is None else source
    request = struct(
        col(text_col).alias("q"),
        source_language.alias("source"),
        lit(target).alias("target"),
    )
    body = to_json(request, {"ignoreNullFields": "true"})
    return parse_translation(answer_distinct(df, model, body, only=only))


def parse_translation(responses: DataFrame) -> DataFrame:
    """Parse ``translated_text`` from new or stored responses, setting ``error`` if the translation is missing."""
    parsed = parse_response(responses, "translatedText string").withColumnRenamed(
        "translatedText", "translated_text"
    )
    missing_error = when(isnull("translated_text"), "The response has no translation")
    return parsed.withColumn("error", coalesce("error", missing_error))


def translate_foreign(
    df: DataFrame,
    text_col: str,
    lang_col: str,
    target: str,
    model: SuppliedModel,
    *,
    send_language: bool = False
) -> DataFrame:
    """Translate non-null texts whose ``lang_col`` is not exactly ``target``. Copy the rest without a model call."""
    # Materialize the input: it is read three times and is usually the output of another model.
    df = materialize(df)
    is_foreign = isnotnull(text_col) & ~col(lang_col).eqNullSafe(target)
    translated = translate(
        df.filter(is_foreign),
        text_col,
        target,
        model,
        col(lang_col) if send_language else None,
    )
    passthrough = df.filter(~is_foreign).withColumn("translated_text", col(text_col))
    return translated.unionByName(passthrough, allowMissingColumns=True)
