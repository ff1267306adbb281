"""Pseudonymise PII with keyed surrogates, mapped one-to-one across the whole corpus."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    array_sort,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
)

from weirstone.llm.arrays import coalesce_batches, split_batches
from weirstone.llm.corpus import (
    ROW_KEY_SCHEMA,
    select_keyed_texts,
    sanitise_text,
    with_finding,
)
from weirstone.llm.entities import ENTITY_PREFILTER_PATTERN, find_mentions
from weirstone.llm.surrogates import SurrogateGenerator, format_surrogate
from weirstone.workspace import materialize, register_pickle_by_value, unique_token

register_pickle_by_value(__name__)

MENTION_SCHEMA = (
    f"{ROW_KEY_SCHEMA}, start bigint, end bigint, kind string, entity string"
)
# Candidates generated per round for an entity whose first candidate collided. Batching reduces the number of rounds.
RETRY_BATCH_SIZE = 12


def replace_personal_data(documents: DataFrame, key: bytes) -> DataFrame:
    """Replace PII in ``text`` with surrogates, and add or overwrite ``n_replaced``, the number of replaced mentions.

    Detects email and IP addresses, phone, card, account and social security numbers, secrets, and person names.
    All spellings of an entity share one surrogate, distinct entities get distinct surrogates, and no surrogate equals
    a detected value. Null and empty texts, texts without mentions and all other columns are unchanged; duplicate
    rows are rewritten identically. Only the rows that change are shuffled.

    Anyone with ``key`` can confirm a guess at an original value, and the scratch directory contains the originals,
    so restrict access to both.
    """
    mentions = materialize(
        select_keyed_texts(documents).mapInArrow(
            lambda batches: coalesce_batches(_detect_mentions(batches)), MENTION_SCHEMA
        )
    )
    surrogates = assign_surrogates(mentions.select("kind", "entity"), key)
    edits_column = f"edits_{unique_token()}"
    sorted_edits = array_sort(
        collect_set(struct("start", "end", "kind", "surrogate"))
    ).alias(edits_column)
    edits_by_row = materialize(
        mentions.join(surrogates, ["kind", "entity"])
        .groupBy("row_key")
        .agg(sorted_edits)
    )
    edits = col(edits_column)
    new_text = arrow_udf(_apply_edits, "string")(
        when(edits.isNotNull(), sanitise_text()), edits
    )
    n_replaced = coalesce(array_size(edits), lit(0)).cast("bigint")
    with_edits = with_finding(documents, edits_by_row, edits_column)
    return with_edits.withColumns(
        {"text": coalesce(new_text, "text"), "n_replaced": n_replaced}
    ).drop(edits_column)


def assign_surrogates(entities: DataFrame, key: bytes) -> DataFrame:
    """Assign each distinct (``kind``, ``entity``) a unique ``surrogate`` that does not collide with any entity.

    An unused candidate goes to the entity with the lowest attempt number, with ties broken by smallest hash; the
    others retry. The value space of crowded formats grows with the attempt number, so the loop terminates. The result
    is independent of row order.
    """
    if not key:
        raise ValueError("A key is required")

    @arrow_udf("string")
    def propose(kinds: pa.Array, values: pa.Array, attempts: pa.Array) -> pa.Array:
        columns = (column.to_pylist() for column in (kinds, values, attempts))
        return pa.array(
            list(map(SurrogateGenerator(key).propose, *columns)), pa.string()
        )

    pending = materialize(entities.distinct())
    reserved, assigned, attempts = (
        pending.select(col("entity").alias("surrogate")),
        None,
        range(1),
    )
    while assigned is None or not pending.isEmpty():
        candidates = pending.withColumn("attempt", explode(lit(list(attempts))))
        candidates = candidates.withColumn(
            "surrogate", propose("kind", "entity", "attempt")
        ).join(reserved, "surrogate", "anti")
        first_candidate = F.min(
            struct("attempt", xxhash64("entity"), "kind", "entity")
        ).alias("first")
        by_entity = (
            candidates.groupBy("surrogate")
            .agg(first_candidate)
            .groupBy("first.kind", "first.entity")
        )
        accepted = materialize(
            by_entity.agg(min_by("surrogate", "first.attempt").alias("surrogate"))
        )
        pending = materialize(pending.join(accepted, ["kind", "entity"], "anti"))
        reserved = reserved.union(accepted.select("surrogate"))
        assigned = accepted if assigned is None else assigned.union(accepted)
        attempts = range(attempts.stop, attempts.stop + RETRY_BATCH_SIZE)
    return assigned


def _detect_mentions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    prefiltered = (
        batch.filter(pc.match_substring_regex(batch["text"], ENTITY_PREFILTER_PATTERN))
        for batch in batches
    )
    for chunk in split_batches(prefiltered, "text"):
        texts = enumerate(chunk["text"].to_pylist())
        if mentions := [
            (row, *mention) for row, text in texts for mention in find_mentions(text)
        ]:
            rows, *columns = map(pa.array, zip(*mentions, strict=True))
            yield pa.record_batch(
                [chunk["row_key"].take(rows), *columns],
                ["row_key", "start", "end", "kind", "entity"],
            )


def _apply_edits(texts: pa.Array, edits: pa.Array) -> pa.Array:
    def rewrite(text: str, row_edits: list[dict]) -> str:
        parts, cursor = [], 0
        for edit in row_edits:
            start, end = edit["start"], edit["end"]
            parts += [
                text[cursor:start],
                format_surrogate(edit["kind"], edit["surrogate"], text[start:end]),
            ]
            cursor = end
        return "".join(parts) + text[cursor:]

    pairs = zip(texts, edits.to_pylist(), strict=True)
    return pa.array(
        [
            rewrite(text.as_py(), row_edits) if row_edits else None
            for text, row_edits in pairs
        ],
        pa.string(),
    )
