"""Exact token counting, with a fast path for pre-tokens that encode to a single token."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from weirstone.llm.corpus import sanitise_text
from weirstone.llm.vocabulary import Tokeniser, Vocabulary


def count_tokens(
    df: DataFrame, vocabulary: Vocabulary, text_col: str = "text"
) -> DataFrame:
    """Add or replace ``n_tokens``, matching the count from the vocabulary's own library without BOS or EOS tokens.

    Pre-tokens verified to be a single token count as one and skip the merge step. Null or empty text has zero tokens.
    Each row is counted independently, regardless of length or duplicates, so no shuffle is needed.
    """

    @arrow_udf("bigint")
    def n_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokeniser = Tokeniser(vocabulary)
        for texts in batches:
            yield pa.array(
                np.concatenate(
                    [
                        np.zeros(0, np.int64),
                        *(chunk.counts for chunk in tokeniser(texts)),
                    ]
                )
            )

    return df.withColumn("n_tokens", n_tokens(sanitise_text(text_col)))
