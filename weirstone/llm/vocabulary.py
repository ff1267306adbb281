"""Byte-pair encoding (BPE) vocabularies, preprocessed so that most text skips the merge step.

Two things are precomputed when a file is loaded: where text can be split without changing its tokens, and which
vocabulary strings encode to a single token. Each task splits its texts into pre-tokens, looks up the single-token
ones directly, and deduplicates the rest before applying BPE merges.
"""

import json
import os
import zlib
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
import tokenizers

from weirstone.llm.arrays import (
    between,
    to_binary_array,
    flatten_bytes,
    release_unused_memory,
    is_whitespace,
    lengths_to_offsets,
    iter_row_slices,
)
from weirstone.workspace import register_pickle_by_value

register_pickle_by_value(__name__)

TOKEN_IDS_TYPE = pa.list_(pa.uint32())
# Pre-tokens are deduplicated within batches of this size. This bounds task memory without affecting results.
DEDUP_BATCH_BYTES = 32 << 20

Merger = Callable[[pa.StringArray], pa.ListArray]


class Vocabulary(ABC):
    """The state a task needs to tokenise text. Its size depends on the vocabulary file, not on the corpus."""

    whole_tokens: pa.StringArray
    whole_ids: pa.ListArray

    def normalise(self, texts: pa.Array) -> pa.Array:
        """Normalise texts before splitting and merging."""
        return texts

    @abstractmethod
    def cuts(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of safe split points: adjacent byte pairs that no token can span."""

    @abstractmethod
    def merger(self) -> Merger:
        """Create a function that encodes each pre-token independently."""

    def _prove_whole(self, strings: list[str], encode: Merger) -> None:
        candidates = pa.array(strings, pa.string())
        ids = encode(candidates)
        is_single_token = pc.equal(pc.list_value_length(ids), 1)
        self.whole_tokens, self.whole_ids = candidates.filter(
            is_single_token
        ), ids.filter(is_single_token)


class PieceVocabulary(Vocabulary):
    """A SentencePiece model with byte fallback and no normalisation other than adding a leading space."""

    SPACE = "▁"
    # Serialised protobuf `normalizer_spec { add_dummy_prefix: false }`. Appending it to a model overrides that field.
    NO_LEADING_SPACE = b"\x1a\x02\x18\x00"

    def __init__(self, model: bytes):
        self.model = model
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(processor.get_piece_size())
        probe = " Aﬁ①  é\t\n  "
        if processor.normalize(probe) != f" {probe}".replace(
            " ", self.SPACE
        ) or not any(map(processor.is_byte, ids)):
            raise ValueError(
                "Only SentencePiece models with byte fallback and no normalisation are supported"
            )
        ordinary_ids = [
            i
            for i in ids
            if not (
                processor.is_byte(i)
                or processor.is_control(i)
                or processor.is_unknown(i)
            )
        ]
        strings = [
            piece.replace(self.SPACE, " ")
            for piece in processor.id_to_piece(ordinary_ids)
        ]
        can_split = np.ones((256, 256), bool)
        can_split[:, 0x80:0xC0] = False
        for left, right in {
            pair for string in strings for pair in pairwise(string.encode())
        }:
            can_split[left, right] = False
        self.apart = can_split.ravel()
        self._prove_whole(strings, self.merger())

    def normalise(self, texts: pa.Array) -> pa.Array:
        normalised = pc.replace_substring(texts, self.SPACE, " ")
        return pc.if_else(
            pc.equal(normalised, ""),
            normalised,
            pc.binary_replace_slice(normalised, 0, 0, " "),
        )

    def cuts(self, data: np.ndarray) -> np.ndarray:
        return self.apart.take((data[:-1].astype(np.uint16) << 8) | data[1:])

    def merger(self) -> Merger:
        processor = sentencepiece.SentencePieceProcessor(
            model_proto=self.model + self.NO_LEADING_SPACE
        )
        return lambda strings: pa.array(
            processor.encode(strings.to_pylist(), num_threads=1), TOKEN_IDS_TYPE
        )


class ByteVocabulary(Vocabulary):
    """A byte-level BPE vocabulary in ``tokenizers`` format. Special tokens in the text are encoded as their ids."""

    # The split pattern of the byte-level pre-tokenizer.
    PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    # Matches short strings without special tokens whose characters every regex engine classifies the same way.
    PLAIN = r"^[\x{1}-;=-\x{52f}]{1,64}$"

    def __init__(self, definition: bytes):
        self.packed_definition = zlib.compress(definition)
        config = json.loads(definition)
        pre_tokeniser = config["pre_tokenizer"] or {}
        model = config["model"]
        if (
            (
                pre_tokeniser.get("type"),
                pre_tokeniser.get("add_prefix_space"),
                pre_tokeniser.get("use_regex"),
            )
            != ("ByteLevel", False, True)
            or config["normalizer"]
            or any(
                model.get(name)
                for name in (
                    "dropout",
                    "continuing_subword_prefix",
                    "end_of_word_suffix",
                )
            )
            or not all(map(self._stays_whole, config["added_tokens"]))
        ):
            raise ValueError(
                "Only byte-level BPE files with the standard split and no normaliser are supported"
            )
        tokeniser = self._library()
        # Rank-based merging is equivalent to applying the merge list if ids follow merge order and every token
        # encodes to itself. In that case tiktoken, which is faster, can be used instead.
        merged_ids = [
            model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
        ]
        all_single_token = all(
            len(tokeniser.model.tokenize(token)) == 1
            for token in self._ordinary_tokens(tokeniser)
        )
        self.merges_by_rank = merged_ids == sorted(merged_ids) and all_single_token
        strings = [
            tokeniser.decode([token_id], skip_special_tokens=False)
            for token_id in model["vocab"].values()
        ]
        self._prove_whole(
            strings, lambda candidates: self._encode(tokeniser, candidates)
        )

    def cuts(self, data: np.ndarray) -> np.ndarray:
        left, right = data[:-1], data[1:]
        is_visible = between(left, 0x21, 0x7E)
        is_visible[1:] |= between(data[:-2], 0xC3, 0xDF)
        punct_after_letter = between(left | 0x20, ord("a"), ord("z")) & (
            (right == ord(".")) | (right == ord(","))
        )
        return (is_visible & is_whitespace(right)) | punct_after_letter

    def merger(self) -> Merger:
        tokeniser = self._library()
        if not self.merges_by_rank:
            return lambda strings: self._encode(tokeniser, strings)
        sep_id = tokeniser.get_vocab_size()
        ranks = self._ranks(self._ordinary_tokens(tokeniser))
        encoder = tiktoken.Encoding(
            "",
            pat_str=self.PATTERN,
            mergeable_ranks=ranks,
            special_tokens={"\0": sep_id},
        )

        def merge(strings: pa.StringArray) -> pa.ListArray:
            is_plain = pc.match_substring_regex(strings, self.PLAIN).to_numpy(
                zero_copy_only=False
            )
            ids = encoder.encode_to_numpy(
                "\0".join([*strings.filter(is_plain).to_pylist(), ""]),
                allowed_special="all",
            )
            lengths = np.diff(np.flatnonzero(ids == sep_id), prepend=-1) - 1
            plain_ids = pa.ListArray.from_arrays(
                lengths_to_offsets(lengths).astype(np.int32), ids[ids != sep_id]
            )
            encodings = pa.concat_arrays(
                [plain_ids, self._encode(tokeniser, strings.filter(~is_plain))]
            )
            return encodings.take(
                np.where(
                    is_plain, np.cumsum(is_plain), len(plain_ids) + np.cumsum(~is_plain)
                )
                - 1
            )

        return merge

    def _library(self) -> tokenizers.Tokenizer:
        tokeniser = tokenizers.Tokenizer.from_buffer(
            zlib.decompress(self.packed_definition)
        )
        tokeniser.no_truncation()
        tokeniser.no_padding()
        return tokeniser

    def _stays_whole(self, added_token: dict) -> bool:
        token_bytes = np.frombuffer(added_token["content"].encode(), np.uint8)
        needs_context = (
            added_token["single_word"] or added_token["lstrip"] or added_token["rstrip"]
        )
        return (
            "<" in added_token["content"]
            and not needs_context
            and not self.cuts(token_bytes).any()
        )

    @staticmethod
    def _encode(
        tokeniser: tokenizers.Tokenizer, strings: pa.StringArray
    ) -> pa.ListArray:
        return pa.array(
            [
                tokeniser.encode(string, add_special_tokens=False).ids
                for string in strings.to_pylist()
            ],
            TOKEN_IDS_TYPE,
        )

    @staticmethod
    def _ordinary_tokens(tokeniser: tokenizers.Tokenizer) -> dict[str, int]:
        added_tokens = tokeniser.get_added_tokens_decoder()
        return {
            token: rank
            for token, rank in tokeniser.get_vocab().items()
            if rank not in added_tokens
        }

    @staticmethod
    def _ranks(token_to_id: dict[str, int]) -> dict[bytes, int]:
        """Map token bytes to ranks. The file stores printable bytes as is, and others as code points from U+0100."""
        printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        unicode_to_byte = dict(
            enumerate(sorted(set(range(256)) - set(printable)), 0x100)
        )
        return {
            token.translate(unicode_to_byte).encode("latin-1"): rank
            for token, rank in token_to_id.items()
        }


def load_vocabulary(name: str, directory: str | None = None) -> Vocabulary:
    """Load a ``.model`` or ``.json`` file. A bare name is resolved in ``directory``, by default ``TOKENIZER_DIR``.

    The file only needs to exist on the driver.
    """
    path = (
        Path(name)
        if os.path.dirname(name)
        else Path(directory or os.environ["TOKENIZER_DIR"], name)
    )
    vocabulary = _parse_vocabulary(path.suffix, path.read_bytes())
    release_unused_memory()
    return vocabulary


@lru_cache(maxsize=4)
def _parse_vocabulary(suffix: str, content: bytes) -> Vocabulary:
    class_by_suffix = {".model": PieceVocabulary, ".json": ByteVocabulary}
    if suffix not in class_by_suffix:
        raise ValueError(
            f"A vocabulary file must end in {' or '.join(class_by_suffix)}"
        )
    return class_by_suffix[suffix](content)


@dataclass(frozen=True)
class TokenisedBatch:
    """A batch of consecutive texts, with each pre-token stored as an index into ``encodings``."""

    encodings: pa.ListArray
    pre_tokens: np.ndarray
    counts: np.ndarray

    def ids(self) -> np.ndarray:
        """Return the concatenated token ids of all texts; ``counts`` holds the number of tokens per text."""
        return self.encodings.take(self.pre_tokens).flatten().to_numpy()


class Tokeniser:
    """A task-local tokeniser built from a vocabulary."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.merge = vocabulary.merger()
        release_unused_memory()

    def __call__(self, texts: pa.Array) -> Iterator[TokenisedBatch]:
        """Tokenise the texts, yielding batches in input order."""
        for batch_slice in iter_row_slices(texts, DEDUP_BATCH_BYTES):
            batch = texts[batch_slice]
            strings, bounds = zip(
                *(self._cut(batch[rows]) for rows in iter_row_slices(batch)),
                strict=True,
            )
            dict_array = pa.chunked_array(strings).dictionary_encode().combine_chunks()
            encodings, encoding_indices = self._encode(
                dict_array.dictionary.cast(pa.string())
            )
            lengths = pc.list_value_length(encodings).to_numpy()
            codes = np.split(
                dict_array.indices.to_numpy(),
                np.cumsum([len(chunk) for chunk in strings[:-1]], dtype=int),
            )
            for chunk, offsets in zip(codes, bounds, strict=True):
                pre_tokens = encoding_indices[chunk]
                yield TokenisedBatch(
                    encodings,
                    pre_tokens,
                    np.diff(lengths_to_offsets(lengths[pre_tokens])[offsets]),
                )

    def _cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        data, offsets = flatten_bytes(self.vocabulary.normalise(texts))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self.vocabulary.cuts(data)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return to_binary_array(data, boundaries), np.searchsorted(boundaries, offsets)

    def _encode(
        self, unique_pre_tokens: pa.StringArray
    ) -> tuple[pa.ListArray, np.ndarray]:
        """Return the encodings (single tokens first, then merged lookup misses) and each pre-token's index in them."""
        matches = pc.index_in(unique_pre_tokens, self.vocabulary.whole_tokens)
        misses = unique_pre_tokens.filter(matches.is_null())
        indices = matches.fill_null(-1).to_numpy().copy()
        indices[indices < 0] = len(self.vocabulary.whole_ids) + np.arange(len(misses))
        return (
            pa.concat_arrays(
                [
                    self.vocabulary.whole_ids,
                    *(self.merge(misses[rows]) for rows in iter_row_slices(misses)),
                ]
            ),
            indices,
        )
