"""Byte-level BPE encoding and decoding with a pretrained vocabulary."""

import json
import os
import re
import struct
from heapq import heapify, heappop, heappush
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from tideloom.llm.frames import (
    quoted_col,
    broadcast_per_worker,
    sanitised_text_col,
    with_arrow_columns,
)
from tideloom.llm.words import BoundedCache, unpack_token_ids, counts_to_offsets

BYTE_VOCABULARY = "byte_bpe_50k.json"

# Vocabularies are broadcast to every executor, so larger files are rejected.
MAX_VOCABULARY_BYTES = 64 << 20

# Lookup table of UTF-8 lead bytes that cannot start a whitespace character.
_IS_VISIBLE_LEAD_BYTE = np.isin(
    np.arange(256), [*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)]
)


def read_vocabulary(name: str, directory: str | None = None) -> bytes:
    """Read a vocabulary file from ``directory``, which defaults to the TOKENIZER_DIR environment variable."""
    path = Path(directory or os.environ["TOKENIZER_DIR"], name)
    if path.stat().st_size > MAX_VOCABULARY_BYTES:
        raise ValueError(f"{path} is too large to send to every executor")
    return path.read_bytes()


def _build_byte_decoder() -> dict[int, int]:
    """Map vocabulary code points to bytes. Non-printable bytes are represented by code points from U+0100 up."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    non_printable = sorted(set(range(256)) - set(printable))
    return dict(zip(printable, printable)) | dict(enumerate(non_printable, start=0x100))


def _split_into_chunks(texts: list[str]) -> tuple[pa.Array, np.ndarray]:
    """Split texts at context-independent pre-token boundaries in one vectorised pass.

    Returns the chunks and each text's chunk offset. Splits occur before a space followed by a visible character,
    between an ASCII letter and a following ASCII non-letter, and after a line feed between visible characters.
    Most chunks are single pre-tokens, and few of them are distinct.
    """
    encoded = [text.encode() for text in texts]
    data = np.frombuffer(b"".join(encoded), np.uint8)
    text_offsets = counts_to_offsets([len(text) for text in encoded])
    is_letter = (data | 0x20) - ord("a") < 26
    is_visible = _IS_VISIBLE_LEAD_BYTE[data]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = (data[:-1] == ord(" ")) & is_visible[1:]
    is_boundary[text_offsets - 1] = False
    is_boundary[1:-1] |= is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    is_boundary[2:-1] |= is_visible[:-2] & (data[1:-1] == ord("\n")) & is_visible[2:]
    is_boundary[text_offsets] = True
    chunk_offsets = np.flatnonzero(is_boundary)
    chunks = pa.LargeStringArray.from_buffers(
        len(chunk_offsets) - 1, pa.py_buffer(chunk_offsets), pa.py_buffer(data)
    )
    return chunks, np.searchsorted(chunk_offsets, text_offsets)


class MergeTable:
    """BPE merge rules: the token id of each byte, and the (left, right, merged) ids of each merge in rank order."""

    def __init__(self, byte_ids: list[int], merges: list[tuple[int, int, int]]):
        self.byte_ids, self.merges = byte_ids, merges
        self.ranks = {
            (left, right): rank for rank, (left, right, _) in enumerate(merges)
        }
        self.splitter = ByteLevel(add_prefix_space=False)

    def merge(self, pre_token: str) -> list[int]:
        """Apply BPE merges to a pre-token in O(n log n), lowest rank first, breaking ties by leftmost position.

        The symbols form a doubly linked list with a sentinel at each end. A merge invalidates the adjacent pairs
        in the heap; these stale entries are skipped when popped (lazy deletion).
        """
        symbols = [None, *map(self.byte_ids.__getitem__, pre_token.encode()), None]
        prev_links = list(range(-1, len(symbols)))
        next_links = list(range(1, len(symbols)))
        get_rank = self.ranks.get
        heap = [
            (rank, pos)
            for pos, rank in enumerate(map(get_rank, pairwise(symbols)))
            if rank is not None
        ]
        heapify(heap)
        while heap:
            rank, pos = heappop(heap)
            left, right, merged = self.merges[rank]
            right_pos = next_links[pos]
            if symbols[pos] != left or symbols[right_pos] != right:
                continue
            symbols[pos], symbols[right_pos] = merged, None
            prev_pos = prev_links[pos]
            next_pos = next_links[right_pos]
            next_links[pos], prev_links[next_pos] = next_pos, pos
            if (rank := get_rank((symbols[prev_pos], merged))) is not None:
                heappush(heap, (rank, prev_pos))
            if (rank := get_rank((merged, symbols[next_pos]))) is not None:
                heappush(heap, (rank, pos))
        return [symbol for symbol in symbols if symbol is not None]

    def __call__(self, chunk: str) -> bytes:
        """Return a chunk's packed token ids. Uses the ``tokenizers`` pre-tokenizer because Unicode versions differ."""
        if chunk.removeprefix(" ").isalpha():
            ids = self.merge(chunk)
        else:
            pre_tokens = (
                chunk[start:end]
                for _, (start, end) in self.splitter.pre_tokenize_str(chunk)
            )
            ids = [
                symbol for pre_token in pre_tokens for symbol in self.merge(pre_token)
            ]
        return struct.pack(f"<{len(ids)}I", *ids)


class CompiledMergeTable(MergeTable):
    """A ``MergeTable`` backed by the compiled BPE model from the ``tokenizers`` library."""

    def __init__(self, ids: dict[str, int], pairs: list[tuple[str, str]]):
        super().__init__([], [])
        self.model = BPE(ids, pairs, cache_capacity=0)
        self.characters = {
            byte: code_point for code_point, byte in _build_byte_decoder().items()
        }

    def merge(self, pre_token: str) -> list[int]:
        return [
            token.id
            for token in self.model.tokenize(
                pre_token.encode().decode("latin-1").translate(self.characters)
            )
        ]


class BytePairCodec:
    """A byte-level BPE codec that reads the ``tokenizers`` JSON format and produces the same ids as that library.

    Special tokens in the text are encoded as their ids. None are added, and nothing is truncated or padded.
    ``compiled`` delegates merging of uncached pre-tokens to the library, which is faster when many words are rare.
    """

    def __init__(self, config: dict, compiled: bool = False):
        model = config["model"]
        pre_tokenizer = config["pre_tokenizer"] or {}
        added_tokens = config["added_tokens"]
        unsupported_options = (
            "dropout",
            "continuing_subword_prefix",
            "end_of_word_suffix",
            "ignore_merges",
        )
        if (
            (
                model["type"],
                pre_tokenizer.get("type"),
                pre_tokenizer.get("use_regex", True),
            )
            != ("BPE", "ByteLevel", True)
            or config["normalizer"]
            or pre_tokenizer["add_prefix_space"]
            or any(model.get(option) for option in unsupported_options)
            or any(
                token["lstrip"] or token["rstrip"] or token["single_word"]
                for token in added_tokens
            )
        ):
            raise ValueError("only plain byte-level BPE vocabularies are supported")

        vocab = model["vocab"]
        byte_decoder = _build_byte_decoder()
        id_to_bytes = {
            token_id: token.translate(byte_decoder).encode("latin-1")
            for token, token_id in vocab.items()
        }
        id_to_bytes |= {
            token["id"]: token["content"].encode() for token in added_tokens
        }
        self.spellings = pa.array(
            [
                id_to_bytes.get(token_id, b"")
                for token_id in range(max(id_to_bytes) + 1)
            ],
            pa.binary(),
        )

        pairs = [
            tuple(merge.split(" ") if isinstance(merge, str) else merge)
            for merge in model["merges"]
        ]
        merges = [
            (vocab[left], vocab[right], vocab[left + right]) for left, right in pairs
        ]
        byte_ids = [
            vocab[chr(code_point)]
            for code_point in sorted(byte_decoder, key=byte_decoder.get)
        ]
        self._merged = BoundedCache(
            CompiledMergeTable(vocab, pairs)
            if compiled
            else MergeTable(byte_ids, merges)
        )
        self._special_ids = {
            token["content"]: struct.pack("<I", token["id"]) for token in added_tokens
        }
        longest_first = sorted(self._special_ids, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

    @classmethod
    def load(
        cls,
        name: str = BYTE_VOCABULARY,
        directory: str | None = None,
        compiled: bool = False,
    ) -> "BytePairCodec":
        return cls(json.loads(read_vocabulary(name, directory)), compiled)

    def encode(self, texts: list[str]) -> pa.ListArray:
        """Return the token ids of each text. Chunks are deduplicated so that each is merged only once."""
        split_texts = [self._special.split(text) for text in texts]
        chunks, offsets = _split_into_chunks(
            [part for parts in split_texts for part in parts[::2]]
        )
        dict_array = chunks.dictionary_encode()
        chunk_tokens = unpack_token_ids(
            map(self._merged.__getitem__, dict_array.dictionary.to_numpy(False))
        ).take(dict_array.indices)
        ordinary_ids = iter(
            np.split(
                chunk_tokens.flatten().to_numpy(),
                chunk_tokens.offsets.to_numpy()[offsets[1:]],
            )
        )
        return unpack_token_ids(
            b"".join(
                self._special_ids[part] if i % 2 else next(ordinary_ids)
                for i, part in enumerate(parts)
            )
            for parts in split_texts
        )

    def decode(self, id_lists: pa.ListArray) -> list[str]:
        """Decode each list of token ids to text by concatenating the tokens' bytes."""
        ids = id_lists.flatten()
        in_vocab = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(self.spellings)))
        token_bytes = self.spellings.take(pc.if_else(in_vocab, ids, None)).fill_null(
            b""
        )
        offsets = counts_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        joined = pc.binary_join(
            pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), token_bytes), b""
        )
        return [text.decode(errors="replace") for text in joined.to_pylist()]


def encode(docs: DataFrame, codec: BytePairCodec, text_col: str = "text") -> DataFrame:
    """Add a ``token_ids`` column without a shuffle. Null or empty text produces an empty array."""
    get_codec = broadcast_per_worker(docs.sparkSession, codec)

    def encode_batch(texts: pa.Array) -> dict:
        return {"token_ids": get_codec().encode(texts.to_pylist())}

    return with_arrow_columns(
        docs, "token_ids array<int>", encode_batch, sanitised_text_col(text_col)
    )


def decode(df: DataFrame, codec: BytePairCodec, ids: str = "token_ids") -> DataFrame:
    """Add a ``decoded`` text column without a shuffle.

    A null array decodes to an empty string, null and unknown ids are skipped, and invalid UTF-8 becomes U+FFFD.
    """
    get_codec = broadcast_per_worker(df.sparkSession, codec)
    return with_arrow_columns(
        df,
        "decoded string",
        lambda id_lists: {"decoded": get_codec().decode(id_lists)},
        quoted_col(ids),
    )


def round_trip(
    docs: DataFrame, codec: BytePairCodec, text_col: str = "text"
) -> DataFrame:
    """Encode and decode in one Python step, so the ids are transferred once and each task needs only one worker."""
    get_codec = broadcast_per_worker(docs.sparkSession, codec)

    def round_trip_batch(texts: pa.Array) -> dict:
        ids = get_codec().encode(texts.to_pylist())
        return {"token_ids": ids, "decoded": get_codec().decode(ids)}

    return with_arrow_columns(
        docs,
        "token_ids array<int>, decoded string",
        round_trip_batch,
        sanitised_text_col(text_col),
    )
