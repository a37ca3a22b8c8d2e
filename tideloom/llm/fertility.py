"""Tokenizer fertility metrics using public vocabularies: characters per token, byte fallback and token entropy."""

import base64
import struct

import numpy as np
import sentencepiece
import tiktoken

from tideloom.llm.bpe import read_vocabulary
from tideloom.llm.text_statistics import term_frequencies, safe_ratio
from tideloom.llm.words import (
    BoundedCache,
    Words,
    unpack_token_ids,
    counts_to_offsets,
    segment_sums,
)

MEASURES = (
    "n_tokens",
    "chars_per_token",
    "fallback_share",
    "token_entropy",
    "collision_entropy",
)

# Byte-level BPE pre-tokenisation: split into contractions, letters, digits, other symbols and whitespace.
_PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Long words are tokenised in chunks of this many characters to keep the runtime linear in word length.
_PART = 512


class _WordTokenizer:
    """Encodes a word with both vocabularies. BPE token ids are offset by the SentencePiece vocabulary size."""

    def __init__(
        self, pieces: sentencepiece.SentencePieceProcessor, ranks: dict[bytes, int]
    ):
        shifted_ranks = {token: len(pieces) + rank for token, rank in ranks.items()}
        self.pieces = pieces
        self.byte_pairs = tiktoken.Encoding(
            "fertility",
            pat_str=_PRETOKENIZE_PATTERN,
            mergeable_ranks=shifted_ranks,
            special_tokens={},
        )

    def __call__(self, word: str) -> bytes:
        ids = []
        for start in range(0, len(word), _PART):
            chunk = word[start : start + _PART]
            ids += self.pieces.encode(chunk) + self.byte_pairs.encode_ordinary(
                " " + chunk
            )
        return struct.pack(f"<{len(ids)}I", *ids)


class FertilityGauge:
    """Computes fertility metrics using a SentencePiece model with byte fallback and a byte-level BPE rank file.

    Words are tokenised as if separated by single spaces, so layout has no effect. Each metric is averaged over
    the two vocabularies and is 0 for a text with no words:

    - ``n_tokens`` and ``chars_per_token``: only characters within words are counted;
    - ``fallback_share``: the fraction of tokens that are raw bytes rather than complete characters;
    - ``token_entropy``: the Shannon entropy of the token counts in bits, which grows with text length;
    - ``collision_entropy``: the negative log probability that two tokens are equal, which does not grow with length.
    """

    def __init__(self, model_proto: bytes, rank_file: bytes):
        processor = sentencepiece.SentencePieceProcessor(model_proto=model_proto)
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, rank_file.splitlines())
        }
        self.second_from = len(processor)
        self.is_fallback = np.zeros(len(processor) + max(ranks.values()) + 1, bool)
        self.is_fallback[: len(processor)] = [
            processor.is_byte(token_id) for token_id in range(len(processor))
        ]
        fallback_ranks = [
            rank
            for token, rank in ranks.items()
            if "\ufffd" in token.decode(errors="replace")
        ]
        self.is_fallback[len(processor) :][fallback_ranks] = True
        self.tokens_of = BoundedCache(_WordTokenizer(processor, ranks))

    @classmethod
    def load(
        cls,
        model: str = "piece_bpe_32k.model",
        ranks: str = "byte_bpe_multi_50k.tiktoken",
        folder: str | None = None,
    ) -> "FertilityGauge":
        return cls(read_vocabulary(model, folder), read_vocabulary(ranks, folder))

    def _measures(
        self, ids: np.ndarray, offsets: np.ndarray, n_chars: np.ndarray
    ) -> np.ndarray:
        n_tokens = np.diff(offsets)
        doc_indices, counts = term_frequencies(ids, offsets)
        surprisal = np.bincount(
            doc_indices, counts * np.log2(n_tokens[doc_indices] / counts), len(n_tokens)
        )
        equal_pairs = np.bincount(doc_indices, counts * (counts - 1.0), len(n_tokens))
        collision_entropy = np.log2(
            (n_tokens * (n_tokens - 1.0) + 2) / (equal_pairs + 2)
        )
        fallback_share = safe_ratio(
            segment_sums(self.is_fallback[ids], offsets), n_tokens
        )
        return np.array(
            [
                n_tokens,
                safe_ratio(n_chars, n_tokens),
                fallback_share,
                safe_ratio(surprisal, n_tokens),
                collision_entropy,
            ]
        )

    def measure(self, words: Words, n_chars: np.ndarray) -> dict[str, np.ndarray]:
        tokens = unpack_token_ids(
            map(self.tokens_of.__getitem__, words.vocabulary.to_numpy(False))
        ).take(words.ids)
        ids = tokens.flatten().to_numpy()
        offsets = tokens.offsets.to_numpy()[words.offsets]
        is_sentencepiece = ids < self.second_from
        vocab_metrics = [
            self._measures(ids[mask], counts_to_offsets(mask)[offsets], n_chars)
            for mask in (is_sentencepiece, ~is_sentencepiece)
        ]
        return dict(zip(MEASURES, np.mean(vocab_metrics, axis=0)))
