"""Byte-level BPE encoding and decoding as streaming transducers with bounded state.

Appending text can change the trailing tokens, but only as far back as a chain of merges of increasing rank
can propagate (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). A token that ends at least
this lookahead distance before the end of the input read so far is stable and can be emitted.
"""

from __future__ import annotations

import codecs
import json
import re
from array import array
from collections.abc import Iterable, Mapping, Sequence
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import regex

# The pre-tokenization pattern byte-level tokenizers use to split text into pieces. Tokens never span pieces.
_PRETOKENIZER_PATTERN = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Letters and digits added after Unicode 16.0. The tokenizers library treats them as punctuation.
_NEWER_UNICODE_RANGES = (
    "\u0558\u058b-\u058c\u088f\u0c5c\u0cdc\u208f\u209d-\u209f\ua7ce-\ua7cf\ua7d2\ua7d4\ua7dd\ua7e2\ua7f1\uab6c-\uab6d"
    "\U000107bb-\U000107bf\U00010940-\U00010959\U00010ec5-\U00010ec7\U00010ed9-\U00010eee\U00011b0a"
    "\U00011db0-\U00011ddb\U00011de0-\U00011de9\U00011df1\U0001246f\U00012475-\U0001247f\U00012550-\U00012686"
    "\U00016ea0-\U00016eb8\U00016ebb-\U00016ed3\U00016ff2-\U00016ff6\U000187f8-\U000187ff\U00018cd6-\U00018cda"
    "\U00018d09-\U00018d20\U00018d80-\U00018df2\U00018e00-\U00019191\U000191a0-\U000191d2\U0001b123-\U0001b128"
    "\U0001b168\U0001d6a6\U0001df1f-\U0001df24\U0001df2b-\U0001df81\U0001df90-\U0001df96\U0001dfcd-\U0001dfff"
    "\U0001e6c0-\U0001e6de\U0001e6e0-\U0001e6e2\U0001e6e4-\U0001e6e5\U0001e6e7-\U0001e6ed\U0001e6f0-\U0001e6f4"
    "\U0001e6fe-\U0001e6ff\U0002b73a-\U0002b73f\U0002b81e\U0002cea2-\U0002cead\U000323b0-\U00033479"
    "\U0003d000-\U0003fc3f"
)
# Check one cheap range first so that most characters skip the full list of ranges.
_NEWER_UNICODE_PATTERN = re.compile(
    f"[{_NEWER_UNICODE_RANGES[0]}-{_NEWER_UNICODE_RANGES[-1]}](?<=[{_NEWER_UNICODE_RANGES}])"
)

# Vocabulary files represent these bytes as themselves and map all others to code points from 256 upwards.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_UNICODE_TO_BYTE = {
    256 + i: byte for i, byte in enumerate(sorted(set(range(256)) - set(_PRINTABLE)))
}

_MAX_CACHED_PIECES = 1 << 19
_MAX_CACHED_PIECE_LENGTH = 32

# Array typecode used to pack token ids into bytes, which are cheap to concatenate.
ID_TYPE = "i"


def compute_lookahead_bytes(merges: Iterable[tuple[bytes, bytes]]) -> int:
    """Return how many trailing bytes may be tokenized differently when more text is appended.

    Merges apply in rank order, and each can extend the unstable suffix one token to the left. ``lookahead``
    maps each token to the maximum length of an unstable suffix that starts with that token.
    """
    lookahead: dict[bytes, int] = {}
    merge_inputs: set[bytes] = set()
    for left, right in merges:
        if left + right in merge_inputs:
            raise ValueError(
                f"{left + right!r} is merged further before it is made, so no lookahead is safe"
            )
        merge_inputs.update((left, right))
        lookahead[left] = lookahead[left + right] = max(
            lookahead.get(left, 0),
            lookahead.get(left + right, 0),
            lookahead.get(right, 0) + len(left),
        )
    return max(lookahead.values(), default=0)


class Vocabulary:
    """A BPE vocabulary: tokens, merges in rank order, and special tokens that are matched as whole strings."""

    def __init__(
        self,
        ids: Mapping[bytes, int],
        merges: Sequence[tuple[bytes, bytes]],
        special: Mapping[str, int],
    ):
        if any(
            token != other and token in other for token in special for other in special
        ):
            raise ValueError("a special token lies inside another")
        self.lookahead = compute_lookahead_bytes(merges)
        self.window = 2 * (self.lookahead + max(map(len, ids)))
        id_to_bytes = {i: token for token, i in ids.items()} | {
            i: token.encode() for token, i in special.items()
        }
        # Sentinel for unknown ids and piece boundaries. It decodes to empty bytes and never merges.
        self.no_token = max(id_to_bytes) + 1
        token_bytes = [id_to_bytes.get(i, b"") for i in range(self.no_token + 1)]
        self.spellings = pa.array(token_bytes, pa.binary())
        self.special = {
            token: array(ID_TYPE, [i]).tobytes() for token, i in special.items()
        }
        self.special_pattern = re.compile(
            f"({'|'.join(map(re.escape, special)) or '(?!)'})"
        )
        self.pieces = _PieceCache(self)
        self._byte_ids = [ids[bytes([byte])] for byte in range(256)]
        self._lengths = list(map(len, token_bytes))
        self._merged = [ids[left + right] for left, right in merges]
        self._ranks: list[dict[int, int]] = [{} for _ in token_bytes]
        for rank, (left, right) in enumerate(merges):
            self._ranks[ids[left]][ids[right]] = rank

    @classmethod
    def from_json(cls, tokenizer_json: str) -> Vocabulary:
        """Parse the JSON format of the ``tokenizers`` library. Only plain byte-level BPE is supported."""
        spec = json.loads(tokenizer_json)
        model = spec["model"]
        pre_tokenizer = spec.get("pre_tokenizer") or {}
        added_tokens = spec.get("added_tokens", [])
        unsupported_options = [
            spec.get("normalizer"),
            pre_tokenizer.get("add_prefix_space")
            or not pre_tokenizer.get("use_regex", True),
            *map(
                model.get,
                (
                    "dropout",
                    "continuing_subword_prefix",
                    "end_of_word_suffix",
                    "ignore_merges",
                ),
            ),
            *(
                token.get(option)
                for token in added_tokens
                for option in ("single_word", "lstrip", "rstrip")
            ),
        ]
        if (model.get("type"), pre_tokenizer.get("type")) != (
            "BPE",
            "ByteLevel",
        ) or any(unsupported_options):
            raise ValueError("the tokenizer is not plain byte-level BPE")
        token_bytes = {
            token: token.translate(_UNICODE_TO_BYTE).encode("latin-1")
            for token in model["vocab"]
        }
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        return cls(
            {token_bytes[token]: i for token, i in model["vocab"].items()},
            [(token_bytes[left], token_bytes[right]) for left, right in pairs],
            {token["content"]: token["id"] for token in added_tokens},
        )

    def merge(self, data: bytes) -> list[int]:
        """Encode a short byte string as token ids, merging the lowest-rank pair first (leftmost on ties)."""
        ranks = self._ranks
        merged_ids = self._merged
        no_rank = len(self._merged)
        tokens = [self.no_token, *map(self._byte_ids.__getitem__, data), self.no_token]
        pair_ranks = [
            ranks[left].get(right, no_rank) for left, right in pairwise(tokens)
        ]
        while (min_rank := min(pair_ranks)) != no_rank:
            index = pair_ranks.index(min_rank)
            token = tokens[index] = merged_ids[min_rank]
            del tokens[index + 1], pair_ranks[index]
            pair_ranks[index - 1] = ranks[tokens[index - 1]].get(token, no_rank)
            pair_ranks[index] = ranks[token].get(tokens[index + 1], no_rank)
        return tokens[1:-1]

    def stable_head(self, data: bytes) -> tuple[bytes, bytes]:
        """Return the packed ids of a piece's stable prefix and the remaining bytes (at most one window)."""
        stable_ids, offset = array(ID_TYPE), 0
        while len(data) - offset > self.window:
            limit = offset + self.window - self.lookahead
            for token in self.merge(data[offset : offset + self.window]):
                if offset + self._lengths[token] > limit:
                    break
                stable_ids.append(token)
                offset += self._lengths[token]
        return stable_ids.tobytes(), data[offset:]

    def whole_piece(self, data: bytes) -> bytes:
        """Encode a complete piece of any length as packed ids."""
        prefix_ids, remainder = self.stable_head(data)
        return prefix_ids + array(ID_TYPE, self.merge(remainder)).tobytes()


def _pretokenize(text: str) -> list[str]:
    masked = text if text.isascii() else _NEWER_UNICODE_PATTERN.sub("!", text)
    # Releasing the GIL for every match would double the runtime.
    pieces = _PRETOKENIZER_PATTERN.findall(masked, concurrent=False)
    if masked == text:
        return pieces
    return [
        text[start:end]
        for start, end in pairwise(accumulate(map(len, pieces), initial=0))
    ]


class _PieceCache(dict):
    """A lazily populated cache of packed ids by piece, cleared when full."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary

    def __missing__(self, piece: str) -> bytes:
        packed = self._vocabulary.whole_piece(piece.encode())
        if len(self) >= _MAX_CACHED_PIECES:
            self.clear()
        if len(piece) <= _MAX_CACHED_PIECE_LENGTH:
            self[piece] = packed
        return packed


class StreamEncoder:
    """Incrementally encode text as packed token ids. The output is independent of chunk boundaries."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._guard = max(map(len, vocabulary.special), default=1) - 1
        self._held = ""
        self._piece_head = b""

    @property
    def pending(self) -> int:
        """The number of buffered bytes that have not been emitted yet."""
        return len(self._piece_head) + len(self._held.encode())

    def feed(self, chunk: str, last: bool = False) -> bytes:
        """Consume a chunk and return the newly stable tokens. If ``last`` is set, flush all remaining tokens."""
        *segments, tail = self._vocabulary.special_pattern.split(self._held + chunk)
        packed = b"".join(
            self._emit(_pretokenize(text)) + self._vocabulary.special[token]
            for text, token in zip(segments[::2], segments[1::2], strict=True)
        )
        if last:
            self._held = ""
            return packed + self._emit(_pretokenize(tail))
        return packed + self._emit_settled(tail)

    def _emit_settled(self, text: str) -> bytes:
        # Buffer the tail: it may start a special token, the preceding piece may grow, and 'l may become 'll.
        cutoff = max(len(text) - self._guard, 0)
        *pieces, last_piece = _pretokenize(text[:cutoff]) or [""]
        if pieces[-1:] == ["'"] and len(last_piece) == 1:
            last_piece = pieces.pop() + last_piece
        packed = self._emit(pieces)
        if len(last_piece) > self._vocabulary.window + 2:
            # Two characters are enough context for the pattern to resume matching the same piece.
            stable_ids, self._piece_head = self._vocabulary.stable_head(
                self._piece_head + last_piece[:-2].encode()
            )
            packed = packed + stable_ids
            last_piece = last_piece[-2:]
        self._held = last_piece + text[cutoff:]
        return packed

    def _emit(self, pieces: list[str]) -> bytes:
        first_piece_ids = b""
        if self._piece_head and pieces:
            first_piece_ids = self._vocabulary.whole_piece(
                self._piece_head + pieces.pop(0).encode()
            )
            self._piece_head = b""
        return first_piece_ids + b"".join(
            map(self._vocabulary.pieces.__getitem__, pieces)
        )


class StreamDecoder:
    """Incrementally decode token ids to text. The only state is a buffered incomplete UTF-8 sequence.

    Invalid UTF-8 is replaced with U+FFFD, and unknown ids are skipped.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._characters = codecs.getincrementaldecoder("utf-8")("replace")

    def feed(self, ids: Sequence[int], last: bool = False) -> str:
        """Consume token ids and return the newly completed characters."""
        clamped_ids = np.minimum(
            np.asarray(ids, ID_TYPE).view(np.uint32), self._vocabulary.no_token
        )
        # An Arrow binary array stores its values contiguously in its last buffer.
        return self._characters.decode(
            self._vocabulary.spellings.take(clamped_ids).buffers()[-1].to_pybytes(),
            last,
        )
