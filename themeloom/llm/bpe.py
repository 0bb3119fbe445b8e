"""Byte-level byte pair encoding with a pretrained vocabulary (Sennrich, Haddow and Birch 2016; Radford et al. 2019).

Each text is pre-tokenized into pieces with a regex, and the bytes of each piece are merged in rank order.
The vocabulary has a fixed size and is broadcast, so no shuffle is needed.
"""

import json
from array import array
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from themeloom.llm.batches import with_text_columns
from themeloom.llm.pieces import PreTokenizer
from themeloom.llm.words import (
    group_offsets,
    strings_to_bytes,
    list_lengths,
    to_list_array,
)
from themeloom.sources.filesystem import Location

_POSITION_BITS = 32
_POSITION_MASK = (1 << _POSITION_BITS) - 1
_CACHED_PIECES = 340_000
_MAX_CACHED_PIECE_LENGTH = 32


@dataclass
class BpeTokenizer:
    """A byte-level BPE tokenizer defined by a vocabulary and merge rules.

    :ivar tokens: the bytes of each token, indexed by token id.
    :ivar byte_ids: the token id of each single byte.
    :ivar ranks: ``ranks[left][right]`` is the merge rank of a pair of token ids, if the pair has a merge rule.
    :ivar merged: the token id produced by each merge, indexed by rank.
    :ivar special_ids: the ids of special tokens, which are always encoded as a single token.
    """

    tokens: list[bytes]
    byte_ids: list[int]
    ranks: list[dict[int, int]]
    merged: list[int]
    special_ids: dict[str, int]

    def __post_init__(self):
        self._splitter = PreTokenizer(self.special_ids)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "BpeTokenizer":
        """Load a ``tokenizers`` JSON file. Raises ``ValueError`` unless it defines plain byte-level BPE."""
        spec = json.loads(Location(spark, path).read_text())
        if not _is_plain_byte_level(spec):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        vocab = spec["model"]["vocab"]
        byte_chars = _bytes_to_unicode()
        special_ids = {token["content"]: token["id"] for token in spec["added_tokens"]}
        char_to_byte = {char: byte for byte, char in enumerate(byte_chars)}
        id_to_bytes = {
            vocab[token]: bytes(map(char_to_byte.get, token))
            for token in vocab.keys() - special_ids
        }
        id_to_bytes |= {
            token_id: token.encode() for token, token_id in special_ids.items()
        }
        tokens = [
            id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 1)
        ]

        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in spec["model"]["merges"]
        ]
        ranks = [{} for _ in tokens]
        for rank, (left, right) in enumerate(pairs):
            ranks[vocab[left]][vocab[right]] = rank
        merged = [vocab[left + right] for left, right in pairs]
        return cls(
            tokens, [vocab[char] for char in byte_chars], ranks, merged, special_ids
        )

    def merge(self, piece: bytes) -> list[int]:
        """Apply the BPE merges to one piece and return its token ids, in ``O(n log n)`` time.

        Symbols form a doubly linked list, and a heap orders candidate merges by rank, then by position.
        ``current_ranks`` tracks the valid rank at each position, so stale heap entries can be skipped.
        """
        ranks = self.ranks
        merged = self.merged
        size = len(piece)
        symbols = [*map(self.byte_ids.__getitem__, piece), None]
        prev_pos = list(range(-1, size))
        next_pos = list(range(1, size + 1))
        current_ranks = [
            ranks[symbols[pos]].get(symbols[pos + 1]) for pos in range(size)
        ]
        heap = [
            rank << _POSITION_BITS | pos
            for pos, rank in enumerate(current_ranks)
            if rank is not None
        ]
        heapify(heap)
        while heap:
            entry = heappop(heap)
            rank, pos = entry >> _POSITION_BITS, entry & _POSITION_MASK
            if current_ranks[pos] != rank:
                continue
            removed_pos, left = next_pos[pos], prev_pos[pos]
            next_pos[pos] = right = next_pos[removed_pos]
            prev_pos[right] = pos
            symbols[pos] = symbol = merged[rank]
            symbols[removed_pos] = current_ranks[removed_pos] = None

            current_ranks[pos] = rank = ranks[symbol].get(symbols[right])
            if rank is not None:
                heappush(heap, rank << _POSITION_BITS | pos)
            if left >= 0:
                current_ranks[left] = rank = ranks[symbols[left]].get(symbol)
                if rank is not None:
                    heappush(heap, rank << _POSITION_BITS | left)
        return [symbol for symbol in symbols if symbol is not None]

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token ids. Null texts produce empty lists."""
        packed = [
            b"".join(map(self._cache.__getitem__, pieces))
            for pieces in self._splitter.split(texts)
        ]
        return to_list_array(
            np.frombuffer(b"".join(packed), np.int32),
            group_offsets([len(ids) // 4 for ids in packed]),
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids. Null and unknown ids are skipped; invalid UTF-8 becomes U+FFFD."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        unk_id = len(self.tokens)
        data, offsets = strings_to_bytes(
            self._spellings.take(np.where((ids >= 0) & (ids < unk_id), ids, unk_id))
        )
        texts = np.split(data, offsets[group_offsets(list_lengths(id_lists))[1:]])[:-1]
        return pa.array(
            [text.tobytes().decode(errors="replace") for text in texts], pa.string()
        )

    def _ids_of(self, piece: str) -> list[int]:
        return (
            [self.special_ids[piece]]
            if piece in self.special_ids
            else self.merge(piece.encode())
        )

    @cached_property
    def _cache(self) -> dict[str, bytes]:
        return _PieceCache(self._ids_of)

    @cached_property
    def _spellings(self) -> pa.Array:
        return pa.array([*self.tokens, b""], pa.binary())


class _PieceCache(dict):
    """A per-worker cache of packed token ids for short pieces.

    When full, it evicts the newest entries (LIFO), because the pieces seen first tend to be the most frequent.
    """

    def __init__(self, encode_piece: Callable[[str], list[int]]):
        super().__init__()
        self._ids_of = encode_piece

    def __missing__(self, piece: str) -> bytes:
        packed = array("i", self._ids_of(piece)).tobytes()
        if len(self) >= _CACHED_PIECES:
            for _ in range(_CACHED_PIECES // 8):
                self.popitem()
        if len(piece) <= _MAX_CACHED_PIECE_LENGTH:
            self[piece] = packed
        return packed


def encode_texts(
    docs: DataFrame, tokenizer: BpeTokenizer, round_trip: bool = False
) -> DataFrame:
    """Tokenize the full ``text`` into ``token_ids``. With ``round_trip``, also decode them into ``decoded_text``.

    Null texts produce empty lists. No special tokens are inserted, but any already in the text map to their ids.
    Rows are encoded independently, including duplicates. Existing columns with the same names are overwritten.
    """
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def encode(texts: pa.Array) -> list[pa.Array]:
        ids = tokenizer_bc.value.encode(texts)
        return [ids, tokenizer_bc.value.decode(ids)] if round_trip else [ids]

    schema = (
        "token_ids array<int>, decoded_text string"
        if round_trip
        else "token_ids array<int>"
    )
    return with_text_columns(docs, encode, schema, "text")


def decode_ids(df: DataFrame, tokenizer: BpeTokenizer) -> DataFrame:
    """Decode ``token_ids`` into ``decoded_text`` with `BpeTokenizer.decode`. Null lists produce empty strings."""
    tokenizer_bc = df.sparkSession.sparkContext.broadcast(tokenizer)

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(tokenizer_bc.value.decode, batches)

    return df.withColumn("decoded_text", decode("token_ids"))


def _bytes_to_unicode() -> list[str]:
    """Map each byte to its vocabulary character: visible bytes to themselves, the rest to U+0100 onwards."""
    substitutes = map(chr, range(0x100, 0x200))
    return [
        chr(byte) if chr(byte).isprintable() and chr(byte) != " " else next(substitutes)
        for byte in range(256)
    ]


def _is_plain_byte_level(spec: dict) -> bool:
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    unsupported_options = [
        spec.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *(
            model.get(name)
            for name in (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            )
        ),
        *(
            token.get(name)
            for token in spec["added_tokens"]
            for name in ("single_word", "lstrip", "rstrip")
        ),
    ]
    return (
        model.get("type") == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and not any(unsupported_options)
    )
