"""Byte-level byte-pair encoding and decoding with a given vocabulary of ranked tokens."""

import base64
from collections.abc import Iterator, Mapping
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from casebook.llm import corpus
from casebook.llm.words import lengths_to_offsets, segment_positions, concat_ranges

# Pre-tokenizes text into contractions, words, numbers, symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The code points of the letters and digits that Unicode has added since version 16.
_ADDED_CODE_POINTS = """
    0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D
    107BB-107BF 10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F
    12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3 16FF2-16FF3 16FF4-16FF6 187F8-187FF 18CD6-18CDA
    18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81
    1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF
    2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
_ADDED_CHAR_CLASS = regex.sub(
    r"\s*(\w+)\s*", lambda match: chr(int(match[1], 16)), f"[{_ADDED_CODE_POINTS}]"
)
_UNASSIGNED = "\uffff"

# Bytes of text per batch. Pieces are deduplicated within a batch, so each is encoded only once.
_BATCH_BYTES = 2 << 20

# A segment tree node packs a rank into its high bits and a byte position into its low bits, so
# the minimum node is the leftmost pair with the lowest rank.
_PAIR_SHIFT_BITS = 32
_NO_PAIR = np.iinfo(np.int64).max


class Tokenizer:
    """A byte-level BPE tokenizer in which a token's rank is both its id and its merge priority."""

    def __init__(
        self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes"
            )
        id_to_token = {rank: token for token, rank in ranks.items()}
        merges = {
            ranks[token[:split_at]] << _PAIR_SHIFT_BITS | ranks[token[split_at:]]: rank
            for token, rank in ranks.items()
            for split_at in range(1, len(token))
            if token[:split_at] in ranks and token[split_at:] in ranks
        }
        self._pattern = regex.compile(pattern)
        if self._pattern.groups:
            raise ValueError("The split pattern must not have capturing groups")
        self._tokens = pa.array(
            map(id_to_token.get, range(max(id_to_token) + 1)), pa.large_binary()
        )
        self._byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
        self._pairs = pd.Index(list(merges), np.int64)
        self._pair_ranks = np.array([*merges.values(), 0], np.int64)

    @classmethod
    def from_file(cls, path: str | Path, pattern: str = SPLIT_PATTERN) -> "Tokenizer":
        """Load a rank file with one base64-encoded token and its rank per line."""
        lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return each text's token ids. Matches of the split pattern are encoded independently."""
        has_added_chars = pc.match_substring_regex(texts, _ADDED_CHAR_CLASS).to_pylist()
        matches_per_text = map(self._split, texts.to_pylist(), has_added_chars)
        piece_lists = pa.concat_arrays(
            [pa.array([matches], pa.list_(pa.string())) for matches in matches_per_text]
        )
        pieces = piece_lists.values.cast(pa.large_binary()).dictionary_encode()
        ids, starts, counts = self._encode_pieces(pieces.dictionary)
        piece_indices = pieces.indices.to_numpy()
        offsets = lengths_to_offsets(counts[piece_indices])[
            piece_lists.offsets.to_numpy()
        ]
        flat_ids = ids[concat_ranges(starts[piece_indices], counts[piece_indices])]
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), flat_ids)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to bytes, or to null if the list is null or has an unknown id."""
        flat_ids = ids.flatten()
        in_range = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self._tokens))
        )
        offsets = lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        tokens = self._tokens.take(pc.if_else(in_range, flat_ids, None))
        token_lists = pa.LargeListArray.from_arrays(offsets, tokens, mask=ids.is_null())
        return pc.binary_join(token_lists, pa.scalar(b"", pa.large_binary())).cast(
            pa.binary()
        )

    def _split(self, text: str, has_added_chars: bool) -> list[str]:
        """Pre-tokenize `text` using Unicode 16 character classes, to match tiktoken."""
        if not has_added_chars:
            return self._pattern.findall(text, concurrent=False)
        masked = regex.sub(_ADDED_CHAR_CLASS, _UNASSIGNED, text)
        return [
            text[match.start() : match.end()]
            for match in self._pattern.finditer(masked)
        ]

    def _encode_pieces(
        self, pieces: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a flat array of token ids, with each piece's start offset and token count."""
        vocab_ids = pc.index_in(pieces, self._tokens).fill_null(-1).to_numpy()
        lengths = pc.binary_length(pieces).to_numpy()
        offsets = lengths_to_offsets(lengths)
        data = np.frombuffer(pieces.buffers()[2] or b"", np.uint8)
        ids = [vocab_ids]
        starts = np.arange(len(pieces))
        counts = (lengths > 0).astype(np.int64)

        # Pieces already in the vocabulary need no merges. Batch the rest by segment tree depth.
        to_merge = np.flatnonzero((vocab_ids < 0) & (lengths > 0))
        depths = np.frexp(lengths[to_merge] - 1)[1]
        for depth in np.unique(depths).tolist():
            group = to_merge[depths == depth]
            for batch in np.array_split(
                group, min(len(group), (len(group) << depth >> 16) + 1)
            ):
                piece_bytes = data[concat_ranges(offsets[batch], lengths[batch])]
                merged_ids, counts[batch] = self._merge(
                    piece_bytes, lengths[batch], depth
                )
                starts[batch] = (
                    sum(map(len, ids)) + lengths_to_offsets(counts[batch])[:-1]
                )
                ids.append(merged_ids)
        return np.concatenate(ids).astype(np.int32), starts, counts

    def _merge(
        self, piece_bytes: np.ndarray, lengths: np.ndarray, depth: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply vectorized BPE merges to pieces of up to `2 ** depth` bytes, one each per step.

        Each piece has a segment tree over its byte positions: `levels[0]` holds the pair that
        starts at each position, and the last level each piece's best pair. Active tokens form a
        linked list, so a merge only updates three leaves and their ancestors.
        """
        width = 1 << depth
        local_positions = segment_positions(lengths)
        leaves = np.repeat(np.arange(len(lengths)) * width, lengths) + local_positions
        ids, prev_pos, next_pos = np.full((3, len(lengths) * width + 1), -1)
        ids[leaves] = self._byte_ids[piece_bytes]
        successors = leaves[local_positions > 0]
        prev_pos[successors], next_pos[successors - 1] = successors - 1, successors

        def get_pair_nodes(positions: np.ndarray) -> np.ndarray:
            indices = self._pairs.get_indexer(
                ids[positions] << _PAIR_SHIFT_BITS | ids[next_pos[positions]]
            )
            return np.where(
                indices < 0,
                _NO_PAIR,
                self._pair_ranks[indices] << _PAIR_SHIFT_BITS | positions,
            )

        levels = [np.full(len(lengths) * width, _NO_PAIR)]
        levels[0][successors - 1] = get_pair_nodes(successors - 1)
        for _ in range(depth):
            levels.append(np.minimum(levels[-1][::2], levels[-1][1::2]))

        while len(best_pairs := levels[-1][levels[-1] < _NO_PAIR]):
            left = best_pairs & (1 << _PAIR_SHIFT_BITS) - 1
            right = next_pos[left]
            ids[left], ids[right] = best_pairs >> _PAIR_SHIFT_BITS, -1
            next_pos[left] = next_pos[right]
            prev_pos[next_pos[left]] = left
            neighbours = np.concatenate([left, prev_pos[left]])
            neighbours = neighbours[neighbours >= 0]
            levels[0][neighbours], levels[0][right] = (
                get_pair_nodes(neighbours),
                _NO_PAIR,
            )
            changed = np.concatenate([neighbours, right])
            for children, parents in zip(levels, levels[1:]):
                min_nodes = np.minimum(children[changed], children[changed ^ 1])
                changed >>= 1
                parents[changed] = min_nodes

        is_active = ids[:-1] >= 0
        return ids[:-1][is_active], is_active.reshape(-1, width).sum(axis=1)


def encode(docs_df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Return each row's `doc_id` and `token_ids` without a shuffle.

    Null or empty text has no tokens. Special token strings are encoded as ordinary text. Letters
    and digits follow Unicode 16, as in tiktoken. Every row is encoded, even with a null or
    duplicate id. Empty input returns no rows, and other columns are ignored.
    """
    broadcast_tokenizer = docs_df.sparkSession.sparkContext.broadcast(tokenizer)
    return corpus.map_texts(
        corpus.select_texts(docs_df),
        lambda texts: [broadcast_tokenizer.value.encode(texts)],
        "token_ids array<int>",
        _BATCH_BYTES,
    )


def decode(encoded_df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Return each row's `doc_id`, `token_ids` and `decoded` bytes (null if a token id is unknown).

    The result is binary because a slice of a text's token ids may end mid-character.
    """
    broadcast_tokenizer = encoded_df.sparkSession.sparkContext.broadcast(tokenizer)

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch["token_ids"].value_lengths().fill_null(0).to_numpy()
            for chunk in corpus.split_batch(batch, lengths, corpus.CHUNK_BYTES):
                yield chunk.append_column(
                    "decoded", broadcast_tokenizer.value.decode(chunk["token_ids"])
                )

    token_ids_df = encoded_df.select(
        corpus.doc_id(), encoded_df["token_ids"].cast("array<int>")
    )
    return token_ids_df.mapInArrow(
        decode_partition, "doc_id long, token_ids array<int>, decoded binary"
    )


def encode_and_decode(docs_df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Run `encode` and `decode` in one step, so a task needs one Python worker instead of two."""
    broadcast_tokenizer = docs_df.sparkSession.sparkContext.broadcast(tokenizer)

    def round_trip(texts: pa.Array) -> list[pa.Array]:
        ids = broadcast_tokenizer.value.encode(texts)
        return [ids, broadcast_tokenizer.value.decode(ids)]

    columns = "token_ids array<int>, decoded binary"
    return corpus.map_texts(
        corpus.select_texts(docs_df), round_trip, columns, _BATCH_BYTES
    )
