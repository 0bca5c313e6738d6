"""SentencePiece encoding and decoding, using a batched Viterbi search.

Texts are split into words at boundaries that no piece can span, and only words missing from the worker's
cache are searched. Words of equal length are batched into a matrix and processed one character per step:
substring hashes are looked up in the sorted piece keys, and the best piece ending at each position is
stored as a backpointer.

A unigram model scores a path by summing its piece scores. A BPE model has merge priorities instead, but a
sequence is the BPE encoding if and only if every adjacent pair is the encoding of its concatenated text
(Berglund and van der Merwe, "Formalizing BPE tokenization", 2023). Using that condition as the transition
score lets the same search produce the token ids that the model was trained with.
"""

from __future__ import annotations

import math
import os
import re
import sys
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.piece_model import BYTE, NORMAL, SPACE_MARK, UNKNOWN, PieceModel
from ledgerflow.llm.texts import (
    broadcast_with_code,
    chunked_udf,
    code_points,
    distinct_slices,
    lengths_to_offsets,
    coalesce_text,
)
from ledgerflow.operators.columns import get_unique_column_name
from ledgerflow.storage import Location

DEFAULT_MODEL = "piece_bpe_32k.model"
CHUNK_BYTES = 2 << 20
LATTICE_POSITIONS = 1 << 17
MAX_CACHED_CHARACTERS = 1 << 21
# Score penalty for an unknown character, relative to the lowest-scoring piece of a unigram model.
UNKNOWN_PENALTY = 10.0
NO_PIECE = -1
_HASH_BASE = 0x9E3779B97F4A7C15
_BIGRAM_BITS = 22
_PAIR_BITS = 20
_DIRECTORY_BITS = 18


class _EncodedWords(NamedTuple):
    """Distinct words (`codes` delimited by `bounds`) and their tokens (`ids` delimited by `offsets`)."""

    codes: np.ndarray = np.empty(0, np.uint32)
    bounds: np.ndarray = np.zeros(1, np.int64)
    ids: np.ndarray = np.empty(0, np.int32)
    offsets: np.ndarray = np.zeros(1, np.int64)

    def take(self, indices: np.ndarray) -> _EncodedWords:
        return _EncodedWords(
            *_gather_slices(self.codes, self.bounds, indices),
            *_gather_slices(self.ids, self.offsets, indices),
        )


class Tokenizer:
    """SentencePiece tokenizer with a bounded word cache and a few megabytes of corpus-independent lookup tables.

    Jobs broadcast the tokenizer so that workers reuse the cache across tasks. The cache never affects the ids.
    """

    def __init__(self, model: PieceModel):
        self.model = model
        vocab = {
            model.pieces[piece_id]: piece_id
            for piece_id, kind in enumerate(model.kinds)
            if kind == NORMAL
        }
        if not all(character in vocab for piece in vocab for character in piece):
            raise ValueError(
                "not supported: pieces with a character that is no piece itself"
            )
        self._priority = {
            piece: model.scores[piece_id] for piece, piece_id in vocab.items()
        }
        self._unknown = model.kinds.index(UNKNOWN)
        byte_ids = {
            model.surface(piece_id): piece_id
            for piece_id, kind in enumerate(model.kinds)
            if kind == BYTE
        }
        self._byte_ids = (
            np.array([byte_ids[bytes([byte])] for byte in range(256)], np.int32)
            if byte_ids
            else None
        )
        self._surfaces = pa.array(
            map(model.surface, range(len(model.pieces))), pa.large_binary()
        )
        self._lengths = np.array(
            [len(piece) if piece in vocab else 1 for piece in model.pieces]
        )
        # `NO_PIECE` (-1) indexes the last entry.
        self._scores = np.array(
            [*(0.0 if model.is_bpe else score for score in model.scores), -np.inf]
        )
        self._scores[self._unknown] = (
            0.0 if model.is_bpe else min(self._priority.values()) - UNKNOWN_PENALTY
        )
        self._known = _EncodedWords()

        # Index every prefix of every piece, so that a lookup can stop as soon as no piece can match.
        hashes = {"": 0}
        for prefix in (
            piece[:size] for piece in vocab for size in range(1, len(piece) + 1)
        ):
            hashes[prefix] = (
                (hashes[prefix[:-1]] + ord(prefix[-1]) + 1) * _HASH_BASE % (1 << 64)
            )
        prefixes = sorted(hashes, key=hashes.get)
        slots = {prefix: slot for slot, prefix in enumerate(prefixes)}
        self._keys = np.array([hashes[prefix] for prefix in prefixes], np.uint64)
        leading_bits = np.arange(1 << _DIRECTORY_BITS, dtype=np.uint64) << np.uint64(
            64 - _DIRECTORY_BITS
        )
        self._directory = np.searchsorted(self._keys, leading_bits).astype(np.int32)
        self._parents = np.array([slots[prefix[:-1]] for prefix in prefixes], np.int32)
        self._piece_ids = np.array(
            [vocab.get(prefix, NO_PIECE) for prefix in prefixes], np.int32
        )
        bigrams = "".join(
            {piece[i : i + 2] for piece in vocab for i in range(len(piece) - 1)}
        )
        self._inner_bigrams = _bigram_slots(code_points(bigrams))[::2]
        self._judged: np.ndarray | None = None
        self._histories: dict[int, list[tuple[float, str, str]]] = {}

    @classmethod
    def load(cls, spark: SparkSession, path: str | None = None) -> Tokenizer:
        """Load a `.model` file from any path Spark can read. Defaults to `DEFAULT_MODEL` in `$TOKENIZER_DIR`."""
        if not path and not os.environ.get("TOKENIZER_DIR"):
            raise FileNotFoundError(
                f"name a model, or set TOKENIZER_DIR to a folder with {DEFAULT_MODEL}"
            )
        path = (
            path
            or f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}/{DEFAULT_MODEL}"
        )
        return cls(PieceModel.parse(Location(spark, path).read_bytes()))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as token ids, without BOS or EOS tokens. Null and empty texts yield empty lists."""
        normalized = [self._mark_spaces(text or "") for text in texts.to_pylist()]
        codes = code_points("".join(normalized))
        text_offsets = lengths_to_offsets(np.array([len(text) for text in normalized]))
        # A hash collision in this table can only suppress a split, which is harmless.
        can_split = np.ones(1 << _BIGRAM_BITS, bool)
        can_split[self._inner_bigrams] = False
        is_boundary = np.ones(len(codes) + 1, bool)
        is_boundary[1:-1] = can_split[_bigram_slots(codes)]
        is_boundary[text_offsets] = True
        word_bounds = np.flatnonzero(is_boundary)

        ids, offsets = self._recall_or_encode(codes, word_bounds)
        offsets = offsets[np.searchsorted(word_bounds, text_offsets)]
        if self._byte_ids is None:
            ids, offsets = self._fuse_unknown(ids, offsets)
        return pa.ListArray.from_arrays(offsets.astype(np.int32), ids)

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each id list. Null and out-of-range ids become the unknown token, and invalid UTF-8 becomes U+FFFD."""
        ids = id_lists.flatten().fill_null(NO_PIECE).to_numpy()
        surfaces = self._surfaces.take(
            np.where((ids >= 0) & (ids < len(self._surfaces)), ids, self._unknown)
        )
        offsets = lengths_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        joined = pc.binary_join(
            pa.LargeListArray.from_arrays(offsets, surfaces),
            pa.scalar(b"", pa.large_binary()),
        )
        dummy_prefix = b" " if self.model.adds_leading_space else b""
        return pa.array(
            [
                text.removeprefix(dummy_prefix).decode(errors="replace")
                for text in joined.to_pylist()
            ],
            pa.string(),
        )

    def _mark_spaces(self, text: str) -> str:
        if self.model.squeezes_spaces:
            text = re.sub(" +", " ", text.lstrip(" ")).rstrip(" " + SPACE_MARK)
        return (" " + text if text and self.model.adds_leading_space else text).replace(
            " ", SPACE_MARK
        )

    def _recall_or_encode(
        self, codes: np.ndarray, word_bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and offsets of the words delimited by `word_bounds`, encoding only cache misses.

        On overflow, the cache retains only the words that repeat in this batch.
        """
        cached = self._known
        n_cached = len(self._known.bounds) - 1
        # Distinct slices are numbered by first occurrence, so cached words keep their indices.
        word_indices, distinct_codes, bounds = distinct_slices(
            np.append(cached.codes, codes),
            np.append(cached.bounds[:-1], word_bounds + len(cached.codes)),
        )
        word_indices, (ids, offsets) = word_indices[n_cached:], self._encode_words(
            distinct_codes, bounds[n_cached:]
        )
        offsets = np.append(cached.offsets[:-1], offsets + len(cached.ids))
        words = new_cache = _EncodedWords(
            distinct_codes, bounds, np.append(cached.ids, ids), offsets
        )
        if len(words.codes) > MAX_CACHED_CHARACTERS:
            new_cache = words.take(np.flatnonzero(np.bincount(word_indices) > 1))
        self._known = (
            new_cache
            if len(new_cache.codes) <= MAX_CACHED_CHARACTERS
            else _EncodedWords()
        )
        return _gather_slices(words.ids, words.offsets, word_indices)

    def _encode_words(
        self, codes: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode the words delimited by `bounds` and return their concatenated ids and offsets."""
        lengths = np.diff(bounds)
        order = np.argsort(lengths, kind="stable")
        id_batches = [np.empty(0, np.int32)]
        counts = np.zeros(len(lengths), np.int64)
        for bucket in np.split(
            order, np.flatnonzero(np.diff(lengths[order], prepend=0))
        )[1:]:
            length = lengths[bucket[0]]
            for batch in np.array_split(
                bucket,
                min(len(bucket), math.ceil(len(bucket) * length / LATTICE_POSITIONS)),
            ):
                matrix = codes[np.arange(length)[:, None] + bounds[batch]]
                ids, counts[batch] = self._read_back(self._viterbi(matrix), matrix)
                id_batches.append(ids)
        return _gather_slices(
            np.concatenate(id_batches),
            lengths_to_offsets(counts[order]),
            np.argsort(order),
        )

    def _lattice(self, matrix: np.ndarray) -> np.ndarray:
        """Build the lattice of piece ids (or `NO_PIECE`), indexed by descending piece length, end position and word."""
        length, n_words = matrix.shape
        codes = matrix.ravel()
        lattice = np.full(
            (min(length, self._lengths.max()), len(codes)), NO_PIECE, np.int32
        )
        ends = np.arange(len(codes))
        slots = np.zeros(len(codes), np.intp)
        for row in lattice[::-1]:
            hashes = (self._keys[slots] + codes[ends] + np.uint64(1)) * np.uint64(
                _HASH_BASE
            )
            candidates = self._probe(hashes)
            # Given the same prefix, equal hashes imply the same last character, so collisions cannot cause a false match.
            is_hit = (self._keys[candidates] == hashes) & (
                self._parents[candidates] == slots
            )
            ends, slots = ends[is_hit], candidates[is_hit]
            row[ends] = self._piece_ids[slots]
            has_next = ends < len(codes) - n_words
            ends = ends[has_next] + n_words
            slots = slots[has_next]
        lattice[-1, lattice[-1] == NO_PIECE] = self._unknown
        return lattice.reshape(len(lattice), length, n_words)

    def _probe(self, hashes: np.ndarray) -> np.ndarray:
        """Return the index of the first sorted key >= each hash, or the last index if there is none.

        The leading bits of the hash select the directory entry where the scan starts.
        """
        hashes = np.minimum(hashes, self._keys[-1])
        slots = self._directory[
            (hashes >> np.uint64(64 - _DIRECTORY_BITS)).view(np.int64)
        ].astype(np.intp)
        active = np.flatnonzero(self._keys[slots] < hashes)
        while len(active):
            slots[active] += 1
            active = active[self._keys[slots[active]] < hashes[active]]
        return slots

    def _viterbi(self, matrix: np.ndarray) -> np.ndarray:
        """Return the last piece on the best path to each character. Each column of `matrix` is one word."""
        lattice = self._lattice(matrix)
        max_piece_len, length, n_words = lattice.shape
        best_scores = np.zeros((max_piece_len + length, n_words))
        backpointers = np.full(best_scores.shape, self._unknown, np.int32)
        words = np.arange(n_words)
        for end in range(length):
            pieces = lattice[:, end]
            prev = slice(end, end + max_piece_len)
            scores = best_scores[prev] + self._scores[pieces]
            if self.model.is_bpe:
                is_piece = pieces != NO_PIECE
                scores[is_piece] += self._transitions(
                    backpointers[prev][is_piece], pieces[is_piece]
                )
            best = scores.argmax(axis=0)
            best_scores[max_piece_len + end], backpointers[max_piece_len + end] = (
                scores[best, words],
                pieces[best, words],
            )
        return backpointers[max_piece_len:]

    def _transitions(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return transition scores: 0 where BPE allows `right` after `left`, and -inf elsewhere."""
        pairs = left.astype(np.int64) << 32 | right
        slots = pairs.view(np.uint64) * np.uint64(_HASH_BASE) >> np.uint64(
            64 - _PAIR_BITS
        )
        entries = self._verdicts[slots]
        if (is_miss := entries >> 1 != pairs).any():
            new_pairs, inverse = np.unique(pairs[is_miss], return_inverse=True)
            new_entries = new_pairs << 1 | np.array(
                [
                    self._can_follow(*divmod(pair, 1 << 32))
                    for pair in new_pairs.tolist()
                ]
            )
            entries[is_miss] = self._verdicts[slots[is_miss]] = new_entries[inverse]
        return np.where(entries & 1, 0.0, -np.inf)

    @property
    def _verdicts(self) -> np.ndarray:
        """Direct-mapped transition cache. Each entry packs an id pair with a low bit that is set if the pair is valid."""
        if self._judged is None:
            self._judged = np.full(1 << _PAIR_BITS, -1, np.int64)
        return self._judged

    def _can_follow(self, left: int, right: int) -> bool:
        """Check that no BPE merge crosses the boundary between the two pieces.

        Replays the merges of both pieces in priority order, leftmost first on ties.
        """
        if self._unknown in (left, right):
            return all(
                piece_id == self._unknown or self._history(piece_id)
                for piece_id in (left, right)
            )
        left_steps = self._history(left)
        right_steps = self._history(right)
        i = j = 0
        while left_steps and right_steps:
            (left_priority, _, last_symbol), (right_priority, first_symbol, _) = (
                left_steps[i],
                right_steps[j],
            )
            boundary_priority = self._priority.get(last_symbol + first_symbol)
            if (
                boundary_priority is not None
                and left_priority < boundary_priority >= right_priority
            ):
                break
            if right_priority > left_priority:
                j += 1
            elif left_priority > -math.inf:
                i += 1
            else:
                return True
        return False

    def _history(self, piece_id: int) -> list[tuple[float, str, str]]:
        """Return (next merge priority, first symbol, last symbol) per BPE step, or [] if BPE cannot produce the piece."""
        if piece_id not in self._histories:
            symbols = list(self.model.pieces[piece_id])
            steps = []
            while True:
                priorities = [
                    self._priority.get(a + b, -math.inf)
                    for a, b in zip(symbols, symbols[1:])
                ]
                max_priority = max(priorities, default=-math.inf)
                steps.append(
                    (max_priority, sys.intern(symbols[0]), sys.intern(symbols[-1]))
                )
                if max_priority == -math.inf:
                    break
                i = priorities.index(max_priority)
                symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]
            self._histories[piece_id] = steps if len(symbols) == 1 else []
        return self._histories[piece_id]

    def _read_back(
        self, backpointers: np.ndarray, matrix: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Follow the backpointers and return the concatenated ids and the token count per word."""
        is_end = np.zeros(backpointers.shape, bool)
        words = np.arange(backpointers.shape[1])
        ends = np.full(backpointers.shape[1], len(backpointers) - 1)
        while len(words):
            is_end[ends, words] = True
            ends = ends - self._lengths[backpointers[ends, words]]
            words, ends = words[ends >= 0], ends[ends >= 0]
        ids = backpointers.T[is_end.T]
        counts = is_end.sum(axis=0)
        is_unknown = ids == self._unknown
        if self._byte_ids is None or not is_unknown.any():
            return ids, counts
        unknown_codes = matrix.T[is_end.T][is_unknown]
        widths = np.ones(len(ids), np.int64)
        widths[is_unknown] += np.searchsorted(
            [0x80, 0x800, 0x10000], unknown_codes, side="right"
        )
        ids = np.repeat(ids, widths)
        utf8 = unknown_codes.tobytes().decode("utf-32-le").encode()
        ids[ids == self._unknown] = self._byte_ids[np.frombuffer(utf8, np.uint8)]
        return ids, np.diff(lengths_to_offsets(widths)[lengths_to_offsets(counts)])

    def _fuse_unknown(
        self, ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Collapse consecutive unknown tokens into one, for models without byte fallback."""
        keep_mask = np.ones(len(ids) + 1, bool)
        keep_mask[1:-1] = (ids[1:] != self._unknown) | (ids[:-1] != self._unknown)
        keep_mask[offsets] = True
        return ids[keep_mask[:-1]], lengths_to_offsets(keep_mask)[offsets]


def encode_texts(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Tokenize `text`, adding `ids`, `n_tokens` and `round_trip` (whether the ids decode back to the text).

    Null text yields no ids and decodes to an empty string. A literal U+2581, the model's space marker,
    decodes to a space. Rows are encoded independently, so duplicate rows get the same ids.
    """
    tokenizer_bc = broadcast_with_code(docs.sparkSession, tokenizer)

    def encode_batch(texts: pa.Array) -> pa.Array:
        ids = tokenizer_bc.value.encode(texts)
        return pa.StructArray.from_arrays(
            [ids, pc.equal(tokenizer_bc.value.decode(ids), texts)],
            ["ids", "round_trip"],
        )

    encode_udf = chunked_udf(
        encode_batch, "ids array<int>, round_trip boolean", CHUNK_BYTES
    )
    temp_col = get_unique_column_name(docs, "_encoded")
    ids = F.col(temp_col)["ids"]
    output_cols = {
        "ids": ids,
        "n_tokens": F.size(ids).cast("long"),
        "round_trip": F.col(temp_col)["round_trip"],
    }
    return (
        docs.withColumn(temp_col, encode_udf(F.make_valid_utf8(coalesce_text())))
        .withColumns(output_cols)
        .drop(temp_col)
    )


def decode_ids(df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode the `ids` column into `text`. A null list decodes to an empty string."""
    tokenizer_bc = broadcast_with_code(df.sparkSession, tokenizer)

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        return tokenizer_bc.value.decode(id_lists)

    return df.withColumn(
        "text", chunked_udf(decode_batch, "string", CHUNK_BYTES // 4)(F.col("ids"))
    )


def _gather_slices(
    values: np.ndarray, offsets: np.ndarray, indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Split `values` at `offsets` and return the slices at `indices`, concatenated, with their new offsets."""
    slices = pa.LargeListArray.from_arrays(offsets, values).take(indices)
    return slices.values.to_numpy(), slices.offsets.to_numpy()


def _bigram_slots(codes: np.ndarray) -> np.ndarray:
    """Hash each pair of adjacent characters to a slot in the bigram table."""
    return (codes[:-1] * np.uint32(40503) + codes[1:]) & np.uint32(
        (1 << _BIGRAM_BITS) - 1
    )
