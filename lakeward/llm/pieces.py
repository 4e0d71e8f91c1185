"""SentencePiece encoding and decoding, with a Viterbi search that reuses scores across common word prefixes.

Each task splits its texts into words, retaining space markers, and sorts the distinct words, which amounts to a
depth-first traversal of their trie. The forward scores of the current path are kept on a stack: each word pops back
to its common prefix with the previous word, so only the remaining suffix is scored.

For a unigram model, the best path has the highest total score. BPE scores are merge ranks, so their sum is not
meaningful. Instead, one piece may follow another only if applying the BPE merges to their characters reproduces
exactly those two pieces. Exactly one path satisfies this constraint, and it is the model's own segmentation
(Berglund and van der Merwe, "Formalizing BPE tokenization", NCMA 2023). The SentencePiece library is used only to
read the model file and normalize text.
"""

from __future__ import annotations

import math
from array import array
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor

from lakeward.llm.arrays import lengths_to_offsets, list_array, slices_by_size
from lakeward.llm.tasks import SLICE_BYTES, Columns, map_batches, text_slices
from lakeward.llm.word_cache import WordCache
from lakeward.llm.words import as_strings, binary_array, concat_texts

SPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"

_SLICE_BYTES = 3 << 20
_PAIR_CACHE_SIZE = 1 << 19


def encode_pieces(docs: DataFrame, model_path: str) -> DataFrame:
    """Encode each document, returning ``doc_id``, ``n_pieces``, ``piece_ids`` and ``round_trip``.

    Every row is encoded without truncation, including duplicates and null ids; extra columns are ignored. Null text
    is treated as empty and has no pieces. Out-of-vocabulary characters use byte fallback if the model supports it,
    and the unknown piece otherwise. Score ties are broken in favor of the path with the longer last piece.

    ``round_trip`` is true if decoding the ids reproduces the text. It is false when encoding is lossy: for text
    changed by normalization, unknown characters, or a literal U+2581, which decodes to a space.
    """
    model_bc = _broadcast_model(docs, model_path)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in (
            batch[rows]
            for batch in batches
            for rows in text_slices(batch["text"], _SLICE_BYTES)
        ):
            codec, texts = _get_codec(model_bc.value), as_strings(chunk["text"])
            ids = codec.encode(texts)
            round_trip = [
                original == decoded
                for original, decoded in zip(texts, codec.decode(ids))
            ]
            yield {
                "doc_id": chunk["doc_id"],
                "n_pieces": ids.value_lengths(),
                "piece_ids": ids,
                "round_trip": round_trip,
            }

    input_df = docs.select("doc_id", col("text").cast("string"))
    return map_batches(
        input_df,
        encode_partition,
        "doc_id long, n_pieces long, piece_ids array<int>, round_trip boolean",
    )


def decode_pieces(encoded_df: DataFrame, model_path: str) -> DataFrame:
    """Decode each row's ``piece_ids``, returning ``doc_id`` and ``text``.

    Null and empty lists decode to an empty string, and control pieces are skipped. Null and out-of-vocabulary ids
    are treated as the unknown piece. Byte pieces that are not valid UTF-8 decode to U+FFFD.
    """
    model_bc = _broadcast_model(encoded_df, model_path)

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            yield {
                "doc_id": batch["doc_id"],
                "text": list(_get_codec(model_bc.value).decode(batch["piece_ids"])),
            }

    input_df = encoded_df.select("doc_id", col("piece_ids").cast("array<long>"))
    return map_batches(input_df, decode_partition, "doc_id long, text string")


class PieceCodec:
    """Encoder and decoder for a single SentencePiece model."""

    def __init__(self, model: bytes):
        self._model = SentencePieceProcessor(model_proto=model)
        pieces = self._model.id_to_piece(list(range(len(self._model))))
        special_checks = (
            self._model.is_control,
            self._model.is_unknown,
            self._model.is_byte,
            self._model.is_unused,
        )
        self._ids = {
            piece: i
            for i, piece in enumerate(pieces)
            if not any(check(i) for check in special_checks)
        }
        if any(SPACE_MARKER in piece.lstrip(SPACE_MARKER) for piece in self._ids):
            raise ValueError("the model has pieces that reach across words")
        self._scores = {
            piece: self._model.get_score(piece_id)
            for piece, piece_id in self._ids.items()
        }
        self._byte_ids = {
            int(pieces[i][1:-1], 16): i
            for i in range(len(pieces))
            if self._model.is_byte(i)
        }
        self._ends_words_at_lines = not any("\n" in piece for piece in self._ids)
        self._adds_mark = self._model.normalize("a").startswith(SPACE_MARKER)
        self._is_marked = np.array([piece.startswith(SPACE_MARKER) for piece in pieces])
        self._surfaces = pa.array(self._piece_bytes(), pa.large_binary())

        prefixes = {
            piece[:length] for piece in self._ids for length in range(len(piece) + 1)
        }
        self._endings = {prefix: self._pieces_ending(prefix) for prefix in prefixes}
        self._merges = self._is_bpe()
        self._may_follow: defaultdict[str, dict[str, bool]] = defaultdict(dict)
        self._cache = WordCache(self._encode_words)

    def encode(self, texts: list[str]) -> pa.ListArray:
        data, text_offsets = concat_texts(
            pa.array([self._model.normalize(text) for text in texts], pa.large_string())
        )
        word_offsets = self._word_cuts(np.frombuffer(data, np.uint8), text_offsets)
        ids = self._cache.encode(
            binary_array(data, word_offsets),
            np.searchsorted(word_offsets, text_offsets),
        )
        return ids if self._byte_ids else self._join_unknown(ids)

    def decode(self, encoded: pa.ListArray) -> Iterator[str]:
        lengths = encoded.value_lengths().fill_null(0).to_numpy()
        unk_id = self._model.unk_id()
        for rows in slices_by_size(lengths, SLICE_BYTES):
            ids = encoded[rows].flatten().fill_null(unk_id).to_numpy()
            ids = np.where((ids >= 0) & (ids < len(self._surfaces)), ids, unk_id)
            data, offsets = concat_texts(self._surfaces.take(ids))
            for start, end in pairwise(
                offsets[lengths_to_offsets(lengths[rows])].tolist()
            ):
                if start < end and self._adds_mark:
                    start += int(
                        self._is_marked[ids[offsets.searchsorted(start, "right") - 1]]
                    )
                yield data[start:end].decode(errors="replace")

    def _encode_words(self, words: list[str]) -> pa.ListArray:
        """Encode words by traversing their trie. ``path[n]`` is the node for the current prefix of length ``n``."""
        if sum(map(len, self._may_follow.values())) > _PAIR_CACHE_SIZE:
            self._may_follow.clear()
        sort_order = sorted(range(len(words)), key=words.__getitem__)
        path = [(0.0, "", "")]
        prev_word = ""
        ids = array("i")
        offsets = array("i", [0])
        for index in sort_order:
            word, prefix_len = words[index], 0
            for word_char, prev_word_char in zip(word, prev_word):
                if word_char != prev_word_char:
                    break
                prefix_len += 1
            del path[prefix_len + 1 :]
            for char in word[prefix_len:]:
                path.append(self._child(path, char))
            ids.extend(self._backtrack(path))
            offsets.append(len(ids))
            prev_word = word
        return list_array(np.asarray(ids), np.asarray(offsets)).take(
            np.argsort(sort_order)
        )

    def _child(self, path: list[tuple], char: str) -> tuple[float, str, str]:
        """Return the next node as (forward score, best path's last piece, longest suffix that is a piece prefix)."""
        suffix = path[-1][2] + char
        while suffix not in self._endings:
            suffix = suffix[1:]
        best_score, best_piece = -math.inf, ""
        for piece, length, score in self._endings[suffix]:
            forward_score, prev_piece, _ = path[-length]
            if self._merges:
                pair_cache = self._may_follow[piece]
                if prev_piece not in pair_cache:
                    pair_cache[prev_piece] = self._merges_into(prev_piece, piece)
                if pair_cache[prev_piece]:
                    return forward_score + score, piece, suffix
            elif forward_score + score > best_score:
                best_score = forward_score + score
                best_piece = piece
        return (
            (best_score, best_piece, suffix)
            if best_piece
            else (path[-1][0], char, suffix)
        )

    def _backtrack(self, path: list[tuple]) -> list[int]:
        ids, depth = [], len(path) - 1
        while depth:
            piece = path[depth][1]
            depth -= len(piece)
            if piece in self._ids:
                ids.append(self._ids[piece])
            elif self._byte_ids:
                ids.extend(self._byte_ids[byte] for byte in reversed(piece.encode()))
            else:
                ids.append(self._model.unk_id())
        return ids[::-1]

    def _merges_into(self, first: str, second: str) -> bool:
        """Return whether BPE segments ``first + second`` into exactly these pieces. ``first`` may be empty."""
        symbols = list(first + second)
        while len(symbols) > 1:
            ranks = [
                self._scores.get(left + right, -math.inf)
                for left, right in pairwise(symbols)
            ]
            if (best_rank := max(ranks)) == -math.inf:
                break
            merge_index = ranks.index(best_rank)
            symbols[merge_index : merge_index + 2] = [
                symbols[merge_index] + symbols[merge_index + 1]
            ]
        return symbols == ([first, second] if first else [second])

    def _word_cuts(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return the byte offsets of word boundaries.

        A word starts at each text, at each run of space markers, and after each newline if no piece contains one.
        """
        first, second, third = SPACE_MARKER.encode()
        marker_offsets = np.flatnonzero(
            (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._ends_words_at_lines:
            is_boundary[1:] = data == ord("\n")
        is_boundary[marker_offsets[np.diff(marker_offsets, prepend=-4) != 3]] = True
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)

    def _join_unknown(self, encoded: pa.ListArray) -> pa.ListArray:
        """Collapse consecutive unknown pieces within each text into one."""
        ids = encoded.values.to_numpy()
        offsets = encoded.offsets.to_numpy()
        is_unknown = ids == self._model.unk_id()
        prev_is_unknown = np.concatenate([[False], is_unknown])
        prev_is_unknown[offsets] = False
        keep_mask = ~(is_unknown & prev_is_unknown[:-1])
        return list_array(ids[keep_mask], lengths_to_offsets(keep_mask)[offsets])

    def _pieces_ending(self, text: str) -> tuple[tuple[str, int, float], ...]:
        suffixes = (text[start:] for start in range(len(text)))
        return tuple(
            (suffix, len(suffix), self._scores[suffix])
            for suffix in suffixes
            if suffix in self._scores
        )

    def _piece_bytes(self) -> list[bytes]:
        surfaces = {
            piece_id: piece.replace(SPACE_MARKER, " ").encode()
            for piece, piece_id in self._ids.items()
        }
        surfaces |= {
            piece_id: bytes([byte]) for byte, piece_id in self._byte_ids.items()
        }
        surfaces[self._model.unk_id()] = self._model.decode(
            [self._model.unk_id()]
        ).encode()
        return [surfaces.get(piece_id, b"") for piece_id in range(len(self._model))]

    def _is_bpe(self) -> bool:
        """Detect BPE by probing n-best encoding (unigram only), since the library doesn't expose the model type."""
        try:
            return not self._model.nbest_encode_as_ids("a", 2)
        except RuntimeError:
            return True


@lru_cache(maxsize=1)
def _get_codec(model: bytes) -> PieceCodec:
    """Return the worker process's cached codec, so its word cache is reused across tasks."""
    return PieceCodec(model)


def _broadcast_model(df: DataFrame, model_path: str) -> Broadcast:
    """Broadcast the model file. Its size depends on the vocabulary, not on the size of the corpus."""
    return df.sparkSession.sparkContext.broadcast(Path(model_path).read_bytes())
