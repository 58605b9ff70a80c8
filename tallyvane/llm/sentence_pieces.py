"""Encode and decode text with a SentencePiece BPE model, without running the merge loop on it.

A sequence of pieces is a valid BPE encoding if and only if every adjacent pair, encoded on its own,
yields the same two pieces. Each prefix of a text therefore has a unique last piece: the only piece
ending there that is compatible with the last piece before it. An Aho-Corasick automaton finds the
candidates, a dynamic programming table stores the last piece of each prefix, and backtracking
recovers the ids. Runtime is linear in the text length, even for a million-character word.

The ``sentencepiece`` library loads the model and normalises the texts, but does not encode them.
"""

import math
import os
import re
from collections.abc import Iterator
from functools import cache, lru_cache
from itertools import pairwise
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, arrow_udf, col, concat, lit, sha2, size
from sentencepiece import SentencePieceProcessor

from tallyvane.llm.words import (
    SPACE_SYMBOL,
    TEXT_BYTES_PER_SLICE,
    WordCache,
    join_words,
    slice_by_size,
    split_words,
)

PAIR_CACHE_SIZE = 2**18
# Python's "surrogateescape" error handler maps each invalid UTF-8 byte to one of these surrogates.
INVALID_BYTE_PATTERN = re.compile("[\udc80-\udcff]")


class PieceModel:
    """The vocabulary of a serialised SentencePiece model, with space symbols replaced by spaces.

    ``ids`` maps regular pieces to their ids, and ``surfaces`` holds the decoded bytes of each id.
    ``byte_ids`` encodes unknown characters if the model uses byte fallback. ``can_cut`` marks the
    adjacent byte pairs that are safe to split: character boundaries that no piece spans.
    """

    def __init__(self, model_proto: bytes):
        self.processor = processor = SentencePieceProcessor(model_proto=model_proto)
        self.ids = {}
        self.byte_ids = {}
        self.surfaces = []
        for piece_id, piece in enumerate(
            processor.id_to_piece(list(range(len(processor))))
        ):
            if processor.is_byte(piece_id):
                self.surfaces.append(bytes.fromhex(piece[3:5]))
                self.byte_ids[self.surfaces[-1][0]] = piece_id
            elif processor.is_control(piece_id) or processor.is_unknown(piece_id):
                self.surfaces.append(processor.decode([piece_id]).encode())
            else:
                piece = piece.replace(SPACE_SYMBOL, " ")
                self.surfaces.append(piece.encode())
                self.ids[piece] = piece_id

        spanned_pairs = {
            pair for piece in self.ids for pair in pairwise(piece.encode())
        }
        self.can_cut = np.tile(np.arange(256) & 0xC0 != 0x80, (256, 1))
        self.can_cut[tuple(zip(*spanned_pairs))] = False
        # Without byte fallback, consecutive unknown characters collapse into a single piece.
        if not self.byte_ids:
            self.can_cut[:, np.arange(256) != ord(" ")] = False


class PrefixTableEncoder:
    """Reproduces the model's BPE encoding using a table of the last piece of each prefix."""

    def __init__(self, model: PieceModel):
        self.model = model
        self.scores = dict(
            zip(model.ids, model.processor.get_score(list(model.ids.values())))
        )
        self.automaton = ahocorasick.Automaton()
        for piece in model.ids:
            self.automaton.add_word(piece, piece)
        self.automaton.make_automaton()
        self.history = cache(self._history)
        self.compatible = lru_cache(PAIR_CACHE_SIZE)(self._compatible)
        self.encode_words = WordCache(
            lambda words: pa.array(map(self.encode_word, words), pa.list_(pa.int32()))
        )

    def _history(self, piece: str) -> list[tuple[float, str, str]] | None:
        """Return a piece's merge history, or ``None`` if merging its characters cannot produce it.

        Each step holds the score of the next merge, and the first and last symbols before it.
        """
        symbols, steps = list(piece), []
        while len(symbols) > 1:
            scores = [
                self.scores.get(left + right, -math.inf)
                for left, right in pairwise(symbols)
            ]
            best_score = max(scores)
            if best_score == -math.inf:
                return None
            steps.append((best_score, symbols[0], symbols[-1]))
            merge_idx = scores.index(best_score)
            symbols[merge_idx : merge_idx + 2] = [
                symbols[merge_idx] + symbols[merge_idx + 1]
            ]
        return [*steps, (-math.inf, piece, piece)]

    def _compatible(self, left: str | None, right: str) -> bool:
        """Return whether BPE produces both adjacent pieces without merging across their boundary.

        Replays both merge histories together, highest score first and leftmost first on ties.
        """
        right_steps = self.history(right)
        if left is None or right_steps is None:
            return right_steps is not None
        left_steps = self.history(left)
        left_idx = 0
        right_idx = 0
        while True:
            left_score, _, left_edge = left_steps[left_idx]
            right_score, right_edge, _ = right_steps[right_idx]
            boundary_score = self.scores.get(left_edge + right_edge, -math.inf)
            if left_score < boundary_score >= right_score:
                return False
            if right_score > left_score:
                right_idx += 1
            elif left_score > -math.inf:
                left_idx += 1
            else:
                return True

    def encode_word(self, word: str) -> list[int]:
        """Encode a normalised word, or any span of text whose boundaries no piece crosses."""
        # last_piece[i] is the last piece of the prefix ending at character i, or None for an
        # unknown character. The extra entry at index -1 is a sentinel for the empty prefix.
        last_piece = [None] * (len(word) + 1)
        is_compatible = self.compatible
        for end, piece in self.automaton.iter(word):
            if last_piece[end] is None and is_compatible(
                last_piece[end - len(piece)], piece
            ):
                last_piece[end] = piece

        ids, end, model = [], len(word) - 1, self.model
        while end >= 0:
            if piece := last_piece[end]:
                ids.append(model.ids[piece])
                end -= len(piece)
                continue
            if model.byte_ids:
                ids += [model.byte_ids[byte] for byte in reversed(word[end].encode())]
            elif ids[-1:] != [model.processor.unk_id()]:
                ids.append(model.processor.unk_id())
            end -= 1
        return ids[::-1]

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of ids. The input must not contain nulls."""
        encoded = [pa.array([], pa.list_(pa.int32()))]
        for chunk in slice_by_size(
            pc.binary_length(texts).to_numpy(), TEXT_BYTES_PER_SLICE
        ):
            normalised = map(self.model.processor.normalize, texts[chunk].to_pylist())
            spaced = pa.array(
                [text.replace(SPACE_SYMBOL, " ") for text in normalised], pa.string()
            )
            words, word_offsets = split_words(spaced, self.model.can_cut)
            encoded.append(join_words(self.encode_words(words), word_offsets))
        return pa.concat_arrays(encoded)

    def check_model(self) -> None:
        """Raise ``ValueError`` unless the model is a BPE model without user-defined symbols."""
        # Merges are scored by rank, while user-defined symbols all have a score of 0.
        zero_scored = [piece for piece, score in self.scores.items() if score == 0]
        encoded = self.encode(pa.array(zero_scored, pa.string())).to_pylist()
        is_ranked = all(score.is_integer() for score in self.scores.values())
        if not is_ranked or encoded != [
            self.model.processor.encode(text) for text in zero_scored
        ]:
            raise ValueError(
                "Only BPE models without user-defined symbols are supported"
            )


class PieceDecoder:
    """Decodes ids as ``sentencepiece`` does, including sequences the encoder never produces."""

    def __init__(self, model: PieceModel):
        self.surfaces = np.array(model.surfaces, object)
        self.is_control = np.array([not surface for surface in model.surfaces])
        self.unknown_id = model.processor.unk_id()
        self.space_id = model.ids[" "]
        self.opens_word = {
            piece_id for piece, piece_id in model.ids.items() if piece[0] == " "
        }
        self.drops_first_space = not model.processor.decode([self.space_id])
        self.drops_blank_start = not model.processor.decode([self.space_id] * 2)

    def decode(self, ids: np.ndarray) -> str:
        ids = np.where((ids >= 0) & (ids < len(self.surfaces)), ids, self.unknown_id)
        is_control = self.is_control[ids]
        is_visible = ~is_control & ~((ids == self.space_id) & self.drops_blank_start)
        if not is_visible.any():
            return ""
        start = is_visible.argmax()

        # Byte pieces combine into a character only if no control id separates them.
        runs = np.split(ids[start:], np.flatnonzero(is_control[start:]))
        parts = (b"".join(self.surfaces[run].tolist()) for run in runs)
        text = "".join(part.decode(errors="surrogateescape") for part in parts)
        if not text.isascii():
            text = INVALID_BYTE_PATTERN.sub("�", text)
        return (
            text[1:]
            if self.drops_first_space and ids[start] in self.opens_word
            else text
        )


def encode_texts(
    documents: DataFrame,
    model_path: str,
    add_start: bool = False,
    add_end: bool = True,
    text_col: str = "text",
) -> DataFrame:
    """Add an ``ids`` column with each text's piece ids, optionally wrapped in BOS and EOS ids.

    The model is serialised with the UDF, so executors do not need the model file. Null text is
    treated as empty, and control piece names within a text are encoded as ordinary text. Ties
    between merges are broken leftmost first. Long texts are not truncated. All rows are preserved,
    including duplicates. An existing ``ids`` column is replaced. Empty input produces empty output.
    """
    model_proto = Path(model_path).read_bytes()
    driver_encoder = PrefixTableEncoder(PieceModel(model_proto))
    driver_encoder.check_model()
    bos = [driver_encoder.model.processor.bos_id()] if add_start else []
    eos = [driver_encoder.model.processor.eos_id()] if add_end else []
    if -1 in bos + eos:
        raise ValueError("The model has no such start or end id")

    @arrow_udf("array<int>")
    def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = PrefixTableEncoder(PieceModel(model_proto))
        for texts in batches:
            yield encoder.encode(texts.fill_null(""))
        # Workers are reused across tasks, so break the reference cycle between encoder and caches.
        vars(encoder).clear()
        pa.default_memory_pool().release_unused()

    bos, eos = (lit(ids).cast("array<int>") for ids in (bos, eos))
    return documents.withColumn("ids", concat(bos, encode_batches(text_col), eos))


def decode_ids(encoded: DataFrame, model_path: str, ids_col: str = "ids") -> DataFrame:
    """Add a ``decoded`` column with the text for each list of ids, regardless of its length.

    Control ids produce no text, and each byte piece that is invalid UTF-8 decodes to U+FFFD. Null
    and out-of-vocabulary ids decode as the unknown piece. A null list decodes to null, and an empty
    list to an empty string. All rows are preserved, including duplicates. An existing ``decoded``
    column is replaced. Empty input produces empty output.
    """
    model_proto = Path(model_path).read_bytes()

    @arrow_udf("string")
    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decode = PieceDecoder(PieceModel(model_proto)).decode
        for batch in batches:
            ids, offsets = (
                batch.values.fill_null(-1).to_numpy(),
                batch.offsets.to_pylist(),
            )
            texts = (
                decode(ids[start:stop]) if is_valid else None
                for (start, stop), is_valid in zip(
                    pairwise(offsets), batch.is_valid().to_pylist()
                )
            )
            yield pa.array(texts, pa.string())

    return encoded.withColumn("decoded", decode_batches(ids_col))


def encode_sentence_pieces(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    model_path: str | None = None,
) -> DataFrame:
    """Encode each document with an EOS id, decode it, and return SHA-256 digests of both results.

    The model defaults to ``piece_bpe_32k.model`` in the ``TOKENIZER_DIR`` directory. If
    ``output_dir`` is set, the ids are written there and read back before decoding.
    """
    model_path = model_path or f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"
    documents = spark.read.parquet(f"{input_dir}/documents.parquet")
    encoded = encode_texts(documents, model_path).select("doc_id", "ids")
    if output_dir:
        encoded.write.mode("overwrite").parquet(f"{output_dir}/piece_ids")
        encoded = spark.read.parquet(f"{output_dir}/piece_ids")
    return decode_ids(encoded, model_path).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )
