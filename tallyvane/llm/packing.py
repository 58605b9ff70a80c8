"""Pack tokenized documents into as few training sequences as possible, splitting only long ones.

Spark hash-partitions the pieces into pools of a few thousand, each a representative sample of the
corpus length distribution. A task packs one pool with best-fit decreasing, then refines the result
with local search.
"""

import json
import math
import os
import re
import zlib
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Callable, Iterator
from functools import cache
from itertools import combinations, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat,
    crc32,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)
from tokenizers import Tokenizer

from tallyvane.llm.words import WHITESPACE_LEAD_BYTES, build_byte_level_alphabet

# Token ids are serialized as little-endian unsigned 32-bit integers.
ID_BYTES = 4
PIECES_PER_BATCH = 2_048
# Encoding uses many times the input size in memory, so limit the bytes encoded at once.
TEXT_BYTES_PER_BATCH = 2 * 2**20
# Batches are encoded in chunks to keep temporary arrays small enough for their memory to be reused.
TEXTS_PER_CHUNK = 128
WORDS_PER_CHUNK = 8_192
# Per-document overhead used when sizing pools, so that tiny documents cannot overload a pool.
DOCUMENT_OVERHEAD_BYTES = 512

# The regex that the ByteLevel pre-tokenizer uses to split text before BPE merges.
BYTE_LEVEL_SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# tiktoken's regex engine overflows its stack at about a million whitespace characters.
MAX_FAST_PATH_WORD_LENGTH = 100_000

# Maps a batch of texts to one array of token ids per text.
Encoder = Callable[[pa.Array], Iterator[np.ndarray]]


def _extract_bpe_ranks(config: dict) -> dict[bytes, int] | None:
    """Return the token-to-id mapping of a plain byte-level BPE whose ids follow merge order.

    Returns ``None`` for any other kind of tokenizer.
    """
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    unsupported = [
        config.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(model.get, ("dropout", "continuing_subword_prefix", "end_of_word_suffix")),
        *(not token["special"] for token in config["added_tokens"]),
        *(
            t["lstrip"] or t["rstrip"] or t["single_word"]
            for t in config["added_tokens"]
        ),
    ]
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported)
    ):
        return None

    char_to_byte = build_byte_level_alphabet()
    merged = ["".join(pair).replace(" ", "") for pair in model["merges"]]
    ids = [model["vocab"][token] for token in merged]
    if ids != sorted(set(ids)) or not char_to_byte.keys() <= model["vocab"].keys():
        return None
    return {
        bytes(map(char_to_byte.get, token)): model["vocab"][token]
        for token in [*char_to_byte, *merged]
    }


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts before each space followed by non-whitespace. No token spans such a boundary.

    Returns the words as a zero-copy view of the texts, and the index of each text's first word.
    """
    texts = texts.cast(pa.large_string())
    _, offsets, content = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset :][: len(texts) + 1]
    content = content[bounds[0] : bounds[-1]]
    bounds = bounds - bounds[0]
    data = np.frombuffer(content, np.uint8)
    is_non_whitespace = ~np.isin(np.arange(256), list(WHITESPACE_LEAD_BYTES))

    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = (data[:-1] == ord(" ")) & is_non_whitespace.take(data[1:])
    # Don't split at a text's trailing space: the byte after it belongs to the next text.
    is_boundary[bounds - 1] = False
    is_boundary[bounds] = True
    splits = np.flatnonzero(is_boundary)
    words = pa.LargeStringArray.from_buffers(
        len(splits) - 1, pa.py_buffer(splits), content
    )
    return words, np.searchsorted(splits, bounds)


def _wrap_with_special_tokens(encode: Encoder, special_ids: dict[str, int]) -> Encoder:
    """Wrap an encoder to map special tokens to their ids and encode the text between separately."""
    regex = re.compile(
        f"({'|'.join(map(re.escape, sorted(special_ids, key=len, reverse=True)))})"
    )

    def encode_with_special_tokens(texts: pa.Array) -> Iterator[np.ndarray]:
        if not pc.any(pc.match_substring_regex(texts, regex.pattern)).as_py():
            yield from encode(texts)
            return
        split_texts = [regex.split(text) for text in texts.to_pylist()]
        encoded = encode(
            pa.array(
                [part for parts in split_texts for part in parts[::2]], pa.string()
            )
        )
        for parts in split_texts:
            ids = [
                [special_ids[part]] if i % 2 else next(encoded)
                for i, part in enumerate(parts)
            ]
            yield np.concatenate(ids).astype(np.uint32)

    return encode_with_special_tokens


def make_encoder_factory(
    tokenizer_path: str, special_as_text: bool = False
) -> Callable[[], Encoder]:
    """Load a ``tokenizers`` file and return a factory that each task calls to build its encoder.

    The vocabulary is serialized with the task, so executors don't need the file. Special token
    strings in a text are encoded as those tokens, as in the library, unless ``special_as_text`` is
    set. A plain byte-level BPE takes a fast path in which ``tiktoken`` encodes each distinct word
    once per batch, producing the same ids ten times faster.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    config = json.loads(tokenizer_json)
    ranks = _extract_bpe_ranks(config)
    special_ids = {token["content"]: token["id"] for token in config["added_tokens"]}

    def build_fallback_encoder() -> Encoder:
        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = special_as_text

        def encode(texts: pa.Array) -> Iterator[np.ndarray]:
            for text in texts:
                yield np.array(
                    tokenizer.encode(text.as_py(), add_special_tokens=False).ids, "<u4"
                )

        return encode

    def build_tiktoken_encoder() -> Encoder:
        encoding = tiktoken.Encoding(
            "packing",
            pat_str=BYTE_LEVEL_SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )
        token_sizes = np.zeros(max(ranks.values()) + 1, np.int32)
        token_sizes[list(ranks.values())] = list(map(len, ranks))
        get_fallback_encoder = cache(build_fallback_encoder)

        def encode_concatenated(words: pa.Array) -> pa.ListArray:
            word_list = pa.ListArray.from_arrays(
                [0, len(words)], words.cast(pa.string())
            )
            ids = encoding.encode_to_numpy(pc.binary_join(word_list, "")[0].as_py())
            token_ends = token_sizes[ids].cumsum()
            word_ends = np.cumsum(pc.binary_length(words))
            offsets = np.append(0, np.searchsorted(token_ends, word_ends) + 1)
            return pa.ListArray.from_arrays(offsets.astype(np.int32), ids)

        def encode(texts: pa.Array) -> Iterator[np.ndarray]:
            starts = range(0, len(texts), TEXTS_PER_CHUNK)
            chunks = [
                _split_words(texts[start : start + TEXTS_PER_CHUNK]) for start in starts
            ]
            words = pa.chunked_array([words for words, _ in chunks], pa.large_string())
            if not len(words):
                yield from np.empty((len(texts), 0), np.uint32)
                return
            words = words.dictionary_encode().combine_chunks()
            distinct_words = words.dictionary
            codes = words.indices.to_numpy()

            # A text's first word may lack the leading space that delimits concatenated words.
            can_concat = np.asarray(
                pc.match_substring_regex(distinct_words, r"^ [^\s\v\x85\pZ]")
            )
            is_oversized = (
                pc.binary_length(distinct_words).to_numpy() > MAX_FAST_PATH_WORD_LENGTH
            )
            masks = [
                ~is_oversized & can_concat,
                ~is_oversized & ~can_concat,
                is_oversized,
            ]
            prefixed, unprefixed, oversized = map(distinct_words.filter, masks)
            starts = range(0, len(prefixed), WORDS_PER_CHUNK)
            bulk_ids = [
                encode_concatenated(prefixed[start : start + WORDS_PER_CHUNK])
                for start in starts
            ]
            per_word_ids = [
                encoding.encode_to_numpy(word) for word in unprefixed.to_pylist()
            ]
            per_word_ids += get_fallback_encoder()(oversized) if len(oversized) else []
            encoded = pa.concat_arrays(
                [*bulk_ids, pa.array(per_word_ids, pa.list_(pa.uint32()))]
            )
            code_to_row = np.concatenate(
                [np.flatnonzero(mask) for mask in masks]
            ).argsort()

            for chunk_words, first_word_indices in chunks:
                ids = encoded.take(code_to_row[codes[: len(chunk_words)]])
                codes = codes[len(chunk_words) :]
                text_ends = ids.offsets.to_numpy()[first_word_indices[1:-1]]
                yield from np.split(ids.values.to_numpy(), text_ends)

        if special_as_text or not special_ids:
            return encode
        return _wrap_with_special_tokens(encode, special_ids)

    return build_fallback_encoder if ranks is None else build_tiktoken_encoder


def _encode_in_batches(encode: Encoder, texts: pa.Array) -> Iterator[np.ndarray]:
    """Encode texts in batches of about ``TEXT_BYTES_PER_BATCH`` without splitting any text."""
    batch_ids = np.cumsum(pc.binary_length(texts)) // TEXT_BYTES_PER_BATCH
    starts = np.flatnonzero(np.diff(batch_ids, prepend=-1)).tolist()
    for start, stop in pairwise([*starts, len(texts)]):
        yield from encode(texts[start:stop])


def pack_best_fit_decreasing(lengths: list[int], capacity: int) -> list[list[int]]:
    """Assign each piece, longest first, to the fullest bin that still has room for it."""
    bins, open_bins = [], []
    for piece in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        best_fit = bisect_left(open_bins, (lengths[piece],))
        if best_fit < len(open_bins):
            free_space, bin_id = open_bins.pop(best_fit)
        else:
            free_space, bin_id = capacity, len(bins)
            bins.append([])
        bins[bin_id].append(piece)
        if free_space > lengths[piece]:
            insort(open_bins, (free_space - lengths[piece], bin_id))
    return bins


def _enumerate_swap_candidates(
    pieces: list[int], lengths: list[int]
) -> dict[int, tuple[int, ...]]:
    """Return subsets of zero, one or two pieces that a bin can swap, keyed by total length."""
    by_length = {}
    for piece in pieces:
        by_length.setdefault(lengths[piece], []).append(piece)
    eligible = [
        piece for same_length in by_length.values() for piece in same_length[:2]
    ]
    pairs = {lengths[a] + lengths[b]: (a, b) for a, b in combinations(eligible, 2)}
    return pairs | {lengths[piece]: (piece,) for piece in eligible} | {0: ()}


def improve_by_swaps(
    bins: list[list[int]], lengths: list[int], capacity: int
) -> list[list[int]]:
    """Swap pieces between underfull bins until the sum of squared bin loads stops increasing.

    A donor bin swaps one or two pieces for a shorter, possibly empty, subset of a receiver bin.
    The sum increases if and only if the receiver ends up fuller than the donor was, so tokens move
    from the emptiest bins to the fullest. Empty bins are dropped.
    """
    bins = [list(pieces) for pieces in bins]
    loads = np.array(
        [sum(lengths[piece] for piece in pieces) for pieces in bins], np.int64
    )
    underfull = np.flatnonzero(loads < capacity).tolist()
    candidates = {
        bin_id: _enumerate_swap_candidates(bins[bin_id], lengths)
        for bin_id in underfull
    }

    def apply_swap(
        bin_id: int, removed: tuple[int, ...], added: tuple[int, ...]
    ) -> None:
        bins[bin_id] = [piece for piece in bins[bin_id] if piece not in removed] + list(
            added
        )
        loads[bin_id] = sum(lengths[piece] for piece in bins[bin_id])
        del candidates[bin_id]
        if 0 < loads[bin_id] < capacity:
            candidates[bin_id] = _enumerate_swap_candidates(bins[bin_id], lengths)

    while len(candidates) > 1:
        flat_candidates = [
            (bin_id, size) for bin_id in candidates for size in candidates[bin_id]
        ]
        bin_ids, swap_sizes = np.array(flat_candidates).T
        residual_loads = loads[bin_ids] - swap_sizes
        # The highest load any bin can reach by accepting each swap size. This prunes most donors.
        max_loads = np.zeros(capacity + 1, np.int64)
        min_swap_sizes = np.full(capacity + 1, capacity)
        np.minimum.at(min_swap_sizes, residual_loads, swap_sizes)
        for residual in np.flatnonzero(min_swap_sizes < capacity):
            sizes = np.arange(min_swap_sizes[residual] + 1, capacity - residual + 1)
            max_loads[sizes] = residual + sizes
        donors = np.unique(bin_ids[max_loads[swap_sizes] > loads[bin_ids]])

        changed = np.zeros(len(bins), bool)
        for donor in donors[loads[donors].argsort(kind="stable")].tolist():
            while donor in candidates:
                donor_sizes = np.array(list(candidates[donor]))
                donor_sizes = donor_sizes[max_loads[donor_sizes] > loads[donor]]
                new_loads = donor_sizes[:, None] + residual_loads
                rows, columns = np.nonzero(
                    (new_loads > loads[donor]) & (new_loads <= capacity)
                )
                load_delta = donor_sizes[rows] - swap_sizes[columns]
                receivers = bin_ids[columns]
                gain = load_delta * (new_loads[rows, columns] - loads[donor])
                gain[changed[receivers] | (receivers == donor)] = 0
                if gain.max(initial=0) == 0:
                    break
                best = gain.argmax()
                receiver = int(receivers[best])
                outgoing = candidates[donor][donor_sizes[rows[best]]]
                incoming = candidates[receiver][swap_sizes[columns[best]]]
                apply_swap(donor, outgoing, incoming)
                apply_swap(receiver, incoming, outgoing)
                changed[[donor, receiver]] = True
        if not changed.any():
            break
    return [pieces for pieces in bins if pieces]


def pack_texts(
    documents: DataFrame,
    tokenizer_path: str,
    capacity: int = 1_024,
    end_id: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
    pool_bytes: int = 16 * 2**20,
    special_as_text: bool = False,
) -> DataFrame:
    """Tokenize documents, append ``end_id`` to each, and pack them into sequences of ``capacity``.

    Only documents longer than ``capacity`` are split: the first piece holds the remainder and the
    rest are full. Returns one row per piece: the integer id, ``piece`` (zero-based), ``start``
    (token offset in the document), ``length``, ``ids`` (little-endian unsigned 32-bit),
    ``sequence_id`` and ``offset`` (token offset in the sequence, where pieces are contiguous).
    Each pool holds about ``pool_bytes`` of text. Special token strings in a text are encoded as
    those tokens, or as ordinary text if ``special_as_text`` is set.

    A null or empty text produces only the end token. Null ids are preserved, and duplicate rows
    are each packed. Ties in length are broken by id. Other columns are ignored, and empty input
    produces empty output.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    encoder_factory = make_encoder_factory(tokenizer_path, special_as_text)
    texts = documents.select(
        col(id_col).cast("long").alias("id"), coalesce(text_col, lit("")).alias("text")
    )
    total_bytes = texts.agg(
        F.sum(octet_length("text") + DOCUMENT_OVERHEAD_BYTES)
    ).first()[0]
    n_pools = math.ceil((total_bytes or 1) / pool_bytes)

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        piece_type = pa.struct(
            {
                "id": "int64",
                "repeat": "int64",
                "piece": "int32",
                "start": "int64",
                "ids": "binary",
            }
        )
        encode = encoder_factory()
        end_bytes = end_id.to_bytes(ID_BYTES, "little")
        # The occurrence number salts the partition key, spreading duplicate rows across pools.
        occurrences, pieces = Counter(), []
        for batch in batches:
            encoded = _encode_in_batches(encode, batch["text"])
            for doc_id, tokens in zip(batch["id"].to_pylist(), encoded):
                ids = tokens.astype("<u4").tobytes() + end_bytes
                key = (doc_id, zlib.crc32(ids))
                n_tokens = len(ids) // ID_BYTES
                occurrences[key] += 1
                stops = range(n_tokens % capacity or capacity, n_tokens + 1, capacity)
                for piece, stop in enumerate(stops):
                    start = max(0, stop - capacity)
                    piece_ids = ids[start * ID_BYTES : stop * ID_BYTES]
                    pieces.append((doc_id, occurrences[key], piece, start, piece_ids))
                if len(pieces) >= PIECES_PER_BATCH:
                    yield pa.RecordBatch.from_struct_array(pa.array(pieces, piece_type))
                    pieces = []
        yield pa.RecordBatch.from_struct_array(pa.array(pieces, piece_type))
        # Python workers are reused across tasks, and Arrow would otherwise retain freed memory.
        pa.default_memory_pool().release_unused()

    def pack_pool(pool: pa.Table) -> pa.Table:
        # Sort only the row indices to avoid copying the token ids.
        sort_keys = [(name, "ascending") for name in ("id", "piece", "start", "ids")]
        row_indices = pc.sort_indices(pool, sort_keys).to_pylist()
        lengths = pool["length"].take(row_indices).to_pylist()
        bins = improve_by_swaps(
            pack_best_fit_decreasing(lengths, capacity), lengths, capacity
        )
        sequence_ids = [0] * len(pool)
        offsets = [0] * len(pool)
        for sequence_id, pieces in enumerate(bins, start=pool["pool"][0].as_py() << 32):
            offset = 0
            for piece in pieces:
                sequence_ids[row_indices[piece]], offsets[row_indices[piece]] = (
                    sequence_id,
                    offset,
                )
                offset += lengths[piece]
        packed = pool.drop_columns("pool").append_column(
            "sequence_id", pa.array(sequence_ids)
        )
        packed = packed.append_column("offset", pa.array(offsets))
        return pa.Table.from_batches(packed.to_batches(PIECES_PER_BATCH))

    pool_id = pmod(xxhash64("id", "repeat", "piece", "ids"), lit(n_pools)).cast("int")
    length = (octet_length("ids") / ID_BYTES).cast("long")
    return (
        texts.mapInArrow(
            tokenize_and_split,
            "id long, repeat long, piece int, start long, ids binary",
        )
        .select(
            pool_id.alias("pool"), "id", "piece", "start", length.alias("length"), "ids"
        )
        .repartitionById(n_pools, "pool")
        .groupBy("pool")
        .applyInArrow(
            pack_pool,
            "id long, piece int, start long, length long, ids binary,"
            " sequence_id long, offset long",
        )
        .withColumnRenamed("id", id_col)
    )


def assemble_sequences(pieces: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Concatenate the pieces from ``pack_texts`` into one row per sequence for a data loader.

    ``offsets`` marks the start of each piece, so that cross-document attention can be masked.
    """
    sorted_pieces = array_sort(
        collect_list(struct("offset", col(id_col).alias("id"), "ids"))
    )
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"), F.sum("length").alias("length"))
        .select(
            "sequence_id",
            "length",
            concatenated_ids.alias("ids"),
            col("pieces.offset").alias("offsets"),
            col("pieces.id").alias("doc_ids"),
        )
    )


def pack_documents(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Pack all documents into 1,024-token sequences and return the placement of each piece.

    The tokenizer defaults to ``$TOKENIZER_DIR/byte_bpe_50k.json``. If ``output_dir`` is set, the
    pieces and the assembled sequences are written there.
    """
    tokenizer_path = (
        tokenizer_path or f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    )
    documents = spark.read.parquet(f"{input_dir}/documents.parquet")
    pieces = pack_texts(documents, tokenizer_path, capacity=1_024, end_id=2)
    if output_dir:
        pieces.write.mode("overwrite").parquet(f"{output_dir}/pieces")
        pieces = spark.read.parquet(f"{output_dir}/pieces")
        assemble_sequences(pieces).write.mode("overwrite").parquet(
            f"{output_dir}/sequences"
        )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset"
    )
