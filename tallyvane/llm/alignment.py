"""Align the tokens of two tokenizers for cross-tokenizer distillation.

Tokenizer A is a byte-level ``tokenizers`` file and B is a SentencePiece model. A shared boundary is
a byte offset where both an A token and a B token end, and the tokens between consecutive shared
boundaries form a group. Within a group, every A token is linked to every B token. Counting these
links over a corpus gives the best-matching B token for each A token.

Both libraries report token offsets, but only at character granularity. These spans give the coarse
boundaries. When several tokens share a character, their decoded bytes determine the exact offsets.
"""

import hashlib
import json
import os
import re
import string
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import chain, pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat,
    lit,
    monotonically_increasing_id,
    octet_length,
    shiftleft,
    shiftright,
    struct,
    when,
    zeroifnull,
)
from tokenizers import Tokenizer

from tallyvane.llm.sentence_pieces import PieceModel
from tallyvane.llm.words import (
    TEXT_BYTES_PER_SLICE,
    WordCache,
    build_byte_level_alphabet,
    slice_by_size,
    split_words,
)
from tallyvane.sources.storage import ensure_checkpoint_dir, new_work_dir

# Token ids from both tokenizers, plus the token and byte counts of each group. Each column is a
# binary value of little-endian 32-bit integers, which Spark transfers much faster than an array.
PACKED_DTYPE = np.dtype("<u4")
GROUP_COLUMNS = ["a_ids", "b_ids", "a_sizes", "b_sizes"]
ALIGNMENT_COLUMNS = [*GROUP_COLUMNS, "byte_sizes"]

# Words per tokenizer call, for words whose tokenization does not depend on their neighbours.
WORDS_PER_CALL = 512
# B prepends a space to every input, so words without a leading space are given this prefix.
DUMMY_PREFIX = " a"
TOKENS_PER_CHUNK = 2**18
# A task holds several copies of a batch, in the JVM and in Python. Spark's default is 64 MB.
BATCH_BYTES = 4 * 2**20

# Bits per token id when a link is packed into a single integer.
ID_BITS = 21
# Broadcast the link counts (17 bytes per row) up to this many rows. Larger tables use a join.
MAX_BROADCAST_LINKS = 2_000_000

# For a chunk of words, one (flattened values, value count per word) pair per alignment column.
ChunkColumns = list[tuple[np.ndarray, np.ndarray]]


# Token alignment


def _compute_token_end_offsets(
    spans: np.ndarray, token_lengths: np.ndarray
) -> np.ndarray:
    """Compute each token's end byte offset from its character span (in bytes) and decoded length.

    The end of a span is an exact boundary if the span is non-empty and the next one starts there.
    Other tokens end mid-character, so their offset is the last exact boundary plus the number of
    bytes decoded since.
    """
    starts, ends = spans.T
    is_exact = (ends > starts) & (ends == np.append(starts[1:], ends[-1]))
    last_exact = np.maximum.accumulate(
        np.where(is_exact, np.arange(1, len(ends) + 1), 0)
    )
    decoded_offsets = np.append(0, token_lengths.cumsum())
    return (
        np.append(0, ends)[last_exact]
        + decoded_offsets[1:]
        - decoded_offsets[last_exact]
    )


def _concatenate_chunks(chunks: list[ChunkColumns]) -> ChunkColumns:
    """Concatenate the alignment columns of several word chunks."""
    empty_chunk = [(np.zeros(0, int),) * 2] * len(ALIGNMENT_COLUMNS)
    return [
        tuple(map(np.concatenate, zip(*column))) for column in zip(empty_chunk, *chunks)
    ]


def _to_binary(flat_values: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Pack integers into a binary array whose row ``i`` holds the next ``counts[i]`` values."""
    offsets = np.append(0, counts.cumsum() * PACKED_DTYPE.itemsize).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(flat_values.astype(PACKED_DTYPE, copy=False)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(counts), buffers)


def _from_binary(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Unpack ``_to_binary`` output into a zero-copy view of the integers and per-row counts."""
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int32)[values.offset :][: len(values) + 1]
    flat_values = np.frombuffer(data[offsets[0] : offsets[-1]], PACKED_DTYPE)
    return flat_values, np.diff(offsets) // PACKED_DTYPE.itemsize


class TokenAligner:
    """Loads both tokenizers and aligns their tokens within a single Spark task."""

    def __init__(self, tokenizer_json: str, piece_model: bytes):
        # Disable the post-processor, which may trim whitespace from the offsets.
        config = json.loads(tokenizer_json) | {"post_processor": None}
        pre_tokenizer = config.get("pre_tokenizer") or {}
        if pre_tokenizer.get("type") != "ByteLevel":
            raise ValueError("The first tokenizer must be a byte-level one")
        self.a = Tokenizer.from_str(json.dumps(config))
        self.b = PieceModel(piece_model)
        self.a.no_truncation()
        self.a.no_padding()
        self.a.encode_special_tokens = True
        if max(self.a.get_vocab_size(), len(self.b.surfaces)) > 2**ID_BITS:
            raise ValueError(f"A vocabulary may have at most {2**ID_BITS} tokens")

        byte_decoder = str.maketrans(build_byte_level_alphabet())
        added_tokens = config["added_tokens"]
        a_bytes = np.full(self.a.get_vocab_size(), b"", object)
        for token, token_id in self.a.get_vocab(with_added_tokens=False).items():
            a_bytes[token_id] = token.translate(byte_decoder).encode(
                "latin-1", "replace"
            )
        for token in added_tokens:
            a_bytes[token["id"]] = token["content"].encode()
        self.token_bytes = a_bytes, np.array(self.b.surfaces, object)
        self.token_lengths = [
            np.array(list(map(len, vocab))) for vocab in self.token_bytes
        ]

        # A's pre-tokenizer splits before a space or line break that starts a word, and between a
        # letter and punctuation. Use such a split point only if no B token can span it.
        self.can_cut = np.zeros((256, 256), bool)
        delimiters = ""
        uses_default_split = pre_tokenizer.get("use_regex", True) and not config.get(
            "normalizer"
        )
        if uses_default_split and all(token["special"] for token in added_tokens):
            non_space = np.arange(256) != ord(" ")
            letters = list(string.ascii_letters.encode())
            for char in f" \n{string.punctuation}":
                prev_bytes = non_space if char.isspace() else letters
                self.can_cut[prev_bytes, ord(char)] = self.b.can_cut[
                    prev_bytes, ord(char)
                ].all()
            delimiters = "".join(
                char for char in " \n" if self.can_cut[ord("a"), ord(char)]
            )
        self.joinable = re.compile(
            rf"(?s)[{delimiters}]\S(.*[^ ])?" if delimiters else "(?!)"
        )

    def _align_run(self, words: list[str]) -> ChunkColumns:
        """Align concatenated words. Words that fail either tokenizer's round trip get no values."""
        prefix = "" if words[0].startswith(" ") else DUMMY_PREFIX
        text = "".join([prefix, *words])
        text_bytes = text.encode()
        a_encoding = self.a.encode(text, add_special_tokens=False)
        b_encoding = self.b.processor.encode(
            text_bytes[1:], return_type="offset_mapping"
        )
        ids = np.array(a_encoding.ids, int), np.array(b_encoding["ids"], int)
        if any(
            b"".join(vocab[token_ids].tolist()) != text_bytes
            for vocab, token_ids in zip(self.token_bytes, ids)
        ):
            if len(words) > 1:
                return _concatenate_chunks([self._align_run([word]) for word in words])
            return [(np.zeros(0, int), np.zeros(1, int))] * len(ALIGNMENT_COLUMNS)

        a_spans, b_spans = (
            np.fromiter(chain.from_iterable(offsets), np.int64).reshape(-1, 2)
            for offsets in (a_encoding.offsets, b_encoding["offsets"])
        )
        # A reports character offsets. B reports byte offsets that exclude the space it prepends.
        is_char_start = np.frombuffer(text_bytes + b" ", np.uint8) & 0xC0 != 0x80
        char_starts = np.flatnonzero(is_char_start)
        a_spans = char_starts[a_spans]
        b_spans = b_spans + 1
        b_spans[0, 0] = 0
        a_ends = _compute_token_end_offsets(a_spans, self.token_lengths[0][ids[0]])
        b_ends = _compute_token_end_offsets(b_spans, self.token_lengths[1][ids[1]])

        group_ends = np.intersect1d(a_ends, b_ends, assume_unique=True)
        word_ends = char_starts[np.cumsum([len(prefix), *map(len, words)])]

        def count_per_segment(
            segment_ends: np.ndarray, item_ends: np.ndarray
        ) -> np.ndarray:
            return np.diff(np.searchsorted(item_ends, segment_ends, "right"), prepend=0)

        groups_per_word = count_per_segment(word_ends, group_ends)
        columns = [
            (ids[0], count_per_segment(word_ends, a_ends)),
            (ids[1], count_per_segment(word_ends, b_ends)),
            (count_per_segment(group_ends, a_ends), groups_per_word),
            (count_per_segment(group_ends, b_ends), groups_per_word),
            (np.diff(group_ends, prepend=0), groups_per_word),
        ]
        return [(values[counts[0] :], counts[1:]) for values, counts in columns]

    def align_words(self, words: list[str]) -> pa.StructArray:
        """Return the ``ALIGNMENT_COLUMNS`` for each word, in input order."""
        is_joinable = np.array(
            [self.joinable.fullmatch(word) is not None for word in words], bool
        )
        joinable_idx = np.flatnonzero(is_joinable)
        standalone_idx = np.flatnonzero(~is_joinable)
        chunks = np.split(
            joinable_idx, range(WORDS_PER_CALL, len(joinable_idx), WORDS_PER_CALL)
        )
        chunks = [chunk for chunk in (*chunks, *standalone_idx[:, None]) if len(chunk)]
        columns = _concatenate_chunks(
            [self._align_run([words[i] for i in chunk.tolist()]) for chunk in chunks]
        )
        aligned = [_to_binary(*column) for column in columns]
        input_order = np.concatenate([joinable_idx, standalone_idx]).argsort()
        return pa.StructArray.from_arrays(aligned, ALIGNMENT_COLUMNS).take(input_order)

    def align(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Replace ``text`` with ``ALIGNMENT_COLUMNS``. Text must be empty or start with a space."""
        align_words = WordCache(self.align_words)
        for batch in batches:
            text_sizes = pc.binary_length(batch["text"]).to_numpy()
            for row_slice in slice_by_size(text_sizes, TEXT_BYTES_PER_SLICE):
                words, word_offsets = split_words(
                    batch["text"][row_slice], self.can_cut
                )
                aligned = align_words(words)
                failures = np.append(0, _from_binary(aligned.field(0))[1] == 0)
                is_aligned = np.diff(failures.cumsum()[word_offsets]) == 0
                if not is_aligned.all():
                    aligned = aligned.filter(
                        np.repeat(is_aligned, np.diff(word_offsets))
                    )
                    word_offsets = np.append(
                        0, (np.diff(word_offsets) * is_aligned).cumsum()
                    )

                result = batch[row_slice].drop_columns("text")
                for name in ALIGNMENT_COLUMNS:
                    flat_values, counts_per_word = _from_binary(aligned.field(name))
                    counts_per_text = np.diff(
                        np.append(0, counts_per_word.cumsum())[word_offsets]
                    )
                    result = result.append_column(
                        name, _to_binary(flat_values, counts_per_text)
                    )
                yield result


def align_tokens(
    documents: DataFrame,
    byte_level_path: str,
    piece_model_path: str,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Prepend a space to each text, encode it with both tokenizers and group the aligned tokens.

    Returns one row per input row, with its id, ``a_ids``, ``b_ids``, ``a_sizes``, ``b_sizes`` and
    ``byte_sizes``. The size columns give the number of A tokens, B tokens and bytes in each group,
    in order. All five alignment columns hold little-endian unsigned 32-bit integers. They are empty
    if the text is null, empty or fails either tokenizer's round trip, for example because it
    contains U+2581. Special token strings inside a text are treated as plain text.

    Long texts are not truncated. Null ids and duplicate rows are preserved, other columns are
    ignored, and empty input gives empty output. The tokenizer files are only needed on the driver.
    """
    tokenizer_data = (
        Path(byte_level_path).read_text(encoding="utf-8"),
        Path(piece_model_path).read_bytes(),
    )
    TokenAligner(*tokenizer_data)

    def align_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from TokenAligner(*tokenizer_data).align(batches)
        # The Python worker outlives the task, and Arrow's pool would otherwise retain freed memory.
        pa.default_memory_pool().release_unused()

    text = col(text_col)
    prefixed_text = when(text != "", concat(lit(" "), text)).otherwise("")
    texts_df = documents.select(col(id_col).alias("id"), prefixed_text.alias("text"))
    schema = (
        texts_df.withColumns(dict.fromkeys(ALIGNMENT_COLUMNS, lit(b"")))
        .drop("text")
        .schema
    )
    return texts_df.mapInArrow(align_partition, schema).withColumnRenamed("id", id_col)


# Link counting and scoring


class Groups(NamedTuple):
    """Flattened ``GROUP_COLUMNS`` for a chunk of documents, plus the group count per document."""

    a_ids: np.ndarray
    b_ids: np.ndarray
    a_sizes: np.ndarray
    b_sizes: np.ndarray
    per_document: np.ndarray

    @classmethod
    def in_steps(cls, *columns: pa.Array) -> Iterator["Groups"]:
        _, token_counts = _from_binary(columns[0])
        for row_slice in slice_by_size(token_counts + 1, TOKENS_PER_CHUNK):
            flat_columns, counts = zip(
                *(_from_binary(column[row_slice]) for column in columns)
            )
            yield cls(*(column.astype(np.int64) for column in flat_columns), counts[-1])

    def links(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the document index, packed id pair and frequency of each distinct link per group.

        Ids are deduplicated and counted within each group first, so a long run of one letter
        produces few entries.
        """
        token_stats = []
        for ids, sizes in ((self.a_ids, self.a_sizes), (self.b_ids, self.b_sizes)):
            keys = np.repeat(np.arange(len(sizes)) << ID_BITS, sizes) | ids
            keys, freq = np.unique(keys, return_counts=True)
            token_stats.append((keys >> ID_BITS, keys & (2**ID_BITS - 1), freq))
        (a_group, a_id, a_freq), (b_group, b_id, b_freq) = token_stats

        b_counts = np.bincount(b_group)
        fanout = b_counts[a_group]
        b_stops = b_counts.cumsum()[a_group]
        a_idx = np.repeat(np.arange(len(a_id)), fanout)
        b_idx = np.arange(len(a_idx)) + (b_stops - fanout.cumsum())[a_idx]
        doc_idx = np.repeat(np.arange(len(self.per_document)), self.per_document)[
            a_group[a_idx]
        ]
        return (
            doc_idx,
            a_id[a_idx] << ID_BITS | b_id[b_idx],
            a_freq[a_idx] * b_freq[b_idx],
        )

    def digests(self) -> list[str]:
        """Return the SHA-256 of each document's groups, serialized as ``a1,a2|b1;a3|b2,b3``.

        Documents without groups get an empty string.
        """
        sizes = np.column_stack([self.a_sizes, self.b_sizes]).ravel()
        is_b = np.repeat(np.arange(len(sizes)) % 2 == 1, sizes)
        stops = sizes.cumsum()
        ids = np.zeros(len(is_b), np.int64)
        delimiters = np.full(len(is_b), ord(","), np.uint8)
        ids[~is_b], ids[is_b] = self.a_ids, self.b_ids
        delimiters[stops[::2] - 1], delimiters[stops[1::2] - 1] = ord("|"), ord(";")

        id_strings = pa.array(np.arange(ids.max(initial=0) + 1)).cast(pa.string())
        serialized = pc.utf8_replace_slice(id_strings, ID_BITS, ID_BITS, " ").take(ids)
        _, offsets, data = serialized.buffers()
        offsets, data = (
            np.frombuffer(offsets, np.int32),
            np.frombuffer(data, np.uint8).copy(),
        )
        data[offsets[1 : len(ids) + 1] - 1] = delimiters
        bounds = offsets[
            np.append(0, stops[1::2])[np.append(0, self.per_document.cumsum())]
        ]
        return [
            hashlib.sha256(data[start : stop - 1]).hexdigest() if stop > start else ""
            for start, stop in pairwise(bounds.tolist())
        ]


def count_links(aligned: DataFrame) -> DataFrame:
    """Compute the document frequency of each (``a_id``, ``b_id``) link in ``align_tokens`` output.

    Duplicate rows are counted separately. ``is_best`` flags the highest count for each A id,
    including ties. Counts are pre-aggregated before the shuffle, and each A id has at most one row
    per B id.
    """

    def count_partition_links(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for groups in Groups.in_steps(*batch.columns):
                doc_idx, links, _ = groups.links()
                link_doc_pairs, _ = np.unique(
                    links << ID_BITS | doc_idx, return_counts=True
                )
                unique_links, doc_counts = np.unique(
                    link_doc_pairs >> ID_BITS, return_counts=True
                )
                yield pa.record_batch({"link": unique_links, "documents": doc_counts})

    max_doc_count = F.max("documents").over(Window.partitionBy("a_id"))
    return (
        aligned.select(*GROUP_COLUMNS)
        .mapInArrow(count_partition_links, "link long, documents long")
        .groupBy("link")
        .agg(F.sum("documents").alias("documents"))
        .select(
            shiftright("link", ID_BITS).cast("int").alias("a_id"),
            (col("link") % 2**ID_BITS).cast("int").alias("b_id"),
            "documents",
        )
        .withColumn("is_best", col("documents") == max_doc_count)
    )


def score_links(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """Add ``n_links``, ``n_best`` and ``count_sum`` to the output of ``align_tokens``.

    For each document, these are the number of links, the number flagged ``is_best`` in the stored
    ``counts``, and the sum of all its links' counts. Links missing from ``counts`` have a count of
    0, and rows without tokens get zeros. All rows are preserved, and existing columns with these
    names are overwritten.
    """
    spark = aligned.sparkSession
    score_cols = ["n_links", "n_best", "count_sum"]
    link_key = shiftleft(col("a_id").cast("long"), ID_BITS) + col("b_id")
    counts = counts.select(link_key.alias("link"), "documents", "is_best")

    if counts.count() <= MAX_BROADCAST_LINKS:
        table = counts.toArrow()
        is_best, doc_counts = (
            np.append(table[name], 0) for name in ("is_best", "documents")
        )
        lookup_bc = spark.sparkContext.broadcast(
            (pd.Index(table["link"]), is_best, doc_counts)
        )

        @arrow_udf(", ".join(f"{name} long" for name in score_cols))
        def compute_scores(*columns: pa.Array) -> pa.Array:
            (link_index, is_best, doc_counts), totals = lookup_bc.value, []
            for groups in Groups.in_steps(*columns):
                doc_idx, links, freq = groups.links()
                positions = link_index.get_indexer(links)
                terms = np.stack(
                    [freq, freq * is_best[positions], freq * doc_counts[positions]]
                )
                bounds = np.searchsorted(
                    doc_idx, np.arange(len(groups.per_document) + 1)
                )
                totals.append(
                    np.diff(np.pad(terms.cumsum(axis=1), [(0, 0), (1, 0)])[:, bounds])
                )
            return pa.StructArray.from_arrays(
                list(np.ascontiguousarray(np.hstack(totals))), score_cols
            )

        scores = compute_scores(*GROUP_COLUMNS)
        return aligned.withColumns({name: scores[name] for name in score_cols})

    def explode_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch["key"].to_numpy()
            for groups in Groups.in_steps(*batch.columns[1:]):
                doc_idx, links, freq = groups.links()
                yield pa.record_batch(
                    {"key": keys[doc_idx], "link": links, "uses": freq}
                )
                keys = keys[len(groups.per_document) :]

    ensure_checkpoint_dir(spark)
    row = struct("*").alias("row")
    keyed_df = aligned.drop(*score_cols).select(
        row, monotonically_increasing_id().alias("key")
    )
    keyed_df = keyed_df.checkpoint()
    freq = col("uses")
    totals_df = (
        keyed_df.select("key", *[f"row.{name}" for name in GROUP_COLUMNS])
        .mapInArrow(explode_links, "key long, link long, uses long")
        .join(counts, "link", "left")
        .groupBy("key")
        .agg(
            F.sum(freq).alias("n_links"),
            F.sum(when(col("is_best"), freq)).alias("n_best"),
            F.sum(freq * col("documents")).alias("count_sum"),
        )
    )
    return keyed_df.join(totals_df, "key", "left").select(
        "row.*", *[zeroifnull(name).alias(name) for name in score_cols]
    )


@contextmanager
def _limit_arrow_batch_size(spark: SparkSession) -> Iterator[None]:
    """Limit Arrow batches sent to Python to about ``BATCH_BYTES`` for actions in this context."""
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    previous_value = spark.conf.get(conf_key, None)
    spark.conf.set(conf_key, BATCH_BYTES)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(conf_key)
        else:
            spark.conf.set(conf_key, previous_value)


def align_tokenizers(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    byte_level_path: str | None = None,
    piece_model_path: str | None = None,
) -> DataFrame:
    """Write per-document ``token_groups`` and corpus-wide ``link_counts``, and return summaries.

    A document's ``n_best / n_links`` measures how well a fixed A-to-B token mapping fits it, and
    ``groups_sha256`` lets consumers verify the stored groups. The tokenizers default to
    ``byte_bpe_50k.json`` and ``piece_bpe_32k.model`` under ``TOKENIZER_DIR``. The result is also
    written, as ``document_summaries``, so that every pass runs with the reduced Arrow batch size.
    """
    output_dir = output_dir or new_work_dir(spark)
    byte_level_path = (
        byte_level_path or f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    )
    piece_model_path = (
        piece_model_path or f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"
    )
    documents = spark.read.parquet(f"{input_dir}/documents.parquet")

    aligned = align_tokens(documents, byte_level_path, piece_model_path)
    aligned = aligned.select("doc_id", *GROUP_COLUMNS)
    # Small row groups limit the memory that readers and writers need for uncompressed data.
    write_options = {
        "compression": "zstd",
        "parquet.compression.codec.zstd.level": 1,
        "parquet.block.size": 4 * 2**20,
    }
    with _limit_arrow_batch_size(spark):
        aligned.write.mode("overwrite").options(**write_options).parquet(
            f"{output_dir}/token_groups"
        )
        aligned = spark.read.parquet(f"{output_dir}/token_groups")
        count_links(aligned).write.mode("overwrite").parquet(
            f"{output_dir}/link_counts"
        )

    @arrow_udf("string")
    def hash_groups(*columns: pa.Array) -> pa.Array:
        chunk_digests = (groups.digests() for groups in Groups.in_steps(*columns))
        return pa.array(chain.from_iterable(chunk_digests), pa.string())

    with _limit_arrow_batch_size(spark):
        summaries_df = score_links(
            aligned, spark.read.parquet(f"{output_dir}/link_counts")
        ).select(
            "doc_id",
            *[
                (octet_length(column) / PACKED_DTYPE.itemsize).cast("long").alias(name)
                for column, name in (
                    ("a_ids", "n_a"),
                    ("b_ids", "n_b"),
                    ("a_sizes", "n_groups"),
                )
            ],
            "n_links",
            "n_best",
            "count_sum",
            hash_groups(*GROUP_COLUMNS).alias("groups_sha256"),
        )
        summaries_df.write.mode("overwrite").parquet(f"{output_dir}/document_summaries")
    return spark.read.parquet(f"{output_dir}/document_summaries")
