import os
import zlib
from collections import Counter
from itertools import combinations, permutations, product

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyvane.llm import packing
from tests.llm.support import generate_text, with_clashing_columns
from tests.support import TINY_DIR

BYTE_BPE_PATH = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
WORD_BPE_PATH = f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
TEXT_SCHEMA = "doc_id long, text string"


def reference_encoder(path: str, special_as_text: bool = False):
    tokenizer = Tokenizer.from_file(path)
    if special_as_text:
        tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def unpack_token_ids(data: bytes) -> list[int]:
    return np.frombuffer(data, "<u4").tolist()


def assert_contiguous(pieces: pd.DataFrame, capacity: int) -> None:
    ordered = pieces.sort_values("offset")
    ends = ordered.groupby("sequence_id").length.cumsum()
    assert (ends - ordered.length).equals(ordered.offset) and ends.max() <= capacity


@pytest.mark.parametrize("path", [BYTE_BPE_PATH, WORD_BPE_PATH], ids=os.path.basename)
@pytest.mark.parametrize("special_as_text", [False, True])
def test_encoder_matches_tokenizers_library(path, special_as_text):
    encode = packing.make_encoder_factory(path, special_as_text)()
    reference_encode = reference_encoder(path, special_as_text)
    edge_cases = [
        *" \n\t\x1c\x85\u00a0\u3000aé中1.'😀",
        "  ",
        "'s",
        "'ll",
        "<|endoftext|>",
    ]

    @settings(max_examples=400, deadline=None, derandomize=True, database=None)
    @given(st.lists(st.text() | st.lists(st.sampled_from(edge_cases)).map("".join)))
    def check(texts):
        batch = pa.array(["a text before the slice ", *texts])[1:]
        assert [ids.tolist() for ids in encode(batch)] == [
            *map(reference_encode, texts)
        ]

    check()
    blank_lines = "one word " + "\n" * 1_100_000 + "and more"
    assert next(encode(pa.array([blank_lines]))).tolist() == reference_encode(
        blank_lines
    )


def test_encode_in_batches_limits_batch_size_without_splitting_texts(monkeypatch):
    monkeypatch.setattr(packing, "TEXT_BYTES_PER_BATCH", 100)
    encode = packing.make_encoder_factory(BYTE_BPE_PATH)()
    batch_sizes = []

    def encode_spy(texts):
        batch_sizes.append(sum(len(text.encode()) for text in texts.to_pylist()[1:]))
        return encode(texts)

    texts = [
        "",
        *(
            generate_text("east", n_words, n_words)
            for n_words in (3, 500, 2, 4, 5, 6, 7)
        ),
        "",
    ]
    actual = [
        ids.tolist() for ids in packing._encode_in_batches(encode_spy, pa.array(texts))
    ]
    assert actual == [*map(reference_encoder(BYTE_BPE_PATH), texts)]
    assert len(batch_sizes) > 2 and max(batch_sizes) < 100
    assert not list(packing._encode_in_batches(encode, pa.array([], pa.string())))


def test_swaps_reduce_bin_count_after_best_fit():
    lengths = [4, 4, 3, 3, 3, 3]
    bins = packing.pack_best_fit_decreasing(lengths, 10)
    assert len(bins) == 3 and len(packing.improve_by_swaps(bins, lengths, 10)) == 2


@settings(max_examples=150, deadline=None, derandomize=True, database=None)
@given(st.lists(st.integers(1, 30), max_size=25), st.booleans())
def test_swaps_reach_local_optimum_of_squared_fill(lengths, use_singleton_bins):
    singleton_bins = [[piece] for piece in range(len(lengths))]
    initial_bins = (
        singleton_bins
        if use_singleton_bins
        else packing.pack_best_fit_decreasing(lengths, 30)
    )
    bins = packing.improve_by_swaps(initial_bins, lengths, 30)
    assert sorted(sum(bins, [])) == list(range(len(lengths))) and len(bins) <= len(
        initial_bins
    )

    contents = [[lengths[piece] for piece in pieces] for pieces in bins]
    assert all(sum(content) <= 30 for content in contents)
    for source, target in permutations([c for c in contents if sum(c) < 30], 2):
        subset_sums = [
            {sum(c) for n in range(3) for c in combinations(b, n)}
            for b in (source, target)
        ]
        for outgoing, incoming in product(*subset_sums):
            delta = outgoing - incoming
            assert delta <= 0 or not sum(source) < sum(target) + delta <= 30


def test_written_sequences_preserve_documents_and_are_nearly_full(spark, tmp_path):
    pieces = packing.pack_documents(spark, TINY_DIR, str(tmp_path)).toPandas()
    sequences = pd.read_parquet(tmp_path / "sequences").set_index("sequence_id")
    assert_contiguous(pieces, 1_024)
    assert len(sequences) <= 1.02 * pieces.length.sum() / 1_024
    assert (pieces.length[pieces.piece > 0] == 1_024).all()

    restored = {}
    encode = reference_encoder(BYTE_BPE_PATH)
    for piece in pieces.sort_values("piece").itertuples():
        token_bytes = sequences.ids[piece.sequence_id][4 * piece.offset :][
            : 4 * piece.length
        ]
        ids = restored.setdefault(piece.doc_id, [])
        assert (zlib.crc32(token_bytes), len(ids)) == (piece.ids_crc32, piece.start)
        ids += unpack_token_ids(token_bytes)
    documents = pd.read_parquet(f"{TINY_DIR}/documents.parquet")
    assert restored == {
        row.doc_id: [*encode(row.text), 2] for row in documents.itertuples()
    }


def test_packs_edge_case_rows_across_multiple_pools(spark, like_a_cluster):
    rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (3, " a" * 15),
        (4, " a" * 16),
        (5, " a" * 31),
    ]
    rows += [(6, generate_text("east", 2_000, 0))] + [(7, "the same row")] * 200
    documents = with_clashing_columns(spark.createDataFrame(rows, TEXT_SCHEMA))
    pieces = packing.pack_texts(
        documents, BYTE_BPE_PATH, capacity=16, pool_bytes=20_000
    ).toPandas()

    assert_contiguous(pieces, 16)
    lengths = pieces.sort_values("piece").groupby("doc_id").length.apply(list)
    assert lengths.loc[1:5].tolist() == [[1], [1], [16], [1, 16], [16, 16]]
    encode = reference_encoder(BYTE_BPE_PATH)
    expected = Counter(token for _, text in rows for token in [*encode(text), 2])
    assert (
        Counter(unpack_token_ids(b"".join(pieces.ids))) == expected
        and pieces.doc_id.isna().sum() == 1
    )
    assert (pieces.sequence_id[pieces.doc_id == 7] // 2**32).nunique() > 3
    assert packing.pack_texts(
        spark.createDataFrame([], TEXT_SCHEMA), BYTE_BPE_PATH
    ).isEmpty()
