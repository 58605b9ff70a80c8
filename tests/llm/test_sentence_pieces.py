import hashlib
import os
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tallyvane.llm import sentence_pieces as jobs
from tallyvane.llm import words
from tests.llm.support import generate_text, with_clashing_columns
from tests.support import SMALL_DIR

MODEL_PATH = f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"
REFERENCE_PROCESSOR = SentencePieceProcessor(model_file=MODEL_PATH)
MODEL = jobs.PieceModel(Path(MODEL_PATH).read_bytes())
EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x00▁ aaé中1.-=*🧪",
    "  ",
    " " * 15,
    "the",
    "ing",
    "</s>",
    "<0x41>",
]
hypothesis_settings = settings(
    max_examples=600, deadline=None, derandomize=True, database=None
)


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("remembered_bytes", [0, words.REMEMBERED_BYTES])
def test_encoder_matches_sentencepiece(remembered_bytes, monkeypatch):
    monkeypatch.setattr(words, "REMEMBERED_BYTES", remembered_bytes)
    monkeypatch.setattr(jobs, "TEXT_BYTES_PER_SLICE", 40)
    encoder = jobs.PrefixTableEncoder(MODEL)
    fragments = st.sampled_from(EDGE_CASE_FRAGMENTS) | st.sampled_from(list(MODEL.ids))

    @hypothesis_settings
    @given(st.lists(st.text() | st.lists(fragments, max_size=30).map("".join)))
    def check(texts):
        batch = pa.array(["a text before the slice ", *texts])[1:]
        assert encoder.encode(batch).to_pylist() == [
            REFERENCE_PROCESSOR.encode(text) for text in texts
        ]

    check()


def test_encoder_handles_full_vocabulary_and_tied_merges():
    texts = [*MODEL.ids, *(f"x{char * n}y" for char in " -=*a" for n in range(70))]
    actual = jobs.PrefixTableEncoder(MODEL).encode(pa.array(texts)).to_pylist()
    assert actual == REFERENCE_PROCESSOR.encode(texts, num_threads=1)


def test_decoder_matches_sentencepiece_for_arbitrary_ids():
    decoder = jobs.PieceDecoder(MODEL)
    edge_case_ids = [0, 1, 2, MODEL.ids[" "], MODEL.ids["  "]]
    edge_case_ids += map(MODEL.byte_ids.get, " é🧪▁".encode())

    @hypothesis_settings
    @given(
        st.lists(
            st.sampled_from(edge_case_ids)
            | st.integers(3, 258)
            | st.integers(0, 31_999)
        )
    )
    def check(ids):
        assert decoder.decode(np.array(ids, np.int32)) == REFERENCE_PROCESSOR.decode(
            ids
        )

    check()


def test_job_digests_match_sentencepiece(spark, tmp_path):
    documents = pd.read_parquet(f"{SMALL_DIR}/documents.parquet")
    encoded = REFERENCE_PROCESSOR.encode(
        documents.text.tolist(), add_eos=True, num_threads=1
    )
    expected = [
        (
            doc_id,
            len(ids),
            sha256(" ".join(map(str, ids))),
            sha256(REFERENCE_PROCESSOR.decode(ids)),
        )
        for doc_id, ids in zip(documents.doc_id, encoded)
    ]
    for output_dir in (None, str(tmp_path)):
        actual = jobs.encode_sentence_pieces(spark, SMALL_DIR, output_dir).collect()
        assert sorted(actual) == sorted(expected)


def test_edge_case_and_long_texts_round_trip(spark):
    texts = [
        None,
        "",
        " ",
        "<s> 🧪\n",
        generate_text("east", 60_000, 0),
        "a" * 300_000 + " " * 9_999,
    ] * 2
    df = spark.createDataFrame(
        [(None, text) for text in texts], "doc_id long, text string"
    )
    df = with_clashing_columns(df).withColumn("decoded", df.doc_id)
    result = jobs.decode_ids(
        jobs.encode_texts(df, MODEL_PATH, add_start=True), MODEL_PATH
    )
    assert result.columns == df.columns
    assert [(row.ids, row.decoded) for row in result.collect()] == [
        (REFERENCE_PROCESSOR.encode(text or "", add_bos=True, add_eos=True), text or "")
        for text in texts
    ]
    assert jobs.decode_ids(
        jobs.encode_texts(df.limit(0), MODEL_PATH), MODEL_PATH
    ).isEmpty()


def test_invalid_ids_decode_as_unknown_tokens(spark):
    ids_df = spark.createDataFrame(
        [(None,), ([],), ([None, -5, 10**9],)], "ids array<long>"
    )
    actual = [row.decoded for row in jobs.decode_ids(ids_df, MODEL_PATH).collect()]
    assert actual == [None, "", REFERENCE_PROCESSOR.decode([0, 0, 0])]


def test_rejects_model_with_log_probability_scores():
    encoder = jobs.PrefixTableEncoder(MODEL)
    encoder.scores["the"] = -3.7
    with pytest.raises(ValueError, match="BPE"):
        encoder.check_model()
