import hashlib
import os
from collections import Counter
from itertools import accumulate, pairwise, product
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tallyvane.llm import alignment as jobs
from tallyvane.llm.words import build_byte_level_alphabet, split_words
from tests.llm.support import generate_text, with_clashing_columns
from tests.support import TINY_DIR, write_tables

TOKENIZER_A_PATH = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
TOKENIZER_B_PATH = f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"
A = Tokenizer.from_file(TOKENIZER_A_PATH)
B = SentencePieceProcessor(model_file=TOKENIZER_B_PATH)
A.encode_special_tokens = True
ALPHABET = build_byte_level_alphabet()


def reference_groups(text: str | None) -> list[tuple[list[int], list[int], int]]:
    """Tokenize the full text and align by decoded bytes into (A IDs, B IDs, byte length) groups."""
    text = text or ""
    a_ids = A.encode(f" {text}", add_special_tokens=False).ids
    b_ids = B.encode(text)
    a_bytes = [bytes(map(ALPHABET.get, A.id_to_token(i))) for i in a_ids]
    b_bytes = [
        bytes.fromhex(piece[3:5]) if B.is_byte(i) else piece.replace("▁", " ").encode()
        for i, piece in zip(b_ids, map(B.id_to_piece, b_ids))
    ]
    if not b"".join(a_bytes) == b"".join(b_bytes) == f" {text}".encode():
        return []
    a_index, b_index = (
        {end: n for n, end in enumerate(accumulate(map(len, token_bytes), initial=0))}
        for token_bytes in (a_bytes, b_bytes)
    )
    return [
        (
            a_ids[a_index[start] : a_index[end]],
            b_ids[b_index[start] : b_index[end]],
            end - start,
        )
        for start, end in pairwise(sorted(a_index.keys() & b_index.keys()))
    ]


def reference_columns(text: str | None) -> dict:
    groups = reference_groups(text)
    columns = {
        "a_ids": [i for a, _, _ in groups for i in a],
        "b_ids": [i for _, b, _ in groups for i in b],
        "a_sizes": [len(a) for a, _, _ in groups],
        "b_sizes": [len(b) for _, b, _ in groups],
        "byte_sizes": [size for _, _, size in groups],
    }
    return {name: np.array(values, "<u4").tobytes() for name, values in columns.items()}


def reference_summary(documents: list[tuple]) -> list[tuple]:
    doc_groups = [reference_groups(text) for _, text in documents]
    doc_links = [
        Counter(link for a, b, _ in groups for link in product(a, b))
        for groups in doc_groups
    ]
    counts = Counter(link for links in doc_links for link in links)
    max_counts = Counter()
    rows = []
    for (a_id, _), count in counts.items():
        max_counts[a_id] = max(max_counts[a_id], count)
    for (doc_id, _), groups, links in zip(documents, doc_groups, doc_links):
        serialized = ";".join(
            "|".join(",".join(map(str, ids)) for ids in g[:2]) for g in groups
        )
        sizes = [sum(len(group[side]) for group in groups) for side in (0, 1)]
        n_best = sum(
            freq for link, freq in links.items() if counts[link] == max_counts[link[0]]
        )
        count_sum = sum(freq * counts[link] for link, freq in links.items())
        digest = serialized and hashlib.sha256(serialized.encode()).hexdigest()
        rows.append(
            (doc_id, *sizes, len(groups), links.total(), n_best, count_sum, digest)
        )
    return rows


def test_span_alignment_matches_decoded_byte_reference(monkeypatch):
    monkeypatch.setattr(jobs, "TEXT_BYTES_PER_SLICE", 60)
    monkeypatch.setattr(jobs, "WORDS_PER_CALL", 3)
    aligner = jobs.TokenAligner(
        Path(TOKENIZER_A_PATH).read_text(encoding="utf-8"),
        Path(TOKENIZER_B_PATH).read_bytes(),
    )
    words, _ = split_words(pa.array([" one, two.\n\nThree  four "]), aligner.can_cut)
    assert words.to_pylist() == [" one", ",", " two", ".\n", "\nThree  four "]
    edge_cases = [
        *"   ,-\n\n\t\r\x00\x1c\x85 　aé中한1.'“🧪",
        "'s",
        "word",
        "<|endoftext|>",
        "</s>",
    ]
    fragments = st.sampled_from(edge_cases * 5 + ["▁"])

    @settings(max_examples=500, deadline=None, derandomize=True, database=None)
    @given(st.lists(st.text() | st.lists(fragments, max_size=30).map("".join)))
    def check_alignment(texts):
        prefixed_texts = ["before the slice", *(text and f" {text}" for text in texts)]
        batch = pa.record_batch(
            {"id": range(len(prefixed_texts)), "text": prefixed_texts}
        )[1:]
        actual = [
            row for rows in aligner.align([batch, batch]) for row in rows.to_pylist()
        ]
        assert (
            actual
            == [{"id": i} | reference_columns(text) for i, text in enumerate(texts, 1)]
            * 2
        )

    check_alignment()


@pytest.mark.parametrize("max_broadcast", [jobs.MAX_BROADCAST_LINKS, 0])
def test_align_tokenizers_matches_reference(
    spark, tmp_path, max_broadcast, monkeypatch
):
    monkeypatch.setattr(jobs, "MAX_BROADCAST_LINKS", max_broadcast)
    sample_texts = pd.read_parquet(f"{TINY_DIR}/documents.parquet").text.tolist()
    edge_cases = [
        None,
        "",
        " ",
        "a▁b",
        "🧪" * 300,
        "=" * 3_001,
        generate_text("east", 50_000, 0),
    ]
    documents = [
        *enumerate(sample_texts + edge_cases + edge_cases[:6]),
        (0, sample_texts[0]),
    ]
    table = pa.table(dict(zip(["doc_id", "text"], zip(*documents))))
    actual = jobs.align_tokenizers(
        spark, write_tables(tmp_path, documents=table)
    ).collect()
    assert sorted(actual) == sorted(reference_summary(documents))

    for row_slice in (slice(0), slice(len(sample_texts), len(sample_texts) + 2)):
        no_tokens_dir = write_tables(tmp_path, documents=table[row_slice])
        actual = jobs.align_tokenizers(spark, no_tokens_dir).collect()
        assert sorted(actual) == reference_summary(documents[row_slice])


@pytest.mark.parametrize("max_broadcast", [jobs.MAX_BROADCAST_LINKS, -1])
def test_scoring_handles_ties_missing_links_and_clashing_columns(
    spark, max_broadcast, monkeypatch
):
    monkeypatch.setattr(jobs, "MAX_BROADCAST_LINKS", max_broadcast)
    texts = ["2013", "the end", None]
    df = spark.createDataFrame(zip([0, 1, None], texts), "doc_id long, text string")
    df = with_clashing_columns(df).withColumn("a_ids", df.text)
    aligned = with_clashing_columns(
        jobs.align_tokens(df, TOKENIZER_A_PATH, TOKENIZER_B_PATH)
    )
    aligned = aligned.withColumn("n_best", aligned.key)
    counts = jobs.count_links(aligned.where(aligned.doc_id == 0))
    # Tokenizer A encodes the space and four digits as one token; B emits one per character.
    assert [(row.documents, row.is_best) for row in counts.collect()] == [(1, True)] * 5

    actual = {row.doc_id: row for row in jobs.score_links(aligned, counts).collect()}
    scores = {i: (row.n_links, row.n_best, row.count_sum) for i, row in actual.items()}
    assert scores == {0: (5, 5, 5), 1: (2, 0, 0), None: (0, 0, 0)}
    assert (
        np.frombuffer(actual[1].byte_sizes, "<u4").tolist() == [4, 4]
        and actual[1].key == "extra"
    )


def test_rejects_non_byte_level_tokenizer(spark):
    df = spark.createDataFrame([], "doc_id long, text string")
    with pytest.raises(ValueError, match="byte-level"):
        jobs.align_tokens(
            df, f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json", TOKENIZER_B_PATH
        )


def test_arrow_batch_limit_is_applied_and_restored(spark, tmp_path, monkeypatch):
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    limits = []
    score_links = jobs.score_links
    original_limit = spark.conf.get(conf_key)

    def score_links_spy(*tables):
        limits.append(spark.conf.get(conf_key))
        return score_links(*tables)

    monkeypatch.setattr(jobs, "score_links", score_links_spy)
    documents = pa.table({"doc_id": [1], "text": ["one two"]})
    summaries = jobs.align_tokenizers(
        spark, write_tables(tmp_path, documents=documents)
    )
    assert (
        limits == [str(jobs.BATCH_BYTES)] and spark.conf.get(conf_key) == original_limit
    )
    assert all("document_summaries" in file for file in summaries.inputFiles())
