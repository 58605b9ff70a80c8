from collections import Counter

import pandas as pd
import pytest

import corpus_pipeline
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    SYLLABLES,
    generate_text,
    with_clashing_columns,
)

STAGE_NAMES = [name for name, _ in corpus_pipeline.STAGES]


def test_pipeline_applies_all_stages_and_resumes_after_interruption(
    spark, tmp_path, monkeypatch
):
    languages = list(SYLLABLES) * 30
    rows = [
        (i, generate_text(lang, 80, i), lang, "abbccc"[i % 6])
        for i, lang in enumerate(languages)
    ]
    # The email address is synthetic.
    pii_text = generate_text("north", 60, 100) + " ola@example.com"
    rows += [
        rows[0],
        (100, rows[3][1].upper(), None, "b"),
        (101, None, "north", "b"),
        (102, "", None, None),
        (103, "12 345", "south", "c"),
        (104, pii_text, "north", "a"),
        (None, generate_text("south", 3_000, 101), None, None),
    ]
    documents = spark.createDataFrame(
        [(*row, len(row[1] or "")) for row in rows], DOCUMENT_SCHEMA
    )
    with_clashing_columns(documents).write.parquet(f"{tmp_path}/documents.parquet")

    def interrupt(*_):
        raise InterruptedError

    stages = corpus_pipeline.STAGES
    failing_stages = [(name, interrupt) for name in STAGE_NAMES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages[:3] + failing_stages[3:])
    with pytest.raises(InterruptedError):
        corpus_pipeline.run(spark, str(tmp_path), str(tmp_path))
    monkeypatch.setattr(corpus_pipeline, "STAGES", failing_stages[:3] + stages[3:])
    pieces = (
        corpus_pipeline.run(spark, str(tmp_path), str(tmp_path)).toPandas().fillna(-1)
    )

    tables = [
        pd.read_parquet(tmp_path / name).fillna({"doc_id": -1})
        for name in STAGE_NAMES[:4]
    ]
    language_filtered, deduplicated, redacted, mixed = tables
    assert all(list(table) == corpus_pipeline.DOCUMENT_COLUMNS for table in tables)
    assert sorted(language_filtered.doc_id) == [-1, 0, *range(90), 100, 104]
    assert (
        sorted(deduplicated.doc_id) == sorted(redacted.doc_id) == [-1, *range(90), 104]
    )
    (redacted_row,) = redacted[~redacted.text.isin(deduplicated.text)].itertuples()
    assert redacted_row.text == pii_text.replace("ola@example.com", "[EMAIL]")
    assert redacted_row.n_chars == len(redacted_row.text)

    n_words = mixed.text.str.split().str.len().groupby(mixed.source).sum()
    assert (
        n_words["b"] / n_words["c"] == pytest.approx(2, rel=0.1)
        and n_words["a"] > 2 * n_words["b"]
    )
    assert (
        mixed.text.isin(redacted.text).all() and mixed.doc_id.value_counts().max() == 3
    )
    assert Counter(pieces.doc_id[pieces.piece == 0]) == Counter(mixed.doc_id)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES, ids=STAGE_NAMES)
def test_stage_handles_empty_input_and_all_null_rows(spark, tmp_path, name, stage):
    expected_counts = dict(zip(STAGE_NAMES, [0, 1, 2, 0, 2]))
    for rows, expected in (([], 0), ([(None,) * 5] * 2, expected_counts[name])):
        documents = spark.createDataFrame(rows, DOCUMENT_SCHEMA)
        result = stage(spark, with_clashing_columns(documents), str(tmp_path))
        assert len(result.collect()) == expected
        assert name == STAGE_NAMES[-1] or result.dtypes == documents.dtypes
