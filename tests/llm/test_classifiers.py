import random
import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.functions import explode, lit, sequence, xxhash64

from tallyvane.llm import classifiers as jobs
from tests.llm.support import SYLLABLES, generate_text, with_clashing_columns
from tests.support import SMALL_DIR, roc_auc, write_tables

LABELLED_SCHEMA = "doc_id long, text string, lang string"
LABEL_SCHEMA = "doc_id long, quality int"


def is_held_out(ids: pd.Series) -> pd.Series:
    return ids.map(lambda doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 0)


@pytest.fixture(scope="module")
def language_model(spark):
    rows = [
        (i, generate_text(language, 40, i), language)
        for i in range(60)
        for language in SYLLABLES
    ]
    rows += [
        (1, None, "north"),
        (2, "1234", "digits"),
        (None, "unlabelled words", None),
    ]
    return jobs.fit_language_model(
        spark.createDataFrame(rows + rows[:1] * 90, LABELLED_SCHEMA)
    )


def test_identifies_held_out_languages_without_label_leakage(spark, tmp_path):
    documents = pd.read_parquet(f"{SMALL_DIR}/documents.parquet")
    held_out = is_held_out(documents.doc_id)
    # Corrupt the held-out labels to detect leakage: a model trained on them would predict them.
    mislabelled = documents.assign(lang=documents.lang.mask(held_out, "leak"))
    data_dir = write_tables(tmp_path, documents=pa.table(mislabelled))

    result = documents.merge(jobs.identify_languages(spark, data_dir).toPandas())
    assert len(result) == len(documents) and result.held_out.equals(held_out)
    assert (result.lang_pred == result.lang)[held_out].mean() >= 0.98
    assert result.score.between(0, 1).all() and result.rejected.mean() <= 0.01


def test_rejects_texts_without_letters_and_unknown_scripts(spark, language_model):
    mixed_language = (
        generate_text("north", 5_000, 1) + " " + generate_text("south", 40_000, 2)
    )
    unknown_script = "完全不同的文字系统写成的句子"
    texts = [
        None,
        "",
        "12 + 3 = 15 €",
        unknown_script,
        generate_text("east", 9, 99),
        mixed_language,
    ]
    df = spark.createDataFrame(enumerate(texts * 2), "doc_id long, text string")
    result = jobs.predict_languages(with_clashing_columns(df), language_model).collect()

    assert language_model.languages == ["east", "north", "south"]
    assert [(row.lang_pred, row.score) for row in result[:3]] == [("und", 0)] * 3
    assert [row.rejected for row in result] == [
        True,
        True,
        True,
        True,
        False,
        False,
    ] * 2
    assert [row.lang_pred for row in result[4:6]] == ["east", "south"]


def test_scores_are_calibrated_on_single_words(spark):
    documents = spark.read.parquet(f"{SMALL_DIR}/documents.parquet")
    model = jobs.fit_language_model(documents.where(documents.doc_id % 2 == 0))
    held_out = (
        documents.where(documents.doc_id % 2 == 1).toPandas().groupby("lang").head(40)
    )
    words = (
        held_out.assign(text=held_out.text.str.split().str[20:50])
        .explode("text")
        .dropna()
    )
    result = jobs.predict_languages(spark.createDataFrame(words), model).toPandas()

    is_correct = result.lang_pred == result.lang
    assert result.score.mean() == pytest.approx(is_correct.mean(), abs=0.05)
    assert (
        is_correct[result.rejected].mean()
        < 0.7
        < 0.9
        < is_correct[~result.rejected].mean()
    )


def test_chunked_hashing_preserves_all_subwords(monkeypatch):
    text = generate_text("south", 300, 0)
    expected = np.sort(np.concatenate([*jobs._hash_subwords(text)]))
    monkeypatch.setattr(jobs, "CHARACTERS_PER_STEP", 7)
    assert np.array_equal(
        np.sort(np.concatenate([*jobs._hash_subwords(text)])), expected
    )


def test_sample_respects_row_and_text_size_limits(spark):
    rows = [
        (i % 2, generate_text("north", 10 if i % 2 else 200, i)) for i in range(400)
    ]
    labelled = spark.createDataFrame(rows, "label int, text string")
    sample = jobs._collect_training_sample(labelled, 30, 10_000, 0).to_pandas()
    texts = sample.groupby("label").text
    assert texts.size().between(5, 30).all() and (texts.sum().str.len() <= 10_000).all()


def test_sample_selects_lowest_hashes_per_label_ignoring_duplicates(spark):
    rows = [(0, f"text {i}") for i in range(900)] + [
        (1, "too long " * n) for n in (500, 400)
    ]
    distinct = spark.createDataFrame(rows, "label int, text string")
    sorted_by_hash = distinct.where("label = 0").orderBy(xxhash64(lit(3), "text"))
    expected = {row.text for row in sorted_by_hash.take(7)} | {"too long " * 400}
    duplicated = distinct.withColumn("copy", explode(sequence(lit(1), lit(50)))).drop(
        "copy"
    )
    for labelled in (distinct, duplicated):
        assert (
            set(
                jobs._collect_training_sample(labelled, 7, 1_000, 3)["text"].to_pylist()
            )
            == expected
        )


def test_language_model_learns_300_languages(spark):
    def generate_document(language: int, seed: int) -> str:
        language_rng = random.Random(language)
        text_rng = random.Random(f"{language} {seed}")
        syllables = [
            "".join(language_rng.choices("abcdefghijklmnopqrstuvwxyz", k=3))
            for _ in range(12)
        ]
        return " ".join("".join(text_rng.choices(syllables, k=2)) for _ in range(30))

    rows = [
        (i, generate_document(lang, i), f"l{lang}")
        for lang in range(300)
        for i in range(22)
    ]
    documents = spark.createDataFrame(rows, LABELLED_SCHEMA)
    model = jobs.fit_language_model(documents.where("doc_id < 20"))
    result = jobs.predict_languages(documents.where("doc_id >= 20"), model).toPandas()
    assert len(model.languages) == 300
    assert (
        result.lang_pred == result.lang
    ).mean() >= 0.99 and result.rejected.mean() <= 0.01
    with pytest.raises(ValueError, match="300 languages"):
        jobs.fit_language_model(documents, max_rows=299)


def make_duplicate_documents(spark, texts: list[str], n_copies: int, first_id: int):
    ids = spark.range(first_id, first_id + n_copies * len(texts))
    return ids.select(
        ids.id.alias("doc_id"), lit(texts)[ids.id % len(texts)].alias("text")
    )


def test_learns_language_from_heavily_duplicated_texts(spark):
    rows = [
        (i, generate_text(language, 40, i), language)
        for i in range(60)
        for language in SYLLABLES
    ]
    other_docs = spark.createDataFrame(
        [row for row in rows if row[2] != "east"], LABELLED_SCHEMA
    )
    duplicates = make_duplicate_documents(
        spark, [generate_text("east", 40, i) for i in range(10)], 50_000, 100
    )
    model = jobs.fit_language_model(
        other_docs.union(duplicates.withColumn("lang", lit("east")))
    )
    result = jobs.predict_languages(duplicates.limit(10), model).select(
        "lang_pred", "rejected"
    )
    assert result.collect() == [("east", False)] * 10


def test_learns_quality_class_from_heavily_duplicated_texts(spark):
    # The duplicated texts are deliberately corrupted with exclamation marks.
    bad = [generate_text("north", 60, i).replace(" ", "!! ") for i in range(5)]
    good = [generate_text("north", 60, 10 + i) for i in range(300)]
    documents = make_duplicate_documents(spark, good, 1, 0).union(
        make_duplicate_documents(spark, bad, 40_000, 300)
    )
    labels = documents.select(
        "doc_id", (documents.doc_id < 300).cast("int").alias("quality")
    )
    model = jobs.fit_quality_model(documents, labels, max_labels=1_000)
    result = jobs.predict_quality(documents.where("doc_id < 305"), model).orderBy(
        "doc_id"
    )
    assert [row.predicted for row in result.collect()] == [1] * 300 + [0] * 5


def test_scores_match_reference_softmax_and_ties_pick_first_language(
    spark, language_model
):
    def hash_subword(subword: str) -> int:
        value = 0
        for character in subword:
            value = (value + ord(character)) * int(jobs.HASH_MULTIPLIER) % 2**32
        return value >> (32 - jobs.SUBWORD_BITS)

    text, model = "skol mari кора", language_model
    words = [f" {word} " for word in text.split()]
    subwords = [
        w[i : i + n] for w in words for n in (2, 3, 4) for i in range(len(w) - n + 1)
    ]
    mean_embedding = np.mean(
        [model.embeddings[hash_subword(s)] for s in subwords], axis=0
    )
    logit_scale = model.sharpness * len(subwords) / (len(subwords) + model.half_length)
    exp_logits = np.exp(logit_scale * mean_embedding @ model.output)

    df = spark.createDataFrame([(text,)], "text string")
    result = jobs.predict_languages(df, model).first()
    assert result.score == pytest.approx(exp_logits.max() / exp_logits.sum(), rel=1e-4)
    uniform_model = jobs.LanguageModel(
        ["a", "b"], model.embeddings, model.output[:, :2] * 0, 1, 1
    )
    assert jobs.predict_languages(df, uniform_model).first()[1:] == ("a", 0.5, True)


def test_log_count_ratios_match_reference_on_deduplicated_texts(spark):
    texts = [
        generate_text(language, 8, i)
        for i in range(6)
        for language in ("north", "south")
    ]
    documents = make_duplicate_documents(spark, texts, 3, 0)
    labels = documents.select(
        "doc_id", (documents.doc_id % 2).cast("int").alias("quality")
    )
    counts = np.zeros((2, 2**jobs.NGRAM_BITS))
    for index, text in enumerate(texts):
        counts[index % 2, jobs._hash_ngrams(text)] += 1
    totals = counts.sum(axis=1) + 1
    bad, good = (counts[label] / totals[label] + 1 / totals.min() for label in (0, 1))
    assert np.allclose(
        jobs.fit_quality_model(documents, labels).ratios, np.log(good / bad)
    )


def test_models_handle_empty_or_single_class_training_data(spark):
    empty_df = spark.createDataFrame([], LABELLED_SCHEMA)
    documents = spark.createDataFrame(
        [(1, "words", None), (2, None, None)], LABELLED_SCHEMA
    )
    lang_model = jobs.fit_language_model(empty_df)
    actual = (
        jobs.predict_languages(documents, lang_model)
        .select("lang_pred", "rejected")
        .collect()
    )
    assert actual == [("und", False), ("und", True)]
    assert jobs.predict_languages(empty_df, lang_model).isEmpty()

    quality_model = jobs.fit_quality_model(
        empty_df, spark.createDataFrame([], LABEL_SCHEMA)
    )
    assert [
        row.score for row in jobs.predict_quality(documents, quality_model).collect()
    ] == [0.5, 0.5]
    assert jobs.predict_quality(empty_df, quality_model).isEmpty()
    positive_only_model = jobs.fit_quality_model(
        documents, spark.createDataFrame([(1, 1)], LABEL_SCHEMA)
    )
    assert all(
        row.score > 0.5
        for row in jobs.predict_quality(documents, positive_only_model).collect()
    )


def test_scores_held_out_quality_without_label_leakage(spark, tmp_path):
    labels = pd.read_parquet(f"{SMALL_DIR}/labels.parquet")
    documents = pd.read_parquet(f"{SMALL_DIR}/documents.parquet")
    # Flip the held-out labels to detect leakage: a model trained on them would score poorly.
    flipped = labels.assign(
        quality=labels.quality ^ is_held_out(labels.doc_id).astype("int32")
    )
    data_dir = write_tables(
        tmp_path, documents=pa.table(documents), labels=pa.table(flipped)
    )

    result = jobs.score_quality(spark, data_dir).toPandas()
    eval_set = labels.merge(result[result.held_out])
    assert len(result) == len(documents) and result.score.between(0, 1).all()
    assert (result.predicted == (result.score >= 0.3)).all()
    assert (eval_set.predicted == eval_set.quality).mean() >= 0.98
    assert roc_auc(eval_set.quality, eval_set.score) >= 0.99


def test_quality_model_handles_edge_case_labels_and_texts(spark):
    # Every other text is deliberately corrupted with exclamation marks.
    texts = [
        generate_text("north", 60, i).replace(" ", "!! " if i % 2 else " ")
        for i in range(80)
    ]
    texts += [None, "", generate_text("north", 30_000, 0)]
    documents = spark.createDataFrame(
        [*enumerate(texts), (None, "x")], "doc_id long, text string"
    )
    labels = [(i, 1 - i % 2) for i in range(60)] * 2 + [
        (0, 0),
        (61, None),
        (None, 1),
        (63, 7),
    ]
    documents = with_clashing_columns(documents)
    labels = with_clashing_columns(spark.createDataFrame(labels, LABEL_SCHEMA))

    model = jobs.fit_quality_model(documents, labels, max_labels=50)
    result = jobs.predict_quality(documents, model).collect()
    assert [row.predicted for row in result[60:80]] == [1, 0] * 10
    assert 0 < result[80].score == result[81].score < 1 and result[82].predicted == 1


def test_dual_coordinate_descent_minimises_the_hinge_objective():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(80, 3))
    labels = np.where(points @ [2, -1, 0] + rng.normal(size=80) > 0.5, 1, -1)
    examples = [(np.arange(3), point, label) for point, label in zip(points, labels)]
    fitted_weights = jobs.solve_hinge_loss(
        examples, 3, 0.5, 0, tolerance=1e-7, max_passes=5_000
    )

    def objective(weights):
        losses = np.maximum(0, 1 - labels * (points @ weights[:3] + weights[3]))
        return weights @ weights / 2 + 0.5 * losses.sum()

    perturbed_weights = fitted_weights + rng.normal(size=(500, 4)) * 0.01
    assert objective(fitted_weights) <= min(map(objective, perturbed_weights))
