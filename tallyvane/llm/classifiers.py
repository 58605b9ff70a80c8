"""Document-level classifiers for language identification and quality scoring.

Both use fixed-size feature hashing, so a model is a few megabytes regardless of corpus size, and
scoring is one pass without a shuffle. Their solvers run on a sample of labelled texts that is
bounded in rows and in bytes. A fifth of that sample is held out to calibrate the raw outputs into
probabilities.
"""

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    crc32,
    exp,
    greatest,
    lit,
    octet_length,
    row_number,
    when,
    xxhash64,
    zeroifnull,
)

from tallyvane.sources.storage import ensure_checkpoint_dir

NUM_FOLDS = 5
# An odd multiplier that spreads consecutive values over 32 bits (Fibonacci hashing).
HASH_MULTIPLIER = np.uint32(0x9E3779B1)

UNDETERMINED_LANGUAGE = "und"
SUBWORD_BITS = 17
MAX_SUBWORD_LENGTH = 4
# The embedding dimension is the number of languages, clamped to this range.
NARROWEST_EMBEDDING, WIDEST_EMBEDDING = 16, 64
CHARACTERS_PER_STEP = 50_000
# Approximate size limit for the texts-by-languages matrix used in the calibration grid search.
MAX_CALIBRATION_CELLS = 100_000
# Each subword contributes little to a text's average, so embeddings need a higher learning rate.
EMBEDDING_RATE, OUTPUT_RATE = 30.0, 0.01

NGRAM_BITS = 18
# Minimum number of distinct texts a class needs before any are held out for calibration.
MIN_TEXTS_TO_CALIBRATE = 25
LONGEST_ECHO, LONGEST_ECHO_RUN = 4, 6
# A token is a word, a run of punctuation or a line break. Bytes above ASCII count as letters.
TOKEN_PATTERN = re.compile(rb"[a-z0-9\x80-\xff]+|[!-/:-@\[-`{-~]+|\n")


def _collect_training_sample(
    labelled_df: DataFrame, rows_per_label: int, bytes_per_label: int, seed: int
) -> pa.Table:
    """Collect distinct, untruncated texts, capped at ``rows_per_label`` and ``bytes_per_label``.

    ``labelled_df`` has ``label``, ``text`` and any columns derived from those two. The caller must
    bound the number of labels. Each label keeps the texts with the lowest hashes, so the sample is
    deterministic regardless of partitioning or duplicates. If all of a label's texts exceed the
    byte limit, one of the shortest is kept.
    """
    size = octet_length("text")
    text_hash = xxhash64(lit(seed), "text")
    # Oversample on purpose: this pre-filter only avoids shuffling texts that cannot be selected.
    n_eligible = approx_count_distinct(when(size <= bytes_per_label, text_hash))
    limits_df = labelled_df.groupBy("label").agg(
        ((1.3 * rows_per_label + 30) / greatest(n_eligible, lit(1))).alias("chance"),
        greatest(F.min(size), lit(bytes_per_label)).alias("allowance"),
    )
    is_sampled = (text_hash / 2.0**64 + 0.5 <= col("chance")) & (
        size <= col("allowance")
    )
    label_window = Window.partitionBy("label").orderBy(text_hash, "text")
    return (
        labelled_df.join(broadcast(limits_df), "label")
        .filter(is_sampled)
        .distinct()
        .withColumn("position", row_number().over(label_window))
        .withColumn("bytes", F.sum(size).over(label_window))
        .filter(
            (col("position") <= rows_per_label) & (col("bytes") <= col("allowance"))
        )
        .select(*labelled_df.columns, "position")
        .toArrow()
        .sort_by([("position", "ascending"), ("label", "ascending")])
    )


# Language: averaged subword embeddings (Joulin et al., "Bag of Tricks", EACL 2017)


@dataclass(frozen=True)
class LanguageModel:
    """Subword embeddings, a linear layer over their average, and softmax calibration parameters.

    The logits of a text of n subwords are multiplied by ``sharpness * n / (n + half_length)``,
    since an average over few subwords is less reliable.
    """

    languages: list[str]
    embeddings: np.ndarray
    output: np.ndarray
    sharpness: float = 1.0
    half_length: float = 0.0


def _hash_subwords(text: str) -> Iterator[np.ndarray]:
    """Yield the hashed character 2- to 4-grams of each space-padded word, one chunk at a time."""
    padded = f" {text.lower()} "
    for start in range(0, len(padded), CHARACTERS_PER_STEP):
        chunk = padded[start : start + CHARACTERS_PER_STEP + MAX_SUBWORD_LENGTH - 1]
        codes = np.frombuffer(chunk.encode("utf-32-le"), np.uint32)
        in_word = ((codes >= ord("a")) & (codes <= ord("z"))) | (codes >= ord("À"))
        codes = np.where(in_word, codes, ord(" "))

        hashes = codes * HASH_MULTIPLIER
        valid = in_word[:-1] | in_word[1:]
        subword_hashes = []
        for size in range(2, MAX_SUBWORD_LENGTH + 1):
            hashes = (hashes[:-1] + codes[size - 1 :]) * HASH_MULTIPLIER
            subword_hashes.append(
                hashes[:CHARACTERS_PER_STEP].compress(valid[:CHARACTERS_PER_STEP])
            )
            valid = valid[:-1] & in_word[size - 1 : -1]
        yield np.concatenate(subword_hashes) >> (32 - SUBWORD_BITS)


def _average_embedding(text: str, embeddings: np.ndarray) -> tuple[np.ndarray, int]:
    total, count = np.zeros(embeddings.shape[1]), 0
    for buckets in _hash_subwords(text):
        total += np.ones(len(buckets), np.float32) @ embeddings.take(buckets, axis=0)
        count += len(buckets)
    return total / max(count, 1), count


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def _sample_excerpt(text: str, rng: np.random.Generator) -> str:
    """Sample a few consecutive words to augment the data with short texts."""
    words = text.split()
    start = rng.integers(len(words))
    return " ".join(words[start : start + 2 ** rng.integers(5)])


def fit_language_model(
    documents: DataFrame,
    text_col: str = "text",
    language_col: str = "lang",
    max_rows: int = 20_000,
    max_rows_per_language: int = 1_000,
    max_bytes: int = 16 * 2**20,
    epochs: int = 3,
    seed: int = 0,
) -> LanguageModel:
    """Train by stochastic gradient descent on at most ``max_rows`` texts and ``max_bytes``.

    Every language, however rare, gets an equal share of both limits, capped at
    ``max_rows_per_language`` texts. If all of a language's texts exceed its byte budget, the
    shortest is used. Raises ``ValueError`` if there are more languages than ``max_rows``, since
    each needs at least one text.

    Rows with a null language or no letters are ignored, and texts are deduplicated. If no rows
    remain, as with empty input, the returned model has no languages.
    """
    labelled_df = documents.select(
        col(language_col).alias("label"), col(text_col).alias("text")
    )
    labelled_df = labelled_df.filter(col("label").isNotNull())
    n_languages = labelled_df.select("label").distinct().count()
    if n_languages > max_rows:
        raise ValueError(f"Raise max_rows to learn all {n_languages} languages")
    sample = []
    if n_languages:
        valid_df = labelled_df.filter(col("text").rlike(r"\p{L}"))
        rows_per_label = min(max_rows_per_language, max_rows // n_languages)
        sample = _collect_training_sample(
            valid_df, rows_per_label, max_bytes // n_languages, seed
        ).to_pylist()
    languages = sorted({row["label"] for row in sample})
    training = [row for row in sample if row["position"] % NUM_FOLDS]
    calibration = [row for row in sample if not row["position"] % NUM_FOLDS] or training
    calibration = calibration[: MAX_CALIBRATION_CELLS // max(len(languages), 1) + 1]

    # Zero-initialise the embeddings so that unseen subwords do not favour any language.
    rng = np.random.default_rng(seed)
    dim = min(max(len(languages), NARROWEST_EMBEDDING), WIDEST_EMBEDDING)
    embeddings = np.zeros((2**SUBWORD_BITS, dim), np.float32)
    output = rng.normal(0, dim**-0.5, (dim, len(languages))).astype(np.float32)
    if not languages:
        return LanguageModel(languages, embeddings, output)

    # Small training sets need more passes to converge.
    n_passes = max(epochs, 2_000 // len(training))
    schedule = np.concatenate([rng.permutation(len(training)) for _ in range(n_passes)])
    for step, index in enumerate(schedule):
        row, decay = training[index], 1 - step / len(schedule)
        examples = [_sample_excerpt(row["text"], rng)]
        if step < epochs * len(training):
            examples.append(row["text"])
        for text in examples:
            buckets, counts = np.unique(
                np.concatenate([*_hash_subwords(text)]), return_counts=True
            )
            freqs = (counts / counts.sum()).astype(np.float32)
            vectors = embeddings[buckets]
            average = freqs @ vectors
            error = _softmax(average @ output)
            error[languages.index(row["label"])] -= 1
            embeddings[buckets] = vectors - np.outer(
                freqs, EMBEDDING_RATE * decay * output @ error
            )
            output -= OUTPUT_RATE * decay * np.outer(average, error)

    logits, lengths, one_hot = [], [], []
    for row in calibration:
        for text in (
            row["text"],
            *(_sample_excerpt(row["text"], rng) for _ in range(3)),
        ):
            average, count = _average_embedding(text, embeddings)
            logits.append(average @ output)
            lengths.append([count])
            one_hot.append([row["label"] == language for language in languages])
    logits, lengths = np.array(logits), np.array(lengths)
    # Label smoothing prevents overconfidence on a small, perfectly classified calibration set.
    targets = (np.array(one_hot) * len(one_hot) + 1 / len(languages)) / (
        len(one_hot) + 1
    )

    def log_loss(params: tuple[float, float]) -> float:
        sharpness, half_length = params
        probs = _softmax(logits * sharpness * lengths / (lengths + half_length))
        return -(targets * np.log(probs + 1e-300)).sum()

    param_grid = product(np.geomspace(0.125, 32, 25), np.geomspace(1, 256, 9))
    return LanguageModel(languages, embeddings, output, *min(param_grid, key=log_loss))


def predict_languages(
    documents: DataFrame,
    model: LanguageModel,
    min_score: float = 0.6,
    text_col: str = "text",
) -> DataFrame:
    """Add ``lang_pred``, its calibrated probability ``score``, and ``rejected``.

    A text is rejected if its most likely language has a probability below ``min_score``, e.g. for
    a few ambiguous words or an unknown script. Null texts and texts with no letters get 'und' with
    score 0 and are rejected. A model with no languages predicts 'und' for every text, but does not
    reject those with letters. Ties go to the language that sorts first. Texts are not truncated.
    All rows are kept, including duplicates, existing columns with the output names are
    overwritten, and empty input gives empty output.
    """

    @arrow_udf("language string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        languages = [UNDETERMINED_LANGUAGE] * len(texts)
        scores = np.zeros(len(texts))
        for i, text in enumerate(texts):
            if text.is_valid and model.languages:
                average, count = _average_embedding(text.as_py(), model.embeddings)
                logit_scale = model.sharpness * count / (count + model.half_length)
                probs = _softmax(logit_scale * average @ model.output)
                languages[i], scores[i] = model.languages[probs.argmax()], probs.max()
        fields = [pa.array(languages, pa.string()), scores]
        return pa.StructArray.from_arrays(fields, ["language", "score"])

    has_letter = coalesce(col(text_col).rlike(r"\p{L}"), lit(False))
    prediction = predict(when(has_letter, col(text_col)))
    is_low_confidence = (prediction["score"] < min_score) & lit(bool(model.languages))
    return documents.withColumns(
        {
            "lang_pred": prediction["language"],
            "score": prediction["score"],
            "rejected": ~has_letter | is_low_confidence,
        }
    )


def identify_languages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict every document's language, holding out a fifth of them to measure accuracy."""
    fold = crc32(col("doc_id").cast("string")) % NUM_FOLDS
    documents = spark.read.parquet(f"{input_dir}/documents.parquet").select(
        "doc_id", "text", "lang", (zeroifnull(fold) == 0).alias("held_out")
    )
    model = fit_language_model(documents.filter(~col("held_out")))
    return predict_languages(documents, model).drop("text", "lang")


# Quality: a support vector machine on naive Bayes features (Wang and Manning, ACL 2012)


@dataclass(frozen=True)
class QualityModel:
    """Log-count ratios and weights per hashed n-gram, and the sigmoid that calibrates margins."""

    ratios: np.ndarray
    weights: np.ndarray
    slope: float
    intercept: float


def _hash_ngrams(text: str | None) -> np.ndarray:
    """Return the distinct hash buckets of a text's token n-grams and repeat-distance n-grams.

    Token features are unigrams and bigrams. Binary features cannot capture repetition, so each
    token also gets the distance to its previous occurrence, or 0 if there is none within
    ``LONGEST_ECHO`` tokens.
    """
    tokens = TOKEN_PATTERN.findall((text or "").lower().encode())
    unigrams = (
        np.fromiter(map(zlib.crc32, tokens), np.uint32, len(tokens)) * HASH_MULTIPLIER
    )
    repeat_distances = np.zeros(len(tokens), np.uint32)
    for distance in range(LONGEST_ECHO, 0, -1):
        repeat_distances[distance:][
            unigrams[distance:] == unigrams[:-distance]
        ] = distance

    hashes = [unigrams, unigrams[:-1] * HASH_MULTIPLIER + unigrams[1:]]
    ngrams = repeat_distances
    for size in range(1, LONGEST_ECHO_RUN + 1):
        hashes.append((ngrams[ngrams > 0] * LONGEST_ECHO_RUN + size) * HASH_MULTIPLIER)
        ngrams = ngrams[:-1] * (LONGEST_ECHO + 1) + repeat_distances[size:]
    buckets = np.sort(np.concatenate(hashes) >> (32 - NGRAM_BITS))
    return np.append(buckets[:1], buckets[1:][buckets[1:] != buckets[:-1]])


def _normalise_log_count_ratios(buckets: np.ndarray, ratios: np.ndarray) -> np.ndarray:
    """L2-normalise a text's log-count ratios so that long and short texts have equal weight."""
    values = ratios.take(buckets)
    return values / (np.linalg.norm(values) or 1)


def solve_hinge_loss(
    examples: list[tuple[np.ndarray, np.ndarray, int]],
    n_features: int,
    cost: float,
    seed: int,
    tolerance: float = 0.02,
    max_passes: int = 200,
) -> np.ndarray:
    """Fit a linear support vector machine by dual coordinate descent (Hsieh et al., ICML 2008).

    Each example is a tuple of feature indices, feature values and a +1/-1 label. Each step solves
    exactly for one example's dual variable. Returns the weights, followed by the bias.
    """
    weights = np.zeros(n_features)
    bias = 0.0
    alphas = [0.0] * len(examples)
    hessian_diag = [float(values @ values) + 1 for _, values, _ in examples]
    rng = np.random.default_rng(seed)
    for _ in range(max_passes):
        max_step = 0.0
        for i in rng.permutation(len(examples)).tolist():
            indices, values, sign = examples[i]
            gradient = sign * (float(weights.take(indices) @ values) + bias) - 1
            new_alpha = min(max(alphas[i] - gradient / hessian_diag[i], 0.0), cost)
            if step := new_alpha - alphas[i]:
                alphas[i] = new_alpha
                weights[indices] += step * sign * values
                bias += step * sign
                max_step = max(max_step, abs(step) * hessian_diag[i])
        if max_step < tolerance:
            break
    return np.append(weights, bias)


def _fit_sigmoid(
    margins: np.ndarray, labels: np.ndarray, positive_prior: float
) -> np.ndarray:
    """Fit Platt scaling by Newton's method, reweighting the classes to match their priors."""
    counts = np.bincount(labels, minlength=2)
    weights = (
        len(labels)
        * np.array([1 - positive_prior, positive_prior])[labels]
        / counts[labels]
    )
    targets = (labels * len(labels) + positive_prior) / (len(labels) + 1)
    inputs = np.column_stack([margins, np.ones(len(margins))])
    params = np.zeros(2)
    for _ in range(100):
        probs = (1 + np.tanh(inputs @ params / 2)) / 2
        hessian = inputs.T * (weights * probs * (1 - probs)) @ inputs + 1e-3 * np.eye(2)
        params -= np.linalg.solve(hessian, inputs.T @ (weights * (probs - targets))) / 2
    return params


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    max_labels: int = 1_000_000,
    max_rows: int = 8_000,
    max_bytes: int = 24 * 2**20,
    cost: float = 1.0,
    seed: int = 0,
) -> QualityModel:
    """Train a binary quality classifier on documents labelled 0 or 1.

    Texts are deduplicated per label. At most ``max_labels`` are sampled, half for each class, and
    their ids are broadcast to avoid shuffling the text. Spark counts their n-grams for the
    log-count ratios. The solver then uses a subsample capped at ``max_rows`` and ``max_bytes``. If
    all of a class's texts exceed its half of the byte budget, the shortest is used.

    Labels other than 0 and 1, null ids and ids with conflicting labels are ignored. Null texts are
    treated as empty. Without labels or documents every score is 0.5, and with only one class the
    scores are biased towards that class.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    valid_labels_df = (
        labels.select(col(id_col).alias("id"), col(label_col).alias("label"))
        .filter(col("id").isNotNull() & col("label").isin(0, 1))
        .groupBy("id")
        .agg(F.min("label").cast("int").alias("label"), F.max("label").alias("highest"))
        .filter(col("label") == col("highest"))
        .select("id", "label")
    )
    text = coalesce(text_col, lit(""))
    texts_df = documents.select(
        col(id_col).alias("id"),
        text.alias("text"),
        xxhash64(lit(seed), text).alias("draw"),
    )
    deduped_df = (
        texts_df.select("id", "draw")
        .join(valid_labels_df, "id")
        .groupBy("label", "draw")
        .agg(F.min("id").alias("id"))
        .checkpoint()
    )
    label_counts = dict(deduped_df.groupBy("label").count().collect())
    if not label_counts:
        return QualityModel(np.zeros(2**NGRAM_BITS), np.zeros(2**NGRAM_BITS), 0.0, 0.0)

    def sample_class(label: int) -> DataFrame:
        count = label_counts.get(label, 0)
        max_per_class = max_labels // 2
        class_df = deduped_df.filter(col("label") == label)
        if count > max_per_class:
            class_df = class_df.filter(
                col("draw") / 2.0**64 + 0.5 <= (max_per_class + 30) / count
            )
            class_df = class_df.orderBy("draw").limit(max_per_class)
        # Assign folds by text hash so duplicates of a calibration text cannot leak into training.
        can_hold_out = lit(min(count, max_per_class) >= MIN_TEXTS_TO_CALIBRATE)
        return class_df.withColumn(
            "calibrates", can_hold_out & (col("draw") % NUM_FOLDS == 0)
        )

    sampled_df = sample_class(0).union(sample_class(1))
    labelled_df = texts_df.join(broadcast(sampled_df), ["id", "draw"]).select(
        "label", "text", "calibrates"
    )

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        freqs = np.zeros((2, 2**NGRAM_BITS), np.int64)
        for batch in batches:
            for label, text in zip(batch["label"].to_pylist(), batch["text"]):
                freqs[label, _hash_ngrams(text.as_py())] += 1
        used = np.flatnonzero(freqs.any(axis=0))
        yield pa.record_batch(
            {"bucket": used, "bad": freqs[0, used], "good": freqs[1, used]}
        )

    totals = (
        labelled_df.filter(~col("calibrates"))
        .mapInArrow(count_ngrams, "bucket long, bad long, good long")
        .groupBy("bucket")
        .agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"))
        .toArrow()
    )
    counts = np.zeros((2, 2**NGRAM_BITS))
    counts[:, totals["bucket"].to_numpy()] = (
        totals["bad"].to_numpy(),
        totals["good"].to_numpy(),
    )
    # Smooth both rates by one occurrence in the smaller class, so unseen n-grams get log ratio 0.
    class_totals = counts.sum(axis=1, keepdims=True) + 1
    bad_rates, good_rates = counts / class_totals + 1 / class_totals.min()
    ratios = np.log(good_rates / bad_rates).astype(np.float32)

    training, calibration = [], []
    sample = _collect_training_sample(
        labelled_df, max(1, max_rows // 2), max_bytes // 2, seed + 1
    )
    for label, text, is_calibration in zip(
        sample["label"], sample["text"], sample["calibrates"]
    ):
        buckets = _hash_ngrams(text.as_py())
        example = (
            buckets,
            _normalise_log_count_ratios(buckets, ratios),
            2 * label.as_py() - 1,
        )
        (calibration if is_calibration.as_py() else training).append(example)
    weights = solve_hinge_loss(training, 2**NGRAM_BITS, cost, seed)[:-1]

    if len({sign for _, _, sign in calibration}) < 2:
        calibration += training
    margins = np.array(
        [weights[buckets] @ values for buckets, values, _ in calibration]
    )
    is_positive = np.array([sign > 0 for _, _, sign in calibration], np.int64)
    positive_prior = (label_counts.get(1, 0) + 1) / (sum(label_counts.values()) + 2)
    return QualityModel(
        ratios, weights, *_fit_sigmoid(margins, is_positive, positive_prior)
    )


def predict_quality(
    documents: DataFrame,
    model: QualityModel,
    threshold: float = 0.3,
    text_col: str = "text",
) -> DataFrame:
    """Add ``score``, the probability of label 1, and ``predicted``, 1 if ``score >= threshold``.

    Null and empty texts have no n-grams and get the same score. Texts are not truncated. All rows
    are kept, identical texts get identical scores, existing columns with the output names are
    overwritten, and empty input gives empty output.
    """

    @arrow_udf("double")
    def margin_udf(texts: pa.Array) -> pa.Array:
        margins = np.zeros(len(texts))
        for i, text in enumerate(texts):
            buckets = _hash_ngrams(text.as_py())
            margins[i] = model.weights.take(buckets) @ _normalise_log_count_ratios(
                buckets, model.ratios
            )
        return pa.array(margins)

    score = 1 / (
        1 + exp(-(margin_udf(text_col) * float(model.slope) + float(model.intercept)))
    )
    return documents.withColumns(
        {"score": score, "predicted": (score >= threshold).cast("int")}
    )


def score_quality(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score every document's quality, holding out a fifth of the labels to measure accuracy."""
    documents = spark.read.parquet(f"{input_dir}/documents.parquet").select(
        "doc_id", "text"
    )
    labels = spark.read.parquet(f"{input_dir}/labels.parquet")
    is_held_out = zeroifnull(crc32(col("doc_id").cast("string")) % NUM_FOLDS) == 0
    model = fit_quality_model(documents, labels.filter(~is_held_out))
    return predict_quality(documents, model, threshold=0.3).select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted"
    )
