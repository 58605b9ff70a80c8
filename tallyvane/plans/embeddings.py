"""Post text embeddings, used as input to the test like model, and jobs on embedding vectors.

An encoder consists of a tokenizer and a model. Two kinds are built in: a small one defined by the
``encoder_vocab`` table, and pretrained transformers exported to ONNX. Callers can pass their own.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_repeat,
    arrow_udf,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    forall,
    get,
    inline,
    lit,
    pmod,
    posexplode,
    regexp_extract_all,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    zip_with,
)

from tallyvane.functions.matrices import to_list_array, to_matrix
from tallyvane.operators.lookups import broadcast_if_small
from tallyvane.operators.vectors import (
    principal_components,
    text_cluster_features,
    with_clusters,
    with_distances,
)
from tallyvane.sources.schemas import validate_input_schemas
from tallyvane.sources.storage import ensure_checkpoint_dir, new_work_dir

# A run of letters and numbers, or a single ASCII punctuation character.
TOKEN_PATTERN = r"[\p{L}\p{N}]+|\p{Punct}"

# Maximum sequence length of the vocabulary encoder, including its two special tokens.
MAX_SEQUENCE_LENGTH = 512

EMBEDDING_DIM = 64
EMBEDDING_COMPONENTS = 50
BATCH_SIZE = 32
TEXTS_PER_CALL = 256
# Maximum sequence length of each pretrained model, used if its tokenizer does not declare one.
PRETRAINED_MAX_LENGTHS = {"bert": 512, "roberta": 512, "distilbert": 512}
EXECUTION_PROVIDERS = {"cpu": "CPUExecutionProvider", "cuda": "CUDAExecutionProvider"}

# Models up to this size are broadcast. Tasks read larger ones directly from shared storage.
MAX_MODEL_BYTES = 2**28
# Up to this many centroids are serialized with the tasks. More are joined in blocks of this size.
MAX_CENTRES = 10_000

Model = Callable[[np.ndarray, np.ndarray], np.ndarray]


# Encoders


@dataclass(frozen=True)
class TextEncoder:
    """A tokenizer and model loader for converting text to embeddings.

    ``tokenize`` maps posts to ``post_id`` and unpadded ``token_ids``. ``load_model`` runs once per
    task and returns a function that maps a batch's padded ids and attention mask to the output
    for each sequence's first token.
    """

    tokenize: Callable[[DataFrame], DataFrame]
    load_model: Callable[[], Model]
    pad_id: int


def build_token_sequences(posts: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Return each post's ``token_ids``: [CLS], its tokens truncated to fit, and [SEP]."""
    unknown_id = vocabulary.filter(col("token") == "[UNK]").first().token_id
    tokens = regexp_extract_all(coalesce("text", lit("")), lit(TOKEN_PATTERN), 0)
    sequence = concat(
        lit(["[CLS]"]), F.slice(tokens, 1, MAX_SEQUENCE_LENGTH - 2), lit(["[SEP]"])
    )
    ordered_ids = sort_array(collect_list(struct("position", "token_id")))["token_id"]
    return (
        posts.select("post_id", "text")
        .repartition("post_id")
        .select("post_id", posexplode(sequence).alias("position", "token"))
        .join(
            broadcast_if_small(vocabulary.select("token", "token_id")), "token", "left"
        )
        .fillna({"token_id": unknown_id})
        .groupBy("post_id")
        .agg(ordered_ids.alias("token_ids"))
    )


def build_vocabulary_encoder(vocabulary: DataFrame) -> TextEncoder:
    """Build an encoder that applies one attention step over token vectors, with [CLS] as query."""
    validate_input_schemas(encoder_vocab=vocabulary)
    spark = vocabulary.sparkSession
    pad_id = F.max(when(col("token") == "[PAD]", col("token_id")))
    value_count, pad_id = vocabulary.agg(F.sum(size("vector")), pad_id).first()
    if value_count * 8 <= MAX_MODEL_BYTES:
        vocab_bc, vocab_dir = spark.sparkContext.broadcast(vocabulary.toArrow()), None
    else:
        vocab_bc, vocab_dir = None, f"{new_work_dir(spark)}/vocabulary"
        vocabulary.write.parquet(vocab_dir)

    def load_model() -> Model:
        table = (vocab_bc.value if vocab_bc else pq.read_table(vocab_dir)).sort_by(
            "token_id"
        )
        token_ids = table["token_id"].to_numpy()
        vectors = to_matrix(table["vector"])
        cls_vector = vectors[table["token"].index("[CLS]").as_py()]
        logits = np.einsum("td,d->t", vectors, cls_vector) / np.sqrt(vectors.shape[1])

        def apply_attention(
            input_ids: np.ndarray, attention_mask: np.ndarray
        ) -> np.ndarray:
            rows = np.searchsorted(token_ids, input_ids)
            masked_logits = np.where(attention_mask, logits[rows], -np.inf)
            weights = np.exp(masked_logits - masked_logits.max(axis=1, keepdims=True))
            # Both sums run left to right, so results are bit-identical regardless of padding.
            return (
                np.einsum("bt,btd->bd", weights, vectors[rows])
                / weights.cumsum(axis=1)[:, -1:]
            )

        return apply_attention

    return TextEncoder(
        lambda posts: build_token_sequences(posts, vocabulary), load_model, pad_id
    )


def load_pretrained_encoder(
    spark: SparkSession,
    model_dir: str,
    device: str = "cpu",
    threads: int = 1,
    default_max_length: int | None = None,
) -> TextEncoder:
    """Load a transformer from ``tokenizer.json`` and ``model.onnx`` in a shared storage directory.

    The model takes ``input_ids``, ``attention_mask`` and optionally ``token_type_ids``, and returns
    ``last_hidden_state``. Executors need the ``tokenizers`` and ``onnxruntime`` packages.
    ``device`` is 'cpu', 'cuda' or the name of any ONNX Runtime execution provider.

    Sequences are truncated to the tokenizer's declared maximum length, falling back to
    ``default_max_length``. If neither is set, they are not truncated.
    """
    provider = EXECUTION_PROVIDERS.get(device, device)

    def make_reader(name: str) -> Callable[[], bytes]:
        file_df = spark.read.format("binaryFile").load(f"{model_dir}/{name}")
        uri, size_bytes = file_df.select("path", "length").first()
        if size_bytes <= MAX_MODEL_BYTES:
            content_bc = spark.sparkContext.broadcast(bytes(file_df.first().content))
            return lambda: content_bc.value

        def read_from_storage() -> bytes:
            file_system, path = FileSystem.from_uri(uri)
            with file_system.open_input_stream(path) as stream:
                return stream.read()

        return read_from_storage

    read_tokenizer = make_reader("tokenizer.json")
    read_model = make_reader("model.onnx")

    @arrow_udf("array<long>")
    def tokenize_text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_buffer(read_tokenizer())
        tokenizer.no_padding()
        if tokenizer.truncation is None and default_max_length is not None:
            tokenizer.enable_truncation(default_max_length)
        for batch in batches:
            texts = batch.fill_null("").to_pylist()
            sequences = []
            for start in range(0, len(texts), TEXTS_PER_CALL):
                encodings = tokenizer.encode_batch(
                    texts[start : start + TEXTS_PER_CALL]
                )
                sequences += [encoding.ids for encoding in encodings]
            yield pa.array(sequences, pa.list_(pa.int64()))

    def load_model() -> Model:
        import onnxruntime

        if provider not in onnxruntime.get_available_providers():
            raise ValueError(
                f"ONNX Runtime on this executor cannot use the device {device!r}"
            )
        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = threads
        session = onnxruntime.InferenceSession(read_model(), options, [provider])
        input_names = [model_input.name for model_input in session.get_inputs()]

        def run_inference(
            input_ids: np.ndarray, attention_mask: np.ndarray
        ) -> np.ndarray:
            inputs = {
                "input_ids": input_ids,
                "attention_mask": attention_mask,
                "token_type_ids": np.zeros_like(input_ids),
            }
            (states,) = session.run(
                ["last_hidden_state"], {k: inputs[k] for k in input_names}
            )
            return states[:, 0].copy()

        return run_inference

    # The attention mask excludes padded positions, so any valid token id works as padding.
    return TextEncoder(
        tokenize=lambda posts: posts.select(
            "post_id", tokenize_text("text").alias("token_ids")
        ),
        load_model=load_model,
        pad_id=0,
    )


def get_encoder(
    spark: SparkSession,
    name: str,
    input_dir: str,
    encoders_dir: str | None,
    device: str,
) -> TextEncoder:
    """Return the named encoder, configured to run on ``device``.

    ``name`` is 'vocabulary' for the CPU-only encoder built from ``encoder_vocab``, or 'bert',
    'roberta' or 'distilbert' for the model in the matching subdirectory of ``encoders_dir``.
    """
    if name == "vocabulary":
        if device != "cpu":
            raise ValueError(f"The vocabulary encoder cannot use the device {device!r}")
        return build_vocabulary_encoder(
            spark.read.parquet(f"{input_dir}/encoder_vocab.parquet")
        )
    if name not in PRETRAINED_MAX_LENGTHS:
        supported = ", ".join(["vocabulary", *PRETRAINED_MAX_LENGTHS])
        raise ValueError(f"Unknown encoder {name!r}; choose from {supported}")
    if encoders_dir is None:
        raise ValueError(f"The encoder {name!r} needs encoders_dir")
    max_length = PRETRAINED_MAX_LENGTHS[name]
    return load_pretrained_encoder(
        spark, f"{encoders_dir}/{name}", device, default_max_length=max_length
    )


# Embedding posts


def encode_post_sequences(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each post's token ids and attention mask, right-padded to the longest sequence."""
    posts = spark.read.parquet(f"{input_dir}/posts.parquet")
    vocabulary = spark.read.parquet(f"{input_dir}/encoder_vocab.parquet")
    ensure_checkpoint_dir(spark)

    pad_id = vocabulary.filter(col("token") == "[PAD]").first().token_id
    sequences = build_token_sequences(posts, vocabulary).checkpoint()
    length = size("token_ids")
    pad_length = (sequences.agg(F.max(length)).first()[0] or 0) - length
    mask = concat(array_repeat(lit(1), length), array_repeat(lit(0), pad_length))
    return sequences.select(
        "post_id",
        length.alias("sequence_length"),
        concat("token_ids", array_repeat(lit(pad_id), pad_length)).alias("input_ids"),
        mask.alias("attention_mask"),
    )


def embed_posts(
    spark: SparkSession,
    input_dir: str,
    encoder: TextEncoder | None = None,
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Embed all posts in batches, using the encoder built from ``encoder_vocab`` by default."""
    posts = spark.read.parquet(f"{input_dir}/posts.parquet")
    if encoder is None:
        encoder = build_vocabulary_encoder(
            spark.read.parquet(f"{input_dir}/encoder_vocab.parquet")
        )
    load_model = encoder.load_model
    pad_id = encoder.pad_id

    @arrow_udf("array<double>")
    def embed_tokens(chunks: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = load_model()
        for sequences in chunks:
            lengths = sequences.value_lengths().to_numpy()
            # Batch sequences of similar length together to minimize padding.
            sorted_indices = np.argsort(lengths)
            outputs = []
            for start in range(0, len(sequences), batch_size):
                batch_indices = sorted_indices[start : start + batch_size]
                mask = (
                    np.arange(lengths[batch_indices].max())
                    < lengths[batch_indices, None]
                )
                input_ids = np.full(mask.shape, pad_id, dtype=np.int64)
                input_ids[mask] = sequences.take(batch_indices).flatten().to_numpy()
                outputs.append(model(input_ids, mask.astype(np.int64)))
            yield to_list_array(
                np.vstack(outputs, dtype=float)[np.argsort(sorted_indices)]
            )

    return encoder.tokenize(posts).select(
        "post_id", embed_tokens("token_ids").alias("embedding")
    )


def posts_with_embeddings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each post's topic and ``emb_0`` to ``emb_63``, as the deployed test model expects."""
    posts = spark.read.parquet(f"{input_dir}/posts.parquet")
    validate_input_schemas(posts=posts)
    columns = [
        get("embedding", index).alias(f"emb_{index}") for index in range(EMBEDDING_DIM)
    ]
    return (
        embed_posts(spark, input_dir)
        .join(posts, "post_id")
        .select("post_id", "topic", *columns)
    )


def build_embedding_post_features(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    encoder_name: str = "vocabulary",
    encoders_dir: str | None = None,
    device: str = "cpu",
) -> DataFrame:
    """Publish ``test_post_features`` with each post's embedding cluster and centroid distances.

    See ``get_encoder`` for the encoder and device options.
    """
    table_dir = f"{output_dir or new_work_dir(spark)}/test_post_features"
    posts = spark.read.parquet(f"{input_dir}/posts.parquet")
    validate_input_schemas(posts=posts)
    ensure_checkpoint_dir(spark)

    encoder = get_encoder(spark, encoder_name, input_dir, encoders_dir, device)
    embeddings = embed_posts(spark, input_dir, encoder).checkpoint()
    scores = principal_components(embeddings, "embedding", EMBEDDING_COMPONENTS)
    features = posts.select("post_id", "topic").join(
        text_cluster_features(scores), "post_id"
    )
    features.write.mode("overwrite").parquet(table_dir)
    return spark.read.parquet(table_dir)


def user_embeddings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each user's mean embedding over the distinct known posts that they liked."""
    events = spark.read.parquet(f"{input_dir}/feed_events.parquet")
    embeddings_dir = f"{new_work_dir(spark)}/post_embeddings"
    embed_posts(spark, input_dir).write.parquet(embeddings_dir)

    means = [avg(get("embedding", dim)) for dim in range(EMBEDDING_DIM)]
    return (
        events.filter(col("action") == "like")
        .select("user_id", "post_id")
        .distinct()
        .join(spark.read.parquet(embeddings_dir), "post_id")
        .groupBy("user_id")
        .agg(count("*").alias("liked_posts"), array(*means).alias("embedding"))
    )


# Jobs on a table of embedding vectors


def filter_valid_vectors(embeddings: DataFrame) -> DataFrame:
    """Keep the rows whose embedding has exactly 64 finite values, and cast those to double."""
    all_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    return embeddings.filter(
        (size("embedding") == EMBEDDING_DIM) & all_finite
    ).withColumn("embedding", col("embedding").cast("array<double>"))


def center_vectors(spark: SparkSession, input_dir: str) -> DataFrame:
    """Centre the vectors in two ways: by the per-dimension mean and by the grand mean."""
    vectors = filter_valid_vectors(
        spark.read.parquet(f"{input_dir}/embeddings.parquet")
    )
    mean_rows = (
        vectors.select(posexplode("embedding").alias("position", "value"))
        .groupBy("position")
        .agg(avg("value"))
        .collect()
    )
    means = [mean for _, mean in sorted(mean_rows)] or [0.0]
    grand_mean = sum(means) / len(means)
    return vectors.select(
        "vec_id",
        zip_with("embedding", lit(means), lambda value, mean: value - mean).alias(
            "by_column"
        ),
        transform("embedding", lambda value: value - grand_mean).alias("by_grand_mean"),
    )


def vector_pca(
    spark: SparkSession, input_dir: str, components: int = EMBEDDING_COMPONENTS
) -> DataFrame:
    """Return each vector's centred ``scores`` on the leading principal components."""
    vectors = filter_valid_vectors(
        spark.read.parquet(f"{input_dir}/embeddings.parquet")
    )
    return principal_components(
        vectors.select("vec_id", "embedding"), "embedding", components
    )


def vector_kmeans(spark: SparkSession, input_dir: str) -> DataFrame:
    """Assign each vector to one of 15 k-means clusters and return its distance to the centroid."""
    vectors = filter_valid_vectors(
        spark.read.parquet(f"{input_dir}/embeddings.parquet")
    )
    return with_clusters(vectors.select("vec_id", "embedding"), "embedding").select(
        "vec_id", "cluster", array_min("distances").alias("distance")
    )


def centroid_distances(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute every vector's distance to each label's centroid, and flag the nearest."""
    vectors = filter_valid_vectors(
        spark.read.parquet(f"{input_dir}/embeddings.parquet")
    )
    ensure_checkpoint_dir(spark)
    means = [avg(get("embedding", dim)) for dim in range(EMBEDDING_DIM)]
    centroids = (
        vectors.filter(col("label").isNotNull())
        .groupBy("label")
        .agg(array(*means).alias("centre"))
        .checkpoint()
    )
    block_count = math.ceil(centroids.count() / MAX_CENTRES)
    if block_count <= 1:
        rows = sorted(centroids.collect())
        labels = lit([row.label for row in rows]).cast("array<int>")
        return (
            with_distances(vectors, "embedding", np.array([row.centre for row in rows]))
            .select(
                "vec_id", "cluster", posexplode("distances").alias("centre", "distance")
            )
            .select(
                "vec_id",
                get(labels, "centre").alias("centre_label"),
                "distance",
                (col("centre") == col("cluster")).alias("is_nearest"),
            )
        )

    def compute_distance(centroid: Column) -> Column:
        squared_diffs = zip_with(
            "embedding", centroid["centre"], lambda a, b: (a - b) * (a - b)
        )
        distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
        return struct(
            distance.alias("distance"), centroid["label"].alias("centre_label")
        )

    # Every block joins to all vectors, so salt the vectors and replicate each block per salt value.
    salt_count = int(spark.conf.get("spark.sql.shuffle.partitions"))
    blocks = (
        centroids.groupBy(pmod(F.hash("label"), lit(block_count)).alias("block"))
        .agg(collect_list(struct("label", "centre")).alias("centres"))
        .withColumn("lane", explode(F.sequence(lit(0), lit(salt_count - 1))))
    )
    distances = (
        vectors.withColumn("lane", pmod(F.hash("vec_id"), lit(salt_count)))
        .withColumn("block", explode(F.sequence(lit(0), lit(block_count - 1))))
        .join(blocks, ["block", "lane"])
        .select("vec_id", transform("centres", compute_distance).alias("distances"))
        .checkpoint()
    )
    nearest = distances.groupBy("vec_id").agg(
        F.min(array_min("distances")).alias("nearest")
    )
    is_nearest = col("centre_label") == col("nearest.centre_label")
    return (
        distances.join(nearest, "vec_id")
        .select("vec_id", "nearest", inline("distances"))
        .select("vec_id", "centre_label", "distance", is_nearest.alias("is_nearest"))
    )
