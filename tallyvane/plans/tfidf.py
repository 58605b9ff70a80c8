"""TF-IDF features of post texts (the input to the control like model) and word vectors.

Texts are lower-cased, stripped of ASCII punctuation and lemmatised. Terms are tokens of two or
more letters, numbers or underscores, excluding stop words. The matrix is stored as one row per
post and term, so the vocabulary never has to fit on a single node and no term is ever dropped.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_max,
    array_repeat,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    explode,
    greatest,
    inline,
    least,
    lit,
    log,
    lower,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from tallyvane.operators.lookups import broadcast_if_small
from tallyvane.operators.running import with_running_sum
from tallyvane.operators.spread import task_count
from tallyvane.operators.vectors import (
    sparse_principal_components,
    text_cluster_features,
)
from tallyvane.plans.feed import TEST_PERIOD_START
from tallyvane.sources.schemas import validate_input_schemas
from tallyvane.sources.storage import (
    WorkTables,
    commit_version,
    ensure_checkpoint_dir,
    get_latest_version_dir,
    new_work_dir,
    get_next_version_dir,
    read_upserted,
)

# A space, ASCII punctuation other than the backslash, or one or two line feeds.
WORD_DELIMITER_PATTERN = r"[ \p{Punct}&&[^\\]]|\n\n?"
TERM_PATTERN = r"[\p{L}\p{N}_]{2,}"

TFIDF_STATISTICS = ["total_tfidf", "max_tfidf", "mean_tfidf"]
TFIDF_COMPONENTS = 20

# TF-IDF scores form tight clusters, so a single k-means run often ends in a poor local optimum.
CLUSTERING_RUNS = 2

WORD_VECTOR_DIM = 64
# Self-loop weight in each propagation step, so that terms without neighbours still get a vector.
SELF_WEIGHT = 0.01
# Maximum number of term vectors to broadcast, most frequent terms first (64 MB).
MAX_BROADCAST_TERMS = 2**17


# Tokenisation and TF-IDF weighting


def lemmatize_words(posts: DataFrame, lemmas: DataFrame) -> DataFrame:
    """Return one row per post and ``position``, with ``word`` replaced by its lemma, if any.

    Texts are repartitioned by post before the explode, while the data is still small. Grouping
    words by post then needs no shuffle, provided the lexicon is small enough to auto-broadcast.
    """
    tokens = split(lower("text"), WORD_DELIMITER_PATTERN)
    return (
        posts.select("post_id", "text")
        .repartition("post_id")
        .select("post_id", posexplode_outer(tokens).alias("position", "form"))
        .join(lemmas, "form", "left")
        .select("post_id", "position", coalesce("lemma", "form").alias("word"))
    )


def count_terms(
    posts: DataFrame, lemmas: DataFrame, stop_words: DataFrame
) -> DataFrame:
    """Return ``term_count`` per post and term, checkpointed because every caller reads it twice."""
    ensure_checkpoint_dir(posts.sparkSession)
    return (
        lemmatize_words(posts, lemmas)
        .select(
            "post_id",
            explode(regexp_extract_all("word", lit(TERM_PATTERN), 0)).alias("term"),
        )
        .join(stop_words, col("term") == col("word"), "left_anti")
        .groupBy("post_id", "term")
        .agg(count("*").alias("term_count"))
        .checkpoint()
    )


def fit_vocabulary(
    counts: DataFrame, post_count: int, vocabulary_dir: str
) -> DataFrame:
    """Write each term's frequencies and smoothed inverse document frequency, and read them back.

    Materialising the table gives Spark accurate size statistics, so it can broadcast a small
    vocabulary and split skewed partitions when it has to shuffle a large one.
    """
    (
        counts.groupBy("term")
        .agg(
            F.sum("term_count").alias("term_count"), count("*").alias("document_count")
        )
        .withColumn("idf", log((1 + post_count) / (1 + col("document_count"))) + 1)
        .write.mode("overwrite")
        .parquet(vocabulary_dir)
    )
    return counts.sparkSession.read.parquet(vocabulary_dir)


def compute_tfidf_weights(counts: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Return ``term``, ``term_count`` and ``weight`` arrays for each post that has terms.

    Weights are L2-normalised. Out-of-vocabulary terms get no weight and are counted in
    ``unknown_terms``. Sums run in term order, so identical texts get exactly equal weights.
    """
    is_known = col("idf").isNotNull()
    entry = struct("term", "term_count", (col("term_count") * col("idf")).alias("raw"))
    sum_of_squares = aggregate("entries.raw", lit(0.0), lambda acc, x: acc + x * x)
    norms = array_repeat(sqrt(sum_of_squares), size("entries"))
    return (
        counts.join(
            broadcast_if_small(vocabulary.select("term", "idf")), "term", "left"
        )
        .groupBy("post_id")
        .agg(
            sort_array(collect_list(when(is_known, entry))).alias("entries"),
            F.sum(when(~is_known, col("term_count"))).alias("unknown_terms"),
        )
        .select(
            "post_id",
            "unknown_terms",
            "entries.term",
            "entries.term_count",
            zip_with("entries.raw", norms, lambda raw, norm: raw / norm).alias(
                "weight"
            ),
        )
    )


def summarize_weights(
    posts: DataFrame, weights: DataFrame, vocabulary_size: int
) -> DataFrame:
    """Add ``unknown_terms`` and the total, maximum and mean weight to every post.

    The mean is taken over the whole vocabulary, with absent terms counted as zero. All three
    statistics are 0 for a post without known terms.
    """
    total_weight = aggregate("weight", lit(0.0), lambda acc, x: acc + x)
    statistics = weights.select(
        "post_id",
        "unknown_terms",
        total_weight.alias("total_tfidf"),
        array_max("weight").alias("max_tfidf"),
    )
    return (
        posts.join(statistics, "post_id", "left")
        .withColumn("mean_tfidf", try_divide("total_tfidf", lit(vocabulary_size)))
        .fillna(0, ["unknown_terms", *TFIDF_STATISTICS])
    )


# Jobs


def lemmatize_posts(
    spark: SparkSession, input_dir: str, lexicon_path: str | None = None
) -> DataFrame:
    """Return each post's normalised, lemmatised text. Consecutive spaces are preserved.

    ``lexicon_path`` overrides the ``word_lemmas`` table, for example with an extended lexicon.
    """
    posts = spark.read.parquet(f"{input_dir}/posts.parquet")
    lemmas = spark.read.parquet(lexicon_path or f"{input_dir}/word_lemmas.parquet")

    ordered_words = sort_array(collect_list(struct("position", "word")))["word"]
    return (
        lemmatize_words(posts, lemmas)
        .groupBy("post_id")
        .agg(
            when(count("word") > 0, array_join(ordered_words, " ")).alias("lemma_text")
        )
    )


def tfidf_vocabulary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return every term with its frequencies and IDF, indexed from 0 in code point order."""
    posts = spark.read.parquet(f"{input_dir}/posts.parquet")
    lemmas = spark.read.parquet(f"{input_dir}/word_lemmas.parquet")
    stop_words = spark.read.parquet(f"{input_dir}/stop_words.parquet")

    counts = count_terms(posts, lemmas, stop_words)
    vocabulary = fit_vocabulary(
        counts, posts.count(), f"{new_work_dir(spark)}/vocabulary"
    )
    return with_running_sum(vocabulary, "rank", lit(1), ["term"]).select(
        "term",
        (col("rank") - 1).alias("term_index"),
        "term_count",
        "document_count",
        "idf",
    )


def tfidf_weights(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the sparse TF-IDF matrix as one row per post and term, L2-normalised per post."""
    posts = spark.read.parquet(f"{input_dir}/posts.parquet")
    lemmas = spark.read.parquet(f"{input_dir}/word_lemmas.parquet")
    stop_words = spark.read.parquet(f"{input_dir}/stop_words.parquet")

    counts = count_terms(posts, lemmas, stop_words)
    vocabulary = fit_vocabulary(
        counts, posts.count(), f"{new_work_dir(spark)}/vocabulary"
    )
    return compute_tfidf_weights(counts, vocabulary).select(
        "post_id", inline(arrays_zip("term", "term_count", "weight"))
    )


def posts_with_tfidf(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each post's text, topic and TF-IDF statistics for the deployed control model."""
    posts = spark.read.parquet(f"{input_dir}/posts.parquet")
    lemmas = spark.read.parquet(f"{input_dir}/word_lemmas.parquet")
    stop_words = spark.read.parquet(f"{input_dir}/stop_words.parquet")
    validate_input_schemas(posts=posts, word_lemmas=lemmas, stop_words=stop_words)

    counts = count_terms(posts, lemmas, stop_words)
    vocabulary = fit_vocabulary(
        counts, posts.count(), f"{new_work_dir(spark)}/vocabulary"
    )
    return summarize_weights(
        posts, compute_tfidf_weights(counts, vocabulary), vocabulary.count()
    ).select("post_id", "text", "topic", *TFIDF_STATISTICS)


def tfidf_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the total, maximum and mean TF-IDF weight of each post."""
    return posts_with_tfidf(spark, input_dir).select("post_id", *TFIDF_STATISTICS)


def tfidf_pca(
    spark: SparkSession, input_dir: str, components: int = TFIDF_COMPONENTS
) -> DataFrame:
    """Return each post's centred ``scores`` on the top principal components of the full matrix."""
    posts = spark.read.parquet(f"{input_dir}/posts.parquet")
    lemmas = spark.read.parquet(f"{input_dir}/word_lemmas.parquet")
    stop_words = spark.read.parquet(f"{input_dir}/stop_words.parquet")

    counts = count_terms(posts, lemmas, stop_words)
    vocabulary = fit_vocabulary(
        counts, posts.count(), f"{new_work_dir(spark)}/vocabulary"
    )
    weights = compute_tfidf_weights(counts, vocabulary).checkpoint()
    return sparse_principal_components(weights, posts, components)


def build_tfidf_post_features(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ``control_post_features``: TF-IDF statistics, text cluster and centroid distances."""
    table_dir = f"{output_dir or new_work_dir(spark)}/control_post_features"
    posts = spark.read.parquet(f"{input_dir}/posts.parquet")
    lemmas = spark.read.parquet(f"{input_dir}/word_lemmas.parquet")
    stop_words = spark.read.parquet(f"{input_dir}/stop_words.parquet")
    validate_input_schemas(posts=posts, word_lemmas=lemmas, stop_words=stop_words)

    post_count = posts.count()
    counts = count_terms(posts, lemmas, stop_words)
    vocabulary = fit_vocabulary(counts, post_count, f"{new_work_dir(spark)}/vocabulary")
    weights = compute_tfidf_weights(counts, vocabulary).checkpoint()
    scores = sparse_principal_components(weights, posts, TFIDF_COMPONENTS)
    features = (
        summarize_weights(posts, weights, vocabulary.count())
        .select("post_id", "text", "topic", *TFIDF_STATISTICS)
        .join(text_cluster_features(scores, CLUSTERING_RUNS), "post_id")
    )
    features.write.mode("overwrite").parquet(table_dir)

    stored_features = spark.read.parquet(table_dir)
    row_count, id_count = stored_features.agg(
        count("*"), count_distinct("post_id")
    ).first()
    if not row_count == id_count == post_count:
        raise ValueError(
            f"Stored {row_count} rows for {id_count} ids, expected {post_count}"
        )
    return stored_features


def merge_new_post_features(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    cutoff: str = TEST_PERIOD_START,
) -> DataFrame:
    """Upsert TF-IDF features for new posts using the saved vocabulary, without refitting it.

    The initial load fits the vocabulary on posts with at least one event before ``cutoff`` and
    writes their features to ``tfidf_features``. Every run then inserts the posts missing from
    the table. Existing rows never change, so models trained on them stay valid.
    """
    output_dir = output_dir or new_work_dir(spark)
    vocabulary_dir = f"{output_dir}/tfidf_vocabulary"
    table_dir = f"{output_dir}/tfidf_features"
    posts = spark.read.parquet(f"{input_dir}/posts.parquet")
    lemmas = spark.read.parquet(f"{input_dir}/word_lemmas.parquet")
    stop_words = spark.read.parquet(f"{input_dir}/stop_words.parquet")
    events = spark.read.parquet(f"{input_dir}/feed_events.parquet")
    validate_input_schemas(
        posts=posts, word_lemmas=lemmas, stop_words=stop_words, feed_events=events
    )
    ensure_checkpoint_dir(spark)

    if get_latest_version_dir(spark, table_dir) is None:
        is_train = col("ts") < lit(cutoff).cast("timestamp_ntz")
        train_posts = posts.join(
            events.filter(is_train).select("post_id").distinct(), "post_id"
        )
        counts = count_terms(train_posts, lemmas, stop_words)
        vocabulary = fit_vocabulary(counts, train_posts.count(), vocabulary_dir)
        post_flags = train_posts.select("post_id", lit(False).alias("is_new"))
        features = summarize_weights(
            post_flags, compute_tfidf_weights(counts, vocabulary), vocabulary.count()
        )
        commit_version(features, table_dir, ["post_id"])

    schema = spark.read.parquet(get_latest_version_dir(spark, table_dir)).schema
    stored_features = read_upserted(spark, table_dir, ["post_id"], schema)
    new_posts = posts.join(stored_features, "post_id", "left_anti").checkpoint()
    if not new_posts.isEmpty():
        counts = count_terms(new_posts, lemmas, stop_words)
        vocabulary = spark.read.parquet(vocabulary_dir)
        post_flags = new_posts.select("post_id", lit(True).alias("is_new"))
        features = summarize_weights(
            post_flags, compute_tfidf_weights(counts, vocabulary), vocabulary.count()
        )
        commit_version(features, table_dir, ["post_id"])

    return read_upserted(spark, table_dir, ["post_id"], schema)


def sum_term_vectors(uses: DataFrame, key: str, vectors: DataFrame) -> DataFrame:
    """Return the weighted sum of term vectors (``sums``) and the row count (``rows``) per ``key``.

    Each row of ``uses`` contributes ``weight`` times the vector of its ``used`` term. A shuffle
    join on term spreads a key's rows across all tasks, each of which then shuffles a partial sum
    vector for that key. Most rows reference frequent terms, so those vectors are broadcast and
    summed within the key's existing partition. Only rows with rare terms need a shuffle join.
    """
    min_count = 0
    if vectors.count() > MAX_BROADCAST_TERMS:
        counts = vectors.select("term_count").orderBy(desc("term_count"))
        min_count = (
            counts.limit(MAX_BROADCAST_TERMS + 1).agg(F.min("term_count")).first()[0]
            + 1
        )
    frequent_vectors, rare_vectors = (
        vectors.filter(condition).select(col("term").alias("used"), "vector")
        for condition in (col("term_count") >= min_count, col("term_count") < min_count)
    )
    joined = uses.join(broadcast(frequent_vectors), "used")
    if min_count:
        unmatched = uses.join(
            broadcast(frequent_vectors.select("used")), "used", "left_anti"
        )
        joined = joined.unionByName(unmatched.join(rare_vectors, "used"))
    sums = [F.sum(col("weight") * col("vector")[dim]) for dim in range(WORD_VECTOR_DIM)]
    return joined.groupBy(key).agg(array(*sums).alias("sums"), count("*").alias("rows"))


def train_word_vectors(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    window: int = 5,
    steps: int = 2,
) -> DataFrame:
    """Train term vectors on a co-occurrence graph and average them into one vector per post.

    An edge's weight is the number of co-occurrences within ``window`` terms times their positive
    pointwise mutual information (PPMI). Vectors are initialised randomly, and each step replaces
    them with the L2-normalised weighted sum of their neighbours' (Chen et al., "Fast and Accurate
    Network Embeddings via Very Sparse Random Projection", 2019). Unlike MLlib's Word2Vec, this
    does not need the vocabulary to fit on a single node. A post without terms gets a zero vector.

    ``term_vectors`` and ``post_vectors`` are written to one new version under ``word_vectors``,
    which is complete once ``post_vectors`` is written. Returns their union, labelled by ``kind``.
    """
    posts = spark.read.parquet(f"{input_dir}/posts.parquet")
    lemmas = spark.read.parquet(f"{input_dir}/word_lemmas.parquet")
    stop_words = spark.read.parquet(f"{input_dir}/stop_words.parquet")
    validate_input_schemas(posts=posts, word_lemmas=lemmas, stop_words=stop_words)
    work = WorkTables(spark)
    version_dir = get_next_version_dir(
        spark, f"{output_dir or work.folder}/word_vectors", "post_vectors"
    )

    tokens = posexplode(regexp_extract_all("word", lit(TERM_PATTERN), 0)).alias(
        "part", "term"
    )
    ordered_terms = sort_array(collect_list(struct("position", "part", "term")))["term"]
    documents = (
        lemmatize_words(posts, lemmas)
        .select("post_id", "position", tokens)
        .join(stop_words, col("term") == col("word"), "left_anti")
        .groupBy("post_id")
        .agg(ordered_terms.alias("terms"))
    )
    documents = work.store(documents, "texts")
    token_count = documents.agg(zeroifnull(F.sum(size("terms")))).first()[0]
    context_windows = transform(
        "terms",
        lambda term, i: struct(
            term.alias("term"), F.slice("terms", i + 2, window).alias("next")
        ),
    )
    # Count pairs in canonical order, with partitions small enough to aggregate in memory.
    pair_cols = "term", "neighbour"
    pairs = (
        documents.repartition(task_count(documents, token_count), "post_id")
        .select(inline(context_windows))
        .select("term", explode("next").alias("neighbour"))
        .select(
            least(*pair_cols).alias("term"), greatest(*pair_cols).alias("neighbour")
        )
        .groupBy(*pair_cols)
        .agg(count("*").alias("together"))
    )
    pairs = work.store(pairs, "pairs")

    occurrences = documents.select("post_id", explode("terms").alias("term"))
    cooccurrences = pairs.select(explode(array(*pair_cols)).alias("term"), "together")
    terms = (
        occurrences.select("term", lit(1).alias("term_count"))
        .unionByName(cooccurrences, allowMissingColumns=True)
        .groupBy("term")
        .agg(
            F.sum("term_count").alias("term_count"), F.sum("together").alias("meetings")
        )
    )
    terms = work.store(terms, "terms")
    total_cooccurrences = terms.agg(F.sum("meetings")).first()[0] or 1
    marginal_counts = terms.select("term", "meetings")

    def build_edge(src: str, dst: str) -> Column:
        observed = col("together") * when(col(src) == col(dst), 2).otherwise(1)
        expected = col(f"{src}_meetings") / total_cooccurrences * col(f"{dst}_meetings")
        weight = (observed * log(observed / expected)).alias("weight")
        return struct(col(src).alias("term"), col(dst).alias("used"), weight)

    # Emit an edge in each direction. A term paired with itself gets one edge with double the count.
    pair_edges = array(
        build_edge(*pair_cols),
        when(col("term") != col("neighbour"), build_edge(*pair_cols[::-1])),
    )
    edges = (
        pairs.join(marginal_counts.toDF("term", "term_meetings"), "term")
        .join(marginal_counts.toDF("neighbour", "neighbour_meetings"), "neighbour")
        .select(inline(pair_edges))
        .filter(col("weight") > 0)
        .union(terms.select("term", col("term").alias("used"), lit(SELF_WEIGHT)))
    )
    # Co-locate each term's edges so every step shuffles one partial sum per term, not one per task.
    edges = edges.repartition(
        task_count(edges, pairs.count()), "term"
    ).sortWithinPartitions("term")
    edges = work.store(edges, "links")

    dims = lit(list(range(WORD_VECTOR_DIM)))
    initial_vector = transform(dims, lambda dim: xxhash64("term", dim) / 2.0**63)
    vectors = work.store(terms.withColumn("vector", initial_vector), "start")
    norm = sqrt(aggregate("sums", lit(0.0), lambda acc, x: acc + x * x))
    scaled_vector = transform("sums", lambda x: x / col("divisor")).alias("vector")
    for step in range(1, steps + 1):
        step_dir = (
            f"{version_dir}/term_vectors"
            if step == steps
            else f"{work.folder}/step_{step}"
        )
        (
            sum_term_vectors(edges, "term", vectors)
            .withColumn("divisor", norm)
            .join(terms.select("term", "term_count"), "term")
            .select("term", "term_count", scaled_vector)
            .write.mode("overwrite")
            .parquet(step_dir)
        )
        vectors = spark.read.parquet(step_dir)

    zero_vector = array_repeat(lit(0.0), WORD_VECTOR_DIM)
    post_terms = occurrences.select(
        "post_id", col("term").alias("used"), lit(1).alias("weight")
    )
    (
        sum_term_vectors(post_terms, "post_id", vectors)
        .withColumnRenamed("rows", "divisor")
        .select("post_id", col("divisor").alias("term_count"), scaled_vector)
        .join(posts.select("post_id"), "post_id", "right")
        .fillna({"term_count": 0})
        .withColumn("vector", coalesce("vector", zero_vector))
        .write.mode("overwrite")
        .parquet(f"{version_dir}/post_vectors")
    )
    post_vectors = spark.read.parquet(f"{version_dir}/post_vectors")
    term_rows, post_rows = (
        df.select(lit(kind), col(key).cast("string"), "term_count", "vector")
        for kind, key, df in (
            ("term", "term", vectors),
            ("post", "post_id", post_vectors),
        )
    )
    return term_rows.union(post_rows).toDF("kind", "item", "term_count", "vector")
