"""Learn a subword vocabulary that covers every word in the posts.

Words are tokenized left to right by greedy longest match. This always succeeds because every
character is a piece. Training iterates over the distinct words: in each round, Spark tokenizes them
with the current vocabulary and counts pieces and adjacent pairs. The most frequent pairs are merged
into new pieces, and the least frequent pieces are pruned to stay within the size limit.

Internally, word-initial pieces have a leading space so that one regex can tokenize a whole text.
The saved vocabulary uses the standard WordPiece format, with '##' before continuation pieces.
"""

from collections.abc import Collection
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    explode,
    length,
    lit,
    ltrim,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    substr,
    when,
    zeroifnull,
    zip_with,
)

from tallyvane.operators.running import with_running_sum
from tallyvane.plans.embeddings import MAX_SEQUENCE_LENGTH, TOKEN_PATTERN
from tallyvane.sources.schemas import validate_input_schemas
from tallyvane.sources.storage import (
    ensure_checkpoint_dir,
    new_work_dir,
    get_next_version_dir,
)

SPECIAL_TOKENS = ["[PAD]", "[UNK]", "[CLS]", "[SEP]"]
CONTINUATION_PREFIX = "##"
SINGLE_CHAR_PATTERN = " ?[^ ]"
# Piece length can double each round, so without a cap a very long word makes the regex too large.
MAX_PIECE_LENGTH = 32


def _build_trie_regex(pieces: Collection[str]) -> str:
    """Build a regex that matches the longest piece, checking each shared prefix only once."""
    branches = [
        first_char + _build_trie_regex([piece[1:] for piece in group])
        for first_char, group in groupby(
            sorted(filter(None, pieces)), key=lambda piece: piece[0]
        )
    ]
    return f"(?:{'|'.join(branches)}){'?' * ('' in pieces)}" if branches else ""


def split_into_pieces(text: Column, multichar_pieces: Collection[str]) -> Column:
    """Tokenize space-prefixed words by greedy longest match, falling back to single characters.

    Multi-character pieces are alphanumeric, so they need no regex escaping.
    """
    pattern = "|".join(
        filter(None, [_build_trie_regex(multichar_pieces), SINGLE_CHAR_PATTERN])
    )
    return regexp_extract_all(text, lit(pattern), 0)


def _is_multichar(piece: Column | str) -> Column:
    return length(ltrim(piece)) > 1


def learn_multichar_pieces(
    word_counts: DataFrame, max_pieces: int, rounds: int
) -> list[str]:
    """Learn up to ``max_pieces`` multi-character pieces from the ``word`` and ``count`` columns.

    Pieces and candidate merges are ranked by frequency, with ties broken lexicographically. Pairs
    overlap, so their counts overestimate their frequency after merging. Each round therefore limits
    the number of merges, and the limit decreases in later rounds. Only about ``max_pieces`` counts
    are collected to the driver.
    """
    pieces = []
    for round_index in range(rounds if max_pieces > 0 else 0):
        merge_limit = max_pieces * (rounds - round_index) // (2 * rounds) + 1
        pairs = zip_with(
            "cut", F.slice("cut", 2, size("cut")), lambda a, b: concat(a, b)
        )
        candidates = (
            word_counts.select(
                "count", split_into_pieces(col("word"), pieces).alias("cut")
            )
            .select(
                "count", size("cut").alias("length"), posexplode(concat("cut", pairs))
            )
            .filter(_is_multichar("col") & (length("col") <= MAX_PIECE_LENGTH))
            .withColumn("is_pair", col("pos") >= col("length"))
            .groupBy(col("col").alias("piece"), "is_pair")
            .agg(F.sum("count").alias("uses"))
            .orderBy("is_pair", desc("uses"), "piece")
            .take(len(pieces) + merge_limit)
        )
        ranked = sorted(candidates, key=lambda row: (-row.uses, row.piece))
        previous_pieces = pieces
        pieces = sorted(row.piece for row in ranked[:max_pieces])
        if pieces == previous_pieces:
            break
    return pieces


def learn_vocabulary(posts: DataFrame, vocabulary_size: int, rounds: int) -> DataFrame:
    """Return each ``token`` with its contiguous, zero-based ``token_id`` and its ``piece_count``.

    Special tokens get the lowest IDs. Every character is included in each form observed
    (word-initial or continuation), even if the characters alone exceed ``vocabulary_size``.
    """
    spark = posts.sparkSession
    ensure_checkpoint_dir(spark)
    word_counts = (
        posts.select(
            explode(regexp_extract_all("text", lit(TOKEN_PATTERN), 0)).alias("word")
        )
        .groupBy(concat(lit(" "), "word").alias("word"))
        .count()
        .checkpoint()
    )

    def count_pieces(pieces: Collection[str]) -> DataFrame:
        piece = explode(split_into_pieces(col("word"), pieces)).alias("piece")
        return (
            word_counts.select(piece, "count")
            .groupBy("piece")
            .agg(F.sum("count").alias("piece_count"))
        )

    characters = count_pieces([]).select("piece").checkpoint()
    max_pieces = vocabulary_size - len(SPECIAL_TOKENS) - characters.count()
    continuation_token = concat(lit(CONTINUATION_PREFIX), "piece")
    token = when(col("piece").startswith(" "), ltrim("piece")).otherwise(
        continuation_token
    )
    token_counts = (
        count_pieces(learn_multichar_pieces(word_counts, max_pieces, rounds))
        .join(characters, "piece", "full")
        .select(token.alias("token"), zeroifnull("piece_count").alias("piece_count"))
    )
    indexed = with_running_sum(
        token_counts, "token_id", lit(1), [desc("piece_count"), "token"]
    )
    special_tokens = spark.range(len(SPECIAL_TOKENS), numPartitions=1).select(
        lit(SPECIAL_TOKENS)[col("id")].alias("token"), lit(0).cast("long"), col("id")
    )
    shifted_token_id = col("token_id") + len(SPECIAL_TOKENS) - 1
    return indexed.withColumn("token_id", shifted_token_id).union(special_tokens)


def encode_with_subwords(posts: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Return each post's truncated ``token_ids`` and its ``piece_count`` before truncation.

    To fit the encoder's maximum length, a sequence holds [CLS], the first 510 pieces and [SEP].
    Only out-of-vocabulary characters map to [UNK], so a saved vocabulary can encode new posts.
    """
    token = col("token")
    piece = (
        when(token.isin(SPECIAL_TOKENS), token)
        .when(
            token.startswith(CONTINUATION_PREFIX),
            substr(token, lit(len(CONTINUATION_PREFIX) + 1)),
        )
        .otherwise(concat(lit(" "), token))
    )
    piece_ids = vocabulary.select(piece.alias("piece"), "token_id")
    multichar_pieces = piece_ids.filter(
        _is_multichar("piece") & ~col("piece").isin(SPECIAL_TOKENS)
    )
    multichar_pieces = [row.piece for row in multichar_pieces.collect()]

    words = regexp_extract_all(coalesce("text", lit("")), lit(TOKEN_PATTERN), 0)
    pieces = split_into_pieces(
        concat(lit(" "), array_join(words, " ")), multichar_pieces
    )
    sequence = concat(
        lit(["[CLS]"]), F.slice("pieces", 1, MAX_SEQUENCE_LENGTH - 2), lit(["[SEP]"])
    )
    ordered_ids = sort_array(collect_list(struct("position", "token_id")))["token_id"]
    # Repartition before exploding, while the data is compact, so the groupBy needs no shuffle.
    return (
        posts.select("post_id", "text")
        .repartition("post_id")
        .select("post_id", pieces.alias("pieces"))
        .withColumn("piece_count", size("pieces").cast("long"))
        .select(
            "post_id",
            "piece_count",
            posexplode_outer(sequence).alias("position", "piece"),
        )
        .join(piece_ids, "piece", "left")
        .fillna({"token_id": SPECIAL_TOKENS.index("[UNK]")})
        .groupBy("post_id", "piece_count")
        .agg(ordered_ids.alias("token_ids"))
    )


def learn_post_subwords(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    vocabulary_size: int = 4_000,
    rounds: int = 16,
) -> DataFrame:
    """Learn a subword vocabulary from all posts, save it, and encode the posts with the saved copy.

    ``vocabulary`` and ``sequences`` are written to the same new version directory under
    ``subwords``. The version is complete only once ``sequences`` is written, so the two are always
    consistent. Returns the union of both, distinguished by the ``kind`` column.
    """
    posts = spark.read.parquet(f"{input_dir}/posts.parquet")
    validate_input_schemas(posts=posts)
    version_dir = get_next_version_dir(
        spark, f"{output_dir or new_work_dir(spark)}/subwords", "sequences"
    )

    vocabulary = learn_vocabulary(posts, vocabulary_size, rounds)
    vocabulary.write.mode("overwrite").parquet(f"{version_dir}/vocabulary")
    vocabulary = spark.read.parquet(f"{version_dir}/vocabulary")
    sequences = encode_with_subwords(posts, vocabulary)
    sequences.write.mode("overwrite").parquet(f"{version_dir}/sequences")

    token_rows = vocabulary.select(
        lit("token"), "token", "piece_count", array("token_id")
    )
    post_rows = spark.read.parquet(f"{version_dir}/sequences").select(
        lit("post"), col("post_id").cast("string"), "piece_count", "token_ids"
    )
    return token_rows.union(post_rows).toDF("kind", "item", "piece_count", "token_ids")
