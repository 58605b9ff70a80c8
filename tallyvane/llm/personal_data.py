"""Detect and redact personal data (PII) using fixed regexes and patterns learned from the corpus.

Regular expressions match email addresses, IP addresses, card numbers and phone numbers, which serve
as seeds. Their context words, such as "call me on", become lexical patterns. As in Snowball
(Agichtein and Gravano, 2000), a pattern is trusted if most identifiers it matches are known PII,
and the other identifiers matched by a trusted pattern are then labeled as PII too.
"""

import hashlib
import logging
import re
from collections.abc import Iterator
from itertools import count, islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    array_sort,
    arrow_udf,
    bit_or,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    lit,
    max_by,
    product,
    sha2,
    shiftright,
    signum,
    size,
    struct,
    transform,
    unhex,
    when,
)

from tallyvane.sources.storage import ensure_checkpoint_dir, new_work_dir

logger = logging.getLogger(__name__)

# Group 1 captures the seed. The second alternative consumes runs in which no match can start,
# keeping the search linear on very long words and numbers.
SEED_PATTERNS = {
    "email": re.compile(
        r"([A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)|[A-Za-z0-9._%+-]+"
    ),
    "ip": re.compile(r"([0-9]+\.[0-9]+\.[0-9]+\.[0-9]+)|[0-9]+"),
    "card": re.compile(r"([0-9](?:[ -]?[0-9])+)"),
    "phone": re.compile(r"(\+[0-9][ ().0-9-]+[0-9])"),
}
KINDS = list(SEED_PATTERNS)
# Candidate identifiers: groups of digits, or a word containing a digit or an @.
CANDIDATE_PATTERN = re.compile(
    r"(?<![\w.@%+-])"
    r"(?:\+?\(?[0-9]+(?:[ ().-]{1,2}[0-9]+)+(?![\w@])|(?=[\w.%+-]*[0-9@])[\w.@%+-]+(?::+\w+)*)"
)
IDENTIFIER_PREFILTER_PATTERN = "[0-9@]"

# A pattern has up to this many words, preceded or followed by IDENTIFIER_PLACEHOLDER.
MAX_PATTERN_WORDS = 3
IDENTIFIER_PLACEHOLDER = "_"
SEPARATORS_TO_SPACES = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
)
# Phrases are counted only if they pass a single-hash Bloom filter with this many 64-bit cells. A
# false positive shuffles an extra row but does not affect results.
FILTER_CELLS = 2**20
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Discovered identifiers always have lower confidence than seeds, to prevent semantic drift.
DISCOVERY_DISCOUNT = 0.9
# Confidences never decrease between rounds, so at this precision they converge quickly.
CONFIDENCE_DIGITS = 2
MENTIONS_PER_BATCH = 100_000

Span = tuple[str, int, int]


def _is_valid_identifier(kind: str, value: str) -> bool:
    if kind == "email":
        return True
    if kind == "ip":
        octets = [octet.lstrip("0") for octet in value.split(".")]
        return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)
    digits = [int(character) for character in value if character.isdigit()]
    if kind == "phone":
        return 10 <= len(digits) <= 15
    luhn_sum = sum(digits[::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )
    return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0


def find_seed_spans(text: str) -> list[Span]:
    """Return the valid leftmost non-overlapping matches of each kind, sorted by start offset."""
    spans = [
        (kind, *match.span())
        for kind, pattern in SEED_PATTERNS.items()
        if kind != "email" or "@" in text
        for match in pattern.finditer(text)
        if match[1] and _is_valid_identifier(kind, match[1])
    ]
    return sorted(spans, key=lambda span: span[1])


def _find_candidate_spans(
    text: str, seeds: list[Span], min_length: int
) -> Iterator[tuple[int, int]]:
    """Yield the spans of candidate identifiers that do not overlap a seed."""
    seed_mask = bytearray(len(text))
    for _, start, end in seeds:
        seed_mask[start:end] = b"\1" * (end - start)
    for match in CANDIDATE_PATTERN.finditer(text):
        start = match.start()
        length = len(match[0].rstrip(".%+-"))
        if length >= min_length and not any(seed_mask[start : start + length]):
            yield start, start + length


def _tokenize_words(text: str) -> list[bytes]:
    return text.lower().encode().translate(SEPARATORS_TO_SPACES).split()


def _hash_phrases(words: list[bytes]) -> list[np.ndarray]:
    """Return an array of word n-gram hashes for each n from 1 to ``MAX_PATTERN_WORDS``."""
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
    )
    ngram_hashes = [word_hashes]
    for offset in range(1, MAX_PATTERN_WORDS):
        ngram_hashes.append(
            ngram_hashes[-1][:-1] * HASH_MULTIPLIER + word_hashes[offset:]
        )
    return [hashes.view(np.int64) for hashes in ngram_hashes]


def _extract_context_words(text: str, pos: int, direction: int) -> list[bytes]:
    """Return the whole words after ``pos``, or before it if ``direction`` is -1, nearest first.

    The window grows until the words are complete or it contains a digit, which ends the pattern.
    """
    width = 64
    while True:
        window = (
            text[pos : pos + width]
            if direction > 0
            else text[max(0, pos - width) : pos]
        )
        words = _tokenize_words(window)[::direction]
        if len(words) > MAX_PATTERN_WORDS or len(window) < width:
            return words[:MAX_PATTERN_WORDS]
        if re.search("[0-9]", window):
            return words
        width *= 4


def _extract_context_patterns(
    text: str, start: int, end: int
) -> Iterator[tuple[str, int]]:
    """Yield each context pattern around a span, with the hash of its phrase.

    Phrases containing digits are skipped because they may be PII themselves.
    """
    before = _extract_context_words(text, start, -1)[::-1]
    after = _extract_context_words(text, end, 1)
    phrases = [
        (before[first:], f"{{}} {IDENTIFIER_PLACEHOLDER}")
        for first in range(len(before))
    ]
    phrases += [
        (after[: last + 1], f"{IDENTIFIER_PLACEHOLDER} {{}}")
        for last in range(len(after))
    ]
    for words, template in phrases:
        phrase = b" ".join(words).decode()
        if not re.search("[0-9]", phrase):
            yield template.format(phrase), _hash_phrases(words)[len(words) - 1].item()


def find_mentions(
    documents: DataFrame, text_col: str = "text", min_length: int = 6
) -> DataFrame:
    """Materialize one row per context pattern of each seed or candidate identifier.

    Candidates must have at least ``min_length`` characters, and only seeds have a ``kind``. The
    identifier is stored only as its hash, ``instance``. Pass the result to the functions below,
    otherwise each of them rescans the texts to recompute it.
    """
    fields = {
        "text_key": "binary",
        "start": "int64",
        "end": "int64",
        "kind": "string",
        "instance": "int64",
        "pattern": "string",
        "phrase": "int64",
    }

    def extract_mentions(text: str) -> Iterator[tuple]:
        text_key = hashlib.sha256(text.encode()).digest()
        seeds = find_seed_spans(text)
        candidates = [
            (None, *span) for span in _find_candidate_spans(text, seeds, min_length)
        ]
        for kind, start, end in seeds + candidates:
            instance_hash = xxhash.xxh64_intdigest(text[start:end].encode()) - 2**63
            for pattern, phrase_hash in _extract_context_patterns(text, start, end):
                yield text_key, start, end, kind, instance_hash, pattern, phrase_hash

    def extract_partition_mentions(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        texts = (text.as_py() for batch in batches for text in batch[0])
        mentions = (mention for text in texts for mention in extract_mentions(text))
        while rows := list(islice(mentions, MENTIONS_PER_BATCH)):
            yield pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(fields)))

    mentions_dir = f"{new_work_dir(documents.sparkSession)}/mentions"
    (
        documents.select(text_col)
        .filter(col(text_col).rlike(IDENTIFIER_PREFILTER_PATTERN))
        .mapInArrow(
            extract_partition_mentions,
            "text_key binary, start long, end long, kind string, instance long,"
            " pattern string, phrase long",
        )
        .write.parquet(mentions_dir)
    )
    return documents.sparkSession.read.parquet(mentions_dir)


def _count_phrases(texts: DataFrame, phrases: DataFrame) -> DataFrame:
    """Count the ``occurrences`` of each ``phrase`` hash, plus any Bloom filter false positives."""
    cell_mask = FILTER_CELLS - 1
    cell_index = shiftright("phrase", 6).bitwiseAND(cell_mask)
    bit = call_function("shiftleft", lit(1).cast("long"), col("phrase").bitwiseAND(63))
    nonzero_cells = phrases.groupBy(cell_index).agg(bit_or(bit)).toArrow()

    def count_filter_matches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        bloom_filter = np.zeros(cell_mask + 1, np.int64)
        bloom_filter[nonzero_cells[0].to_numpy()] = nonzero_cells[1].to_numpy()
        for batch in batches:
            matches = []
            for text in batch[0]:
                hashes = np.concatenate(
                    _hash_phrases(_tokenize_words(text.as_py() or ""))
                )
                bits = bloom_filter.take((hashes >> 6) & cell_mask) >> (hashes & 63)
                matches.append(hashes.compress(bits & 1))
            unique_hashes, counts = np.unique(
                np.concatenate(matches), return_counts=True
            )
            yield pa.record_batch({"phrase": unique_hashes, "count": counts})

    return (
        texts.filter(lit(len(nonzero_cells) > 0))
        .mapInArrow(count_filter_matches, "phrase long, count long")
        .groupBy("phrase")
        .agg(F.sum("count").alias("occurrences"))
    )


def learn_patterns(
    documents: DataFrame,
    text_col: str = "text",
    min_instances: int = 3,
    min_specificity: float = 0.25,
    min_confidence: float = 0.5,
    max_rounds: int | None = None,
    mentions: DataFrame | None = None,
) -> DataFrame:
    """Bootstrap lexical patterns that indicate PII from the full corpus.

    A bipartite graph links each pattern to the distinct identifiers it matches, so duplicate texts
    add no evidence. A pattern is trusted if:

    - it matches at least ``min_instances`` known identifiers;
    - at least ``min_specificity`` of its phrase's occurrences are adjacent to an identifier, which
      excludes stop words like "the";
    - the mean confidence of its identifiers (1 for a seed) is at least ``min_confidence``.

    Scoring repeats until the confidences converge. A warning is logged if ``max_rounds`` stops it
    early. Returns ``pattern``, its most common ``kind`` (ties go to the last alphabetically) and
    ``confidence``. Texts and identifiers have no maximum length, null and empty texts are ignored,
    and empty input produces no patterns.
    """
    spark = documents.sparkSession
    ensure_checkpoint_dir(spark)
    graph = (
        (mentions or find_mentions(documents, text_col))
        .groupBy("pattern", "phrase", "instance")
        .agg(F.max("kind").alias("kind"), F.count("*").alias("mentions"))
        .checkpoint()
    )
    frequent_patterns = (
        graph.groupBy("pattern", "phrase")
        .agg(F.count("*").alias("instances"), F.sum("mentions").alias("mentions"))
        .filter(col("instances") >= min_instances)
        .checkpoint()
    )
    specific_patterns = (
        frequent_patterns.join(
            _count_phrases(documents.select(text_col), frequent_patterns), "phrase"
        )
        .filter(col("mentions") >= min_specificity * col("occurrences"))
        .select("pattern", "instances")
    )
    # Materialize the table to give Spark accurate size statistics, so it can broadcast a small
    # table or split skewed pattern keys when it has to shuffle.
    work_dir = new_work_dir(spark)
    specific_patterns.write.parquet(f"{work_dir}/specific")
    edges = graph.join(spark.read.parquet(f"{work_dir}/specific"), "pattern")
    seeds = edges.filter(col("kind").isNotNull()).select(
        "instance", struct(lit(1.0).alias("confidence"), "kind").alias("belief")
    )
    edges = edges.select("pattern", "instances", "instance")

    evidence, stats = seeds, (0, None)
    for round_number in count(1):
        known_instances = evidence.groupBy("instance").agg(
            F.max("belief").alias("belief")
        )
        (
            edges.join(known_instances, "instance")
            .groupBy("pattern", "instances", "belief.kind")
            .agg(
                F.sum("belief.confidence").alias("weight"), F.count("*").alias("known")
            )
            .groupBy("pattern", "instances")
            .agg(
                max_by("kind", struct(F.round("weight", 9), "kind")).alias("kind"),
                F.round(F.sum("weight") / col("instances"), 9).alias("mean"),
                F.sum("known").alias("known"),
            )
            .filter((col("known") >= min_instances) & (col("mean") >= min_confidence))
            .select(
                "pattern",
                "kind",
                F.round("mean", CONFIDENCE_DIGITS).alias("confidence"),
            )
            .write.parquet(f"{work_dir}/trusted_{round_number}")
        )
        trusted_patterns = spark.read.parquet(f"{work_dir}/trusted_{round_number}")
        confidence_sum = F.sum(col("confidence").cast("decimal(10, 9)"))
        prev_stats = stats
        stats = tuple(trusted_patterns.agg(F.count("*"), confidence_sum).first())
        if stats == prev_stats:
            break
        if max_rounds is not None and round_number >= max_rounds:
            logger.warning("Patterns may still change after round %d", round_number)
            break
        # Noisy-OR: an identifier is PII unless every trusted pattern that matches it is wrong.
        confidence = DISCOVERY_DISCOUNT * (1 - product(1 - col("confidence")))
        kind = max_by("kind", struct("confidence", "kind"))
        discovered_instances = (
            edges.join(trusted_patterns, "pattern")
            .groupBy("instance")
            .agg(
                struct(confidence.alias("confidence"), kind.alias("kind")).alias(
                    "belief"
                )
            )
        )
        evidence = seeds.unionByName(discovered_instances)
    return trusted_patterns


def _discover_spans(mentions: DataFrame, patterns: DataFrame) -> DataFrame:
    """Return the spans ``discovered`` by ``patterns`` for each ``text_key`` (the text's SHA-256)."""
    spark = mentions.sparkSession
    discoveries_dir = f"{new_work_dir(spark)}/discoveries"
    learned_span = struct("start", "end", "kind", lit(True).alias("learned"))
    (
        mentions.filter(col("kind").isNull())
        .drop("kind")
        .join(patterns, "pattern")
        .groupBy("text_key", "start", "end")
        .agg(max_by("kind", struct("confidence", "kind")).alias("kind"))
        .groupBy("text_key")
        .agg(collect_list(learned_span).alias("discovered"))
        .write.parquet(discoveries_dir)
    )
    return spark.read.parquet(discoveries_dir)


def find_spans(
    documents: DataFrame,
    patterns: DataFrame,
    text_col: str = "text",
    mentions: DataFrame | None = None,
) -> DataFrame:
    """Add a ``spans`` column with each text's seeds and the identifiers matched by ``patterns``.

    A span has ``start`` and an exclusive ``end`` in code points, ``kind``, and ``learned``. Spans
    are sorted by start, then in ``KINDS`` order; seeds of different kinds may overlap. Null and
    empty texts have no spans, and long texts are scanned in full. All rows are preserved, including
    duplicates. An existing ``spans`` column is replaced, and empty input produces empty output.
    """

    @arrow_udf("array<struct<start: long, end: long, kind: string, learned: boolean>>")
    def find_seeds_udf(texts: pa.Array) -> pa.Array:
        span_type = pa.struct(
            {"start": "int64", "end": "int64", "kind": "string", "learned": "bool"}
        )
        seed_spans = (
            find_seed_spans(text.as_py()) if text.is_valid else [] for text in texts
        )
        rows = [
            [(start, end, kind, False) for kind, start, end in spans]
            for spans in seed_spans
        ]
        return pa.array(rows, pa.list_(span_type))

    discovered_spans = _discover_spans(
        mentions or find_mentions(documents, text_col), patterns
    )
    text = col(text_col)
    with_seeds = documents.drop("spans").select(
        struct("*").alias("row"),
        unhex(sha2(text, 256)).alias("text_key"),
        find_seeds_udf(when(text.rlike(IDENTIFIER_PREFILTER_PATTERN), text)).alias(
            "seeds"
        ),
    )
    # The sort is stable, so seeds with the same start offset keep their order.
    all_spans = concat("seeds", coalesce("discovered", array()))
    spans = array_sort(
        all_spans, lambda a, b: signum(a["start"] - b["start"]).cast("int")
    )
    return with_seeds.join(discovered_spans, "text_key", "left").select(
        "row.*", spans.alias("spans")
    )


def redact(
    documents: DataFrame,
    patterns: DataFrame,
    text_col: str = "text",
    mentions: DataFrame | None = None,
) -> DataFrame:
    """Replace each span from ``find_spans`` with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans are merged under the first span's placeholder. Redacting a span can expose an
    adjacent seed that did not match before, which is then redacted too. All other characters, rows
    and columns are unchanged, including null texts.
    """

    def redact_text(text: str, discovered: list[dict]) -> str | None:
        learned_spans = [
            (span["kind"], span["start"], span["end"]) for span in discovered
        ]
        spans = sorted(find_seed_spans(text) + learned_spans, key=lambda span: span[1])
        if not spans:
            return None
        while spans:
            parts, position = [], 0
            for kind, start, end in spans:
                if start >= position:
                    parts += [text[position:start], f"[{kind.upper()}]"]
                position = max(position, end)
            text = "".join(parts) + text[position:]
            spans = find_seed_spans(text)
        return text

    # One UDF both finds and replaces seeds, as a second would double the Python workers per task.
    # It returns null for texts without PII to avoid serializing them back to the JVM.
    @arrow_udf("string")
    def redact_udf(texts: pa.Array, discovered: pa.Array) -> pa.Array:
        strings = (text.as_py() or "" for text in texts)
        return pa.array(map(redact_text, strings, discovered.to_pylist()), pa.string())

    discovered_spans = _discover_spans(
        mentions or find_mentions(documents, text_col), patterns
    )
    text = col("row")[text_col]
    redacted_text = redact_udf(
        when(text.rlike(IDENTIFIER_PREFILTER_PATTERN), text),
        coalesce("discovered", array()),
    )
    return (
        documents.select(struct("*").alias("row"))
        .withColumn("text_key", unhex(sha2(text, 256)))
        .join(discovered_spans, "text_key", "left")
        .select(
            col("row").withField(text_col, coalesce(redacted_text, text)).alias("row")
        )
        .select("row.*")
    )


def find_personal_data(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report the locations of PII in each document without including the values themselves.

    The four per-kind counts and ``base_sha256`` cover only seeds; ``spans`` also includes learned
    spans. If ``output_dir`` is set, the learned patterns and redacted documents are written there.
    """
    documents = spark.read.parquet(f"{input_dir}/documents.parquet")
    mentions = find_mentions(documents)
    patterns = learn_patterns(documents, mentions=mentions)
    if output_dir:
        patterns.write.mode("overwrite").parquet(f"{output_dir}/personal_data_patterns")
        redacted = redact(documents, patterns, mentions=mentions)
        redacted = redacted.withColumn("n_chars", F.length("text").cast("long"))
        redacted.write.mode("overwrite").parquet(f"{output_dir}/redacted_documents")

    seeds = F.filter("spans", lambda span: ~span["learned"])
    n_seeds = size(seeds).cast("long")
    serialized_seeds, serialized_spans = (
        array_join(
            transform(spans, lambda s: concat_ws(":", s.kind, s.start, s.end)), ","
        )
        for spans in (seeds, col("spans"))
    )
    return find_spans(documents, patterns, mentions=mentions).select(
        "doc_id",
        *((n_seeds - size(array_remove(seeds.kind, k))).alias(f"n_{k}") for k in KINDS),
        sha2(serialized_seeds, 256).alias("base_sha256"),
        serialized_spans.alias("spans"),
        (size("spans") - n_seeds).alias("n_learned"),
    )
