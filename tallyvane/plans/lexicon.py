"""Rule-based lemmatization of regularly inflected words that are missing from the lexicon.

Suffix replacement rules are learned from the lexicon's (form, lemma) entries, and a rule counts as
regular if enough entries support it. Applying the rules to an out-of-vocabulary word generates
candidate lemmas, which a semi join filters to known words. Existing lexicon entries, irregular or
not, always take precedence.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    concat,
    count,
    explode,
    greatest,
    least,
    left,
    length,
    lit,
    lower,
    sequence,
    split,
    struct,
    substr,
)

from tallyvane.plans.tfidf import WORD_DELIMITER_PATTERN
from tallyvane.sources.schemas import validate_input_schemas
from tallyvane.sources.storage import ensure_checkpoint_dir, new_work_dir

MIN_RULE_EXAMPLES = 10


def inflection_rules(
    lemmas: DataFrame, min_examples: int = MIN_RULE_EXAMPLES
) -> DataFrame:
    """Extract the suffix rules supported by at least ``min_examples`` lexicon entries.

    A rule is the non-empty ``ending`` and the ``replacement`` left after removing the longest
    common prefix of a form and its lemma. ``examples`` counts the supporting entries.
    """
    prefix_lengths = sequence(lit(0), least(length("form"), length("lemma")))
    common_prefix_length = array_max(
        F.filter(prefix_lengths, lambda n: left("form", n) == left("lemma", n))
    )
    return (
        lemmas.select(
            substr("form", common_prefix_length + 1).alias("ending"),
            substr("lemma", common_prefix_length + 1).alias("replacement"),
        )
        .filter(col("ending") != "")
        .groupBy("ending", "replacement")
        .agg(count("*").alias("examples"))
        .filter(col("examples") >= min_examples)
    )


def derive_lemmas(words: DataFrame, lemmas: DataFrame, rules: DataFrame) -> DataFrame:
    """Derive a ``lemma`` for each ``form`` in ``words`` that appears in neither lexicon column.

    Each rule whose ending is a proper suffix yields one candidate, which is valid if it is a
    lexicon lemma or appears in ``words``. The shortest is selected, with ties broken by code point.
    The suffix is the join key, so a word is only compared with the rules that apply to it.
    """
    max_suffix_length = rules.agg(F.max(length("ending"))).first()[0] or 1
    lexicon_words = lemmas.select(explode(array("form", "lemma")).alias("form"))
    known_words = words.select(col("form").alias("lemma")).union(lemmas.select("lemma"))

    form_length = length("form")
    stem_length = col("cut")
    stem_lengths = sequence(
        greatest(form_length - max_suffix_length, lit(1)), form_length - 1
    )
    return (
        words.filter(form_length > 1)
        .join(lexicon_words, "form", "left_anti")
        .select("form", explode(stem_lengths).alias("cut"))
        .withColumn("ending", substr("form", stem_length + 1))
        .join(rules, "ending")
        .select("form", concat(left("form", stem_length), "replacement").alias("lemma"))
        .join(known_words, "lemma", "left_semi")
        .groupBy("form")
        .agg(F.min(struct(length("lemma"), "lemma"))["lemma"].alias("lemma"))
    )


def extend_lemma_lexicon(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    min_examples: int = MIN_RULE_EXAMPLES,
) -> DataFrame:
    """Write ``extended_lexicon``: all existing entries, plus one per word lemmatized by a rule.

    Words are the alphabetic tokens of the lower-cased posts. ``origin`` is 'listed' or 'rule', and
    ``word_count`` is the form's frequency. ``lemmatize_posts`` accepts the table as its
    ``lexicon_path``. The rules are written to ``inflection_rules`` in the same directory.
    """
    output_dir = output_dir or new_work_dir(spark)
    posts = spark.read.parquet(f"{input_dir}/posts.parquet")
    lemmas = spark.read.parquet(f"{input_dir}/word_lemmas.parquet")
    validate_input_schemas(posts=posts, word_lemmas=lemmas)
    ensure_checkpoint_dir(spark)

    # Materialize the rules for size statistics. If small, they are broadcast to avoid a shuffle.
    rules = inflection_rules(lemmas, min_examples)
    rules.write.mode("overwrite").parquet(f"{output_dir}/inflection_rules")
    rules = spark.read.parquet(f"{output_dir}/inflection_rules")
    words = (
        posts.select(
            explode(split(lower("text"), WORD_DELIMITER_PATTERN)).alias("form")
        )
        .filter(col("form").rlike(r"\A\p{L}+\z"))
        .groupBy("form")
        .agg(count("*").alias("word_count"))
        .checkpoint()
    )
    lexicon = (
        lemmas.select("form", "lemma", lit("listed").alias("origin"))
        .unionByName(
            derive_lemmas(words, lemmas, rules).withColumn("origin", lit("rule"))
        )
        .join(words, "form", "left")
        .fillna({"word_count": 0})
    )
    lexicon.write.mode("overwrite").parquet(f"{output_dir}/extended_lexicon")
    return spark.read.parquet(f"{output_dir}/extended_lexicon")
