"""All addresses, phone numbers and card numbers here are synthetic test data."""

import hashlib
import re
from math import prod

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyvane.llm import personal_data as jobs
from tests.llm.support import generate_text, with_clashing_columns
from tests.support import SMALL_DIR

TEXT_SCHEMA = "doc_id long, text string"
CARD_NUMBER = "4111 1111 1111 1111"


def reference_spans(text: str) -> list[tuple[str, int, int]]:
    def extract_digits(value):
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def is_valid_card(value):
        doubled = [
            d * 2 if i % 2 else d for i, d in enumerate(reversed(extract_digits(value)))
        ]
        return (
            14 <= len(doubled) <= 19 and sum(d - 9 * (d > 9) for d in doubled) % 10 == 0
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (r"[0-9]([\x20-]?[0-9])+", is_valid_card),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 10 <= len(extract_digits(value)) <= 15,
        ),
    }
    matches = [
        (match.start(), order, kind, match.end())
        for order, (kind, (pattern, is_valid)) in enumerate(rules.items())
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


FRAGMENTS = [
    *"a_@.-+ (0٣😀",
    "a@b.c",
    "1.2.3",
    "0255",
    "256",
    "+1 555",
    "0100123",
    CARD_NUMBER,
]


@settings(max_examples=1_500, deadline=None, derandomize=True, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_seed_spans_match_reference_regexes(text):
    assert jobs.find_seed_spans(text) == reference_spans(text)


def test_job_reports_seed_spans_and_preserves_documents_without_pii(spark, tmp_path):
    documents = pd.read_parquet(f"{SMALL_DIR}/documents.parquet")
    actual = documents.merge(
        jobs.find_personal_data(spark, SMALL_DIR, str(tmp_path)).toPandas()
    )
    redacted = pd.read_parquet(tmp_path / "redacted_documents").set_index("doc_id").text
    assert len(actual) == len(documents) and actual.n_card.sum() > 0
    for row in actual.itertuples():
        spans = reference_spans(row.text)
        serialised = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        assert (row.spans, row.base_sha256) == (
            serialised,
            hashlib.sha256(serialised.encode()).hexdigest(),
        )
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == [
            *map(serialised.count, jobs.KINDS)
        ]
        assert (
            not reference_spans(redacted[row.doc_id])
            if spans
            else redacted[row.doc_id] == row.text
        )


@pytest.fixture(scope="module")
def corpus(spark):
    """Build a corpus where "ring me on" is learned from seeds, then "my extension is" from shared local numbers."""
    mentions = [f"ring me on +1 202 555 01{i:02}" for i in range(15)]
    mentions += [f"ring me on 555-011{i}" for i in range(5)]
    mentions += [f"my extension is 555-011{i}" for i in range(5)]
    mentions += ["My extension is: X77-42", "order number 12345678"]
    mentions += [f"the user{i}@example.com" for i in range(5)] + [
        "the 2024-01-01",
        "the cat " * 50,
    ]
    mentions += ["copied 203.0.113.9"] * 50 + ["copied 999-999"]
    texts = [f"w{i} {mention} w{i}" for i, mention in enumerate(mentions)]
    return with_clashing_columns(spark.createDataFrame(enumerate(texts), TEXT_SCHEMA))


@pytest.mark.parametrize(
    ("rounds", "filter_cells", "indirect"),
    [(1, jobs.FILTER_CELLS, set()), (5, 1, {"X77-42"})],
)
def test_patterns_discover_identifiers_iteratively(
    corpus, rounds, filter_cells, indirect, monkeypatch, like_a_cluster
):
    monkeypatch.setattr(jobs, "FILTER_CELLS", filter_cells)
    patterns = jobs.learn_patterns(corpus, max_rounds=rounds)
    learned = [
        (span.kind, row.text[span.start : span.end])
        for row in jobs.find_spans(corpus, patterns).collect()
        for span in row.spans
        if span.learned
    ]
    expected = {f"555-011{i}" for i in range(5)} | indirect
    assert set(learned) == {("phone", identifier) for identifier in expected}


def test_redacts_seed_and_learned_spans_in_one_udf_pass(corpus, like_a_cluster, capsys):
    redacted = jobs.redact(corpus, jobs.learn_patterns(corpus))
    redacted.explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1

    assert redacted.columns == corpus.columns
    texts = {row.doc_id: row.text for row in redacted.collect()}
    assert len(texts) == corpus.count()
    assert [texts[doc_id] for doc_id in (0, 15, 25, 26)] == [
        "w0 ring me on [PHONE] w0",
        "w15 ring me on [PHONE] w15",
        "w25 My extension is: [PHONE] w25",
        "w26 order number 12345678 w26",
    ]


def test_redacts_long_identifiers_with_long_context_words(spark):
    word, identifier = "contact" * 40, "k9" * 150
    texts = [f"{word}{'-' * 200} user{i}@example.com" for i in range(5)] + [
        f"{word}: {identifier}"
    ]
    documents = spark.createDataFrame(enumerate(texts), TEXT_SCHEMA)
    mentions = jobs.find_mentions(documents)
    patterns = jobs.learn_patterns(documents, mentions=mentions)
    assert [row.pattern for row in patterns.collect()] == [f"{word} _"]
    redacted = jobs.redact(documents, patterns, mentions=mentions)
    assert redacted.where("doc_id = 5").first().text == f"{word}: [EMAIL]"


def reference_confidences(ids_by_word: dict[str, list[str]]) -> dict[str, float]:
    """Alternately score patterns and identifiers until convergence, using email addresses as seeds."""
    confidences, previous = {}, None
    while confidences != previous:
        previous, id_scores = confidences, {}
        for identifier in {
            identifier for ids in ids_by_word.values() for identifier in ids
        }:
            error_probs = [
                1 - previous[word]
                for word in previous
                if identifier in ids_by_word[word]
            ]
            id_scores[identifier] = (
                1 if "@" in identifier else 0.9 * (1 - prod(error_probs))
            )
        means = {
            word: sum(map(id_scores.get, ids)) / len(ids)
            for word, ids in ids_by_word.items()
        }
        confidences = {
            word: round(mean, 2) for word, mean in means.items() if mean >= 0.5
        }
    return confidences


def test_learns_all_transitively_linked_patterns(spark):
    identifiers = [f"user{i}@example.com" for i in range(9)] + [
        f"code-{i:03}" for i in range(22)
    ]
    words = "alpha bravo charlie delta echo foxtrot golf".split()
    ids_by_word = {
        word: identifiers[3 * step : 3 * step + 13] for step, word in enumerate(words)
    }
    texts = [
        f"{word} {identifier}" for word in words for identifier in ids_by_word[word]
    ]
    documents = spark.createDataFrame(enumerate(texts), TEXT_SCHEMA).coalesce(1)
    patterns = jobs.learn_patterns(documents)
    actual = {
        row.pattern.removesuffix(" _"): row.confidence for row in patterns.collect()
    }
    assert actual.keys() == set(words) and actual == pytest.approx(
        reference_confidences(ids_by_word)
    )
    assert jobs.redact(documents, patterns).collect()[-1].text == "golf [EMAIL]"


def test_kind_ties_resolve_to_last_alphabetically(spark):
    texts = [
        f"see {seed}"
        for i in range(3)
        for seed in (f"a{i}@example.com", f"192.0.2.{i}")
    ]
    patterns = jobs.learn_patterns(spark.createDataFrame(enumerate(texts), TEXT_SCHEMA))
    assert patterns.collect() == [("see _", "ip", 1.0)]


def test_redacts_edge_case_texts(spark):
    filler = (
        generate_text("east", 30_000, 0)
        + " "
        + "7" * 200_000
        + " "
        + "x" * 200_000
        + "@ "
    )
    cases = {
        None: None,
        "": "",
        "nothing 4 you": "nothing 4 you",
        "😀 a@example.com, 192.0.2.1.": "😀 [EMAIL], [IP].",
        "root@192.0.2.1": "[EMAIL]",
        f"192.0.2.1 {CARD_NUMBER}": "[IP] [CARD]",
        filler + "+1 (202) 555-0199": filler + "[PHONE]",
    }
    documents = spark.createDataFrame([(None, text) for text in cases] * 2, TEXT_SCHEMA)
    redacted = jobs.redact(documents, jobs.learn_patterns(documents)).collect()
    assert [row.text for row in redacted] == list(cases.values()) * 2


def test_empty_table_has_no_patterns_or_spans(spark):
    empty_df = spark.createDataFrame([], TEXT_SCHEMA)
    patterns = jobs.learn_patterns(empty_df)
    assert patterns.isEmpty() and jobs.find_spans(empty_df, patterns).isEmpty()
