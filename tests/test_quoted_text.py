"""Quoted CSV parsing tests, using synthetic exports with deliberate quoting edge cases."""

import csv
import io
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id

from tallyvane.sources.quoted_text import (
    ENDS_IN_QUOTES_PATTERN,
    count_quote_transitions,
    read_quoted_csv,
)

FIELDS = [
    "plain",
    '12" pipe',
    'ends with"',
    'a "pair" of quotes',
    '"two\nlines"',
    '"opens,\n\n1,looks like,a record\n"',
    '"a ""quote""\n"" and, more"',
    '",\n,"',
    '"' + "long\n" * 60 + '"',
]


@pytest.fixture
def small_ranges(spark):
    conf_overrides = {
        "spark.sql.files.maxPartitionBytes": "199",
        "spark.sql.files.openCostInBytes": "1",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    for name, value in conf_overrides.items():
        spark.conf.set(name, value)
    yield
    for name in conf_overrides:
        spark.conf.unset(name)


@settings(deadline=None)
@given(st.lists(st.tuples(st.booleans(), st.booleans())), st.booleans())
def test_quote_transition_counts_match_sequential_scan(lines, in_quotes):
    opens_quote, stays_quoted = np.array(lines, bool).reshape(-1, 2).T
    actual = count_quote_transitions(opens_quote, stays_quoted, in_quotes)
    expected = [0]
    for line in lines:
        expected.append(expected[-1] + (line[in_quotes] != in_quotes))
        in_quotes = line[in_quotes]
    assert actual.tolist() == expected


@settings(deadline=None, max_examples=500)
@given(st.text('a,"', max_size=12))
def test_ends_in_quotes_pattern_agrees_with_csv_reader(line):
    record_continues = len(list(csv.reader([f"{line}\n", "next\n"]))) == 1
    assert (
        bool(re.search(ENDS_IN_QUOTES_PATTERN.replace(r"\z", r"\Z"), line))
        == record_continues
    )


def test_files_with_unescaped_quotes_are_read_in_parallel(
    spark, tmp_path, small_ranges
):
    rng, expected = random.Random(0), Counter()
    for name, n_records in (("large", 70), ("small", 1), ("smaller", 1)):
        records = [
            ",".join([str(n), *rng.choices(FIELDS, k=2)]) for n in range(n_records)
        ]
        content = "".join(f"{record}\n" for record in records)
        (tmp_path / f"{name}.csv").write_text(f"id,first,second\n{content}")
        expected.update((*row, None) for row in csv.reader(io.StringIO(content)))

    df = read_quoted_csv(spark, str(tmp_path))
    assert Counter(map(tuple, df.collect())) == expected
    assert df.select(spark_partition_id()).distinct().count() > 5
