"""Tests for versioned storage, the CLI, and the database jobs against Derby.

Derby ships with Spark and runs embedded in the session's process, so no server is started.
"""

import random
import uuid
from collections import Counter
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tallyvane.__main__ import main
from tallyvane.plans import recommender_sql as sql
from tallyvane.sources import quoted_text, storage
from tests.support import get_executed_plan

DERBY_OPTIONS = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


@pytest.fixture
def url():
    return f"jdbc:derby:memory:db{uuid.uuid4().hex};create=true"


@pytest.fixture
def small_byte_ranges(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_single_file_with_multiline_values_is_read_in_parallel(
    spark, tmp_path, line_end, small_byte_ranges, like_a_cluster
):
    rng, fragments = random.Random(0), [*'\n\n"", \\é#', "\r\n", "text", '\n1,"a",b\n']
    values = [
        None,
        *("".join(rng.choices(fragments, k=rng.randrange(7))) for _ in range(200)),
    ]
    rows = [(str(i), *rng.choices(values, k=2)) for i in range(400)] + [
        ("", "line\n" * 500, None)
    ]

    def quote_field(value):
        return "" if value is None else '"' + value.replace('"', '""') + '"'

    lines = ["id,a,b", "", *(",".join(map(quote_field, row)) for row in rows)]
    (tmp_path / "one.csv").write_bytes(line_end.join(lines).encode())
    df = quoted_text.read_quoted_csv(spark, f"{tmp_path}/one.csv")
    assert df.columns == ["id", "a", "b", quoted_text.CORRUPT_RECORD_COLUMN]
    assert Counter(map(tuple, df.collect())) == Counter((*row, None) for row in rows)
    assert df.rdd.getNumPartitions() > (tmp_path / "one.csv").stat().st_size // 700 > 15
    assert get_executed_plan(df).count("Exchange hash") == 1


def test_multi_file_read_handles_unescaped_quotes_and_rejects_header_mismatch(
    spark, tmp_path
):
    (tmp_path / "a.csv").write_text('id,size\n1,"x\ny"\n')
    (tmp_path / "b.csv").write_text('id,size\n2,"p\nq"\n')
    (tmp_path / "empty.csv").write_text("")

    def read_rows():
        rows = quoted_text.read_quoted_csv(spark, str(tmp_path)).collect()
        return sorted(row[:2] for row in rows)

    assert read_rows() == [("1", "x\ny"), ("2", "p\nq")]
    (tmp_path / "c.csv").write_text('id,size\n3,5" pipe\n4,6" pipe\n')
    assert read_rows()[2:] == [("3", '5" pipe'), ("4", '6" pipe')]
    (tmp_path / "d.csv").write_text("size,id\n")
    with pytest.raises(ValueError, match="different headers"):
        read_rows()


def test_work_tables_retain_only_latest_step_per_name(spark):
    work_tables = storage.WorkTables(spark)
    other_df, df = work_tables.store(spark.range(1), "other"), spark.range(3)
    for _ in range(3):
        df = work_tables.store(df.select((col("id") * 2).alias("id")), "rows")
    assert (
        sorted(row.id for row in df.collect()) == [0, 8, 16] and other_df.count() == 1
    )
    assert len(storage.list_committed_dirs(spark, f"{work_tables.folder}/*/*")) == 2


def test_read_upserted_returns_latest_committed_rows(spark, tmp_path):
    table_dir = str(tmp_path)
    schema = StructType.fromDDL("key string, value int")

    def write(version, rows):
        spark.createDataFrame(rows, schema).write.parquet(
            f"{table_dir}/version={version}"
        )

    def read(**options):
        rows = storage.read_upserted(
            spark, table_dir, ["key"], schema, **options
        ).collect()
        return sorted(row.value for row in rows)

    assert read() == []
    write(0, [("a", 1), ("b", 2), ("b", 3), (None, 4)])
    write(2, [("b", 5), (None, 6)])
    write(10, [(None, 7), (None, 8)])
    (tmp_path / "version=11").mkdir()
    assert (read(), read(before=10), read(before=0)) == ([1, 5, 7, 8], [1, 5, 6], [])
    assert storage.get_next_version_dir(spark, table_dir).endswith("version=11")


@pytest.mark.parametrize("key", [["key"], []])
def test_versions_are_compacted_incrementally(spark, tmp_path, monkeypatch, key):
    monkeypatch.setattr(storage, "RUNS_PER_COMPACTION", 2)
    for version in [*range(7), 5, 6]:
        df = spark.range(version, version + 1, numPartitions=1).withColumn(
            "key", col("id") % 3
        )
        storage.commit_version(df, str(tmp_path), key, version, partition_by=["key"])

    def read(**options):
        table = storage.read_upserted(spark, str(tmp_path), key, df.schema, **options)
        scanned_dirs = {Path(file).parents[1].name for file in table.inputFiles()}
        return sorted(row.id for row in table.collect()), scanned_dirs

    assert read() == ([*range(4 if key else 0, 7)], {"0-3", "4-5", "version=6"})
    assert read(since=5) == ([5, 6], {"version=5", "version=6"})
    assert read(since=3, before=4) == ([3], {"version=3"})
    assert read(before=3) == ([0, 1, 2], {"0-1", "version=2"})
    assert read(where=col("key") == 0)[0] == ([6] if key else [0, 3, 6])


def test_work_dir_uses_checkpoint_dir_and_rejects_local_path_on_cluster(spark):
    assert storage.new_work_dir(spark).startswith(
        spark.conf.get("spark.checkpoint.dir")
    )
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    conf = {"spark.sql.warehouse.dir": "file:/home/spark-warehouse"}
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        storage.ensure_checkpoint_dir(SimpleNamespace(conf=conf, sparkContext=context))


def test_cli_writes_result_or_delegates_publishing_to_job(spark, odd_dir, tmp_path):
    main(["capped_training_views", odd_dir, str(tmp_path), "--options", '{"cap": 4}'])
    main(["dedupe_property_sales", odd_dir, str(tmp_path)])
    assert spark.read.parquet(f"{tmp_path}/capped_training_views").count() == 4
    assert spark.read.parquet(f"{tmp_path}/deduplicated_sales").count() == 13
