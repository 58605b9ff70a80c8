from collections.abc import Iterable
from contextlib import contextmanager
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter
from tallyvane.plans import epidemic_sql, recommender_sql
from tallyvane.sources import storage
from tallyvane.streaming import epidemic, feed, feed_sql
from tests.odd_tables import parse_ts
from tests.support import to_arrow_table, assert_matches_sql, write_tables

STREAMS = {
    feed.stream_liked_pairs: (["feed_events"], feed_sql.FIRST_LIKES),
    feed.stream_hourly_engagement: (["feed_events"], feed_sql.HOURLY_ENGAGEMENT),
    feed.stream_recommend_ab: (["feed_requests"], recommender_sql.RESPONSES_BY_ARM),
    feed.stream_ab_hit_rate: (
        ["served_posts", "feed_events"],
        feed_sql.DAILY_HIT_RATES,
    ),
    epidemic.stream_global_daily_totals: (
        ["case_reports"],
        epidemic_sql.DAILY_TOTALS_WITH_REPORT_COUNT,
    ),
    epidemic.stream_vaccination_coverage: (
        ["vaccination_reports"],
        epidemic_sql.VACCINATION_COVERAGE,
    ),
}


@pytest.mark.parametrize("job", STREAMS)
def test_stream_resumes_after_a_stop_and_takes_late_rows(spark, job, odd_dir, tmp_path):
    streamed_tables, expected = STREAMS[job]
    incoming_dir = str(tmp_path / "incoming")
    add_sink = DataStreamWriter.foreachBatch

    def deliver(third):
        for name in streamed_tables:
            table = pq.read_table(f"{odd_dir}/{name}.parquet")
            pq.write_to_dataset(table[third::3], f"{incoming_dir}/{name}.parquet")

    def run():
        return job(
            spark, odd_dir, str(tmp_path / "out"), incoming_dir, files_per_batch=1
        )

    def add_sink_that_stops(writer, write_batch):
        """Stop at the worst moment: batch 1 is stored, but Spark has not recorded that."""

        def write_then_stop(batch, batch_id):
            write_batch(batch, batch_id)
            if batch_id == 1:
                raise InterruptedError

        return add_sink(writer, write_then_stop)

    deliver(2)
    deliver(1)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataStreamWriter, "foreachBatch", add_sink_that_stops)
        with pytest.raises(StreamingQueryException, match="InterruptedError"):
            run()
    deliver(0)
    assert_matches_sql(run(), expected, odd_dir)


@pytest.mark.parametrize("job", STREAMS)
def test_stream_before_any_row_has_arrived(spark, job, empty_dir, tmp_path):
    streamed_tables, expected = STREAMS[job]
    for name in streamed_tables:
        (tmp_path / f"{name}.parquet").mkdir()
    result = job(spark, empty_dir, str(tmp_path / "out"), incoming_dir=str(tmp_path))
    assert_matches_sql(result, expected, empty_dir)


def write_incoming_tables(folder: Path, **tables: list[tuple]) -> str:
    for name, rows in tables.items():
        pq.write_to_dataset(
            to_arrow_table(name, rows), folder / f"incoming/{name}.parquet"
        )
    return str(folder / "incoming")


@contextmanager
def unreadable(files: Iterable[Path]):
    """Deliberately corrupt files for a while, so that a job that opens one fails."""
    contents = {file: file.read_bytes() for file in files}
    assert contents
    for file, content in contents.items():
        file.write_bytes(bytes(len(content)))
    yield
    for file, content in contents.items():
        file.write_bytes(content)


def test_late_report_reads_only_its_bucket_from_its_month_on(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(epidemic, "REPORTS_PER_BUCKET", 2)
    keys = [
        (place, parse_ts(f"2020-0{month}-10")) for place in "ABC" for month in (1, 2, 3)
    ]
    cases = [(*key, "North", 100.0, None, None, None, None) for key in keys]
    history = [(*key, "7") for key in keys]
    late = [("B", parse_ts("2020-02-10"), "5")]
    folder = write_tables(
        tmp_path / "in", case_reports=cases, vaccination_reports=history + late
    )
    incoming_dir = write_incoming_tables(tmp_path, vaccination_reports=history)
    epidemic.stream_vaccination_coverage(spark, folder, str(tmp_path), incoming_dir)

    files = list(tmp_path.glob("**/month=*/*.parquet"))
    (bucket,) = {
        f.parts[-3] for f in files if "B" in pq.read_table(f)["location"].to_pylist()
    }
    write_incoming_tables(tmp_path, vaccination_reports=late)
    with unreadable(
        f for f in files if bucket not in f.parts or "month=2020-01-01" in f.parts
    ):
        coverage = epidemic.stream_vaccination_coverage(
            spark, folder, str(tmp_path), incoming_dir
        )
    assert_matches_sql(coverage, epidemic_sql.VACCINATION_COVERAGE, folder)


def test_late_like_reads_only_its_week(spark, tmp_path):
    served = [
        (1, parse_ts(f"2021-11-{day:02} 23:30"), "test", 1, 7) for day in (1, 8, 15, 22)
    ]
    history, late = (
        [(parse_ts(f"2021-11-{day:02} 00:10"), 1, 7, "like", 0)] for day in (23, 2)
    )
    folder = write_tables(
        tmp_path / "in", served_posts=served, feed_events=history + late
    )
    incoming_dir = write_incoming_tables(
        tmp_path, served_posts=served, feed_events=history
    )
    feed.stream_ab_hit_rate(spark, folder, str(tmp_path), incoming_dir)

    write_incoming_tables(tmp_path, feed_events=late)
    _, *later_weeks = sorted(tmp_path.glob("**/week=*/*.parquet"))
    with unreadable(later_weeks):
        rates = feed.stream_ab_hit_rate(spark, folder, str(tmp_path), incoming_dir)
    assert_matches_sql(rates, feed_sql.DAILY_HIT_RATES, folder)


def test_the_batch_that_compacts_reworks_only_what_it_touches(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(storage, "RUNS_PER_COMPACTION", 3)
    days = [parse_ts(f"2021-11-{day:02} 10:00") for day in (1, 8, 15, 22)]
    served = [(1, day, "test", 1, 7) for day in days]
    cases = [
        (place, days[0], "North", 100.0, None, None, None, None) for place in "ABCD"
    ]
    doses = [(place, days[0], "7") for place in "ABCD"]
    tables = {
        "served_posts": served,
        "case_reports": cases,
        "vaccination_reports": doses,
    }
    folder = write_tables(tmp_path / "in", feed_events=[], **tables)
    (tmp_path / "incoming/feed_events.parquet").mkdir(parents=True)
    for post, report in zip(served, doses):
        incoming_dir = write_incoming_tables(
            tmp_path, served_posts=[post], vaccination_reports=[report]
        )

    def recording(*arguments, **options):
        rows = storage.read_upserted(*arguments, **options)
        if "since" in options:
            reworked.append(rows.count())
        return rows

    for module in (feed, epidemic):
        monkeypatch.setattr(module, "read_upserted", recording)
    for job in (feed.stream_ab_hit_rate, epidemic.stream_vaccination_coverage):
        output_dir, reworked = tmp_path / job.__name__, []
        result = job(spark, folder, str(output_dir), incoming_dir, files_per_batch=1)
        assert_matches_sql(result, STREAMS[job][1], folder)
        assert list(output_dir.glob("*/compacted/0-2")) and set(reworked) == {1}


@pytest.mark.parametrize(
    "job",
    [
        feed.stream_hourly_engagement,
        feed.stream_ab_hit_rate,
        epidemic.stream_vaccination_coverage,
    ],
)
def test_a_stream_keeps_the_work_tables_of_one_batch_only(
    spark, job, odd_dir, tmp_path
):
    streamed_tables, _ = STREAMS[job]
    for name in streamed_tables:
        table = pq.read_table(f"{odd_dir}/{name}.parquet")
        for half in range(2):
            pq.write_to_dataset(table[half::2], tmp_path / f"{name}.parquet")

    scratch = Path(storage.ensure_checkpoint_dir(spark))
    before = {*scratch.glob("*"), *scratch.glob("*/rdd-*")}
    job(spark, odd_dir, str(tmp_path / "out"), str(tmp_path), files_per_batch=1)
    (work_dir,) = {*scratch.glob("*"), *scratch.glob("*/rdd-*")} - before
    assert {step.name for step in work_dir.glob("*/*")} == {"1"}
