import pyarrow.parquet as pq
import pytest

from tallyvane.functions.columns import parse_count
from tallyvane.plans import epidemic as jobs
from tallyvane.plans import epidemic_sql as sql
from tests.odd_tables import CASE_REPORTS, LARGEST_COUNT, VACCINATION_REPORTS, parse_ts
from tests.support import SMALL_DIR, to_arrow_table, assert_matches_sql, write_tables

EXPECTED = {
    jobs.country_series_sorted: sql.COUNTRY_SERIES,
    jobs.fatality_rate: sql.FATALITY_RATE,
    jobs.fatality_rate_for_location: sql.FATALITY_RATE_IN_CANADA,
    jobs.infection_rate: sql.INFECTION_RATE,
    jobs.peak_infection_rate: sql.PEAK_INFECTION_RATE,
    jobs.peak_deaths_by_country: sql.PEAK_DEATHS_BY_COUNTRY,
    jobs.peak_deaths_by_region: sql.PEAK_DEATHS_BY_REGION,
    jobs.global_daily_totals: sql.DAILY_TOTALS,
    jobs.vaccination_coverage: sql.VACCINATION_COVERAGE,
    jobs.vaccination_coverage_table: sql.VACCINATION_COVERAGE_IN_DECIMALS,
    jobs.vaccination_coverage_view: sql.RUNNING_VACCINATIONS,
    jobs.vaccination_progress_by_continent: sql.VACCINATION_PROGRESS_BY_CONTINENT,
    jobs.country_dashboard: sql.COUNTRY_DASHBOARD,
    jobs.build_country_trends: sql.COUNTRY_TRENDS,
    jobs.validate_report_counts: sql.REPORT_COUNT_STATUSES,
    jobs.series_join_audit: sql.SERIES_JOIN_AUDIT,
}


@pytest.mark.parametrize("job", EXPECTED)
def test_job_matches_sql(spark, job, input_dir):
    assert_matches_sql(job(spark, input_dir), EXPECTED[job], input_dir)


def test_parse_count_handles_valid_and_malformed_strings(spark):
    valid = {
        " 12 ": 12,
        "+12": 12,
        "0012": 12,
        "-3": -3,
        "": 0,
        "  ": 0,
        "9" * 18: 10**18 - 1,
    }
    malformed = dict.fromkeys(
        [None, "12.0", "1,204", "n/a", "\t5", "5\n", "- 1", "1" * 19]
    )
    raw_df = spark.createDataFrame(
        [(text,) for text in valid | malformed], "text string"
    )
    assert (
        dict(raw_df.select("text", parse_count("text")).collect()) == valid | malformed
    )


def test_running_total_sums_joined_rows_and_skips_nulls_and_unmatched_dates(
    spark, odd_dir
):
    coverage = jobs.vaccination_coverage(spark, odd_dir).orderBy("date").collect()
    totals = [
        row.rolling_people_vaccinated for row in coverage if row.location == "Canada"
    ]
    assert totals == [None, 6, 6, 6, 6, 6, 6, 2]


def test_coverage_matches_sql_for_skewed_locations(
    spark, odd_dir, monkeypatch, like_a_cluster
):
    for folder, threshold in ((odd_dir, 3), (SMALL_DIR, 310)):
        monkeypatch.setattr(jobs, "LARGE_LOCATION_REPORTS", threshold)
        coverage = jobs.vaccination_coverage(spark, folder)
        assert_matches_sql(coverage, sql.VACCINATION_COVERAGE, folder)


def test_series_is_sorted_by_location_and_date(spark, like_a_cluster):
    series = jobs.country_series_sorted(spark, SMALL_DIR)
    keys = [(row.location, row.date) for row in series.collect()]
    assert keys == sorted(keys)
    assert_matches_sql(series, sql.COUNTRY_SERIES, SMALL_DIR)


def test_location_filter_is_literal_and_case_insensitive(spark, odd_dir):
    assert jobs.fatality_rate_for_location(spark, odd_dir, "bIG").count() == 2
    assert jobs.fatality_rate_for_location(spark, odd_dir, "%").isEmpty()


def test_publish_overwrites_all_reports(spark, odd_dir, empty_dir, tmp_path):
    for folder in (odd_dir, empty_dir):
        summary = jobs.publish_epidemic_reports(spark, folder, str(tmp_path))
        assert_matches_sql(summary, sql.REPORT_SUMMARIES, folder)
        assert_matches_sql(
            spark.table("vaccination_coverage"), sql.VACCINATION_COVERAGE, folder
        )
    assert len(list(tmp_path.glob("*/_SUCCESS"))) == 9


def test_coverage_table_write_is_idempotent(spark, odd_dir, tmp_path):
    jobs.vaccination_coverage_table(spark, odd_dir, str(tmp_path))
    rerun = jobs.vaccination_coverage_table(spark, odd_dir, str(tmp_path))
    assert_matches_sql(rerun, sql.VACCINATION_COVERAGE_IN_DECIMALS, odd_dir)


def test_view_reflects_appended_reports_across_sessions(spark, tmp_path):
    folder = write_tables(tmp_path, case_reports=CASE_REPORTS)
    reports = to_arrow_table("vaccination_reports", VACCINATION_REPORTS)
    pq.write_to_dataset(reports[3:], f"{folder}/vaccination_reports.parquet")
    initial_count = jobs.vaccination_coverage_view(spark, folder).count()

    pq.write_to_dataset(reports[:3], f"{folder}/vaccination_reports.parquet")
    assert spark.table("percent_population_vaccinated").count() > initial_count
    view = spark.newSession().table("percent_population_vaccinated")
    assert_matches_sql(view, sql.RUNNING_VACCINATIONS, folder)


def test_view_preserves_heavily_duplicated_case_reports(spark, tmp_path):
    cases = CASE_REPORTS + CASE_REPORTS[1:2] * 2_000
    folder = write_tables(
        tmp_path, case_reports=cases, vaccination_reports=VACCINATION_REPORTS
    )
    view = jobs.vaccination_coverage_view(spark, folder)
    assert_matches_sql(view, sql.RUNNING_VACCINATIONS, folder)


def test_catalog_publish_is_idempotent(spark, odd_dir, empty_dir, tmp_path):
    for folder in (empty_dir, odd_dir, odd_dir):
        readings = jobs.publish_dashboard_catalog(
            spark, folder, str(tmp_path), "health"
        )
        assert_matches_sql(readings, sql.DASHBOARD_READINGS, folder)
    assert spark.newSession().table("health.case_reports").count() == len(CASE_REPORTS)


def test_intermediate_sums_beyond_int64_do_not_overflow(spark, tmp_path):
    days = [parse_ts("2020-03-01"), parse_ts("2020-03-02")]
    counts = [LARGEST_COUNT, f"-{LARGEST_COUNT}"]
    cases = [
        ("Big", day, "South", 10.0, 1.0, 1.0, "1", LARGEST_COUNT) for day in days
    ] * 10
    doses = [("Big", day, count) for day, count in zip(days, counts)] * 10 + [
        ("Big", days[1], "1")
    ]
    folder = write_tables(tmp_path, case_reports=cases, vaccination_reports=doses)
    assert jobs.country_dashboard(spark, folder).collect() == [
        ("Big", days[1], 100, 10, 100)
    ]
    assert_matches_sql(
        jobs.global_daily_totals(spark, folder), sql.DAILY_TOTALS, folder
    )


def test_dashboard_and_trends_match_known_values(spark, odd_dir):
    dashboard = {
        row.location: row[2:]
        for row in jobs.country_dashboard(spark, odd_dir).collect()
    }
    assert dashboard["Canada"] == pytest.approx(
        (100 * 10 / 20, 100 * 15 / 100.5, 100 * 6 / 100.5)
    )
    assert dashboard["Silent"] == (None, None, None)

    trends = jobs.build_country_trends(spark, odd_dir).collect()
    canada = {
        row.day.isoformat(): row[2:] for row in trends if row.location == "Canada"
    }
    assert len(canada) == 218 and canada["2020-03-03"] == (2, 10, 1, 20, 10, 10, 6.5)
    assert canada["2020-03-09"] == (0, None, None, 20, 10, 10, 1)
    assert canada["2020-03-10"] == (0, None, None, 20, 10, None, None)


def test_malformed_counts_are_quarantined(spark, odd_dir, tmp_path):
    jobs.validate_report_counts(spark, odd_dir, str(tmp_path))
    quarantined = spark.read.parquet(f"{tmp_path}/malformed_counts")
    assert quarantined.columns == ["location", "date", "column_name", "raw_text"]
    assert sorted(row.raw_text for row in quarantined.collect()) == sorted(
        ["12.0", "12.0", "1,204", "n/a", "\t5", "5\n", "1" * 19, "٣", "+"]
    )
