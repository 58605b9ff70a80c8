from datetime import date
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, raise_error

from tallyvane.plans import property_sales as jobs
from tallyvane.plans import property_sales_sql as sql
from tallyvane.sources.history import Delete, TableHistory, Update
from tallyvane.sources.schemas import SCHEMAS
from tallyvane.sources.storage import list_committed_versions, get_latest_version_dir
from tests.odd_tables import PROPERTY_SALES, parse_ts
from tests.support import (
    SMALL_DIR,
    to_arrow_table,
    assert_matches_sql,
    run_sql,
    write_tables,
)

EXPECTED = {
    jobs.clean_property_sales: sql.CLEANED_SALES,
    jobs.dedupe_property_sales: sql.DEDUPLICATED_SALES,
    jobs.merge_new_sales: sql.CLEANED_SALES,
    jobs.migrate_sales_table: sql.MIGRATED_SALES,
    jobs.update_sales_with_history: sql.SALES_CHANGE_LOG,
    jobs.missing_address_siblings: sql.MISSING_ADDRESS_SIBLINGS,
    jobs.parcel_address_conflicts: sql.PARCEL_ADDRESS_CONFLICTS,
    jobs.vacant_flag_counts: sql.VACANT_FLAG_COUNTS,
    jobs.cleaning_audit: sql.CLEANING_AUDIT,
    jobs.city_monthly_sales: sql.CITY_MONTHLY_SALES,
}


@pytest.mark.parametrize("job", EXPECTED)
def test_job_matches_sql(spark, job, input_dir):
    assert_matches_sql(job(spark, input_dir), EXPECTED[job], input_dir)


def test_cleaned_sales_match_known_values(spark, odd_dir, tmp_path):
    jobs.clean_property_sales(spark, odd_dir, str(tmp_path))
    rerun = jobs.clean_property_sales(spark, odd_dir, str(tmp_path)).collect()
    assert len(rerun) == len(PROPERTY_SALES)
    sales = {row.unique_id: row for row in rerun}

    assert sales[1].property_address == "A RD, town "
    assert sales[2].property_address == "B RD, TOWN"
    assert sales[11].property_address == ""
    assert sales[6].property_address is None and sales[7].property_address is None
    assert (sales[14].property_street, sales[14].property_city) == (
        "～ WAY",
        " Zürich, CH",
    )
    assert (sales[9].property_street, sales[9].property_city) == ("NO COMMA", None)
    owners = {
        i: (row.owner_street, row.owner_city, row.owner_state)
        for i, row in sales.items()
    }
    assert owners[2] == (" JOHN RD", " TOWN", " TN")
    assert owners[3] == (None, "TOWN", " TN")
    assert owners[4] == (None, None, None)
    assert [sales[i].sold_as_vacant for i in (1, 2, 5, 6)] == ["Yes", "No", None, "Y "]
    assert [sales[i].row_num for i in (3, 4, 5, -8, 7)] == [1, 2, 3, 1, 2]


def test_cleaning_is_idempotent(spark, odd_dir, tmp_path):
    cleaned = jobs.clean_property_sales(spark, odd_dir).toArrow()
    recleaned = jobs.clean_property_sales(
        spark, write_tables(tmp_path, property_sales=cleaned)
    )
    assert_matches_sql(recleaned, sql.CLEANED_SALES, odd_dir)


def test_schema_error_lists_missing_columns_and_type_mismatches(spark, tmp_path):
    table = to_arrow_table("property_sales", PROPERTY_SALES).drop_columns(
        ["parcel_id", "sale_date"]
    )
    table = table.set_column(0, "unique_id", table["unique_id"].cast("string"))
    with pytest.raises(ValueError, match="parcel_id, sale_date.*unique_id is string"):
        jobs.clean_property_sales(spark, write_tables(tmp_path, property_sales=table))


def test_large_groups_of_duplicates_are_numbered_across_tasks(
    spark, tmp_path, like_a_cluster
):
    duplicates = [(100 + 7 * i, *PROPERTY_SALES[6 * (i % 2)][1:]) for i in range(600)]
    folder = write_tables(tmp_path, property_sales=PROPERTY_SALES + duplicates)
    sales = jobs.standardize_sales(
        spark.read.parquet(f"{folder}/property_sales.parquet")
    )
    cleaned = jobs.split_addresses(jobs.number_duplicates(sales, large_group_rows=2))
    assert_matches_sql(cleaned.select(*jobs.CLEANED_COLUMNS), sql.CLEANED_SALES, folder)


def test_missing_address_siblings_match_sql_with_small_blocks(spark, like_a_cluster):
    preview = jobs.missing_address_siblings(spark, SMALL_DIR, block_rows=2)
    assert_matches_sql(preview, sql.MISSING_ADDRESS_SIBLINGS, SMALL_DIR)


def test_upsert_updates_old_and_new_parcels_and_skips_replayed_batch(spark, tmp_path):
    output_dir = str(tmp_path / "out")
    table_dir = f"{output_dir}/merged_sales"
    updates = [
        (3, "P4", "NEW RD, TOWN", parse_ts("2015-02-01"), 0.0, "D3", "Yes", None),
        (4, "P1", None, parse_ts("2015-02-01"), 0.0, "D3", "N", None),
    ]
    for batch in (PROPERTY_SALES, updates):
        batch_df = spark.createDataFrame(batch, SCHEMAS["property_sales"])
        jobs.merge_sales_delivery(batch_df, table_dir)

    merged = jobs.merge_new_sales(
        spark, write_tables(tmp_path, property_sales=updates), output_dir
    )
    assert list_committed_versions(spark, table_dir) == [0, 1]
    expected = updates + [sale for sale in PROPERTY_SALES if sale[0] not in (3, 4)]
    assert_matches_sql(
        merged, sql.CLEANED_SALES, write_tables(tmp_path, property_sales=expected)
    )


def test_failed_migration_preserves_previous_version(spark, odd_dir, tmp_path):
    table_dir = f"{tmp_path}/migrated_sales"
    jobs.migrate_sales_table(
        spark, odd_dir, str(tmp_path), [jobs.AddColumn("tax", "int")]
    )

    failing_update = jobs.UpdateColumn(
        "tax", raise_error("stopped"), col("unique_id") == 16
    )
    with pytest.raises(Exception, match="stopped"):
        jobs.migrate_sales_table(spark, odd_dir, str(tmp_path), [failing_update])
    assert Path(get_latest_version_dir(spark, table_dir)).name == "version=0"

    update = jobs.UpdateColumn("tax", col("sale_price") / 8, col("unique_id") == 1)
    migrated = jobs.migrate_sales_table(spark, odd_dir, str(tmp_path), [update])
    assert migrated.select("unique_id", "tax").dropna().collect() == [(1, 12)]
    with pytest.raises(ValueError, match="absent"):
        jobs.migrate_sales_table(
            spark, odd_dir, changes=[jobs.UpdateColumn("absent", lit(1))]
        )


def test_migration_resolves_column_names_case_insensitively(spark, odd_dir):
    changes = [
        jobs.AddColumn("Sale_Price", "double"),
        jobs.UpdateColumn("PARCEL_ID", lit("P")),
    ]
    migrated = jobs.migrate_sales_table(spark, odd_dir, changes=changes)
    assert migrated.columns == jobs.SALE_COLUMNS
    actual = migrated.select("unique_id", "parcel_id", "sale_price").collect()
    assert sorted(actual) == sorted((sale[0], "P", sale[4]) for sale in PROPERTY_SALES)


def test_parse_sale_date_handles_valid_and_invalid_strings(spark):
    valid = [
        "2013-04-09 14:30:00",
        "April 9, 2013",
        "4/9/2013",
        "04/09/2013",
        "20130409",
    ]
    out_of_range = ["2013-02-30 00:00:00", "February 29, 2013", "13/1/2013", "20130400"]
    malformed = [
        None,
        "",
        "2013",
        "2013-04-09 24:00:00",
        "Aprel 9, 2013",
        "20130409\n",
        "4/9/13",
    ]
    expected = dict.fromkeys(valid, date(2013, 4, 9)) | dict.fromkeys(
        out_of_range + malformed
    )
    raw_df = spark.createDataFrame([(text,) for text in expected], "text string")
    assert (
        dict(raw_df.select("text", jobs.parse_sale_date(raw_df.text)).collect())
        == expected
    )


def test_cleaning_gives_same_result_for_string_dates(spark, odd_dir, tmp_path):
    raw_dates = [sale[3] and f"{sale[3]:%B %d, %Y}" for sale in PROPERTY_SALES]
    table = to_arrow_table("property_sales", PROPERTY_SALES).set_column(
        3, "sale_date", pa.array(raw_dates)
    )
    cleaned = jobs.clean_property_sales(
        spark, write_tables(tmp_path, property_sales=table)
    )
    assert_matches_sql(cleaned, sql.CLEANED_SALES, odd_dir)


def test_dedupe_distinguishes_iso_dates_and_rejects_unparseable_dates(spark, tmp_path):
    def dedupe(*raw_dates):
        table = to_arrow_table(
            "property_sales",
            [(i, *PROPERTY_SALES[1][1:]) for i in range(len(raw_dates))],
        )
        table = table.set_column(3, "sale_date", pa.array(raw_dates))
        return jobs.dedupe_property_sales(
            spark, write_tables(tmp_path, property_sales=table)
        )

    deduped = dedupe(
        "2013-04-09", "2014-05-10", "2015-06-11", "2015-06-11T08:30:15.25", None
    )
    dates = [date(2013, 4, 9), date(2014, 5, 10), date(2015, 6, 11), None]
    assert dict(deduped.select("sale_date", "copies").collect()) == dict(
        zip(dates, [1, 1, 2, 1])
    )
    with pytest.raises(ValueError, match="sale_date.*'9.4.2013', '2013-02-30'"):
        dedupe("2013-04-09", "9.4.2013", "2013-02-30")


def test_csv_import_quarantines_unparseable_records(spark, tmp_path):
    header = ",".join(jobs.SALE_COLUMNS).replace("sale_date", "sale_date_text")
    lines = [
        '1,,,,"$120,000",,,',
        "x2,,,,5,,,",
        "3,,,2013-04-09,,,,",
        "4,too,few",
        "5,,,,7,,,",
    ]
    (tmp_path / "property_sales.csv").write_text("\n".join([header, *lines]))
    assert jobs.import_sales_export(spark, str(tmp_path), str(tmp_path)).count() == 5

    quarantined = spark.read.parquet(f"{tmp_path}/quarantined_sales").collect()
    assert {row.problem: row[f"{row.problem}_text"] for row in quarantined} == {
        "sale_price": "$120,000",
        "unique_id": "x2",
        "sale_date": "2013-04-09",
        "record": "4,too,few",
    }
    (accepted,) = spark.read.parquet(f"{tmp_path}/property_sales.parquet").collect()
    assert (accepted.unique_id, accepted.sale_price) == (5, 7)


def test_single_row_update_rewrites_one_file_and_change_log_replays(
    spark, odd_dir, tmp_path
):
    is_target = col("unique_id") == 9
    changes = [
        Update(
            "reprice",
            lambda sales: sales.where(is_target).withColumn("sale_price", lit(1)),
        ),
        Update("change_nothing", lambda sales: sales),
        *jobs.CLEANING_MIGRATIONS,
        Delete("delete_all", lambda sales: sales),
        Update("change_no_rows", jobs.fill_missing_addresses),
    ]
    log = jobs.update_sales_with_history(
        spark, odd_dir, str(tmp_path), changes, 4
    ).collect()
    table = TableHistory(spark, f"{tmp_path}/sales_history", "unique_id")
    raw, repriced, noop = (set(table.manifest(version).files) for version in range(3))
    assert (
        len(raw) == 5
        and len(raw - repriced) == len(repriced - raw) == 1
        and noop == repriced
    )

    rows = {sale[0]: sale for sale in PROPERTY_SALES}
    for version in range(len(changes) + 1):
        entries = [
            (e.change, (e.unique_id, *e[3:])) for e in log if e.version == version
        ]
        assert all(
            rows.pop(sale[0]) == sale for change, sale in entries if change != "after"
        )
        rows |= {sale[0]: sale for change, sale in entries if change == "after"}
        assert sorted(table.read(version).collect()) == sorted(rows.values())
    assert not rows


def test_interrupted_commit_preserves_previous_version_and_retry_logs_once(
    spark, odd_dir, tmp_path, monkeypatch
):
    original_commit = TableHistory._commit

    def interrupt_commit(table, version, manifest):
        if version == 2:
            raise InterruptedError
        original_commit(table, version, manifest)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(TableHistory, "_commit", interrupt_commit)
        jobs.update_sales_with_history(spark, odd_dir, str(tmp_path))
    table = TableHistory(spark, f"{tmp_path}/sales_history", "unique_id")
    assert table.read().exceptAll(table.read(1)).isEmpty() and table.versions() == [
        0,
        1,
    ]
    assert {entry.version for entry in table.change_log().collect()} == {1}

    for _ in range(2):
        log = jobs.update_sales_with_history(spark, odd_dir, str(tmp_path))
        assert_matches_sql(log, sql.SALES_CHANGE_LOG, odd_dir)
    with pytest.raises(ValueError, match="made by 'drop_times_of_day'"):
        jobs.update_sales_with_history(
            spark, odd_dir, str(tmp_path), jobs.CLEANING_MIGRATIONS[1:]
        )


def test_csv_import_writes_typed_and_quarantine_tables(spark, tmp_path):
    header = ",".join(jobs.SALE_COLUMNS).replace("sale_date", "sale_date_text")
    edge_case_record = '1, P ,"1 ""A"" RD,\r\nZürich\\",4/9/2013,1.5E7,"",,'
    lines = [edge_case_record, "2,,,2/30/2013,,,,", "3,,,,,,,"]
    csv_path = tmp_path / "property_sales.csv"
    output_dir = str(tmp_path / "out")
    csv_path.write_bytes("\n".join([header, *lines]).encode())
    for _ in range(2):
        sales = sorted(
            jobs.import_sales_export(spark, str(tmp_path), output_dir).collect()
        )

    assert sales[0][:5] == (
        1,
        " P ",
        '1 "A" RD,\r\nZürich\\',
        "4/9/2013",
        date(2013, 4, 9),
    )
    assert sales[0][5:] == ("ok", 1.5e7, "", None, None)
    assert [sale.date_status for sale in sales] == ["ok", "malformed", "missing"]
    (quarantined,) = spark.read.parquet(f"{output_dir}/quarantined_sales").collect()
    assert (quarantined.unique_id, quarantined.sale_date_text) == (2, "2/30/2013")
    assert jobs.clean_property_sales(spark, output_dir).count() == 2

    csv_path.write_text("unique_id,parcel_id,sale_date_text\n")
    with pytest.raises(
        ValueError, match="missing columns: property_address, sale_price"
    ):
        jobs.import_sales_export(spark, str(tmp_path), output_dir)


def test_monthly_sales_match_known_values(spark, odd_dir):
    monthly_sales = {
        row[:2]: row[2:] for row in jobs.city_monthly_sales(spark, odd_dir).collect()
    }
    assert monthly_sales["TOWN", date(2015, 2, 1)] == (2, 1, 9.0, 4.5)
    assert monthly_sales["ZÜRICH, CH", date(2014, 2, 1)] == (2, 0, 65.0, 32.5)
    assert monthly_sales[None, None] == (1, 0, None, None)


def test_approx_price_quantiles_are_within_rank_tolerance(spark):
    sales = run_sql(sql.DEDUPLICATED_SALES, SMALL_DIR).to_pandas(date_as_object=False)
    by_year = (
        sales.dropna(subset="sale_price").groupby(sales.sale_date.dt.year).sale_price
    )
    quantiles = jobs.approx_sale_price_quantiles(spark, SMALL_DIR).collect()
    assert len(quantiles) == 6 * by_year.ngroups
    for row in quantiles:
        prices = by_year.get_group(row.sale_year)
        rank = len(prices) * row.percentile / 100
        tol = 0.005 * len(prices) + 1
        assert row.sale_count == len(prices) and (prices == row.price).any()
        assert (
            (prices < row.price).sum() + 1 - tol
            <= rank
            <= (prices <= row.price).sum() + tol
        )
