"""Streaming jobs that incrementally update epidemic reports with new data and late corrections.

The streaming source is a directory of Parquet files, under ``incoming_dir`` if it is separate from
the static tables. Each job processes all new files in micro-batches and then returns its output
table. Each batch writes its changed rows to ``version=<batch id>`` of that table, and a batch
replayed after a failure overwrites its own directory. Versions are compacted periodically. Late
reports are never dropped, so there are no watermarks.
"""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    lit,
    pmod,
    to_date,
    trunc,
    try_divide,
)
from pyspark.sql.types import StructType

from tallyvane.functions.columns import parse_count
from tallyvane.plans.epidemic import (
    COUNT_DECIMAL_TYPE,
    REPORT_KEY,
    compute_vaccination_coverage,
)
from tallyvane.sources.schemas import SCHEMAS, validate_input_schemas
from tallyvane.sources.storage import (
    WorkTables,
    commit_version,
    list_committed_dirs,
    read_upserted,
)

FILES_PER_BATCH = 1_000
# Target number of case reports per bucket when hash-partitioning by location.
REPORTS_PER_BUCKET = 20_000_000

COVERAGE_SCHEMA = """
    continent string, location string, date timestamp_ntz, population double,
    new_vaccinations bigint, rolling_people_vaccinated bigint, percent_vaccinated double,
    bucket int, month date
"""
MONTHLY_DOSES_SCHEMA = "location string, doses decimal(38,0), bucket int, month date"


def stream_global_daily_totals(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    incoming_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Incrementally update ``daily_totals``: new cases and deaths per date across all countries."""
    table_dir = f"{output_dir}/daily_totals"
    cases = (
        spark.readStream.schema(SCHEMAS["case_reports"])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(f"{incoming_dir or input_dir}/case_reports.parquet")
    )
    totals = (
        cases.filter(col("continent").isNotNull())
        .groupBy("date")
        .agg(
            count("*").alias("report_count"),
            F.sum("new_cases").alias("total_cases"),
            F.sum(parse_count("new_deaths").cast(COUNT_DECIMAL_TYPE)).alias(
                "total_deaths"
            ),
        )
        .withColumn("total_deaths", col("total_deaths").try_cast("long"))
        .withColumn("death_percentage", try_divide("total_deaths", "total_cases") * 100)
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        commit_version(batch_df, table_dir, ["date"], batch_id)

    (
        totals.writeStream.outputMode("update")
        .foreachBatch(upsert_batch)
        .option("checkpointLocation", f"{table_dir}/_checkpoint")
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
    return read_upserted(spark, table_dir, ["date"], totals.schema)


def stream_vaccination_coverage(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    incoming_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Update ``running_coverage`` to match ``vaccination_coverage`` over all reports so far.

    A report affects its location's running total from its date onward, so the case reports, the
    vaccination log and the output are all partitioned by location bucket and month. Each batch
    reads only the affected buckets, starting at the earliest affected month in each, and recomputes
    only the locations it contains. Totals for earlier months come from ``monthly_doses``, which has
    one row per location and month.
    """
    log_dir = f"{output_dir}/vaccination_log"
    monthly_dir = f"{output_dir}/monthly_doses"
    table_dir = f"{output_dir}/running_coverage"
    cases = spark.read.parquet(f"{input_dir}/case_reports.parquet")
    validate_input_schemas(case_reports=cases)
    work_tables = WorkTables(spark)
    schema, monthly_schema = map(
        StructType.fromDDL, (COVERAGE_SCHEMA, MONTHLY_DOSES_SCHEMA)
    )
    monthly_key = ["location", "month"]
    running_sum = col("rolling_people_vaccinated")

    # The first run writes the case reports, which sets the bucket count for all later runs.
    country_cases = cases.filter(col("continent").isNotNull())
    country_cases = country_cases.select(*REPORT_KEY, "continent", "population")
    existing_dirs = list_committed_dirs(
        spark, f"{output_dir}/country_reports/buckets_*"
    )
    if existing_dirs:
        bucket_count = int(existing_dirs[0].rpartition("_")[2])
    else:
        bucket_count = country_cases.count() // REPORTS_PER_BUCKET + 1
    cases_dir = f"{output_dir}/country_reports/buckets_{bucket_count}"
    partition_cols = {
        "bucket": pmod(F.hash("location"), lit(bucket_count)),
        "month": trunc(to_date("date"), "month"),
    }
    country_cases = country_cases.withColumns(partition_cols)
    if not existing_dirs:
        writer = country_cases.hint("rebalance", *partition_cols).write.partitionBy(
            *partition_cols
        )
        writer.mode("overwrite").parquet(cases_dir)
    country_cases = spark.read.schema(country_cases.schema).parquet(cases_dir)

    vaccinations = (
        spark.readStream.schema(SCHEMAS["vaccination_reports"])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(f"{incoming_dir or input_dir}/vaccination_reports.parquet")
        .withColumn("new_vaccinations", parse_count("new_vaccinations"))
        .withColumns(partition_cols)
    )

    def upsert_coverage(batch_df: DataFrame, batch_id: int) -> None:
        commit_version(
            batch_df, log_dir, [], batch_id, partition_by=list(partition_cols)
        )
        affected_locations = work_tables.store(
            read_upserted(spark, log_dir, [], batch_df.schema, since=batch_id)
            .groupBy("bucket", "location")
            .agg(F.min("month").alias("changed_from")),
            "touched",
        )
        start_months = (
            affected_locations.groupBy("bucket")
            .agg(F.min("changed_from").alias("month"))
            .groupBy("month")
            .agg(collect_list("bucket").alias("buckets"))
            .collect()
        )
        predicates = [
            col("bucket").isin(row.buckets) & (col("month") >= row.month)
            for row in start_months
        ]
        partition_filter = reduce(or_, predicates, lit(False))
        bucket_filter = col("bucket").isin(
            [bucket for row in start_months for bucket in row.buckets]
        )

        log = read_upserted(spark, log_dir, [], batch_df.schema, where=partition_filter)
        is_affected = col("month") >= col("changed_from")
        # Materialize these so that later steps do not inherit one partition per location.
        affected_cases, affected_vaccinations = (
            work_tables.store(
                df.join(affected_locations, ["bucket", "location"]).filter(is_affected),
                name,
            )
            for name, df in (
                ("cases", country_cases.filter(partition_filter)),
                ("vaccinations", log),
            )
        )
        monthly_doses = read_upserted(
            spark,
            monthly_dir,
            monthly_key,
            monthly_schema,
            before=batch_id,
            where=bucket_filter,
        )
        prior_totals = work_tables.store(
            monthly_doses.join(affected_locations, "location")
            .filter(~is_affected)
            .groupBy("location")
            .agg(F.sum("doses").alias("carried")),
            "totals_before",
        )

        total = coalesce(col("carried") + running_sum, "carried", running_sum).try_cast(
            "long"
        )
        coverage_updates = (
            compute_vaccination_coverage(affected_cases, affected_vaccinations)
            .join(prior_totals, "location", "left")
            .withColumn("rolling_people_vaccinated", total)
            .withColumn(
                "percent_vaccinated", try_divide(running_sum, "population") * 100
            )
            .withColumns(partition_cols)
            .select(*schema.fieldNames())
        )
        commit_version(
            coverage_updates,
            table_dir,
            REPORT_KEY,
            batch_id,
            partition_by=list(partition_cols),
        )
        monthly_updates = (
            read_upserted(spark, table_dir, REPORT_KEY, schema, since=batch_id)
            .groupBy("bucket", *monthly_key)
            .agg(F.sum(col("new_vaccinations").cast(COUNT_DECIMAL_TYPE)).alias("doses"))
        )
        commit_version(
            monthly_updates, monthly_dir, monthly_key, batch_id, partition_by=["bucket"]
        )

    (
        vaccinations.writeStream.foreachBatch(upsert_coverage)
        .option("checkpointLocation", f"{table_dir}/_checkpoint")
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
    return read_upserted(spark, table_dir, REPORT_KEY, schema).drop(*partition_cols)
