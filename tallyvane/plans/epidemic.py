"""Reports on epidemic cases, deaths and vaccinations by location and day.

``case_reports`` mixes countries with published aggregates such as the world or a continent; the
aggregates are the rows with a null continent. Deaths and vaccinations arrive as strings and are
parsed by ``parse_count``. Locations and dates are matched exactly, reports are not deduplicated,
and a percentage whose denominator is zero or null is null.
"""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    dayofmonth,
    desc,
    desc_nulls_last,
    explode,
    last,
    lead,
    lit,
    lower,
    max_by,
    sequence,
    spark_partition_id,
    struct,
    to_date,
    trim,
    trunc,
    try_divide,
    when,
)
from pyspark.sql.types import DecimalType, StringType, StructType, TimestampNTZType

from tallyvane.functions.columns import parse_count
from tallyvane.operators.running import with_running_sum
from tallyvane.sources.schemas import validate_input_schemas
from tallyvane.sources.storage import ensure_checkpoint_dir, new_work_dir

REPORT_KEY = ["location", "date"]

# A location is treated as skewed, and its running total is split across tasks, if it has more than
# LARGE_LOCATION_REPORTS reports and is among the MAX_SKEWED_LOCATIONS largest. Any other location
# is small, or holds under a ten-thousandth of the reports.
LARGE_LOCATION_REPORTS = 4_000
MAX_SKEWED_LOCATIONS = 10_000

# Counts have up to 18 digits. Summing them as decimals avoids intermediate overflow, and a final
# total that does not fit in 64 bits becomes null.
COUNT_DECIMAL_TYPE = DecimalType(28, 0)

COVERAGE_VIEW = "percent_population_vaccinated"
# A view is stored as SQL, which Spark resolves on every query. It cannot know which keys will be
# skewed, so it collapses duplicate case reports into a ``copies`` count and sums every location by
# week. Skewed partitions of the single join on location and date can then be split, and the
# duplicates are restored last by exploding them in batches.
COVERAGE_VIEW_QUERY = r"""
WITH vaccinations AS (
    SELECT location, date, new_vaccinations,
           CASE WHEN trim(new_vaccinations) = '' THEN 0
                WHEN trim(new_vaccinations) RLIKE r'\A[+-]?[0-9]{{1,18}}\z'
                THEN try_cast(new_vaccinations AS DECIMAL(18, 0))
           END AS doses
    FROM {vaccination_reports}
),
reports AS (
    SELECT location, date, coalesce(trunc(to_date(date), 'week'), DATE '1970-01-01') AS week,
           continent, population, count(continent) AS copies, sum(doses) AS reported
    FROM (
        SELECT location, date, continent, population, NULL AS doses
        FROM {case_reports}
        WHERE continent IS NOT NULL
        UNION ALL
        SELECT location, date, NULL, NULL, doses FROM vaccinations
    )
    WHERE location IS NOT NULL AND date IS NOT NULL
    GROUP BY ALL
),
paired AS (
    SELECT *, reported * nullif(sum(copies) OVER same_date, 0) AS doses
    FROM reports
    WINDOW same_date AS (PARTITION BY location, week ORDER BY date RANGE CURRENT ROW)
),
weekly AS (
    SELECT location, week,
           sum(sum(doses)) OVER (
               PARTITION BY location ORDER BY week
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS carried
    FROM paired
    GROUP BY location, week
),
totals AS (
    SELECT continent, location, date, population, copies, carried,
           sum(doses) OVER (PARTITION BY location, week ORDER BY date) AS this_week
    FROM paired JOIN weekly USING (location, week)
),
runs AS (
    SELECT /*+ REBALANCE */ continent, location, date, population, new_vaccinations, copies,
           try_cast(coalesce(carried + this_week, carried, this_week) AS BIGINT) AS total,
           explode(sequence(1L, copies, 1000L)) AS first_copy
    FROM totals JOIN vaccinations USING (location, date)
    WHERE copies > 0
)
SELECT continent, location, date, population, new_vaccinations, total AS rolling_people_vaccinated
FROM runs LATERAL VIEW explode(sequence(first_copy, least(first_copy + 999, copies))) AS copy
"""

COVERAGE_WORK_TABLE = "vaccination_coverage_work"
COVERAGE_WORK_SCHEMA = (
    StructType()
    .add("continent", StringType())
    .add("location", StringType())
    .add("date", TimestampNTZType())
    .add("population", DecimalType(18, 0))
    .add("new_vaccinations", DecimalType(18, 0))
    .add("rolling_people_vaccinated", DecimalType(18, 0))
)


# Cases and deaths


def country_series_sorted(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return country reports sorted by location and date. Tied rows share a ``position``."""
    cases = spark.read.parquet(f"{input_dir}/case_reports.parquet")
    countries = cases.filter(col("continent").isNotNull())

    positions = with_running_sum(
        countries.groupBy(*REPORT_KEY).count(), "rows_so_far", col("count"), REPORT_KEY
    ).select(*REPORT_KEY, (col("rows_so_far") - col("count") + 1).alias("position"))

    # Break ties by input split so that a heavily duplicated key can span multiple tasks.
    return (
        countries.withColumn("input_split", spark_partition_id())
        .join(positions, REPORT_KEY)
        .orderBy("position", "input_split")
        .select(
            "position",
            *REPORT_KEY,
            "total_cases",
            "new_cases",
            "total_deaths",
            "population",
        )
    )


def fatality_rate(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return cumulative deaths as a percentage of cumulative cases, per country and day."""
    cases = spark.read.parquet(f"{input_dir}/case_reports.parquet")
    return (
        cases.filter(col("continent").isNotNull())
        .select(
            *REPORT_KEY,
            "total_cases",
            parse_count("total_deaths").alias("total_deaths"),
        )
        .withColumn("death_percentage", try_divide("total_deaths", "total_cases") * 100)
    )


def fatality_rate_for_location(
    spark: SparkSession, input_dir: str, search_text: str = "Canada"
) -> DataFrame:
    """Return fatality rates for countries whose name contains ``search_text``, ignoring case."""
    return fatality_rate(spark, input_dir).filter(
        lower("location").contains(lower(lit(search_text)))
    )


def infection_rate(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return cumulative cases as a percentage of the population, per country and day."""
    cases = spark.read.parquet(f"{input_dir}/case_reports.parquet")
    return (
        cases.filter(col("continent").isNotNull())
        .select(*REPORT_KEY, "total_cases", "population")
        .withColumn(
            "percent_population_infected", try_divide("total_cases", "population") * 100
        )
    )


def rank_descending(df: DataFrame, measure_col: str) -> DataFrame:
    """Add ``position``, the descending rank by ``measure_col``, with gaps for ties, nulls last."""
    ensure_checkpoint_dir(df.sparkSession)
    df = df.checkpoint()
    value_counts = df.groupBy(col(measure_col).alias("level")).count()
    positions = with_running_sum(
        value_counts, "rows_so_far", col("count"), [desc_nulls_last("level")]
    ).select("level", (col("rows_so_far") - col("count") + 1).alias("position"))
    return df.join(positions, col(measure_col).eqNullSafe(col("level"))).drop("level")


def peak_infection_rate(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rank countries by the highest share of their population ever reported infected.

    A country whose population changed has one row per distinct population value.
    """
    cases = spark.read.parquet(f"{input_dir}/case_reports.parquet")
    max_infection_ratio = F.max(try_divide("total_cases", "population"))
    peaks = (
        cases.filter(col("continent").isNotNull())
        .groupBy("location", "population")
        .agg(
            F.max("total_cases").alias("highest_infection_count"),
            (max_infection_ratio * 100).alias("percent_population_infected"),
        )
    )
    return rank_descending(peaks, "percent_population_infected")


def peak_deaths_by_country(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rank countries by their highest cumulative death count, which need not be the latest."""
    cases = spark.read.parquet(f"{input_dir}/case_reports.parquet")
    peaks = (
        cases.filter(col("continent").isNotNull())
        .groupBy("location")
        .agg(F.max(parse_count("total_deaths")).alias("total_death_count"))
    )
    return rank_descending(peaks, "total_death_count")


def peak_deaths_by_region(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rank the published aggregates by their highest death count. Countries are not rolled up."""
    cases = spark.read.parquet(f"{input_dir}/case_reports.parquet")
    peaks = (
        cases.filter(col("continent").isNull())
        .groupBy("location")
        .agg(F.max(parse_count("total_deaths")).alias("total_death_count"))
    )
    return rank_descending(peaks, "total_death_count")


def global_daily_totals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Sum new cases and deaths per date across all countries and compute the death percentage."""
    cases = spark.read.parquet(f"{input_dir}/case_reports.parquet")
    deaths = F.sum(parse_count("new_deaths").cast(COUNT_DECIMAL_TYPE)).try_cast("long")
    return (
        cases.filter(col("continent").isNotNull())
        .groupBy("date")
        .agg(F.sum("new_cases").alias("total_cases"), deaths.alias("total_deaths"))
        .withColumn("death_percentage", try_divide("total_deaths", "total_cases") * 100)
    )


def build_country_trends(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish ``country_trends``: a gap-filled daily series per country with 7-day moving averages.

    Multiple reports on one day are aggregated to the maximum of each measure. Missing totals are
    forward-filled, and the averages ignore days without a value. Reports are first reduced to one
    row per country and day, so every window partition is bounded by the number of calendar days.
    """
    table_dir = f"{output_dir or new_work_dir(spark)}/country_trends"
    cases = spark.read.parquet(f"{input_dir}/case_reports.parquet")
    validate_input_schemas(case_reports=cases)

    daily_reports = (
        cases.filter(col("continent").isNotNull())
        .groupBy("location", to_date("date").alias("reported_day"))
        .agg(
            count("*").alias("report_count"),
            F.max("new_cases").alias("new_cases"),
            F.max(parse_count("new_deaths")).alias("new_deaths"),
            F.max("total_cases").alias("total_cases"),
            F.max(parse_count("total_deaths")).alias("total_deaths"),
        )
    )
    report_window = Window.partitionBy("location").orderBy("reported_day")
    next_report_day = lead("reported_day").over(report_window)
    is_reported = col("day") == col("reported_day")
    running_window = Window.partitionBy("location").orderBy("day")
    seven_day_window = running_window.rowsBetween(-6, Window.currentRow)
    trends = (
        daily_reports.withColumn(
            "until", coalesce(date_sub(next_report_day, 1), "reported_day")
        )
        .withColumn("day", explode(sequence("reported_day", "until")))
        .select(
            "location",
            "day",
            when(is_reported, col("report_count")).otherwise(0).alias("report_count"),
            when(is_reported, col("new_cases")).alias("new_cases"),
            when(is_reported, col("new_deaths")).alias("new_deaths"),
            last("total_cases", ignorenulls=True)
            .over(running_window)
            .alias("total_cases"),
            last("total_deaths", ignorenulls=True)
            .over(running_window)
            .alias("total_deaths"),
        )
        .withColumn("mean_new_cases", avg("new_cases").over(seven_day_window))
        .withColumn("mean_new_deaths", avg("new_deaths").over(seven_day_window))
    )
    trends.write.mode("overwrite").parquet(table_dir)
    return spark.read.parquet(table_dir)


# Vaccinations


def accumulate_doses(daily: DataFrame, area_col: str) -> DataFrame:
    """Add ``rolling_people_vaccinated`` to a table of ``doses`` with one row per area and date.

    The running total ignores nulls and is null until the first non-null value. Dates may include
    a time of day, so one area can have any number of rows. Each week is therefore summed
    separately, and the per-area window only processes one total per calendar week.
    """
    daily = daily.withColumn("week", trunc(to_date("date"), "week"))
    prior_weeks_window = (
        Window.partitionBy(area_col)
        .orderBy("week")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    weekly_offsets = (
        daily.groupBy(area_col, "week")
        .agg(F.sum("doses").alias("doses"))
        .select(
            area_col, "week", F.sum("doses").over(prior_weeks_window).alias("carried")
        )
    )
    week_window = Window.partitionBy(area_col, "week").orderBy("date")
    running_total = coalesce(col("carried") + col("this_week"), "carried", "this_week")
    return (
        daily.withColumn("this_week", F.sum("doses").over(week_window))
        .join(weekly_offsets, [area_col, "week"])
        .withColumn("rolling_people_vaccinated", running_total.try_cast("long"))
        .drop("week", "carried", "this_week")
    )


def compute_vaccination_coverage(
    cases: DataFrame, vaccinations: DataFrame
) -> DataFrame:
    """Join country reports to parsed vaccination reports; add the running total and percentage.

    Non-skewed locations use a join and a window. For skewed locations, totals are precomputed from
    one row per date, so the joined rows are never shuffled or gathered into one partition.
    """
    countries = cases.filter(col("continent").isNotNull()).select(
        "continent", *REPORT_KEY, "population"
    )
    vaccinations = vaccinations.select(*REPORT_KEY, "new_vaccinations")
    columns = [*countries.columns, "new_vaccinations"]
    doses = col("new_vaccinations").cast(COUNT_DECIMAL_TYPE)

    skewed_locations = (
        countries.select("location")
        .unionByName(vaccinations.select("location"))
        .groupBy("location")
        .count()
        .filter(col("count") > LARGE_LOCATION_REPORTS)
        .orderBy(desc("count"))
        .take(MAX_SKEWED_LOCATIONS)
    )
    is_skewed = col("location").isin([row.location for row in skewed_locations])

    running_total = F.sum(doses).over(Window.partitionBy("location").orderBy("date"))
    coverage = (
        countries.filter(~is_skewed)
        .join(vaccinations.filter(~is_skewed), REPORT_KEY)
        .select(
            *columns, running_total.try_cast("long").alias("rolling_people_vaccinated")
        )
    )

    if skewed_locations:
        ensure_checkpoint_dir(cases.sparkSession)
        countries = countries.filter(is_skewed)
        vaccinations = vaccinations.filter(is_skewed)
        # Duplicate join keys fan out, so a date's vaccinations count once per case report.
        daily = (
            vaccinations.groupBy(*REPORT_KEY)
            .agg(F.sum(doses).alias("reported"))
            .join(countries.groupBy(*REPORT_KEY).count(), REPORT_KEY)
            .select(*REPORT_KEY, (col("reported") * col("count")).alias("doses"))
        )
        # Checkpoint because two joins on the same key in one stage cannot split a skewed date.
        totals = countries.join(
            accumulate_doses(daily, "location"), REPORT_KEY
        ).checkpoint()
        joined = totals.join(vaccinations, REPORT_KEY)
        coverage = coverage.unionByName(
            joined.select(*columns, "rolling_people_vaccinated")
        )

    vaccinated_ratio = try_divide("rolling_people_vaccinated", "population")
    return coverage.withColumn("percent_vaccinated", vaccinated_ratio * 100)


def vaccination_coverage(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return cumulative vaccinations per country and day, and their percentage of the population.

    Days missing from either table are excluded from the output and the totals. The totals count
    doses rather than people, so the percentage may exceed 100.
    """
    cases = spark.read.parquet(f"{input_dir}/case_reports.parquet")
    vaccinations = spark.read.parquet(f"{input_dir}/vaccination_reports.parquet")
    validate_input_schemas(case_reports=cases, vaccination_reports=vaccinations)

    parsed = vaccinations.withColumn(
        "new_vaccinations", parse_count("new_vaccinations")
    )
    return compute_vaccination_coverage(cases, parsed)


def vaccination_coverage_table(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load cumulative vaccinations into a fresh, typed work table and compute coverage from it.

    Numbers are stored as ``DECIMAL(18, 0)``: halves round away from zero, and overflow gives null.
    """
    output_dir = output_dir or new_work_dir(spark)
    coverage = vaccination_coverage(spark, input_dir).drop("percent_vaccinated")

    spark.sql(f"DROP TABLE IF EXISTS {COVERAGE_WORK_TABLE}")
    spark.catalog.createTable(
        COVERAGE_WORK_TABLE,
        path=f"{output_dir}/{COVERAGE_WORK_TABLE}",
        source="parquet",
        schema=COVERAGE_WORK_SCHEMA,
    )
    cast_columns = [
        col(name).try_cast(field.dataType)
        for name, field in zip(coverage.columns, COVERAGE_WORK_SCHEMA, strict=True)
    ]
    coverage.select(*cast_columns).write.insertInto(COVERAGE_WORK_TABLE, overwrite=True)

    running_total = col("rolling_people_vaccinated").cast("double")
    return spark.table(COVERAGE_WORK_TABLE).withColumn(
        "percent_vaccinated",
        try_divide(running_total, col("population").cast("double")) * 100,
    )


def vaccination_coverage_view(spark: SparkSession, input_dir: str) -> DataFrame:
    """Create the ``percent_population_vaccinated`` dashboard view and return it as a DataFrame.

    The view is stored in the catalog, so other sessions can query it by name. It is not
    materialised, so it reflects reports added to the input directory later.
    """
    escaped_dir = input_dir.replace("`", "``")
    query = COVERAGE_VIEW_QUERY.format(
        case_reports=f"parquet.`{escaped_dir}/case_reports.parquet`",
        vaccination_reports=f"parquet.`{escaped_dir}/vaccination_reports.parquet`",
    )
    spark.sql(f"CREATE OR REPLACE VIEW {COVERAGE_VIEW} AS {query}")
    return spark.table(COVERAGE_VIEW)


def vaccination_progress_by_continent(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return daily and cumulative vaccinations per continent, aggregated from its countries.

    A continent's population is the sum of the maximum population of each reporting country.
    """
    cases = spark.read.parquet(f"{input_dir}/case_reports.parquet")
    vaccinations = spark.read.parquet(f"{input_dir}/vaccination_reports.parquet")
    ensure_checkpoint_dir(spark)

    reported_doses = vaccinations.groupBy(*REPORT_KEY).agg(
        F.sum(parse_count("new_vaccinations").cast(COUNT_DECIMAL_TYPE)).alias(
            "reported"
        )
    )
    country_days = (
        cases.filter(col("continent").isNotNull())
        .groupBy("continent", *REPORT_KEY)
        .agg(count("*").alias("copies"), F.max("population").alias("population"))
        .join(reported_doses, REPORT_KEY)
        .checkpoint()
    )
    populations = (
        country_days.groupBy("continent", "location")
        .agg(F.max("population").alias("population"))
        .groupBy("continent")
        .agg(F.sum("population").alias("population"))
    )
    daily = country_days.groupBy("continent", "date").agg(
        F.sum(col("reported") * col("copies")).alias("doses")
    )
    return (
        accumulate_doses(daily, "continent")
        .join(populations, "continent")
        .select(
            "continent",
            "date",
            "population",
            col("doses").try_cast("long").alias("new_vaccinations"),
            "rolling_people_vaccinated",
            (try_divide("rolling_people_vaccinated", "population") * 100).alias(
                "percent_vaccinated"
            ),
        )
    )


# Publishing


def publish_epidemic_reports(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the nine dashboard reports to tables of the same names and summarise the written data.

    Every table is overwritten, so rerunning after an interruption completes the set without
    duplicating rows. The coverage output is also registered in the catalog as the view
    ``vaccination_coverage``.
    """
    output_dir = output_dir or new_work_dir(spark)
    validate_input_schemas(
        case_reports=spark.read.parquet(f"{input_dir}/case_reports.parquet"),
        vaccination_reports=spark.read.parquet(
            f"{input_dir}/vaccination_reports.parquet"
        ),
    )
    measure_by_report = {
        country_series_sorted: "total_cases",
        fatality_rate: "death_percentage",
        fatality_rate_for_location: "death_percentage",
        infection_rate: "percent_population_infected",
        peak_infection_rate: "percent_population_infected",
        peak_deaths_by_country: "total_death_count",
        peak_deaths_by_region: "total_death_count",
        global_daily_totals: "total_deaths",
        vaccination_coverage: "percent_vaccinated",
    }

    def publish(
        build_report: Callable[[SparkSession, str], DataFrame], measure: str
    ) -> DataFrame:
        name = build_report.__name__
        build_report(spark, input_dir).write.mode("overwrite").parquet(
            f"{output_dir}/{name}"
        )
        return spark.read.parquet(f"{output_dir}/{name}").agg(
            lit(name).alias("report"),
            count("*").alias("row_count"),
            count(measure).alias("measure_count"),
            F.sum(col(measure).cast("double")).alias("measure_sum"),
        )

    # The reports are independent, so run them concurrently to use cores left idle by small stages.
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(
                inheritable_thread_target(spark)(publish), build_report, measure
            )
            for build_report, measure in measure_by_report.items()
        ]
    summaries = [future.result() for future in futures]

    sql_path = f"{output_dir}/vaccination_coverage".replace("`", "``")
    spark.sql(
        f"CREATE OR REPLACE VIEW vaccination_coverage AS SELECT * FROM parquet.`{sql_path}`"
    )
    return reduce(DataFrame.unionByName, summaries)


def publish_dashboard_catalog(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    namespace: str = "epidemic",
) -> DataFrame:
    """Publish both report tables and the coverage view in a namespace shared across sessions.

    The reports are loaded in two batches: days 1 to 15 of each month, then the rest. The view is
    created once, after the first batch. After each batch, a new session queries it by name, as a
    dashboard would, and writes a per-location snapshot to ``dashboard_readings`` with ``stage``
    'before' or 'after'. The first batch overwrites the tables, so reruns are idempotent.
    """
    output_dir = output_dir or new_work_dir(spark)
    reports = {
        "case_reports": spark.read.parquet(f"{input_dir}/case_reports.parquet"),
        "vaccination_reports": spark.read.parquet(
            f"{input_dir}/vaccination_reports.parquet"
        ),
    }
    validate_input_schemas(**reports)
    if not all(part.isidentifier() for part in namespace.split(".")):
        raise ValueError(f"Not the name of a namespace: {namespace!r}")
    tables = {name: f"{namespace}.{name}" for name in reports}
    view = f"{namespace}.{COVERAGE_VIEW}"
    in_first_batch = dayofmonth("date") <= 15

    def snapshot_dashboard(stage: str) -> DataFrame:
        stage_dir = f"{output_dir}/dashboard_readings/{stage}"
        (
            spark.newSession()
            .table(view)
            .groupBy(lit(stage).alias("stage"), "location")
            .agg(
                count("*").alias("row_count"),
                F.max("date").alias("last_date"),
                max_by("rolling_people_vaccinated", "date").alias(
                    "rolling_people_vaccinated"
                ),
            )
            .write.mode("overwrite")
            .parquet(stage_dir)
        )
        return spark.read.parquet(stage_dir)

    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {namespace}")
    for name, df in reports.items():
        writer = df.filter(in_first_batch).write.option("path", f"{output_dir}/{name}")
        writer.mode("overwrite").saveAsTable(tables[name])
    spark.sql(
        f"CREATE OR REPLACE VIEW {view} AS {COVERAGE_VIEW_QUERY.format(**tables)}"
    )
    before_snapshot = snapshot_dashboard("before")

    for name, df in reports.items():
        df.filter(~in_first_batch).write.insertInto(tables[name])
    return before_snapshot.unionByName(snapshot_dashboard("after"))


def country_dashboard(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish one row per country with its latest fatality, infection and vaccination rates.

    Each rate independently takes its latest non-null value, or the largest if dates are tied.
    """
    output_dir = output_dir or new_work_dir(spark)
    cases = spark.read.parquet(f"{input_dir}/case_reports.parquet")
    vaccinations = spark.read.parquet(f"{input_dir}/vaccination_reports.parquet")
    validate_input_schemas(case_reports=cases, vaccination_reports=vaccinations)

    rates = cases.filter(col("continent").isNotNull()).select(
        *REPORT_KEY,
        (try_divide(parse_count("total_deaths"), "total_cases") * 100).alias(
            "death_percentage"
        ),
        (try_divide("total_cases", "population") * 100).alias(
            "percent_population_infected"
        ),
    )
    # Pre-aggregate duplicate vaccination reports to get the same totals without join fan-out.
    daily = vaccinations.groupBy(*REPORT_KEY).agg(
        F.sum(parse_count("new_vaccinations").cast(COUNT_DECIMAL_TYPE)).alias(
            "new_vaccinations"
        )
    )
    coverage = compute_vaccination_coverage(cases, daily).select(
        *REPORT_KEY, "percent_vaccinated"
    )
    latest_values = [
        F.max(when(col(name).isNotNull(), struct("date", name)))[name].alias(name)
        for name in (
            "death_percentage",
            "percent_population_infected",
            "percent_vaccinated",
        )
    ]
    dashboard = (
        rates.unionByName(coverage, allowMissingColumns=True)
        .groupBy("location")
        .agg(F.max("date").alias("last_date"), *latest_values)
    )
    dashboard.write.mode("overwrite").parquet(f"{output_dir}/country_dashboard")
    return spark.read.parquet(f"{output_dir}/country_dashboard")


# Data quality checks


def validate_report_counts(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Profile string-typed counts by location and status: missing, blank, number or malformed.

    Each malformed value is written to ``malformed_counts`` with its report key and source column.
    """
    output_dir = output_dir or new_work_dir(spark)
    cases = spark.read.parquet(f"{input_dir}/case_reports.parquet")
    vaccinations = spark.read.parquet(f"{input_dir}/vaccination_reports.parquet")
    validate_input_schemas(case_reports=cases, vaccination_reports=vaccinations)

    deaths = cases.unpivot(
        REPORT_KEY, ["total_deaths", "new_deaths"], "column_name", "raw_text"
    )
    doses = vaccinations.unpivot(
        REPORT_KEY, ["new_vaccinations"], "column_name", "raw_text"
    )
    status = (
        when(col("raw_text").isNull(), "missing")
        .when(trim("raw_text") == "", "blank")
        .when(col("value").isNotNull(), "number")
        .otherwise("malformed")
    )
    values = (
        deaths.unionByName(doses)
        .withColumn("value", parse_count("raw_text"))
        .withColumn("status", status)
    )

    malformed = values.filter(col("status") == "malformed").drop("value", "status")
    malformed.write.mode("overwrite").parquet(f"{output_dir}/malformed_counts")
    return values.groupBy("location", "column_name", "status").agg(
        count("*").alias("value_count"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )


def series_join_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count per location the dates that the case-vaccination join matches, drops or fans out.

    It uses row counts per date, so it stays cheap even when the join itself would explode.
    """
    cases = spark.read.parquet(f"{input_dir}/case_reports.parquet")
    vaccinations = spark.read.parquet(f"{input_dir}/vaccination_reports.parquet")

    key_counts = (
        cases.select(*REPORT_KEY, lit(True).alias("is_case"))
        .unionByName(vaccinations.select(*REPORT_KEY, lit(False).alias("is_case")))
        .groupBy(*REPORT_KEY)
        .agg(
            count_if("is_case").alias("case_rows"),
            count_if(~col("is_case")).alias("vaccination_rows"),
        )
        .withColumn("pairs", col("case_rows") * col("vaccination_rows"))
    )
    return key_counts.groupBy("location").agg(
        count_if(col("pairs") > 0).alias("matched_dates"),
        count_if(col("vaccination_rows") == 0).alias("case_only_dates"),
        count_if(col("case_rows") == 0).alias("vaccination_only_dates"),
        count_if(col("pairs") > 1).alias("multiplied_dates"),
        F.sum("pairs").alias("joined_rows"),
    )
