"""DuckDB reference queries that the tests compare with the output of the epidemic jobs."""

# Parses a string-typed count as a BIGINT. The placeholder is the column name.
PARSED_COUNT = """
CASE WHEN trim({0}, ' ') = '' THEN 0
     WHEN regexp_full_match(trim({0}, ' '), '[+-]?[0-9]{{1,18}}') THEN try_cast({0} AS BIGINT)
END"""

COUNTRY_SERIES = """
SELECT rank() OVER (ORDER BY location, date) AS position,
       location, date, total_cases, new_cases, total_deaths, population
FROM case_reports
WHERE continent IS NOT NULL
ORDER BY position
"""

FATALITY_RATE = f"""
SELECT *, total_deaths / nullif(total_cases, 0) * 100 AS death_percentage
FROM (
    SELECT location, date, total_cases, {PARSED_COUNT.format("total_deaths")} AS total_deaths
    FROM case_reports
    WHERE continent IS NOT NULL
)
"""

FATALITY_RATE_IN_CANADA = (
    f"SELECT * FROM ({FATALITY_RATE}) WHERE location ILIKE '%canada%'"
)

INFECTION_RATE = """
SELECT location, date, total_cases, population,
       total_cases / nullif(population, 0) * 100 AS percent_population_infected
FROM case_reports
WHERE continent IS NOT NULL
"""

PEAK_INFECTION_RATE = f"""
SELECT *, rank() OVER (ORDER BY percent_population_infected DESC NULLS LAST) AS position
FROM (
    SELECT location, population, max(total_cases) AS highest_infection_count,
           max(percent_population_infected) AS percent_population_infected
    FROM ({INFECTION_RATE})
    GROUP BY ALL
)
"""

PEAK_DEATHS = f"""
SELECT *,
       rank() OVER (PARTITION BY is_country ORDER BY total_death_count DESC NULLS LAST) AS position
FROM (
    SELECT continent IS NOT NULL AS is_country, location,
           max({PARSED_COUNT.format("total_deaths")}) AS total_death_count
    FROM case_reports
    GROUP BY ALL
)
"""

PEAK_DEATHS_BY_COUNTRY = (
    f"SELECT * EXCLUDE (is_country) FROM ({PEAK_DEATHS}) WHERE is_country"
)

PEAK_DEATHS_BY_REGION = (
    f"SELECT * EXCLUDE (is_country) FROM ({PEAK_DEATHS}) WHERE NOT is_country"
)

DAILY_TOTALS_WITH_REPORT_COUNT = f"""
SELECT *, total_deaths / nullif(total_cases, 0) * 100 AS death_percentage
FROM (
    SELECT date, count(*) AS report_count, sum(new_cases) AS total_cases,
           try_cast(sum({PARSED_COUNT.format("new_deaths")}) AS BIGINT) AS total_deaths
    FROM case_reports
    WHERE continent IS NOT NULL
    GROUP BY date
)
"""

DAILY_TOTALS = (
    f"SELECT * EXCLUDE (report_count) FROM ({DAILY_TOTALS_WITH_REPORT_COUNT})"
)

RUNNING_VACCINATIONS = f"""
SELECT continent, location, date, population, new_vaccinations,
       try_cast(sum({PARSED_COUNT.format("new_vaccinations")}) OVER history AS BIGINT)
           AS rolling_people_vaccinated
FROM case_reports JOIN vaccination_reports USING (location, date)
WHERE continent IS NOT NULL
WINDOW history AS (PARTITION BY location ORDER BY date)
"""

VACCINATION_COVERAGE = f"""
SELECT * REPLACE ({PARSED_COUNT.format("new_vaccinations")} AS new_vaccinations),
       rolling_people_vaccinated / nullif(population, 0) * 100 AS percent_vaccinated
FROM ({RUNNING_VACCINATIONS})
"""

VACCINATION_COVERAGE_IN_DECIMALS = f"""
SELECT *,
       rolling_people_vaccinated::DOUBLE / nullif(population::DOUBLE, 0) * 100 AS percent_vaccinated
FROM (
    SELECT continent, location, date,
           try_cast(round(population) AS DECIMAL(18, 0)) AS population,
           try_cast(new_vaccinations AS DECIMAL(18, 0)) AS new_vaccinations,
           try_cast(rolling_people_vaccinated AS DECIMAL(18, 0)) AS rolling_people_vaccinated
    FROM ({VACCINATION_COVERAGE})
)
"""

VACCINATION_PROGRESS_BY_CONTINENT = f"""
WITH coverage AS ({VACCINATION_COVERAGE}),
populations AS (
    SELECT continent, sum(largest) AS population
    FROM (SELECT continent, location, max(population) AS largest FROM coverage GROUP BY ALL)
    GROUP BY continent
),
daily AS (
    SELECT continent, date, sum(new_vaccinations) AS doses FROM coverage GROUP BY ALL
)
SELECT continent, date, population, try_cast(doses AS BIGINT) AS new_vaccinations,
       try_cast(sum(doses) OVER (PARTITION BY continent ORDER BY date) AS BIGINT)
           AS rolling_people_vaccinated,
       rolling_people_vaccinated / nullif(population, 0) * 100 AS percent_vaccinated
FROM daily JOIN populations USING (continent)
"""

REPORT_SUMMARIES = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS report, count(*) AS row_count, count({measure}) AS measure_count,
           sum({measure}::DOUBLE) AS measure_sum
    FROM ({query})
    """
    for name, measure, query in [
        ("country_series_sorted", "total_cases", COUNTRY_SERIES),
        ("fatality_rate", "death_percentage", FATALITY_RATE),
        ("fatality_rate_for_location", "death_percentage", FATALITY_RATE_IN_CANADA),
        ("infection_rate", "percent_population_infected", INFECTION_RATE),
        ("peak_infection_rate", "percent_population_infected", PEAK_INFECTION_RATE),
        ("peak_deaths_by_country", "total_death_count", PEAK_DEATHS_BY_COUNTRY),
        ("peak_deaths_by_region", "total_death_count", PEAK_DEATHS_BY_REGION),
        ("global_daily_totals", "total_deaths", DAILY_TOTALS),
        ("vaccination_coverage", "percent_vaccinated", VACCINATION_COVERAGE),
    ]
)

COUNTRY_DASHBOARD = f"""
WITH fatality AS (
    SELECT location, max(date) AS last_date,
           last(death_percentage ORDER BY date, death_percentage)
               FILTER (death_percentage IS NOT NULL) AS death_percentage
    FROM ({FATALITY_RATE})
    GROUP BY location
),
infection AS (
    SELECT location,
           last(percent_population_infected ORDER BY date, percent_population_infected)
               FILTER (percent_population_infected IS NOT NULL) AS percent_population_infected
    FROM ({INFECTION_RATE})
    GROUP BY location
),
vaccination AS (
    SELECT location,
           last(percent_vaccinated ORDER BY date, percent_vaccinated)
               FILTER (percent_vaccinated IS NOT NULL) AS percent_vaccinated
    FROM ({VACCINATION_COVERAGE})
    GROUP BY location
)
SELECT * FROM fatality LEFT JOIN infection USING (location) LEFT JOIN vaccination USING (location)
"""

REPORT_COUNT_STATUSES = f"""
WITH texts AS (
    SELECT location, 'total_deaths' AS column_name, total_deaths AS raw_text FROM case_reports
    UNION ALL SELECT location, 'new_deaths', new_deaths FROM case_reports
    UNION ALL SELECT location, 'new_vaccinations', new_vaccinations FROM vaccination_reports
),
parsed AS (SELECT *, {PARSED_COUNT.format("raw_text")} AS number FROM texts)
SELECT location, column_name,
       CASE WHEN raw_text IS NULL THEN 'missing' WHEN trim(raw_text, ' ') = '' THEN 'blank'
            WHEN number IS NULL THEN 'malformed' ELSE 'number' END AS status,
       count(*) AS value_count, min(number) AS min_value, max(number) AS max_value
FROM parsed
GROUP BY ALL
"""

SERIES_JOIN_AUDIT = """
SELECT location,
       count(cases * doses) AS matched_dates,
       count(*) FILTER (doses IS NULL) AS case_only_dates,
       count(*) FILTER (cases IS NULL) AS vaccination_only_dates,
       count(*) FILTER (cases * doses > 1) AS multiplied_dates,
       coalesce(sum(cases * doses), 0)::BIGINT AS joined_rows
FROM (SELECT location, date, count(*) AS cases FROM case_reports GROUP BY ALL)
FULL JOIN (SELECT location, date, count(*) AS doses FROM vaccination_reports GROUP BY ALL)
USING (location, date)
GROUP BY location
"""

COUNTRY_TRENDS = f"""
WITH daily AS (
    SELECT location, date::DATE AS day, count(*) AS report_count, max(new_cases) AS new_cases,
           max({PARSED_COUNT.format("new_deaths")}) AS new_deaths, max(total_cases) AS total_cases,
           max({PARSED_COUNT.format("total_deaths")}) AS total_deaths
    FROM case_reports
    WHERE continent IS NOT NULL
    GROUP BY 1, 2
),
calendar AS (
    SELECT location, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day
    FROM daily
    GROUP BY location
)
SELECT location, day, coalesce(report_count, 0) AS report_count, new_cases, new_deaths,
       last_value(total_cases IGNORE NULLS) OVER so_far AS total_cases,
       last_value(total_deaths IGNORE NULLS) OVER so_far AS total_deaths,
       avg(new_cases) OVER last_week AS mean_new_cases,
       avg(new_deaths) OVER last_week AS mean_new_deaths
FROM calendar LEFT JOIN daily USING (location, day)
WINDOW so_far AS (PARTITION BY location ORDER BY day),
       last_week AS (PARTITION BY location ORDER BY day RANGE INTERVAL 6 DAYS PRECEDING)
"""

DASHBOARD_READINGS = f"""
SELECT stage, location, count(*) AS row_count, max(date) AS last_date,
       try_cast(sum({PARSED_COUNT.format("new_vaccinations")}) AS BIGINT)
           AS rolling_people_vaccinated
FROM case_reports
JOIN vaccination_reports USING (location, date)
JOIN (VALUES ('before', 15), ('after', 31)) stages(stage, last_day) ON day(date) <= last_day
WHERE continent IS NOT NULL
GROUP BY stage, location
"""
