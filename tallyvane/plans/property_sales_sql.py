"""DuckDB reference queries that the tests use to verify the property sales jobs."""

CLEANED_SALES = """
WITH standardized AS (
    SELECT unique_id, parcel_id,
           coalesce(property_address, (SELECT min(sibling.property_address)
                                       FROM property_sales sibling
                                       WHERE sibling.parcel_id = sale.parcel_id))
               AS property_address,
           sale_date::DATE AS sale_date, sale_price, legal_reference,
           CASE WHEN sold_as_vacant IN ('Y', 'y') THEN 'Yes'
                WHEN sold_as_vacant IN ('N', 'n') THEN 'No'
                ELSE sold_as_vacant END AS sold_as_vacant,
           owner_address
    FROM property_sales sale
),
pieces AS (
    SELECT *, strpos(property_address, ',') AS comma,
           string_split(replace(owner_address, ',', '.'), '.') AS parts
    FROM standardized
)
SELECT * EXCLUDE (comma, parts),
       CASE WHEN comma > 0 THEN left(property_address, comma - 1) ELSE property_address END
           AS property_street,
       CASE WHEN comma > 0 THEN substr(property_address, comma + 1) END AS property_city,
       CASE WHEN len(parts) <= 4 THEN nullif(parts[-3], '') END AS owner_street,
       CASE WHEN len(parts) <= 4 THEN nullif(parts[-2], '') END AS owner_city,
       CASE WHEN len(parts) <= 4 THEN nullif(parts[-1], '') END AS owner_state,
       row_number() OVER (
           PARTITION BY parcel_id, property_address, sale_price, sale_date, legal_reference
           ORDER BY unique_id
       ) AS row_num
FROM pieces
"""

DEDUPLICATED_SALES = f"""
SELECT * EXCLUDE (row_num),
       count(*) OVER (
           PARTITION BY parcel_id, property_address, sale_price, sale_date, legal_reference
       ) AS copies
FROM ({CLEANED_SALES})
QUALIFY row_num = 1
"""

# Each version is a full snapshot, so the change log is the diff between consecutive versions.
SALES_CHANGE_LOG = f"""
WITH v0 AS (FROM property_sales),
v1 AS (SELECT * REPLACE (sale_date::DATE::TIMESTAMP AS sale_date) FROM v0),
cleaned AS ({CLEANED_SALES}),
v2 AS (
    SELECT v1.* REPLACE (cleaned.property_address AS property_address)
    FROM v1 JOIN cleaned USING (unique_id)
),
v3 AS (
    SELECT v2.* REPLACE (cleaned.sold_as_vacant AS sold_as_vacant)
    FROM v2 JOIN cleaned USING (unique_id)
)
SELECT version, unique_id, change, * EXCLUDE (version, unique_id, change)
FROM (
    SELECT 4 AS version, 'deleted' AS change, v3.* FROM v3 JOIN cleaned USING (unique_id)
    WHERE row_num > 1
    UNION ALL SELECT 1, 'before', * FROM (FROM v0 EXCEPT FROM v1)
    UNION ALL SELECT 1, 'after', * FROM (FROM v1 EXCEPT FROM v0)
    UNION ALL SELECT 2, 'before', * FROM (FROM v1 EXCEPT FROM v2)
    UNION ALL SELECT 2, 'after', * FROM (FROM v2 EXCEPT FROM v1)
    UNION ALL SELECT 3, 'before', * FROM (FROM v2 EXCEPT FROM v3)
    UNION ALL SELECT 3, 'after', * FROM (FROM v3 EXCEPT FROM v2)
)
"""

MIGRATED_SALES = """
SELECT * REPLACE (sale_date::DATE::TIMESTAMP AS sale_date),
       sale_date::DATE AS sale_date_converted,
       CASE WHEN contains(property_address, ',')
            THEN substr(property_address, strpos(property_address, ',') + 1) END AS property_city
FROM property_sales
"""

MISSING_ADDRESS_SIBLINGS = """
SELECT sale.unique_id, sibling.unique_id AS sibling_id, parcel_id,
       sibling.property_address AS proposed_address
FROM (SELECT * FROM property_sales WHERE property_address IS NULL) sale
JOIN property_sales sibling USING (parcel_id)
WHERE sibling.unique_id != sale.unique_id
"""

PARCEL_ADDRESS_CONFLICTS = """
SELECT parcel_id, count(*) AS sale_count, count(*) - count(property_address) AS missing_count,
       count(DISTINCT property_address) AS address_count,
       CASE WHEN address_count = 0 THEN 'no_donor' ELSE 'ambiguous' END AS problem,
       min(property_address) AS chosen_address
FROM property_sales
WHERE parcel_id IS NOT NULL
GROUP BY parcel_id
HAVING missing_count > 0 AND address_count != 1
"""

VACANT_FLAG_COUNTS = f"""
WITH flags AS (
    SELECT 'raw' AS stage, sold_as_vacant FROM property_sales
    UNION ALL
    SELECT 'recoded', sold_as_vacant FROM ({CLEANED_SALES})
)
SELECT stage, sold_as_vacant, count(sold_as_vacant) AS value_count,
       rank() OVER (PARTITION BY stage ORDER BY count(sold_as_vacant)) AS position
FROM flags
GROUP BY stage, sold_as_vacant
"""

CLEANING_AUDIT = f"""
SELECT year(raw.sale_date)::INT AS sale_year,
       count(*) AS sale_count,
       count(*) FILTER (raw.sale_date != clean.sale_date::TIMESTAMP) AS times_dropped,
       count(*) FILTER (raw.property_address IS NULL AND clean.property_address IS NOT NULL)
           AS addresses_filled,
       count(*) FILTER (clean.property_address IS NULL) AS addresses_still_missing,
       count(*) FILTER (clean.property_address IS NOT NULL AND property_city IS NULL)
           AS cities_missing,
       count(*) FILTER (raw.owner_address IS NOT NULL
                        AND (owner_street || owner_city || owner_state) IS NULL)
           AS owners_incomplete,
       count(*) FILTER (raw.sold_as_vacant != clean.sold_as_vacant) AS flags_recoded,
       count(*) FILTER (row_num > 1) AS duplicates
FROM property_sales raw JOIN ({CLEANED_SALES}) clean USING (unique_id)
GROUP BY 1
"""

CITY_MONTHLY_SALES = f"""
SELECT nullif(upper(trim(property_city, ' ')), '') AS city,
       date_trunc('month', sale_date)::DATE AS sale_month,
       count(*) AS sale_count,
       count(*) FILTER (sold_as_vacant = 'Yes') AS vacant_count,
       sum(sale_price) AS total_price,
       median(sale_price) AS median_price
FROM ({DEDUPLICATED_SALES})
GROUP BY 1, 2
"""
