-- The cleaned postings table written in DuckDB SQL over the postings_raw
-- table: an independent statement of the cleaning rules, used by the tests
-- to check the Spark job.  One row per surviving posting, 29 columns.
WITH raw AS (
  SELECT
    CASE WHEN job_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL ELSE job_id END AS job_id,
    CASE WHEN title IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL ELSE title END AS title,
    CASE WHEN company IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL ELSE company END AS company,
    CASE WHEN location_display IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL ELSE location_display END AS location_display,
    CASE WHEN location_area IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL ELSE location_area END AS location_area,
    CASE WHEN description IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL ELSE description END AS description,
    CASE WHEN created IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL ELSE created END AS created,
    CASE WHEN contract_time IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL ELSE contract_time END AS contract_time,
    CASE WHEN contract_type IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL ELSE contract_type END AS contract_type,
    CASE WHEN salary_min IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL ELSE salary_min END AS salary_min,
    CASE WHEN salary_max IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL ELSE salary_max END AS salary_max,
    CASE WHEN salary_is_predicted IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL ELSE salary_is_predicted END AS salary_is_predicted,
    CASE WHEN redirect_url IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL ELSE redirect_url END AS redirect_url,
    CASE WHEN category_label IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL ELSE category_label END AS category_label,
    CASE WHEN category_tag IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL ELSE category_tag END AS category_tag,
    CASE WHEN latitude IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL ELSE latitude END AS latitude,
    CASE WHEN longitude IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL ELSE longitude END AS longitude,
    CASE WHEN adref IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL ELSE adref END AS adref,
    feed_file,
    feed_line
  FROM postings_raw
),
by_job AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY feed_file, feed_line) AS rn FROM raw
  ) WHERE rn = 1
),
survivors AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY adref ORDER BY feed_file, feed_line) AS rn FROM by_job
  ) WHERE rn = 1
),
spaced AS (
  SELECT
    job_id, redirect_url, adref, feed_file, feed_line, contract_time AS raw_time, contract_type AS raw_type,
    trim(regexp_replace(coalesce(title, ''), '[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g')) AS t_title,
    trim(regexp_replace(coalesce(company, ''), '[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g')) AS t_company,
    trim(regexp_replace(coalesce(location_display, ''), '[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g')) AS t_location_display,
    trim(regexp_replace(coalesce(location_area, ''), '[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g')) AS location_area,
    trim(regexp_replace(coalesce(description, ''), '[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g')) AS description,
    trim(regexp_replace(coalesce(category_label, ''), '[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g')) AS t_category_label,
    trim(regexp_replace(coalesce(category_tag, ''), '[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g')) AS category_tag,
    regexp_replace(created, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS created_trim,
    regexp_extract(salary_min, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*$', 1) AS n_min,
    regexp_extract(salary_max, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*$', 1) AS n_max,
    regexp_extract(salary_is_predicted, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*$', 1) AS n_flag,
    regexp_extract(latitude, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*$', 1) AS n_lat,
    regexp_extract(longitude, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*$', 1) AS n_lon
  FROM survivors
),
typed AS (
  SELECT
    *,
    array_to_string(list_transform(regexp_extract_all(t_title, '(\pL+|\PL+)'), lambda w: upper(w[1]) || lower(w[2:])), '') AS title,
    array_to_string(list_transform(regexp_extract_all(t_company, '(\pL+|\PL+)'), lambda w: upper(w[1]) || lower(w[2:])), '') AS company,
    array_to_string(list_transform(regexp_extract_all(t_location_display, '(\pL+|\PL+)'), lambda w: upper(w[1]) || lower(w[2:])), '') AS location_display,
    array_to_string(list_transform(regexp_extract_all(t_category_label, '(\pL+|\PL+)'), lambda w: upper(w[1]) || lower(w[2:])), '') AS category_label,
    try_strptime(
      CASE
        WHEN regexp_full_match(created_trim, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN created_trim || ' 00:00:00'
        WHEN regexp_full_match(created_trim, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z?') THEN substr(created_trim, 1, 10) || ' ' || substr(created_trim, 12, 8)
        WHEN regexp_full_match(created_trim, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN created_trim
      END, '%Y-%m-%d %H:%M:%S') AS created,
    CASE WHEN n_min <> '' AND isfinite(TRY_CAST(n_min AS DOUBLE)) AND TRY_CAST(n_min AS DOUBLE) BETWEEN 5000 AND 500000 THEN TRY_CAST(n_min AS DOUBLE) END AS lo,
    CASE WHEN n_max <> '' AND isfinite(TRY_CAST(n_max AS DOUBLE)) AND TRY_CAST(n_max AS DOUBLE) BETWEEN 5000 AND 800000 THEN TRY_CAST(n_max AS DOUBLE) END AS hi,
    coalesce(CASE WHEN n_flag <> '' AND isfinite(TRY_CAST(n_flag AS DOUBLE)) THEN TRY_CAST(trunc(TRY_CAST(n_flag AS DOUBLE)) AS INTEGER) END, 0) AS salary_is_predicted,
    CASE WHEN n_lat <> '' AND isfinite(TRY_CAST(n_lat AS DOUBLE)) AND TRY_CAST(n_lat AS DOUBLE) BETWEEN -90 AND 90 THEN TRY_CAST(n_lat AS DOUBLE) END AS latitude,
    CASE WHEN n_lon <> '' AND isfinite(TRY_CAST(n_lon AS DOUBLE)) AND TRY_CAST(n_lon AS DOUBLE) BETWEEN -180 AND 180 THEN TRY_CAST(n_lon AS DOUBLE) END AS longitude,
    CASE lower(regexp_replace(raw_time, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'))
      WHEN 'full_time' THEN 'full_time' WHEN 'fulltime' THEN 'full_time' WHEN 'full time' THEN 'full_time'
      WHEN 'part_time' THEN 'part_time' WHEN 'parttime' THEN 'part_time' WHEN 'part time' THEN 'part_time'
      ELSE 'unknown' END AS contract_time,
    CASE lower(regexp_replace(raw_type, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'))
      WHEN 'permanent' THEN 'permanent' WHEN 'perm' THEN 'permanent'
      WHEN 'contract' THEN 'contract' WHEN 'contractor' THEN 'contract'
      WHEN 'temporary' THEN 'temporary' WHEN 'temp' THEN 'temporary'
      ELSE 'unknown' END AS contract_type,
    length(description) AS desc_length,
    CASE WHEN location_area = '' THEN 'Unknown' ELSE trim(split_part(location_area, '›', 1)) END AS country
  FROM spaced
),
swapped AS (
  SELECT
    *,
    CASE WHEN lo IS NOT NULL AND hi IS NOT NULL AND lo > hi THEN hi ELSE lo END AS salary_min,
    CASE WHEN lo IS NOT NULL AND hi IS NOT NULL AND lo > hi THEN lo ELSE hi END AS salary_max
  FROM typed
)
SELECT
  job_id, title, company, location_display, location_area, description, created,
  contract_time, contract_type, salary_min, salary_max, salary_is_predicted, redirect_url,
  category_label, category_tag, latitude, longitude, adref,
  CAST(created AS DATE) AS created_date,
  strftime(created, '%Y-%m') AS created_month,
  CAST(year(created) AS INTEGER) AS created_year,
  (salary_min + salary_max) / 2 AS salary_mid,
  salary_max - salary_min AS salary_range,
  CAST(desc_length AS INTEGER) AS desc_length,
  country,
  CASE
    WHEN (salary_min + salary_max) / 2 IS NULL THEN 'Unknown'
    WHEN (salary_min + salary_max) / 2 < 30000 THEN 'Entry'
    WHEN (salary_min + salary_max) / 2 <= 60000 THEN 'Mid'
    WHEN (salary_min + salary_max) / 2 <= 100000 THEN 'Senior'
    ELSE 'Executive'
  END AS salary_tier,
  CASE
    WHEN location_area = '' THEN 'Unknown'
    WHEN starts_with(location_area, '[') THEN
      CASE
        WHEN regexp_full_match(location_area, '\[\s*\]') THEN 'Unknown'
        WHEN regexp_full_match(location_area, '\[\s*(?:''[^'']*''|"[^"]*")(?:\s*,\s*(?:''[^'']*''|"[^"]*"))*\s*,?\s*\]')
          THEN trim(CASE WHEN regexp_matches(location_area, '^\[\s*''')
                         THEN regexp_extract(location_area, '^\[\s*''([^'']*)''', 1)
                         ELSE regexp_extract(location_area, '^\[\s*"([^"]*)"', 1) END)
        ELSE 'Unknown'
      END
    ELSE country
  END AS country_code,
  feed_file,
  feed_line
FROM swapped
