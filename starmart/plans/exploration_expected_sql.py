"""SQL stating the expected results of the exploration jobs, for checking them on another engine.

Standalone DuckDB queries over the raw tables registered under their names.
Per-column profiles are spelled out column by column from the tables'
declared layouts below; a value is missing when NULL, or NaN in a DOUBLE.
"""

# Stored layouts of the profiled raw tables: (column, SQL type) in order.
AIRPORT_COLUMNS = (
    ("ident", "STRING"), ("type", "STRING"), ("name", "STRING"), ("elevation_ft", "INT"),
    ("continent", "STRING"), ("iso_country", "STRING"), ("iso_region", "STRING"),
    ("municipality", "STRING"), ("gps_code", "STRING"), ("iata_code", "STRING"),
    ("local_code", "STRING"), ("coordinates", "STRING"),
)
IMMIGRATION_COLUMNS = (
    ("cicid", "DOUBLE"), ("i94yr", "DOUBLE"), ("i94mon", "DOUBLE"), ("i94cit", "DOUBLE"),
    ("i94res", "DOUBLE"), ("i94port", "STRING"), ("arrdate", "DOUBLE"), ("i94mode", "DOUBLE"),
    ("i94addr", "STRING"), ("depdate", "DOUBLE"), ("i94bir", "DOUBLE"), ("i94visa", "DOUBLE"),
    ("count", "DOUBLE"), ("dtadfile", "STRING"), ("visapost", "STRING"), ("occup", "STRING"),
    ("entdepa", "STRING"), ("entdepd", "STRING"), ("entdepu", "STRING"), ("matflag", "STRING"),
    ("biryear", "DOUBLE"), ("dtaddto", "STRING"), ("gender", "STRING"), ("insnum", "STRING"),
    ("airline", "STRING"), ("admnum", "DOUBLE"), ("fltno", "STRING"), ("visatype", "STRING"),
)
RAW_TABLE_COLUMNS = {
    "log_events": (
        ("artist", "STRING"), ("auth", "STRING"), ("firstname", "STRING"), ("gender", "STRING"),
        ("iteminsession", "BIGINT"), ("lastname", "STRING"), ("length", "DOUBLE"),
        ("level", "STRING"), ("location", "STRING"), ("method", "STRING"), ("page", "STRING"),
        ("registration", "DOUBLE"), ("sessionid", "BIGINT"), ("song", "STRING"),
        ("status", "BIGINT"), ("ts", "BIGINT"), ("useragent", "STRING"), ("userid", "STRING"),
        ("log_date", "DATE")),
    "song_catalog": (
        ("num_songs", "BIGINT"), ("artist_id", "STRING"), ("artist_latitude", "DOUBLE"),
        ("artist_longitude", "DOUBLE"), ("artist_location", "STRING"), ("artist_name", "STRING"),
        ("song_id", "STRING"), ("title", "STRING"), ("duration", "DOUBLE"), ("year", "BIGINT")),
    "payment": (
        ("payment_id", "BIGINT"), ("customer_id", "BIGINT"), ("staff_id", "INT"),
        ("rental_id", "BIGINT"), ("amount", "STRING"), ("payment_date", "STRING")),
    "immigration": IMMIGRATION_COLUMNS,
    "airport_codes": AIRPORT_COLUMNS,
    "city_temperatures": (
        ("dt", "DATE"), ("averagetemperature", "DOUBLE"), ("averagetemperatureuncertainty", "DOUBLE"),
        ("city", "STRING"), ("country", "STRING"), ("latitude", "STRING"), ("longitude", "STRING")),
    "city_demographics": (
        ("city", "STRING"), ("state", "STRING"), ("median_age", "DOUBLE"),
        ("male_population", "BIGINT"), ("female_population", "BIGINT"),
        ("total_population", "BIGINT"), ("number_of_veterans", "BIGINT"),
        ("foreign_born", "BIGINT"), ("average_household_size", "DOUBLE"),
        ("state_code", "STRING"), ("race", "STRING"), ("count", "BIGINT")),
    "label_files": (("file_name", "STRING"), ("content", "STRING")),
}


def _missing(col: str, typ: str) -> str:
    if typ == "DOUBLE":
        return f'("{col}" IS NULL OR isnan("{col}"))'
    return f'"{col}" IS NULL'


def _present(col: str, typ: str) -> str:
    if typ == "DOUBLE":
        return f'CASE WHEN NOT isnan("{col}") THEN "{col}" END'
    return f'"{col}"'


def _any_missing(cols) -> str:
    return " OR ".join(_missing(c, t) for c, t in cols)


def _per_column(table: str, cols, select) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT {select(i, c, t)} FROM {table}" for i, (c, t) in enumerate(cols))


TABLE_CARDINALITY_SQL = _per_column(
    "immigration", IMMIGRATION_COLUMNS,
    lambda i, c, t: f"'{c}' AS column_name, count(DISTINCT {_present(c, t)}) AS cardinality")

NULL_PROFILE_SQL = _per_column(
    "immigration", IMMIGRATION_COLUMNS,
    lambda i, c, t: f"'{c}' AS column_name, count(*) FILTER (WHERE {_missing(c, t)}) AS missing")

EXPLORE_AIRPORTS_SQL = "WITH figures AS (SELECT count(*) AS rows, " \
    "(SELECT count(*) FROM (SELECT DISTINCT * FROM airport_codes)) AS distinct_rows, " \
    f"count(*) FILTER (WHERE NOT ({_any_missing(AIRPORT_COLUMNS)})) AS complete_rows " \
    "FROM airport_codes), per_column AS (" + _per_column(
        "airport_codes", AIRPORT_COLUMNS,
        lambda i, c, t: (f"'{c}' AS column_name, {i + 1} AS position, '{t}' AS data_type, "
                         f"count(*) FILTER (WHERE {_missing(c, t)}) AS missing, "
                         f"count(DISTINCT {_present(c, t)}) AS cardinality")) + \
    ") SELECT p.*, f.rows, f.distinct_rows, f.complete_rows FROM per_column p, figures f"

COLUMN_CARDINALITY_SQL = "SELECT count(DISTINCT type) AS cardinality FROM airport_codes"

DROP_NULLS_SQL = f"SELECT * FROM airport_codes WHERE NOT ({_any_missing(AIRPORT_COLUMNS)})"

PREVIEW_SQL = "SELECT * FROM airport_codes ORDER BY ident LIMIT 5"

DUPLICATE_CHECK_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS rows, "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS distinct_rows, "
    f"count(*) = (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS no_duplicates FROM {t}"
    for t in RAW_TABLE_COLUMNS)

COMPLETENESS_CHECK_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS rows, "
    f"count(*) FILTER (WHERE NOT ({_any_missing(cols)})) AS complete_rows, "
    f"count(*) = count(*) FILTER (WHERE NOT ({_any_missing(cols)})) AS complete FROM {t}"
    for t, cols in RAW_TABLE_COLUMNS.items())

SCHEMA_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, {i + 1} AS position, '{c}' AS column_name, '{typ}' AS data_type"
    for t, cols in RAW_TABLE_COLUMNS.items() for i, (c, typ) in enumerate(cols))

# White space stripped from codes and labels: Unicode white space plus the
# ASCII information separators 0x1C-0x1F.
_WS = r"[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"

CODE_TABLES_SQL = rf"""
WITH f AS (
  SELECT file_name, replace(content, chr(9), '') AS text FROM label_files
), blocks AS (
  SELECT file_name, d.domain, text
  FROM f, (VALUES ('i94cntyl'), ('i94prtl'), ('i94model'), ('i94addrl')) AS d(domain)
), rest AS (
  SELECT file_name, domain, substr(text, instr(text, domain)) AS rest FROM blocks
), block AS (
  SELECT file_name, domain, replace(substr(rest, 1, instr(rest, ';') - 1), '''', '') AS body
  FROM rest
), lines AS (
  SELECT file_name, domain, unnest(string_split(body, chr(10))) AS line,
         unnest(range(1, len(string_split(body, chr(10))) + 1)) AS pos
  FROM block
), pairs AS (
  SELECT file_name, domain, pos,
         regexp_replace(string_split(line, '=')[1], '^{_WS}+|{_WS}+$', '', 'g') AS code,
         regexp_replace(string_split(line, '=')[2], '^{_WS}+|{_WS}+$', '', 'g') AS label
  FROM lines WHERE pos > 1 AND len(string_split(line, '=')) = 2
)
SELECT file_name, domain, code, arg_max(label, pos) AS label
FROM pairs GROUP BY file_name, domain, code"""

_LOOKUP = f"""codes AS ({CODE_TABLES_SQL}),
lookup AS (
  SELECT domain, code, label FROM codes WHERE file_name = 'labels_release_1.sas'
  UNION ALL SELECT 'i94visa', '1', 'Business'
  UNION ALL SELECT 'i94visa', '2', 'Pleasure'
  UNION ALL SELECT 'i94visa', '3', 'Student'
)"""


def _code_text(col: str) -> str:
    return f"CASE WHEN {col} = floor({col}) THEN CAST(CAST({col} AS BIGINT) AS VARCHAR) ELSE CAST({col} AS VARCHAR) END"


DECODE_IMMIGRATION_SQL = f"""WITH {_LOOKUP}
SELECT CAST(i.cicid AS BIGINT) AS cicid, c.label AS citizenship, r.label AS residence,
       p.label AS port, m.label AS mode, s.label AS state, v.label AS visa
FROM immigration i
LEFT JOIN lookup c ON c.domain = 'i94cntyl' AND c.code = {_code_text('i.i94cit')}
LEFT JOIN lookup r ON r.domain = 'i94cntyl' AND r.code = {_code_text('i.i94res')}
LEFT JOIN lookup p ON p.domain = 'i94prtl' AND p.code = i.i94port
LEFT JOIN lookup m ON m.domain = 'i94model' AND m.code = {_code_text('i.i94mode')}
LEFT JOIN lookup s ON s.domain = 'i94addrl' AND s.code = i.i94addr
LEFT JOIN lookup v ON v.domain = 'i94visa' AND v.code = {_code_text('i.i94visa')}"""

IMMIGRATION_FACT_SQL = """
SELECT CAST(cicid AS BIGINT) AS cicid,
       CAST(DATE '1960-01-01' + CAST(arrdate AS INTEGER) AS DATE) AS arrival_date,
       CAST(DATE '1960-01-01' + CAST(depdate AS INTEGER) AS DATE) AS departure_date,
       CAST(i94cit AS INTEGER) AS citizenship_code, CAST(i94res AS INTEGER) AS residence_code,
       i94port AS port_code, CAST(i94mode AS INTEGER) AS mode_code, i94addr AS state_code,
       CAST(i94visa AS INTEGER) AS visa_code, CAST(i94bir AS INTEGER) AS age,
       gender, airline, visatype,
       CAST(try_strptime(dtadfile, '%Y%m%d') AS DATE) AS file_date,
       CAST(try_strptime(dtaddto, '%m%d%Y') AS DATE) AS admitted_until
FROM immigration"""

IMMIGRATION_ARRIVALS_BY_PORT_MONTH_SQL = f"""WITH {_LOOKUP},
counts AS (
  SELECT i94port AS port_code,
         strftime(DATE '1960-01-01' + CAST(arrdate AS INTEGER), '%Y-%m') AS arrival_month,
         count(*) AS arrivals
  FROM immigration GROUP BY 1, 2
)
SELECT c.port_code, c.arrival_month, l.label AS port_label, c.arrivals
FROM counts c LEFT JOIN lookup l ON l.domain = 'i94prtl' AND l.code = c.port_code"""

IMMIGRATION_STAY_LENGTH_SQL = """
WITH v AS (
  SELECT CASE i94visa WHEN 1 THEN 'Business' WHEN 2 THEN 'Pleasure' WHEN 3 THEN 'Student' END AS visa,
         CASE WHEN depdate IS NOT NULL AND depdate >= arrdate THEN depdate - arrdate END AS stay
  FROM immigration
)
SELECT visa, count(*) AS arrivals, count(stay) AS with_departure, avg(stay) AS avg_stay_days,
       CAST(max(stay) AS BIGINT) AS max_stay_days
FROM v GROUP BY visa"""

CITY_DEMOGRAPHICS_WIDE_SQL = """
WITH d AS (SELECT DISTINCT * FROM city_demographics)
SELECT city, state_code, max(state) AS state, max(median_age) AS median_age,
       max(total_population) AS total_population, max(male_population) AS male_population,
       max(female_population) AS female_population, max(number_of_veterans) AS number_of_veterans,
       max(foreign_born) AS foreign_born, max(average_household_size) AS average_household_size,
       CAST(sum(count) FILTER (WHERE race = 'Hispanic or Latino') AS BIGINT) AS hispanic_or_latino,
       CAST(sum(count) FILTER (WHERE race = 'White') AS BIGINT) AS white,
       CAST(sum(count) FILTER (WHERE race = 'Asian') AS BIGINT) AS asian,
       CAST(sum(count) FILTER (WHERE race = 'Black or African-American') AS BIGINT) AS black_or_african_american,
       CAST(sum(count) FILTER (WHERE race = 'American Indian and Alaska Native') AS BIGINT) AS american_indian_and_alaska_native
FROM d GROUP BY city, state_code"""

ARRIVALS_VS_DEMOGRAPHICS_SQL = f"""WITH {_LOOKUP},
ports AS (
  SELECT code AS port_code,
         regexp_replace(regexp_extract(label, '^(.*),([^,]*)$', 1), '^{_WS}+|{_WS}+$', '', 'g') AS city_part,
         regexp_replace(regexp_extract(label, '^(.*),([^,]*)$', 2), '^{_WS}+|{_WS}+$', '', 'g') AS state_part
  FROM lookup WHERE domain = 'i94prtl' AND label LIKE '%,%'
), cities AS (
  SELECT city, state_code, max(total_population) AS total_population
  FROM city_demographics GROUP BY city, state_code
), arrivals AS (
  SELECT i94port AS port_code, count(*) AS arrivals FROM immigration GROUP BY 1
)
SELECT a.port_code, c.city, c.state_code, a.arrivals, c.total_population
FROM arrivals a
JOIN ports p ON p.port_code = a.port_code
JOIN cities c ON upper(c.city) = p.city_part AND c.state_code = p.state_part"""

TEMPERATURE_BY_COUNTRY_YEAR_SQL = """
SELECT country, CAST(year(dt) AS INTEGER) AS year, avg(averagetemperature) AS avg_temperature,
       count(*) AS months
FROM city_temperatures WHERE averagetemperature IS NOT NULL
GROUP BY country, year(dt)"""

OVERSTAYS_BY_COUNTRY_SQL = f"""WITH {_LOOKUP},
stays AS (
  SELECT i94cit, CAST(DATE '1960-01-01' + CAST(depdate AS INTEGER) AS DATE) AS left_on,
         CAST(try_strptime(dtaddto, '%m%d%Y') AS DATE) AS until
  FROM immigration
), counts AS (
  SELECT i94cit, count(*) AS arrivals, count(until) AS limited,
         count(*) FILTER (WHERE left_on > until) AS overstayed,
         count(*) FILTER (WHERE until IS NOT NULL AND left_on IS NULL) AS not_departed
  FROM stays GROUP BY i94cit
)
SELECT CAST(i94cit AS INTEGER) AS citizenship_code, label AS citizenship, arrivals, limited, overstayed, not_departed
FROM counts LEFT JOIN lookup ON domain = 'i94cntyl' AND code = {_code_text('i94cit')}"""

STATE_TRAVEL_PROFILE_SQL = f"""WITH {_LOOKUP},
cities AS ({CITY_DEMOGRAPHICS_WIDE_SQL})
SELECT code AS state_code, label AS state,
       (SELECT count(*) FROM immigration WHERE i94addr = code) AS arrivals,
       (SELECT count(*) FROM airport_codes WHERE iso_region = 'QX-' || code AND type <> 'closed') AS airports,
       (SELECT CAST(sum(total_population) AS BIGINT) FROM cities WHERE state_code = code) AS population,
       (SELECT CAST(sum(foreign_born) AS BIGINT) FROM cities WHERE state_code = code) AS foreign_born
FROM lookup WHERE domain = 'i94addrl'"""

CITY_WARMING_TREND_SQL = """
WITH r AS (
  SELECT *, year(dt) + (month(dt) - 1) / 12.0::DOUBLE AS t,
         averagetemperature - avg(averagetemperature)
           OVER (PARTITION BY city, country, latitude, longitude, month(dt)) AS anomaly
  FROM city_temperatures WHERE averagetemperature IS NOT NULL
)
SELECT city, country, latitude, longitude, count(*) AS readings,
       CASE WHEN min(t) < max(t) THEN 10 * regr_slope(anomaly, t) END AS trend_per_decade
FROM r GROUP BY city, country, latitude, longitude"""

BUILD_ARRIVALS_STAR_SQL = f"""
WITH codes AS ({CODE_TABLES_SQL}),
fact AS ({IMMIGRATION_FACT_SQL}),
cities AS ({CITY_DEMOGRAPHICS_WIDE_SQL}),
known AS (
  SELECT domain, code FROM codes WHERE file_name = 'labels_release_1.sas'
  UNION ALL SELECT 'visas', unnest(['1', '2', '3'])),
unknown AS (
  SELECT count_if((citizenship_code IS NOT NULL AND CAST(citizenship_code AS VARCHAR) NOT IN
                   (SELECT code FROM known WHERE domain = 'i94cntyl'))
               OR (residence_code IS NOT NULL AND CAST(residence_code AS VARCHAR) NOT IN
                   (SELECT code FROM known WHERE domain = 'i94cntyl'))) AS countries,
         count_if(port_code NOT IN (SELECT code FROM known WHERE domain = 'i94prtl')) AS ports,
         count_if(CAST(mode_code AS VARCHAR) NOT IN (SELECT code FROM known WHERE domain = 'i94model')) AS modes,
         count_if(state_code NOT IN (SELECT code FROM known WHERE domain = 'i94addrl')) AS states,
         count_if(CAST(visa_code AS VARCHAR) NOT IN (SELECT code FROM known WHERE domain = 'visas')) AS visas
  FROM fact)
SELECT 'arrivals' AS table_name, (SELECT count(*) FROM fact) AS row_count, CAST(NULL AS BIGINT) AS unknown_arrivals
UNION ALL SELECT 'countries', (SELECT count(*) FROM known WHERE domain = 'i94cntyl'), countries FROM unknown
UNION ALL SELECT 'ports', (SELECT count(*) FROM known WHERE domain = 'i94prtl'), ports FROM unknown
UNION ALL SELECT 'modes', (SELECT count(*) FROM known WHERE domain = 'i94model'), modes FROM unknown
UNION ALL SELECT 'states', (SELECT count(*) FROM known WHERE domain = 'i94addrl'), states FROM unknown
UNION ALL SELECT 'visas', 3, visas FROM unknown
UNION ALL SELECT 'cities', (SELECT count(*) FROM cities), NULL"""
