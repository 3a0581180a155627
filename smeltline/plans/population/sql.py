"""Independent DuckDB reference SQL defining the expected results of the population queries."""

from smeltline.plans.sql import build_csv_ctes, integer, number

_YEARS = (2022, 2020, 2015, 2010, 2000, 1990, 1980, 1970)
_YEAR_FIELDS = ", ".join(
    f"{integer(f'fields[{index}]', 'INT')} AS population_{year}"
    for index, year in enumerate(_YEARS, 6)
)

LANDED_CENSUS = f"""
WITH {build_csv_ctes("population_files")}
SELECT {integer("fields[1]", "INT")} AS source_rank, fields[2] AS cca3,
    fields[3] AS country_territory, fields[4] AS capital, fields[5] AS continent, {_YEAR_FIELDS},
    {integer("fields[14]", "INT")} AS area_km2, {number("fields[15]")} AS density_per_km2,
    {number("fields[16]")} AS growth_rate, {number("fields[17]")} AS world_population_percentage
FROM records
"""

_JSON_ARRAYS = """
SELECT file_path, body
FROM (SELECT file_path, ltrim(content, chr(65279)) AS body FROM country_files)
WHERE if(json_valid(body), json_type(body), NULL) = 'ARRAY'
"""

LANDED_DIRECTORY = f"""
SELECT entry ->> 'alpha3Code' AS alpha3code, entry ->> 'name' AS country_name,
    entry ->> 'capital' AS capital, entry ->> 'region' AS region,
    from_json(entry -> 'currencies', '[{{"code": "TEXT", "name": "TEXT", "symbol": "TEXT"}}]')
        AS currencies
FROM (SELECT unnest(json_extract(body, '$[*]')) AS entry FROM ({_JSON_ARRAYS}))
WHERE json_type(entry) = 'OBJECT'
"""

LANDED_DIRECTORY_WITH_COUNTS = f"""
SELECT * EXCLUDE (currencies), len(currencies) AS currency_count FROM ({LANDED_DIRECTORY})
"""

BRONZE_LOAD_COUNTS = f"""
SELECT 'brz_world_population' AS table_name, count(*) AS row_count FROM ({LANDED_CENSUS})
UNION ALL SELECT 'brz_countries_api', count(*) FROM ({LANDED_DIRECTORY})
UNION ALL SELECT 'brz_countries_rejected_files', count(*)
FROM country_files ANTI JOIN ({_JSON_ARRAYS}) USING (file_path)
"""


def _layers_cte_sql(
    census_source: str = "population_rows", directory_source: str = "country_records"
) -> str:
    return f"""
WITH distinct_census AS (
    SELECT DISTINCT trim(cca3, ' ') AS cca3, trim(country_territory, ' ') AS country,
        trim(continent, ' ') AS continent, population_2022, area_km2,
        density_per_km2 AS density_km2, growth_rate, trim(capital, ' ') AS capital,
        world_population_percentage
    FROM {census_source}
),
census AS (SELECT * FROM distinct_census WHERE cca3 IS NOT NULL AND country IS NOT NULL),
directory AS (
    SELECT DISTINCT alpha3code, capital, currencies[1].code AS currency_code, region
    FROM {directory_source} WHERE alpha3code IS NOT NULL
),
silver AS (
    SELECT cca3, country, continent, population_2022, area_km2, density_km2, growth_rate,
        directory.capital, currency_code, region
    FROM census LEFT JOIN directory ON cca3 = alpha3code
),
totals AS (
    SELECT continent, sum(population_2022)::BIGINT AS continent_total_population,
        count(*) AS continent_num_countries
    FROM silver GROUP BY continent
),
gold AS (SELECT continent, * EXCLUDE (continent) FROM silver LEFT JOIN totals USING (continent)),
choices AS (
    SELECT 'All' AS continent_filter UNION SELECT continent FROM silver WHERE continent IS NOT NULL
)"""


_LAYERS_CTE = _layers_cte_sql()
_MATCHES_SELECTION = "continent_filter = 'All' OR continent_filter = continent"
_MOST_POPULOUS = "first(country ORDER BY population_2022 DESC, country) FILTER (population_2022 IS NOT NULL)"
_KPI_AGGREGATES = f"""max(continent) AS continent, sum(population_2022)::BIGINT AS world_total_population,
    {_MOST_POPULOUS} AS most_populous_country, avg(density_km2) AS avg_population_density,
    count(DISTINCT country) AS country_count"""
_DETAIL_COLUMNS = "country, continent, capital, region, population_2022"
_POPULATION_SORT_ORDER = (
    "population_2022 DESC NULLS LAST, country, continent, capital, region"
)

SILVER = f"{_LAYERS_CTE} SELECT * FROM silver"
GOLD = f"{_LAYERS_CTE} SELECT * FROM gold"
GOLD_FROM_FILES = f"{_layers_cte_sql(f'({LANDED_CENSUS})', f'({LANDED_DIRECTORY})')} SELECT * FROM gold"

KPIS_PER_SELECTION = f"""{_LAYERS_CTE}
SELECT continent_filter, {_KPI_AGGREGATES} FROM choices LEFT JOIN silver ON {_MATCHES_SELECTION} GROUP BY 1
"""
WORLD_TOTALS = f"{_LAYERS_CTE} SELECT {_KPI_AGGREGATES} FROM silver"
COUNTERS = f"SELECT * EXCLUDE (continent) FROM ({WORLD_TOTALS})"

COUNTRY_DETAIL = f"""{_LAYERS_CTE}
SELECT rank() OVER (ORDER BY population_2022 DESC NULLS LAST) AS position, {_DETAIL_COLUMNS}, density_km2
FROM silver
"""

CONTINENT_TOTALS = f"{_LAYERS_CTE} SELECT * FROM totals"
BY_CONTINENT = f"""{_LAYERS_CTE}
SELECT DISTINCT continent, continent_total_population, continent_num_countries FROM gold
"""
COUNTRIES_PER_CONTINENT = (
    f"SELECT continent, continent_num_countries FROM ({BY_CONTINENT})"
)
POPULATION_BY_CONTINENT = (
    f"SELECT continent, continent_total_population FROM ({BY_CONTINENT})"
)

POPULATION_BY_COUNTRY = f"""{_LAYERS_CTE}
SELECT country, sum(population_2022)::BIGINT AS population FROM silver GROUP BY country
"""

TEN_MOST_POPULOUS = f"{_LAYERS_CTE} SELECT {_DETAIL_COLUMNS} FROM silver ORDER BY {_POPULATION_SORT_ORDER} LIMIT 10"
TOP_COUNTRIES_PER_SELECTION = f"""{_LAYERS_CTE}
SELECT continent_filter,
    row_number() OVER (PARTITION BY continent_filter ORDER BY {_POPULATION_SORT_ORDER}) AS position, {_DETAIL_COLUMNS}
FROM choices JOIN silver ON {_MATCHES_SELECTION}
QUALIFY position <= 10
"""


def _continent_choices_sql(table: str) -> str:
    return f"""SELECT 'All' AS continent
    UNION ALL SELECT DISTINCT continent FROM {table} WHERE continent IS NOT NULL"""


_OPTION_POSITION = (
    "row_number() OVER (ORDER BY if(continent = 'All', 0, 1), continent) AS position"
)

CONTINENT_CHOICES = f"{_LAYERS_CTE} {_continent_choices_sql('silver')}"
FILTER_OPTIONS = f"SELECT {_OPTION_POSITION}, continent FROM ({CONTINENT_CHOICES})"
RAW_FILTER_OPTIONS = f"SELECT {_OPTION_POSITION}, continent FROM ({_continent_choices_sql('population_rows')})"

DASHBOARD = f"""{_LAYERS_CTE},
chosen AS (SELECT unnest(['All', 'Borlune', 'Nowhere']) AS continent_filter),
kpis AS (SELECT continent_filter, {_KPI_AGGREGATES} FROM chosen LEFT JOIN silver ON {_MATCHES_SELECTION} GROUP BY 1),
charts AS (
    SELECT DISTINCT continent_filter, continent, continent_total_population, continent_num_countries
    FROM chosen JOIN gold ON {_MATCHES_SELECTION}
)
SELECT continent_filter, 'total_population' AS widget, NULL::VARCHAR AS label,
    world_total_population::DOUBLE AS value FROM kpis
UNION ALL SELECT continent_filter, 'avg_density', NULL, avg_population_density FROM kpis
UNION ALL SELECT continent_filter, 'country_count', NULL, country_count FROM kpis
UNION ALL SELECT continent_filter, 'most_populous', most_populous_country, NULL FROM kpis
UNION ALL SELECT continent_filter, 'countries_per_continent', continent, continent_num_countries
    FROM charts
UNION ALL SELECT continent_filter, 'population_by_continent', continent, continent_total_population
    FROM charts
"""


def _facet_counts_sql(predicate: str) -> str:
    return f"""{_LAYERS_CTE}
SELECT continent_filter, count(cca3) AS total_rows, count(*) FILTER ({predicate}) AS matching_rows
FROM choices LEFT JOIN silver ON {_MATCHES_SELECTION} GROUP BY 1
"""


FACET_COUNTS = _facet_counts_sql(
    "population_2022 >= 1000000 AND currency_code IS NOT NULL"
)
GROWING_PER_SELECTION = _facet_counts_sql("growth_rate > 1")

STAGE_ROW_COUNTS = f"""{_LAYERS_CTE}
SELECT 'population_raw' AS stage, count(*) AS row_count FROM population_rows
UNION ALL SELECT 'countries_raw', count(*) FROM country_records
UNION ALL SELECT 'population_distinct', count(*) FROM distinct_census
UNION ALL SELECT 'population_keyed', count(*) FROM census
UNION ALL SELECT 'countries_keyed', count(*) FROM directory
UNION ALL SELECT 'unmatched', count(*) FROM census ANTI JOIN directory ON cca3 = alpha3code
UNION ALL SELECT 'silver', count(*) FROM silver
"""

CODE_CONFLICTS = f"""{_LAYERS_CTE}
SELECT cca3, (SELECT count(*) FROM census WHERE census.cca3 = silver.cca3) AS census_rows,
    (SELECT count(*) FROM directory WHERE alpha3code = silver.cca3) AS directory_rows,
    count(*) AS silver_rows, sum(population_2022)::BIGINT AS reported_population,
    (sum(population_2022) - max(population_2022))::BIGINT AS excess_population
FROM silver GROUP BY cca3 HAVING count(*) > 1
"""

REGION_ROLLUP = f"""{_LAYERS_CTE}
SELECT CASE grouping(continent, region) WHEN 0 THEN 'region' WHEN 1 THEN 'continent' ELSE 'world'
        END AS level,
    continent, region, count(*) AS territory_count, sum(population_2022)::BIGINT AS population,
    sum(silver.area_km2)::BIGINT AS area_km2,
    sum(population_2022) FILTER (silver.area_km2 > 0)
        / sum(silver.area_km2) FILTER (silver.area_km2 > 0 AND population_2022 IS NOT NULL)
        AS density_km2
FROM silver GROUP BY ROLLUP (continent, region) HAVING count(*) > 0
"""

_POPULATION_COLUMNS = ", ".join(f"population_{year}" for year in sorted(_YEARS))

TRIMMED_CENSUS = """
SELECT * REPLACE (
    trim(cca3, ' ') AS cca3, trim(country_territory, ' ') AS country_territory,
    trim(capital, ' ') AS capital, trim(continent, ' ') AS continent)
FROM population_rows
"""

CENSUS_TREND = f"""
WITH kept AS (
    SELECT DISTINCT * EXCLUDE (source_rank), [{_POPULATION_COLUMNS}] AS counts, {sorted(_YEARS)} AS years
    FROM ({TRIMMED_CENSUS}) WHERE cca3 IS NOT NULL AND country_territory IS NOT NULL
),
sums AS (
    SELECT continent, years[i] AS census_year, years[i] - years[i - 1] AS span,
        count(counts[i]) AS territory_count, sum(counts[i])::BIGINT AS population,
        sum(counts[i]) FILTER (counts[i - 1] IS NOT NULL) AS a,
        sum(counts[i - 1]) FILTER (counts[i] IS NOT NULL) AS b
    FROM (SELECT *, unnest(range(1, 9)) AS i FROM kept) GROUP BY 1, 2, 3
)
SELECT continent, census_year, territory_count, population,
    population / nullif(sum(population) OVER (PARTITION BY census_year), 0) AS world_share,
    CASE WHEN a > 0 AND b > 0 THEN pow(a / b, 1 / span) END AS yearly_factor
FROM sums
"""

CURRENCY_USAGE = """
WITH territories AS (
    SELECT trim(cca3, ' ') AS alpha3code, max(population_2022) AS people FROM population_rows
    WHERE cca3 IS NOT NULL AND country_territory IS NOT NULL GROUP BY 1
),
uses AS (
    SELECT alpha3code, currency.code AS currency_code, bool_or(currency.code = main) AS is_main
    FROM (SELECT alpha3code, unnest(currencies) AS currency, currencies[1].code AS main
          FROM country_records)
    WHERE currency.code IS NOT NULL GROUP BY 1, 2
)
SELECT currency_code, count(*) AS territory_count, count(*) FILTER (is_main) AS main_count,
    sum(people)::BIGINT AS population
FROM uses JOIN territories USING (alpha3code) GROUP BY 1
"""

IDENTITY_GROUPS = f"""
WITH RECURSIVE listings AS (
    SELECT DISTINCT cca3, country_territory AS country FROM ({TRIMMED_CENSUS})
    WHERE cca3 <> '' AND country_territory <> ''
),
named AS (SELECT cca3, min(cca3) OVER (PARTITION BY country) AS namesake FROM listings),
links(cca3, linked) AS (SELECT cca3, namesake FROM named UNION SELECT namesake, cca3 FROM named),
reached(origin, cca3) AS (
    SELECT cca3, cca3 FROM links GROUP BY cca3 HAVING min(linked) >= cca3
    UNION
    SELECT origin, linked FROM reached JOIN links USING (cca3) WHERE linked > origin
)
SELECT cca3, country, group_code, count(*) OVER (PARTITION BY group_code) AS group_size
FROM listings JOIN (SELECT cca3, min(origin) AS group_code FROM reached GROUP BY 1) USING (cca3)
"""

RAW_CENSUS = "SELECT * FROM population_rows"
KEYED_CENSUS = f"{RAW_CENSUS} WHERE cca3 IS NOT NULL AND country_territory IS NOT NULL"
DEDUPLICATED_CENSUS = f"{_LAYERS_CTE} SELECT * FROM distinct_census"
CLEAN_CENSUS = (
    f"{_LAYERS_CTE} SELECT * EXCLUDE (capital, world_population_percentage) FROM census"
)

CENSUS_WITH_REPORTING_NAMES = """
SELECT * RENAME (country_territory AS country, density_per_km2 AS density_km2) FROM population_rows
"""

CURRENT_CENSUS_COLUMNS = f"""
SELECT cca3, country, continent, population_2022, area_km2, density_km2, growth_rate, capital,
    world_population_percentage
FROM ({CENSUS_WITH_REPORTING_NAMES})
"""

SHRINKING_TERRITORIES = f"""{RAW_CENSUS}
WHERE cca3 IS NOT NULL AND population_2022 <> population_2020
    AND (population_2022 < population_2020 OR growth_rate < 1 OR population_2022 = 0)
"""

MAIN_CURRENCIES = (
    "SELECT alpha3code, currencies[1].code AS currency_code FROM country_records"
)

RAW_CENSUS_WITH_REGIONS = """
SELECT cca3, country_territory, region
FROM population_rows LEFT JOIN country_records ON cca3 = alpha3code
"""

RAW_ROW_COUNTS = """
SELECT 'population_rows' AS dataset, count(*) AS row_count FROM population_rows
UNION ALL SELECT 'country_records', count(*) FROM country_records
"""

TERRITORIES_OF_CONTINENT = f"{SILVER} WHERE continent = 'Borlune'"

TERRITORIES_WITH_REGION_TOTALS = f"""{_LAYERS_CTE}
SELECT region, cca3, country, population_2022,
    if(region IS NULL, NULL, sum(population_2022) OVER (PARTITION BY region))::BIGINT
        AS region_population
FROM silver
"""

MOST_POPULOUS_PER_REGION = f"""{_LAYERS_CTE}
SELECT region, {_MOST_POPULOUS} AS most_populous_country FROM silver GROUP BY region
"""

DISTINCT_NAMES_PER_CONTINENT = f"""{_LAYERS_CTE}
SELECT continent, count(DISTINCT country) AS country_count FROM silver GROUP BY continent
"""

RERANKED_CENSUS = """
SELECT source_rank, cca3, population_2022,
    rank() OVER (ORDER BY population_2022 DESC NULLS LAST) AS true_rank
FROM population_rows
"""

DIRECTORY_COVERAGE = f"""{_LAYERS_CTE}
SELECT cca3, country,
    ['none', 'partial', 'partial', 'full'][list_count([capital, currency_code, region]) + 1]
        AS coverage
FROM silver
"""

DASHBOARD_DATASETS = f"""{_LAYERS_CTE},
chosen AS (SELECT unnest(['All', 'Borlune', 'Nowhere']) AS continent_filter),
selected AS (SELECT *, population_2022 AS population FROM chosen JOIN gold ON {_MATCHES_SELECTION}),
kpis AS (SELECT continent_filter, {_KPI_AGGREGATES} FROM chosen LEFT JOIN gold ON {_MATCHES_SELECTION} GROUP BY 1)
SELECT continent_filter, 'detail' AS dataset,
    rank() OVER (PARTITION BY continent_filter ORDER BY population DESC NULLS LAST) AS position,
    country, continent, capital, region, population, density_km2
FROM selected
UNION ALL BY NAME
SELECT continent_filter, 'top' AS dataset, country, continent, capital, region, population,
    row_number() OVER (PARTITION BY continent_filter ORDER BY {_POPULATION_SORT_ORDER}) AS position
FROM selected QUALIFY position <= 10
UNION ALL BY NAME
SELECT continent_filter, 'map' AS dataset, country, sum(population)::BIGINT AS population
FROM selected GROUP BY ALL
UNION ALL BY NAME
SELECT DISTINCT continent_filter, 'by_continent' AS dataset, continent,
    continent_total_population AS population, continent_num_countries AS country_count
FROM selected
UNION ALL BY NAME
SELECT continent_filter, 'kpis' AS dataset, continent, world_total_population AS population,
    most_populous_country AS country, avg_population_density AS density_km2, country_count
FROM kpis
UNION ALL BY NAME
SELECT 'options' AS dataset, * FROM ({FILTER_OPTIONS})
"""
