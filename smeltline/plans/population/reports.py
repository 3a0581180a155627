"""Datasets for the population dashboard. Every report accepts either the gold or silver table.

A selection (``continent_filter``) is an exact continent name, or ``'All'`` for every row. It is
bound as a literal and never interpolated into SQL, so it is safe from SQL injection.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from smeltline.operators.aggregates import arg_max, top_k_per_group, union_all
from smeltline.operators.columns import conform_to_schema, filter_optional
from smeltline.operators.ranking import nulls_last, with_rank
from smeltline.plans.population.layers import build_continent_aggregates
from smeltline.schemas import BIGINT, DOUBLE, STRING, columns
from smeltline.scratch import materialize
from smeltline.sources.tables import read_table

ALL = "All"

_DETAIL_COLUMNS = ["country", "continent", "capital", "region", "population_2022"]


def select_continent(territories: DataFrame, continent_filter: str = ALL) -> DataFrame:
    """Filter territories by continent, or return every row for ``'All'``."""
    return filter_optional(territories, "continent", continent_filter, wildcard=ALL)


def _explode_by_selection(
    territories: DataFrame, selections: Sequence[str] | None = None
) -> DataFrame:
    """Emit each row once per matching selection, so all selections are computed in one pass."""
    if selections is not None and ALL not in selections:
        territories = territories.filter(F.col("continent").isin(*selections))
    exploded = territories.selectExpr(
        f"explode(if(continent != '{ALL}', array('{ALL}', continent), array('{ALL}')))"
        " AS continent_filter",
        "*",
    )
    return (
        exploded
        if selections is None
        else exploded.filter(F.col("continent_filter").isin(*selections))
    )


def _with_placeholder_rows(df: DataFrame, selections: Sequence[str]) -> DataFrame:
    """Add a null placeholder row per selection, so that empty selections still form a group."""
    placeholders = df.sparkSession.range(0, 1, 1, 1).select(
        F.explode(F.lit(list(selections))).alias("continent_filter")
    )
    return df.unionByName(placeholders, allowMissingColumns=True)


def _build_kpi_aggregates() -> list[Column]:
    return [
        F.expr("max(continent) AS continent"),
        F.expr("sum(population_2022) AS world_total_population"),
        arg_max("country", "population_2022").alias("most_populous_country"),
        F.expr("avg(density_km2) AS avg_population_density"),
        F.expr("count(DISTINCT country) AS country_count"),
    ]


def kpis(territories: DataFrame, continent_filter: str = ALL) -> DataFrame:
    """Return a single row of KPIs. The density is an unweighted mean."""
    return select_continent(territories, continent_filter).agg(*_build_kpi_aggregates())


def compute_kpis_per_selection(
    territories: DataFrame, selections: Sequence[str] | None = None
) -> DataFrame:
    """Compute KPIs for the given selections, defaulting to every dashboard selection."""
    exploded = _with_placeholder_rows(
        _explode_by_selection(territories, selections), selections or [ALL]
    )
    return exploded.groupBy("continent_filter").agg(*_build_kpi_aggregates())


def compute_counters(territories: DataFrame, continent_filter: str = ALL) -> DataFrame:
    """Compute the four counters at the top of the dashboard."""
    return kpis(territories, continent_filter).drop("continent")


def country_detail(territories: DataFrame, continent_filter: str = ALL) -> DataFrame:
    """Rank a stored table's territories by descending population. Ties share a ``position``."""
    details = select_continent(territories, continent_filter).select(
        *_DETAIL_COLUMNS, "density_km2"
    )
    sort_key = nulls_last(-F.col("population_2022").cast("bigint"))
    return with_rank(details, sort_key, "position").select("position", *details.columns)


def _build_population_sort_order() -> list[Column]:
    return [F.desc("population_2022"), *map(F.asc_nulls_last, _DETAIL_COLUMNS[:-1])]


def get_top_countries(
    territories: DataFrame, continent_filter: str = ALL, k: int = 10
) -> DataFrame:
    """Return the ``k`` most populous territories."""
    details = select_continent(territories, continent_filter).select(*_DETAIL_COLUMNS)
    return details.orderBy(*_build_population_sort_order()).limit(k)


def get_top_countries_per_selection(territories: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` most populous territories per selection, numbered by ``position``."""
    exploded = _explode_by_selection(territories.select(*_DETAIL_COLUMNS))
    top_countries = top_k_per_group(
        exploded, ["continent_filter"], _build_population_sort_order(), k
    )
    return top_countries.select("continent_filter", "position", *_DETAIL_COLUMNS)


def _aggregate_by_continent(territories: DataFrame, *keys: str) -> DataFrame:
    """Aggregate by ``keys`` and continent. A null continent gets null totals, as in gold."""
    grouped = territories.groupBy(*keys, "continent").agg(*build_continent_aggregates())
    total_columns = grouped.columns[len(keys) + 1 :]
    return grouped.withColumns(
        {c: F.expr(f"if(continent IS NULL, NULL, {c})") for c in total_columns}
    )


def by_continent(territories: DataFrame, continent_filter: str = ALL) -> DataFrame:
    """Return the total population and country count per continent."""
    return _aggregate_by_continent(select_continent(territories, continent_filter))


def countries_per_continent(
    territories: DataFrame, continent_filter: str = ALL
) -> DataFrame:
    """Return the country count per continent for the pie chart."""
    return by_continent(territories, continent_filter).drop(
        "continent_total_population"
    )


def population_by_continent(
    territories: DataFrame, continent_filter: str = ALL
) -> DataFrame:
    """Return the population per continent for the bar chart, in descending order."""
    totals = by_continent(territories, continent_filter).drop("continent_num_countries")
    return totals.orderBy(F.desc("continent_total_population"), "continent")


def population_by_country(
    territories: DataFrame, continent_filter: str = ALL
) -> DataFrame:
    """Sum population by country name for the map, combining territories that share a name."""
    filtered = select_continent(territories, continent_filter)
    return filtered.groupBy("country").agg(F.expr("sum(population_2022) AS population"))


def get_continent_choices(territories: DataFrame) -> DataFrame:
    """Return ``'All'`` and the distinct non-null continents, unordered."""
    all_option = territories.sparkSession.range(0, 1, 1, 1).select(
        F.lit(ALL).alias("continent")
    )
    return all_option.unionByName(territories.select("continent").dropna().distinct())


def get_filter_options(territories: DataFrame) -> DataFrame:
    """Return the drop-down options numbered by ``position``: ``'All'``, then the continents."""
    choices = materialize(get_continent_choices(territories))
    sort_key = F.struct(F.col("continent") != ALL, "continent")
    ranked = with_rank(choices, sort_key, "position", share_ties=False)
    return ranked.selectExpr("int(position) AS position", "continent")


def compute_facet_counts(territories: DataFrame, predicate: Column) -> DataFrame:
    """Count the total rows and the rows matching ``predicate`` for each selection."""
    flagged = territories.select(
        "continent", F.coalesce(predicate, F.lit(False)).alias("meets")
    )
    return (
        _with_placeholder_rows(_explode_by_selection(flagged), [ALL])
        .groupBy("continent_filter")
        .agg(
            F.expr("count(meets) AS total_rows"),
            F.expr("count_if(meets) AS matching_rows"),
        )
    )


def dashboard(
    territories: DataFrame, continent_filter: str | Sequence[str] = ALL
) -> DataFrame:
    """Return the counter, pie and bar chart data as ``(widget, label, value)`` rows.

    Several selections can be refreshed together. Each chart's rows are sorted by descending value.
    """
    selections = (
        [continent_filter] if isinstance(continent_filter, str) else continent_filter
    )
    counters = compute_kpis_per_selection(territories, selections).selectExpr(
        "continent_filter",
        """stack(4,
            'total_population', string(NULL), double(world_total_population),
            'avg_density', NULL, avg_population_density,
            'country_count', NULL, double(country_count),
            'most_populous', most_populous_country, NULL) AS (widget, label, value)""",
    )
    charts = _aggregate_by_continent(
        _explode_by_selection(territories, selections), "continent_filter"
    ).selectExpr(
        "continent_filter",
        """stack(2,
            'countries_per_continent', continent, double(continent_num_countries),
            'population_by_continent', continent, double(continent_total_population)
        ) AS (widget, label, value)""",
    )
    return counters.unionByName(charts).orderBy(
        "continent_filter", "widget", F.desc("value")
    )


def _rank_top_countries(
    territories: DataFrame, continent_filter: str = ALL
) -> DataFrame:
    position = (
        F.row_number()
        .over(Window.orderBy(*_build_population_sort_order()))
        .alias("position")
    )
    return get_top_countries(territories, continent_filter).select(position, "*")


# Dashboard dataset builders by name. The options do not depend on the selection.
DATASETS: dict[str, Callable[[DataFrame, str], DataFrame]] = {
    "kpis": kpis,
    "detail": country_detail,
    "top": _rank_top_countries,
    "by_continent": by_continent,
    "map": population_by_country,
    "options": lambda territories, continent_filter: get_filter_options(territories),
}
_DATASET_SCHEMA = columns(
    continent_filter=STRING,
    dataset=STRING,
    position=BIGINT,
    country=STRING,
    continent=STRING,
    capital=STRING,
    region=STRING,
    population=BIGINT,
    density_km2=DOUBLE,
    country_count=BIGINT,
)
_COMMON_COLUMN_NAMES = {
    "population_2022": "population",
    "world_total_population": "population",
    "continent_total_population": "population",
    "continent_num_countries": "country_count",
    "most_populous_country": "country",
    "avg_population_density": "density_km2",
}


def serve_dataset(
    spark: SparkSession, gold_table: str, dataset: str, continent_filter: str = ALL
) -> DataFrame:
    """Build one of the ``DATASETS`` with its own schema, reading only the stored gold table."""
    if dataset not in DATASETS:
        raise ValueError(
            f"Unknown dataset {dataset!r}; choose from {', '.join(DATASETS)}."
        )
    return DATASETS[dataset](read_table(spark, gold_table), continent_filter)


def serve_all_datasets(
    spark: SparkSession, gold_table: str, continent_filter: str | Sequence[str] = ALL
) -> DataFrame:
    """Union all datasets for the given selections in a common schema. Options appear only once."""
    selections = (
        [continent_filter] if isinstance(continent_filter, str) else continent_filter
    )

    def build_labelled_dataset(dataset: str, selection: str | None) -> DataFrame:
        df = serve_dataset(
            spark, gold_table, dataset, ALL if selection is None else selection
        )
        labels = {"continent_filter": F.lit(selection), "dataset": F.lit(dataset)}
        return conform_to_schema(
            df.withColumnsRenamed(_COMMON_COLUMN_NAMES).withColumns(labels),
            _DATASET_SCHEMA,
        )

    return union_all(
        build_labelled_dataset(dataset, selection)
        for dataset in DATASETS
        for selection in ([None] if dataset == "options" else selections)
    )
