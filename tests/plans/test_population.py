import logging

import numpy as np
import pytest

from smeltline.plans.population import layers, queries, reports, segments, steps
from smeltline.plans.population import sql as expected
from smeltline.sources.datasets import extract_to_landing, load
from smeltline.sources.tables import read_table
from tests.building import get_physical_plan
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    parametrize_queries,
    collect_rows,
)


@parametrize_queries(
    (queries.population_bronze_load, expected.LANDED_CENSUS),
    (queries.countries_bronze_load, expected.LANDED_DIRECTORY),
    (queries.bronze_load_counts, expected.BRONZE_LOAD_COUNTS),
    (queries.population_silver, expected.SILVER),
    (queries.population_gold, expected.GOLD),
    (queries.population_files_to_gold, expected.GOLD_FROM_FILES),
    (queries.report_kpis, expected.KPIS_PER_SELECTION),
    (queries.report_counters, expected.COUNTERS),
    (queries.report_country_detail, expected.COUNTRY_DETAIL),
    (queries.report_by_continent, expected.BY_CONTINENT),
    (queries.report_countries_per_continent, expected.COUNTRIES_PER_CONTINENT),
    (queries.report_population_by_continent, expected.POPULATION_BY_CONTINENT),
    (queries.report_top_countries, expected.TOP_COUNTRIES_PER_SELECTION),
    (queries.report_filter_options, expected.FILTER_OPTIONS),
    (queries.report_population_by_country, expected.POPULATION_BY_COUNTRY),
    (queries.report_dashboard_refresh, expected.DASHBOARD),
    (queries.report_datasets_from_gold, expected.DASHBOARD_DATASETS),
    (queries.report_facet_counts, expected.FACET_COUNTS),
    (queries.population_row_counts, expected.STAGE_ROW_COUNTS),
    (queries.population_code_conflicts, expected.CODE_CONFLICTS),
    (queries.population_region_rollup, expected.REGION_ROLLUP),
    (queries.population_trend, expected.CENSUS_TREND),
    (queries.population_by_currency, expected.CURRENCY_USAGE),
    (queries.territory_identity_groups, expected.IDENTITY_GROUPS),
    (steps.landed_census_records, expected.LANDED_CENSUS),
    (steps.landed_directory_records, expected.LANDED_DIRECTORY_WITH_COUNTS),
    (steps.census_by_table_name, expected.RAW_CENSUS),
    (steps.census_cleaned_in_place, expected.CLEAN_CENSUS),
    (steps.current_census_columns, expected.CURRENT_CENSUS_COLUMNS),
    (steps.census_with_reporting_names, expected.CENSUS_WITH_REPORTING_NAMES),
    (steps.trimmed_census, expected.TRIMMED_CENSUS),
    (steps.census_without_repeats, expected.DEDUPLICATED_CENSUS),
    (steps.keyed_census, expected.KEYED_CENSUS),
    (steps.shrinking_territories, expected.SHRINKING_TERRITORIES),
    (steps.territories_of_continent, expected.TERRITORIES_OF_CONTINENT),
    (steps.main_currencies, expected.MAIN_CURRENCIES),
    (steps.raw_census_with_regions, expected.RAW_CENSUS_WITH_REGIONS),
    (steps.territories_with_region_totals, expected.TERRITORIES_WITH_REGION_TOTALS),
    (steps.raw_row_counts, expected.RAW_ROW_COUNTS),
    (steps.continent_totals, expected.CONTINENT_TOTALS),
    (steps.totals_carried_by_gold, expected.BY_CONTINENT),
    (steps.world_totals, expected.WORLD_TOTALS),
    (steps.most_populous_per_region, expected.MOST_POPULOUS_PER_REGION),
    (steps.distinct_names_per_continent, expected.DISTINCT_NAMES_PER_CONTINENT),
    (steps.growing_territories_per_selection, expected.GROWING_PER_SELECTION),
    (steps.census_ranked_afresh, expected.RERANKED_CENSUS),
    (steps.raw_continent_options, expected.RAW_FILTER_OPTIONS),
    (steps.ten_most_populous, expected.TEN_MOST_POPULOUS),
    (steps.continent_choices, expected.CONTINENT_CHOICES),
    (steps.directory_coverage, expected.DIRECTORY_COVERAGE),
)
def test_result_matches_sql(spark, data_dir, query, sql, open_columns):
    assert_matches_sql(query(spark, data_dir), sql, data_dir, open_columns)


def test_job_logs_row_counts_and_is_idempotent(spark, data_dir, work, caplog):
    folders = [
        extract_to_landing(spark, data_dir, name)
        for name in ("population_files", "country_files")
    ]
    table_names = (
        layers.CENSUS_TABLE,
        layers.DIRECTORY_TABLE,
        layers.SILVER_TABLE,
        layers.GOLD_TABLE,
    )
    with caplog.at_level(logging.INFO, "smeltline"):
        layers.run_population_job(spark, *folders, work.namespace)
    first_run_rows = {
        name: collect_rows(read_table(spark, work.table(name))) for name in table_names
    }

    layers.run_population_job(spark, *folders, work.namespace)

    for name in table_names:
        assert_same_rows(read_table(spark, work.table(name)), first_run_rows[name])
    for name in table_names[:2]:
        assert f"{name}: loaded {len(first_run_rows[name])} rows" in caplog.text
    assert ("odd/cut.json",) in collect_rows(
        read_table(spark, work.table(layers.REJECTED_FILES_TABLE))
    )


def test_preview_returns_five_source_rows(spark, data_dir):
    preview = collect_rows(steps.preview_census(spark, data_dir))
    assert len(preview) == 5
    assert set(preview) <= set(collect_rows(load(spark, data_dir, "population_rows")))


@pytest.mark.parametrize("selection", ["' OR '1' = '1", "`\\{}%_", "${spark.app.name}"])
def test_selection_is_safe_from_sql_injection(spark, data_dir, selection):
    widgets = reports.dashboard(queries.load_territories(spark, data_dir), selection)
    assert_same_rows(
        widgets,
        [
            (selection, "total_population", None, None),
            (selection, "avg_density", None, None),
            (selection, "country_count", None, 0.0),
            (selection, "most_populous", None, None),
        ],
    )


def test_reports_handle_empty_input(spark, data_dir):
    empty_df = queries.load_territories(spark, data_dir).filter("cca3 IS NULL")
    assert_same_rows(
        reports.compute_kpis_per_selection(empty_df),
        [("All", None, None, None, None, 0)],
    )
    assert_same_rows(reports.get_filter_options(empty_df), [(1, "All")])
    assert_same_rows(
        reports.compute_facet_counts(empty_df, empty_df.area_km2 > 0), [("All", 0, 0)]
    )
    assert_same_rows(reports.country_detail(empty_df), [])


def test_report_rows_are_sorted(spark, data_dir):
    positions = [
        row[0] for row in collect_rows(queries.report_country_detail(spark, data_dir))
    ]
    assert positions == sorted(positions)
    totals = [
        row[1]
        for row in collect_rows(queries.report_population_by_continent(spark, data_dir))
    ]
    assert totals == sorted(
        totals, key=lambda population: (population is None, -(population or 0))
    )


def test_served_datasets_are_sorted_by_position(spark, data_dir, work):
    layers.build_silver(*queries.load_raw_inputs(spark, data_dir), work.namespace)
    layers.build_gold(spark, work.namespace)
    for dataset in ("detail", "top", "options"):
        dataset_df = reports.serve_dataset(
            spark, work.table(layers.GOLD_TABLE), dataset
        )
        positions = [row.position for row in dataset_df.collect()]
        assert len(positions) > 1 and positions == sorted(positions)
    with pytest.raises(ValueError, match="Unknown dataset"):
        reports.serve_dataset(spark, work.table(layers.GOLD_TABLE), "pie")


def test_selection_filter_is_pushed_down_to_gold_scan(spark, data_dir):
    plan = get_physical_plan(
        reports.get_top_countries(queries.population_gold(spark, data_dir), "Borlune")
    )
    assert "EqualTo(continent,Borlune)" in plan
    assert "TakeOrderedAndProject" in plan
    assert "growth_rate" not in plan


def test_segments_are_compact_and_deterministic(spark, larger_data_dir):
    segments_df = queries.territory_segments(spark, larger_data_dir)
    _, population, density, growth, labels = map(
        np.array, zip(*collect_rows(segments_df))
    )
    features = np.column_stack([np.log(population), np.log(density), growth])
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [features[labels == label].mean(axis=0) for label in (1, 2, 3, 4)]
    )
    sq_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)

    assert (sq_distances.argmin(axis=1) + 1 == labels).mean() >= 0.98
    assert (
        sq_distances[np.arange(len(labels)), labels - 1].sum()
        <= (features**2).sum() / 2
    )
    sizes = np.bincount(labels)[1:].tolist()
    assert sizes == sorted(sizes, reverse=True)
    repartitioned_df = load(spark, larger_data_dir, "population_rows").repartition(7)
    assert_same_rows(
        segments.segment_territories(repartitioned_df), collect_rows(segments_df)
    )


@pytest.mark.parametrize("count", [0, 1, 3])
def test_territories_with_identical_features_share_one_segment(frame, count):
    schema = (
        "cca3 string, population_2022 int, density_per_km2 double, growth_rate double"
    )
    valid_rows = [(f"CODE{index}", 5, 2.0, 1.0) for index in range(count)]
    invalid_rows = [
        (None, 5, 2.0, 1.0),
        ("ZERO", 0, 2.0, 1.0),
        ("NAN", 5, float("nan"), 1.0),
    ]
    segments_df = segments.segment_territories(frame(schema, valid_rows + invalid_rows))
    assert_same_rows(segments_df, [(*row, 1) for row in valid_rows])
