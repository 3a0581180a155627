import uuid

import pytest

from smeltline import cli
from smeltline.lakehouse import Lakehouse
from smeltline.plans.events.bronze import parse_typed_events
from smeltline.sources.topics import FolderTopic
from tests.building import at, write_files
from tests.comparing import assert_same_rows

ORDERS = """order_details_id,order_id,ordered_at,item_id
1,1,2025-03-01 10:00:00,7.0
2,1,2025-03-01 10:00:00,
3,2,2025-03-03 10:00:00,7.0
"""
MENU_HEADER = "menu_item_id,item_name,category,price\n"


@pytest.fixture
def house(spark, tmp_path):
    return Lakehouse(spark, str(tmp_path / "storage"), f"test_{uuid.uuid4().hex}_")


@pytest.fixture
def run(spark, house, tmp_path):
    """Provide a helper that runs a CLI command and returns its output DataFrame, if any.

    Namespaces are dropped from the catalog after each command to simulate separate processes.
    """

    def run_command(name, stored=True, **options):
        output = tmp_path / uuid.uuid4().hex
        options |= {"storage": house.storage, "prefix": house.prefix} if stored else {}
        flags = [f"--{key.replace('_', '-')}={value}" for key, value in options.items()]
        cli.main(["--output", str(output), name, *flags])
        for namespace in (house.bronze, house.silver, house.gold, house.population):
            if spark.catalog.databaseExists(namespace):
                spark.sql(
                    f"ALTER SCHEMA {namespace} SET LOCATION '{tmp_path}/forgotten'"
                )
                spark.sql(f"DROP SCHEMA {namespace} CASCADE")
        return spark.read.parquet(str(output)) if output.exists() else None

    return run_command


def test_population_pipeline_end_to_end(run, tmp_path):
    census = write_files(
        tmp_path / "census", {"a.csv": "any\n1,AAA,Aland,,North,5\n2,B,Bland,,,7"}
    )
    directory = write_files(
        tmp_path / "directory", {"a.json": '[{"alpha3Code": "AAA"}]'}
    )
    run("load-population", census=census, directory=directory)
    widgets_df = run("dashboard", continent="North")
    population_df = widgets_df.filter("widget LIKE '%popul%'").select("label", "value")
    assert_same_rows(population_df, [(None, 5.0), ("Aland", None), ("North", 5.0)])
    assert_same_rows(run("report", dataset="map", continent="North"), [("Aland", 5)])


def test_sales_pipeline_end_to_end(house, run, tmp_path):
    for day, price in [("2025-03-01", 2), ("2025-03-02", 3)]:
        menu = write_files(
            tmp_path / "menu", {"menu.csv": f"{MENU_HEADER}7,Tea,Drinks,{price}"}
        )
        run("load-menu", landing=menu, merged_at=day)
    orders = write_files(tmp_path / "orders", {"all.csv": ORDERS})
    landing = tmp_path / "landing"
    run(
        "export-orders",
        stored=False,
        orders=orders,
        staging=tmp_path / "staging",
        landing=landing,
    )

    assert_same_rows(run("ingest-orders", landing=landing).select("input_rows"), [(3,)])
    assert run("ingest-orders", landing=landing).isEmpty()

    revenue_df = run("build-sales").select(
        "order_date", "category", "revenue", "revenue_7d"
    )
    expected = [(at().date(), "Drinks", 2.0, 2.0), (at(2).date(), "Drinks", 3.0, 5.0)]
    assert_same_rows(revenue_df, expected)

    run(
        "land-extract",
        stored=False,
        orders=orders,
        landing=landing,
        scenario="schema_change",
    )
    run("ingest-orders", landing=landing, trigger="once")
    assert_same_rows(run("build-sales").select("revenue"), [(4.0,), (6.0,)])
    for table, line_count in [
        ("bronze.bronze_orders", 3),
        ("silver.slv_order_lines", 2),
        ("silver.slv_order_lines_quarantine", 1),
    ]:
        codes_df = run(
            "sql", statement=f"SELECT discount_code FROM {house.prefix}{table}"
        )
        assert_same_rows(codes_df, [(None,), ("PROMO10",)] * line_count)


def test_sales_job_is_idempotent_and_supports_file_withdrawal(run, tmp_path):
    menu = write_files(tmp_path / "menu", {"menu.csv": f"{MENU_HEADER}7,Tea,Drinks,2"})
    files = {"all.csv": ORDERS, "wrong.csv": ORDERS.replace("7.0", "8")}
    args = {"landing": write_files(tmp_path / "orders", files), "menu_landing": menu}
    for _ in range(2):
        revenue_df = run("run-sales", **args, merged_at="2025-03-01")
        assert_same_rows(revenue_df.select("category", "line_count"), [(None, 1)] * 2)
    run("withdraw-files", files="wrong.*")
    assert_same_rows(
        run("run-sales", **args).select("category", "revenue"), [("Drinks", 2.0)] * 2
    )


def test_events_pipeline_end_to_end(run, tmp_path):
    orders = write_files(tmp_path / "orders", {"all.csv": ORDERS})
    topic = tmp_path / "topic"
    producer_args = {"stored": False, "orders": orders, "topic_folder": topic}
    run("capture-raw", topic_folder=topic)
    run("publish-keyed", **producer_args)
    run("capture-raw", topic_folder=topic)
    run("publish-extract", **producer_args, scenario="schema_change")
    run("capture-raw", topic_folder=topic)
    assert_same_rows(
        run("refine-events").select("order_id", "discount_code"),
        [(1, None), (2, None), (200_001, "PROMO10"), (200_002, "PROMO10")],
    )
    assert run("recover-events").isEmpty()
    assert run("run-events", orders=orders, topic_folder=topic).count() == 6


def test_publishes_sample_of_enriched_order_lines(spark, run, tmp_path):
    orders = write_files(tmp_path / "orders", {"all.csv": ORDERS})
    topic = str(tmp_path / "topic")
    menu = write_files(tmp_path / "menu", {"menu.csv": f"{MENU_HEADER}7,Tea,Drinks,2"})
    run(
        "publish-enriched",
        stored=False,
        orders=orders,
        menu=menu,
        lines=1,
        topic_folder=topic,
    )
    events_df = parse_typed_events(FolderTopic(topic).read(spark))
    assert_same_rows(
        events_df.select("item_id", "item_name", "price"), [(7, "Tea", 2.0)]
    )


def test_exits_when_no_topic_is_configured(run, monkeypatch):
    monkeypatch.delenv("SMELTLINE_KAFKA_SERVERS", raising=False)
    with pytest.raises(SystemExit, match="--topic-folder"):
        run("capture-typed")


def test_queries_are_listed_and_run_by_name(run, data_dir, capsys):
    cli.main(["list-queries"])
    assert "sales.weekday_hour_demand" in capsys.readouterr().out
    assert (
        run(
            "run", stored=False, query="sales.weekday_hour_demand", data=data_dir
        ).count()
        == 168
    )
