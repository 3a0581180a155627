import bisect
import json
from collections import Counter
from functools import partial
from unittest.mock import Mock

import pytest
from pyspark.errors import StreamingQueryException

from smeltline.lakehouse import Lakehouse
from smeltline.plans.events import audits, bronze, live, publish, queries, silver, steps
from smeltline.plans.events import sql as expected
from smeltline.plans.orders.export import SCENARIOS
from smeltline.sources.datasets import MENU_ITEM, load
from smeltline.sources.tables import read_table
from smeltline.sources.topics import ENVELOPE, FolderTopic
from smeltline.streaming.batch_tables import BatchTable
from smeltline.streaming.state_tables import StateTable
from tests.building import at, make_event, remove_last_commit
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    parametrize_queries,
    collect_rows,
    fetch_sql_rows,
)

ORDERS_SCHEMA = "order_id bigint, item_id bigint"


@parametrize_queries(
    (queries.orders_publish_enriched, expected.ENRICHED_LINES, "payload"),
    (queries.orders_publish_keyed, expected.KEYED_MESSAGES),
    (queries.orders_events_typed, expected.TYPED_EVENTS, "_ingest_timestamp"),
    (queries.orders_events_raw, expected.RAW_EVENTS, "_ingestion_timestamp"),
    (queries.orders_publish_and_consume, expected.EVENTS_PER_ITEM),
    (queries.orders_events_restart, expected.MESSAGES_PER_RUN),
    (queries.stream_trigger_modes, expected.MESSAGES_PER_TRIGGER),
    (queries.order_events_silver, expected.SILVER_EVENTS),
    (queries.order_events_quarantine, expected.REJECTED_MESSAGES),
    (queries.order_events_raw_to_silver, expected.REFINED_MESSAGES),
    (queries.order_events_recovery, expected.RECOVERY_OUTCOMES),
    (queries.orders_publish_to_silver, expected.NUMBERED_SALES, "event_ts"),
    (queries.payload_field_drift, expected.SCHEMA_DRIFT),
    (queries.topic_offset_audit, expected.OFFSET_GAPS),
    (queries.order_events_reconcile, expected.EVENT_MISMATCHES),
    (queries.event_price_check, expected.PRICE_MISMATCHES),
    (queries.discount_code_usage, expected.DISCOUNT_USAGE),
    (queries.stream_event_dedup, expected.DEDUPLICATED_EVENTS),
    (queries.stream_menu_enrichment, expected.EVENTS_WITH_MENU_DETAILS),
    (queries.stream_hourly_revenue, expected.HOURLY_REVENUE),
    (queries.stream_order_sessions, expected.ORDER_SESSIONS),
    (queries.stream_topic_match, expected.TOPIC_MATCHES),
    (queries.stream_item_totals_upsert, expected.ITEM_TOTALS),
    (steps.lines_with_menu_details, expected.LINES_WITH_MENU_DETAILS),
    (steps.order_times_as_text, expected.ORDER_TIMES_AS_TEXT),
    (steps.slim_payloads, expected.SLIM_PAYLOADS),
    (steps.discounted_payloads, expected.DISCOUNTED_PAYLOADS),
    (steps.published_messages, expected.PUBLISHED_MESSAGES),
    (steps.messages_as_text, expected.MESSAGES_AS_TEXT),
    (steps.parsed_enriched_payloads, expected.PARSED_ENRICHED_PAYLOADS),
    (steps.capture_in_folder, expected.RAW_EVENTS),
    (steps.capture_registered_later, expected.RAW_EVENTS),
    (steps.capture_in_prepared_table, expected.RAW_EVENTS),
    (steps.capture_resumed, expected.RAW_EVENTS),
    (steps.capture_of_backlog, expected.RAW_EVENTS),
    (steps.capture_in_one_batch, expected.RAW_EVENTS),
    (steps.capture_until_stopped, expected.RAW_EVENTS),
)
def test_result_matches_sql(spark, data_dir, query, sql, open_columns):
    assert_matches_sql(query(spark, data_dir), sql, data_dir, open_columns)


@pytest.fixture
def messages(frame):
    def build_messages(*payloads, arrival=at()):
        rows = [
            (None, value, "t", 0, offset, arrival, 1)
            for offset, value in enumerate(payloads)
        ]
        return frame(ENVELOPE, rows)

    return build_messages


def test_enriched_messages_serialize_explicit_nulls(frame):
    orders_df = frame(ORDERS_SCHEMA, [(1, 7), (1, 8), (1, None)])
    menu_df = frame(MENU_ITEM, [(7, 'Té "x"', None, float("inf"))])
    rows = collect_rows(publish.build_enriched_messages(orders_df, menu_df, at()))
    timestamp = "2025-03-01T00:00:00.000000+00:00"
    assert [key for key, _ in rows] == [None, None]
    assert sorted(list(json.loads(value).items()) for _, value in rows) == [
        list(zip(publish.ENRICHED_EVENT_SCHEMA.names, values))
        for values in [(1, 7, 'Té "x"', None, timestamp), (1, 8, None, None, timestamp)]
    ]


@pytest.mark.parametrize(("code", "fields"), [(None, 3), ("", 3), ("PROMO10", 4)])
def test_keyed_messages_omit_null_or_empty_discount_code(frame, code, fields):
    ((key, value),) = collect_rows(
        publish.build_keyed_messages(frame(ORDERS_SCHEMA, [(1, 7)]), 100, code)
    )
    assert (key, json.loads(value)["order_id"], len(json.loads(value))) == (
        b"101",
        101,
        fields,
    )


def test_extracts_contain_source_rows_with_offset_order_ids(spark, data_dir):
    source_counts = Counter(
        collect_rows(
            load(spark, data_dir, "order_details").select("order_id", "item_id")
        )
    )
    published_rows = collect_rows(queries.orders_publish_extracts(spark, data_dir))
    for name, scenario in SCENARIOS.items():
        row_numbers, keys, order_ids, item_ids, codes, field_counts = zip(
            *sorted(row[1:] for row in published_rows if row[0] == name)
        )
        assert row_numbers == tuple(range(1, scenario.rows + 1))
        assert keys == tuple(map(str, sorted(order_ids)))
        assert None not in item_ids
        assert (
            Counter((o - scenario.id_offset, i) for o, i in zip(order_ids, item_ids))
            <= source_counts
        )
        assert set(zip(codes, field_counts)) == {
            (scenario.discount_code, 4 if scenario.discount_code else 3)
        }


def test_typed_capture_is_idempotent(spark, frame, work):
    topic = FolderTopic(work.path("topic"))
    checkpoint = work.path("checkpoint")
    orders_df = frame(ORDERS_SCHEMA, [(1, 7), (1, 7)])
    menu_df = frame(MENU_ITEM, [(7, "Tea", None, 2.5)])
    bronze.run_event_job(orders_df, menu_df, topic, work.namespace, checkpoint)
    bronze.capture_typed(topic.subscribe(spark), work.namespace, checkpoint)
    events_df = read_table(spark, work.table(bronze.TYPED_EVENTS_TABLE))
    assert_same_rows(
        events_df.select("order_id", "item_name", "price"), [(1, "Tea", 2.5)] * 2
    )


def test_every_message_is_accepted_or_quarantined(spark, data_dir, work):
    log_df = queries.read_message_log(spark, data_dir)
    for _ in range(2):
        events_df, rejected_count = silver.build_silver_events(
            log_df, work.table("events")
        )
        assert rejected_count == silver.get_rejected_messages(log_df).count()
        assert (
            rejected_count + sum(row[-1] for row in collect_rows(events_df))
            == log_df.count()
        )


def test_silver_keeps_repeated_order_lines_and_deduplicates_retries(spark, frame, work):
    lakehouse = Lakehouse.in_scratch(spark)
    topic = FolderTopic(work.path("topic"))
    order_lines = [(1, 7)] * 9 + [(2, 7)]
    events_df, rejected_df = lakehouse.run_keyed_events(
        frame(ORDERS_SCHEMA, [*order_lines, (1, None)]), topic
    )
    event_keys = [row[:3] for row in collect_rows(events_df)]
    assert (
        sorted(key[:2] for key in event_keys) == order_lines and rejected_df.isEmpty()
    )

    topic.publish(topic.read(spark))
    for _ in range(2):
        lakehouse.capture_raw(topic)
        events_df, _ = lakehouse.refine_events()
        assert_same_rows(
            events_df.select(*silver.EVENT_KEY, "copies"),
            [(*key, 2) for key in event_keys],
        )


def test_recovery_is_idempotent_across_failures_and_reruns(
    spark, work, messages, monkeypatch
):
    mistyped = [
        make_event("1", 7, at(), discount_code="COPY"),
        make_event(2, 7.0, at(), discount_code="X"),
    ]
    lakehouse = Lakehouse.in_scratch(spark)
    topic = FolderTopic(work.path("topic"))
    topic.publish(messages(*mistyped, make_event(1, 7, at()), b"{"))
    lakehouse.capture_raw(topic)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(StateTable, "write", Mock(side_effect=InterruptedError))
        lakehouse.refine_events()
    assert lakehouse.recover_events().isEmpty()

    lakehouse.refine_events()
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(BatchTable, "delete", Mock(side_effect=InterruptedError))
        lakehouse.recover_events()

    remove_last_commit(lakehouse.checkpoint(silver.SILVER_TABLE))
    topic.publish(messages(make_event("2", 7, at()), arrival=at(9)))
    lakehouse.capture_raw(topic)
    lakehouse.refine_events()
    outcomes_df = lakehouse.recover_events().select("outcome")
    assert_same_rows(
        outcomes_df, [("duplicate",), ("recovered",), ("rejected",), ("duplicate",)]
    )
    assert_same_rows(lakehouse.recover_events().select("outcome"), [("rejected",)])

    events_df, rejected_df = lakehouse.refine_events()
    assert_same_rows(
        events_df.select("order_id", "discount_code", "msg_offset", "copies"),
        [(1, None, 2, 2), (2, "X", 1, 2)],
    )
    assert_same_rows(rejected_df.select("raw_json"), [("{",)])


def test_invalid_utf8_payload_is_quarantined(messages):
    # Synthetic payload containing one invalid UTF-8 byte.
    invalid_payload = make_event(1, 7, at(), note="?").replace(b"?", b"\xff")
    assert_same_rows(
        silver.get_rejected_messages(messages(invalid_payload)).select("reason"),
        [("not_object",)],
    )


def test_finds_offset_gaps_in_topic_partition_split_across_tasks(frame, small_slices):
    offsets = [n * 37 for n in range(900) if n % 100] + list(range(40_000, 40_200))
    log_df = frame(
        "topic string, partition int, offset bigint", [("t", 0, n) for n in offsets]
    )
    gaps = [
        next_offset - offset - 1 for offset, next_offset in zip(offsets, offsets[1:])
    ]
    expected_stats = (
        len(offsets),
        37,
        40_199,
        sum(gap > 0 for gap in gaps),
        sum(gaps),
        max(gaps),
    )
    assert_same_rows(audits.find_offset_gaps(log_df), [("t", 0, *expected_stats, 1.0)])


def test_approx_delay_quantiles_are_within_rank_tolerance(spark, larger_data_dir):
    delays_by_partition = {
        row[:2]: row[2]
        for row in fetch_sql_rows(expected.SORTED_DELAYS, larger_data_dir)
    }
    actual_rows = collect_rows(queries.approx_delivery_delay(spark, larger_data_dir))
    assert len(actual_rows) == len(delays_by_partition)
    for topic, partition, count, *quantiles, max_delay in actual_rows:
        delays = delays_by_partition[topic, partition]
        assert (count, max_delay) == (len(delays), delays[-1])
        for probability, delay in zip((0.5, 0.95, 0.99), quantiles):
            ranks = range(
                bisect.bisect_left(delays, delay), bisect.bisect_right(delays, delay)
            )
            assert any(
                abs(rank + 1 - probability * count) <= 0.002 * count + 1
                for rank in ranks
            )


def test_transport_has_no_missing_or_extra_messages(spark, data_dir, messages):
    total = queries.read_message_log(spark, data_dir).count()
    report_df = queries.transport_check(spark, data_dir)
    assert_same_rows(report_df, [("FolderTopic", total, total, 0, 0)])
    mismatch_report_df = audits.reconcile_delivery(
        messages(b"a", b"a", None), messages(b"a", None, None, b"b")
    )
    assert_same_rows(mismatch_report_df, [(3, 4, 1, 2)])


@pytest.fixture
def follow(spark, work):
    """Return a helper that publishes messages, runs a streaming job, and reruns it after a simulated crash."""

    def run_with_replay(job, *message_dfs):
        topics = [
            FolderTopic(work.path(f"topic_{index}"))
            for index in range(len(message_dfs))
        ]
        for topic, message_df in zip(topics, message_dfs):
            topic.publish(message_df)
        streams = [topic.subscribe(spark) for topic in topics]
        job(*streams, table=work.table("live"), checkpoint=work.path("checkpoint"))
        remove_last_commit(work.path("checkpoint"))
        job(*streams, table=work.table("live"), checkpoint=work.path("checkpoint"))
        return read_table(spark, work.table("live"))

    return run_with_replay


def test_retries_are_deduplicated_regardless_of_lateness(follow, messages):
    follow(
        live.drop_retries,
        messages(make_event(1, 7, at(), price=2), make_event(9, 7, at())),
    )
    other_timezone_retry = make_event(1, 7, "2025-03-01T01:00:00+01:00", price=2.0)
    late_events = [other_timezone_retry, make_event(9, 7, at()), make_event(1, 7, at())]
    assert_same_rows(
        follow(live.drop_retries, messages(*late_events, arrival=at(400))),
        [(1, 7, at(), 2.0), (9, 7, at(), None), (1, 7, at(), None)],
    )


def test_batch_without_valid_events_is_noop(follow, messages):
    assert_same_rows(follow(live.maintain_sessions, messages(b"{}")), [])
    follow(live.maintain_sessions, messages(make_event(1, 7, at())))
    assert_same_rows(
        follow(live.maintain_sessions, messages(None)), [(1, at(), at(), 1, 1)]
    )


def test_late_event_merges_adjacent_sessions(follow, messages):
    last_ts = at(minutes=90, microseconds=1)
    initial_df = messages(
        make_event(1, 7, at()),
        make_event(1, 8, at(minutes=60)),
        make_event(1, 8, last_ts),
    )
    assert follow(live.maintain_sessions, initial_df).count() == 3
    late_df = messages(
        make_event(1, 7, at(minutes=30)), make_event(1, 7, at()), arrival=at(9)
    )
    assert_same_rows(
        follow(live.maintain_sessions, late_df),
        [(1, at(), at(minutes=60), 3, 2), (1, last_ts, last_ts, 1, 1)],
    )


def test_topic_join_matches_events_regardless_of_lateness(follow, messages):
    slim_df = messages(make_event(1, 7, at()), make_event(2, 7, at()))
    out_of_tolerance_df = messages(make_event(2, 7, at(seconds=5, microseconds=1)))
    unmatched_df = follow(live.maintain_topic_matches, slim_df, out_of_tolerance_df)
    assert_same_rows(unmatched_df, [(1, 7, at(), None), (2, 7, at(), None)])
    late_matches_df = messages(
        make_event(1, 7, at(seconds=-5)), make_event(1, 7, at(seconds=5)), arrival=at(9)
    )
    assert_same_rows(
        follow(live.maintain_topic_matches, messages(), late_matches_df),
        [(1, 7, at(), at(seconds=-5)), (1, 7, at(), at(seconds=5)), (2, 7, at(), None)],
    )


def test_hourly_revenue_counts_late_events_separately(follow, messages):
    priced_event = make_event(1, 7, at(minutes=59), price=2.5)
    follow(
        live.maintain_hourly_revenue, messages(priced_event, arrival=at(minutes=179))
    )
    late_df = messages(priced_event, arrival=at(minutes=179, microseconds=1))
    assert_same_rows(follow(live.maintain_hourly_revenue, late_df), [(at(), 1, 2.5, 1)])


def test_item_totals_use_event_time(follow, messages):
    follow(
        live.maintain_item_totals,
        messages(make_event(1, 7, at(2)), make_event(5, 8, at())),
    )
    out_of_order_df = messages(make_event(2, 7, at(1), discount_code="X"))
    assert_same_rows(
        follow(live.maintain_item_totals, out_of_order_df),
        [(7, 2, 1, at(1), at(2), 1), (8, 1, 0, at(), at(), 5)],
    )


def test_enrichment_stores_each_event_once(follow, frame, messages):
    job = partial(live.enrich_events, menu=frame(MENU_ITEM, [(7, None, None, None)]))
    enriched_df = follow(job, messages(make_event(1, 7, at()), make_event(1, 8, at())))
    assert_same_rows(enriched_df.select("item_id", "on_menu"), [(7, True), (8, False)])


def test_finds_heavy_hitters_when_cardinality_exceeds_tracking_capacity(
    follow, messages
):
    assert_same_rows(follow(live.maintain_popular_items, messages(b"{}")), [])
    counts = {1: 5_000, 2: 200, 3: 100} | dict.fromkeys(range(100, 30_100), 1)
    payloads = [
        make_event(1, item, at())
        for item, count in counts.items()
        for _ in range(count)
    ]
    follow(live.maintain_popular_items, messages(*payloads[:20_000]))
    heavy_hitters = collect_rows(
        follow(live.maintain_popular_items, messages(*payloads[20_000:]))
    )
    assert sorted(item for item, _, _ in heavy_hitters) == [1, 2]
    for item, estimate, total in heavy_hitters:
        assert total == len(payloads)
        assert abs(estimate - counts[item]) <= 0.001 * total
