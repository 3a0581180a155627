from unittest.mock import Mock

from smeltline.sources.topics import KafkaTopic

# Dummy broker address and credentials.
ENVIRONMENT = {
    "SMELTLINE_KAFKA_SERVERS": "broker.example:9093",
    "SMELTLINE_KAFKA_TOPIC": "orders",
    "SMELTLINE_KAFKA_USERNAME": "till",
    "SMELTLINE_KAFKA_PASSWORD": 'not"real\\',
}
CONNECTION = {
    "kafka.bootstrap.servers": "broker.example:9093",
    "kafka.security.protocol": "SASL_SSL",
    "kafka.sasl.mechanism": "PLAIN",
    "kafka.sasl.jaas.config": "org.apache.kafka.common.security.plain.PlainLoginModule required"
    r' username="till" password="not\"real\\";',
}


def test_subscribing_starts_at_the_earliest_offset():
    session = Mock()
    KafkaTopic.from_environment(ENVIRONMENT).subscribe(session)
    options = session.readStream.load.call_args.kwargs
    expected = {
        "format": "kafka",
        "subscribe": "orders",
        "startingOffsets": "earliest",
        **CONNECTION,
    }
    assert options.items() >= expected.items()


def test_publishing_sends_only_keys_and_values():
    messages = Mock()
    KafkaTopic.from_environment(ENVIRONMENT).publish(messages)
    messages.select.assert_called_once_with("key", "value")
    messages.select.return_value.write.save.assert_called_once_with(
        format="kafka", mode="append", topic="orders", **CONNECTION
    )


def test_repr_does_not_expose_password():
    assert "real" not in repr(KafkaTopic.from_environment(ENVIRONMENT))


def test_custom_options_override_defaults_and_auth_is_optional():
    topic = KafkaTopic(
        "broker.example:9092", "t", options={"startingOffsets": "latest"}
    )
    assert topic.read_options()["startingOffsets"] == "latest"
    assert "kafka.security.protocol" not in topic.read_options()
    assert KafkaTopic.from_environment({}) is None
