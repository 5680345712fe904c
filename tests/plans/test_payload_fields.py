import json
from collections import Counter, defaultdict

import pytest

from playtrail.plans.payload_fields import (
    EVENT_TOPIC_SENDER,
    ROOT_PATH,
    payload_field_profile,
    run_payload_field_profile,
)
from tests.support import sort_nulls_last, make_input_df, rows, sql_rows

JSON_TYPE_NAMES = {
    dict: "object",
    list: "array",
    str: "string",
    bool: "boolean",
    type(None): "null",
}


def unique_names(members):
    if len(dict(members)) < len(members):
        raise ValueError("a name is repeated")
    return dict(members)


def extract_json_fields(value, path):
    is_integer = type(value) is int and -(2**63) <= value < 2**63
    yield path, JSON_TYPE_NAMES.get(type(value), "integer" if is_integer else "number")
    if isinstance(value, dict):
        for name, member in value.items():
            yield from extract_json_fields(member, f"{path}.{name}")
    if isinstance(value, list):
        yield from {
            field
            for element in value
            for field in extract_json_fields(element, f"{path}[]")
        }


def extract_payload_fields(payload):
    try:
        value = json.loads(
            payload or "", object_pairs_hook=unique_names, parse_constant=int
        )
    except ValueError:
        return [(ROOT_PATH, "broken")]
    return extract_json_fields(value, ROOT_PATH)


def test_profiles_nested_fields_and_array_elements(spark):
    payload = '{"a": {"b": [{"c": {"who": 1}}, {"c": {"who": 2}}, null]}}'
    events = make_input_df(spark, "platform_events", "payload", [(payload,)])
    profile = payload_field_profile(events.withColumnRenamed("platform", "sender"))
    assert rows(profile, "path", "json_type", "payload_count")[2:] == [
        ("$.a.b", "array", 1),
        ("$.a.b[]", "null", 1),
        ("$.a.b[]", "object", 1),
        ("$.a.b[].c", "object", 1),
        ("$.a.b[].c.who", "integer", 1),
    ]


@pytest.mark.parametrize("dataset", ["small_dataset", "awkward_dataset"])
def test_profile_matches_python_reference(request, spark, dataset):
    data_dir = request.getfixturevalue(dataset)
    messages = sql_rows(
        data_dir,
        f"""SELECT '{EVENT_TOPIC_SENDER}', payload, received_at FROM topic_messages
            UNION ALL SELECT platform, payload, received_at FROM platform_events""",
    )
    sender_counts = Counter(sender for sender, *_ in messages)
    times_by_field = defaultdict(list)
    for sender, payload, received_at in messages:
        for field in extract_payload_fields(payload):
            times_by_field[(sender, *field)].append(received_at)

    assert rows(run_payload_field_profile(spark, data_dir)) == sort_nulls_last(
        (*key, len(times), min(times), max(times), len(times) / sender_counts[key[0]])
        for key, times in times_by_field.items()
    )
