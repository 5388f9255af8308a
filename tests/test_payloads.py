"""Tests for parsing payloads and requests. The malformed payloads are synthetic."""

import json
from datetime import date

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from equity_engine.plans.backfill import (
    QUARANTINE,
    extract_periods,
    extract_records,
    merge_responses,
)
from equity_engine.schemas import RAW_SCHEMAS
from equity_engine.sources import inference
from equity_engine.sources.inference import profile_fields
from equity_engine.sources.payloads import is_readable, payload_field
from equity_engine.sources.requests import parse_requests, rejected_requests
from equity_engine.sources.tables import Table
from tests.builders import make_bar, make_request, make_response, make_statement, table
from tests.comparison import to_sorted_tuples

VALID_PAYLOADS = {
    "income": [
        "[]",
        "[{}]",
        ' [ {"eps": 1e2}\n]\n',
        '[{"eps": "n/a"}]',
        '[{"eps": 1, "eps": 2}]',
        '[{"x": [{}]}]',
    ],
    "stock": [
        '{"symbol": "A", "historical": []}',
        '{"historical": [{"volume": "n/a"}], "more": 1, "symbol": ""}',
    ],
}
MALFORMED_PAYLOADS = {
    "income": [
        *[
            None,
            "",
            "null",
            "{}",
            "<html></html>",
            '[{"eps": 1},',
            '[{"eps": "n/a"}, {"eps":',
        ],
        *["[null]", "[1]", '[""]', "[[]]", '[{"eps": 1}, 3]'],
        *[
            "[] x",
            "[]]",
            "[]}",
            "[],[]",
            '[],"values":[]',
            "[{'eps': 1}]",
            '[{"eps": NaN}]',
            '[{"eps": 01}]',
        ],
        *[
            '[{"eps":1}]],"x":[1',
            '[{"eps":1}]],"end":true} <html>',
            '1],"values":[[{"eps":1}]',
            '[],"0"]',
        ],
        *['[{"eps": 1,}]', '[{"x": "a\tb"}]', '[{"x": "\\q"}]'],
    ],
    "stock": [
        *[
            "{}",
            '{"symbol": "A"}',
            '{"historical": []}',
            '[{"symbol": "A", "historical": []}]',
        ],
        *['{"symbol": 1, "historical": []}', '{"symbol": null, "historical": []}'],
        *['{"symbol": "A", "historical": {}}', '{"symbol": "A", "historical": [null]}'],
        *[
            '{"Symbol": "A", "historical": []}',
            '{"symbol": "A", "historical": []}],"x":[1',
        ],
    ],
}


def test_is_readable_requires_valid_json_with_expected_structure(spark):
    for expected, payloads in ((True, VALID_PAYLOADS), (False, MALFORMED_PAYLOADS)):
        df = table(
            spark,
            "api_responses",
            [
                make_response(0, kind, text)
                for kind in payloads
                for text in payloads[kind]
            ],
        )
        assert (
            to_sorted_tuples(df.filter(is_readable() != expected).select("payload"))
            == []
        )


JSON_FRAGMENTS = [
    *'[]{},:" 1',
    "null",
    '"x"',
    '"values":',
    '"end":true',
    '{"eps":1}',
    '],"x":[',
    "'",
    "\\",
]


@settings(max_examples=4, deadline=None, database=None)
@given(st.randoms(use_true_random=True))
def test_is_readable_matches_strict_parser_on_fuzzed_payloads(spark, random):
    def mutate_payload(payload: str) -> str:
        offset = random.choice([len(payload), random.randrange(len(payload))])
        inserted = "".join(random.choices(JSON_FRAGMENTS, k=random.randint(0, 3)))
        return payload[:offset] + inserted + random.choice(["", payload[offset:]])

    def is_valid_payload(kind: str, text: str) -> bool:
        try:
            records = json.loads(text)
        except ValueError:
            return False
        if kind == "stock":
            records = (
                isinstance(records, dict)
                and isinstance(records.get("symbol"), str)
                and records.get("historical")
            )
        return isinstance(records, list) and all(
            isinstance(record, dict) for record in records
        )

    cases = [
        (kind, mutate_payload(payload))
        for kind in VALID_PAYLOADS
        for payload in VALID_PAYLOADS[kind]
        for _ in range(400)
    ]
    df = table(
        spark,
        "api_responses",
        [make_response(int(is_valid_payload(*case)), *case) for case in cases],
    )
    assert (
        to_sorted_tuples(
            df.filter(is_readable().cast("long") != df.response_id).select("payload")
        )
        == []
    )


def test_duplicate_nested_key_does_not_drop_fields(spark, folder):
    responses = table(
        spark,
        "api_responses",
        [make_response(1, "income", '[{"k": {"a": 1, "a": 2}, "m": 1, "q": "\\"2"}]')],
    )
    assert to_sorted_tuples(
        profile_fields(responses)["field_name", "inferred_type"]
    ) == [("k", "string"), ("m", "bigint"), ("q", "string")]
    inserted_df = merge_responses(
        responses, {"income": table(spark, "income", [])}, folder, widen=True
    )["income"]
    assert to_sorted_tuples(inserted_df["k", "m"]) == [('{"a":1,"a":2}', 1)]


def test_schema_evolution_infers_types_only_for_new_fields(spark, monkeypatch):
    def fail_on_marker(marker, func):
        return lambda text: func(
            F.when(text.contains(marker), F.raise_error(text)).otherwise(text)
        )

    monkeypatch.setattr(
        inference,
        "with_scalars_marked",
        fail_on_marker("nothing new", inference.with_scalars_marked),
    )
    monkeypatch.setattr(
        inference, "value_class", fail_on_marker("known field", inference.value_class)
    )
    payloads = [
        ("income", '[{"symbol": "nothing new", "\\u0065ps": 1}]'),
        (
            "income",
            '[{"eps": 1}, {"symbol": "known field", "a": "x", "a": 2, "b": null, "c": 1, "volume": 1}]',
        ),
        ("income", '[{"\\u0063": "1", "eps": {"nested": 1}}]'),
        ("income", '[{"a": "cut off", "d": 1}'),
        ("income", '[{"e": 1}] and more'),
        ("income", None),
        (
            "stock",
            '{"symbol": "A", "historical": [{"volume": "known field", "eps": true}]}',
        ),
    ]
    responses = table(
        spark,
        "api_responses",
        [
            make_response(response_id, *case)
            for response_id, case in enumerate(payloads)
        ],
    )
    evolved_schemas = inference.widen_schemas(
        {kind: RAW_SCHEMAS[kind] for kind in ("income", "stock")}, responses
    )
    assert {
        kind: schema[len(RAW_SCHEMAS[kind]) :].simpleString()
        for kind, schema in evolved_schemas.items()
    } == {
        "income": "struct<a:double,b:double,c:string,volume:double>",
        "stock": "struct<eps:string>",
    }


def test_invalid_value_nulls_only_its_own_field(spark, folder):
    bars = [
        make_bar(close=close, volume=7)
        for close in (1, 1.5, "n/a", "12", "NaN", True, None, [1], {"a": 1})
    ]
    responses = [
        make_response(1, "stock", {"symbol": "B", "historical": bars}),
        make_response(2, "stock", "{}", symbol="C"),
    ]
    written_df = extract_records(
        table(spark, "api_responses", responses * 2), ["stock"], folder
    )["stock"]

    expected_closes = [1.0, 1.5] + [None] * 7
    assert to_sorted_tuples(
        written_df["position", "symbol", "close_price", "volume"]
    ) == [(position, "B", close, 7.0) for position, close in enumerate(expected_closes)]
    assert to_sorted_tuples(
        Table(spark, folder, QUARANTINE).read()["response_id", "error", "payload"]
    ) == [(2, "unreadable stock payload for symbol 'C'", "{}")]


def test_integers_are_inferred_regardless_of_notation(spark):
    payload = """[{"a": 1, "b": "1", "c": null, "d": "x", "d": 1e-1},
                  {"a": 1.0}, {"a": 1e3}, {"a": 12345678901234567890123}, {"a": -250e-1}, {"a": 0.0e-9},
                  {"e": 1.0000000000000000000001}]"""
    profile_df = profile_fields(
        table(spark, "api_responses", [make_response(1, "income", payload)])
    )
    assert to_sorted_tuples(profile_df["field_name", "inferred_type", "n_present"]) == [
        ("a", "bigint", 6),
        ("b", "string", 1),
        ("c", "void", 1),
        ("d", "double", 1),
        ("e", "double", 1),
    ]


def test_schema_evolution_persists_fields_with_special_names(spark, folder):
    new_fields = {
        "EPS": 2,
        "per.share": 3.5,
        "a `b` c": "text",
        "kind": "x",
        "position": 4,
    }
    responses = table(
        spark,
        "api_responses",
        [make_response(1, "income", [make_statement(**new_fields)])],
    )
    stored_tables = {"income": table(spark, "income", [make_statement()] * 2)}

    assert (
        merge_responses(responses, stored_tables, folder, widen=True)["income"].count()
        == 1
    )
    assert (
        merge_responses(responses, stored_tables, folder, widen=True)["income"].count()
        == 0
    )
    merged_df = Table(spark, folder, "income").read()
    old_row, new_row = (
        dict(zip(map(payload_field, merged_df.schema), row))
        for row in to_sorted_tuples(merged_df)
    )
    assert {name: new_row[name] for name in new_fields} == new_fields
    assert {old_row[name] for name in new_fields} == {None}
    assert old_row["eps"] == new_row["eps"] == 1


def test_period_labels_and_limit_are_configurable(spark, folder):
    labels = "H1", "H2", "Q1"
    statements = [
        make_statement(year=str(year), fiscal_period=label)
        for year in range(2018, 2021)
        for label in labels
    ]
    responses = table(
        spark,
        "api_responses",
        [make_response(1, "income", statements, asked_period="half")],
    )
    assert (
        extract_periods(responses, folder, "half", ("H1", "H2"), limit=0)[
            "income"
        ].count()
        == 6
    )
    extract_periods(responses, folder, "half", ("H1", "H2"), limit=1)
    assert to_sorted_tuples(
        Table(spark, folder, "income_half").read()["calendar_year", "fiscal_period"]
    ) == [("2020", "H2")]


def test_requests_report_first_matching_rejection_reason(spark):
    valid_payload = make_request(0, " ä ", "2023-10-09", "2023-12-25")["payload"]
    fields = json.loads(valid_payload)
    payloads = {
        "malformed": [
            *[
                None,
                "",
                "null",
                "7",
                f"[{valid_payload}]",
                valid_payload[:-1],
                valid_payload.replace('"', "'"),
            ],
            *(
                valid_payload + suffix
                for suffix in (" x", "}", '],"x":[1', '],"end":true} <html>')
            ),
        ],
        "wrong_keys": [
            "{}",
            valid_payload.replace("symbol", "Symbol"),
            json.dumps({**fields, "more": None, "symbol": 1}),
        ],
        "bad_value": [
            *(
                json.dumps({**fields, "symbol": symbol})
                for symbol in (1, None, ["A"], {"a": 1}, True)
            ),
            *(
                json.dumps({**fields, "end_date": day})
                for day in ("2023-02-29", "2023-1-1", " 2023-01-01", 20230101)
            ),
            valid_payload[:-1] + ', "symbol": null}',
        ],
        "ok": [
            valid_payload,
            json.dumps(fields, indent=2, sort_keys=True),
            '{"symbol": 1, ' + valid_payload[1:],
        ],
    }
    cases = [(status, text) for status, texts in payloads.items() for text in texts]
    rows = [
        {"request_id": request_id, "payload": text}
        for request_id, (_, text) in enumerate(cases)
    ]
    parsed_df = parse_requests(table(spark, "forecast_requests", rows * 2))

    expected_fields = {"ok": (" ä ", date(2023, 10, 9), date(2023, 12, 25), 78)}
    assert to_sorted_tuples(parsed_df.drop("payload")) == [
        (request_id, status, *expected_fields.get(status, [None] * 4))
        for request_id, (status, _) in enumerate(cases)
    ]
    expected_rejected = [
        (request_id, status, text)
        for request_id, (status, text) in enumerate(cases)
        if status != "ok"
    ]
    assert to_sorted_tuples(rejected_requests(parsed_df)) == expected_rejected
