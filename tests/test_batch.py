"""Tests for the batch flow from exported requests to stored results, using mock responses."""

import json
from collections import Counter

from termjury import Model
from termjury.operators.batch import decode_responses, follow_up_requests
from termjury.operators.conditions import (
    as_conditions,
    deduplicate_conditions,
    get_set_listings,
)
from termjury.operators.evaluation import build_requests
from termjury.plans.batch import import_replies
from termjury.schemas import BATCH_REPLIES, CONCEPTS, FOLLOW_UP_REQUESTS
from termjury.sources.exports import read_requests, write_requests
from tests.clients import table_reply
from tests.support import collect_row_counts, create_df


def make_response_body(content: object) -> str:
    return json.dumps({"choices": [{"message": {"content": content}}]})


def test_decode_responses_requires_valid_json_with_string_content(spark):
    valid_body = make_response_body("caf\N{LATIN SMALL LETTER E WITH ACUTE}")
    malformed_bodies = [
        None,
        "",
        valid_body[:-1],
        f"{valid_body} x",
        f"{valid_body},{valid_body}",
        valid_body.replace('"', "'"),
    ]
    malformed_bodies += [
        make_response_body(None),
        make_response_body(4),
        make_response_body({"a": 1}),
        '{"choices": []}',
    ]
    rows = [
        (0, 0, 200, body)
        for body in (f" {valid_body}\n", make_response_body(""), *malformed_bodies)
    ]
    rows.append((0, 0, 503, valid_body))
    decoded_df = decode_responses(create_df(spark, rows, BATCH_REPLIES))
    assert collect_row_counts(decoded_df, "raw_llm_output", "call_error") == {
        ("caf\N{LATIN SMALL LETTER E WITH ACUTE}", None): 1,
        ("", None): 1,
        (None, "unreadable body"): len(malformed_bodies),
        (None, "status 503"): 1,
    }


def test_import_replies_loads_completed_sets_incrementally(spark, new_table, tmp_path):
    table = new_table()
    quarantine = new_table("quarantine")
    export_path = str(tmp_path / "export")
    follow_up_path = str(tmp_path / "follow up")
    # The first two listings produce identical prompts.
    listings = [(None, 1), ("gout", 1), (None, 2)]
    rows = [
        (7, "gout", synonyms, None, "resolved_source", set_id)
        for synonyms, set_id in listings
    ]
    conditions_df = deduplicate_conditions(
        as_conditions(spark, [{"concept_set_id": n, "name": "c"} for n in (1, 2)])
    )
    listings_df = get_set_listings(conditions_df, create_df(spark, rows, CONCEPTS))
    write_requests(build_requests(listings_df, [Model("a")], "R"), export_path)
    requests_df = read_requests(spark, export_path)
    first_id, same_prompt_id, late_id = (
        row.request_id for row in requests_df.orderBy("concept_set_id").collect()
    )
    assert first_id != same_prompt_id

    def run_import(*responses):
        replies_df = create_df(
            spark, [(n, *row) for n, row in enumerate(responses)] * 2, BATCH_REPLIES
        )
        inserted_df = import_replies(requests_df, replies_df, table, quarantine)
        write_requests(
            follow_up_requests(requests_df, replies_df, table.read()), follow_up_path
        )
        pending_df = read_requests(spark, follow_up_path, FOLLOW_UP_REQUESTS)
        return (
            collect_row_counts(
                inserted_df, "condition", "concept_set_id", "processing_error"
            ),
            collect_row_counts(pending_df, "request_id", "next_attempt", "reason"),
        )

    valid_body = make_response_body(table_reply())
    initial_responses = [
        (first_id, 200, valid_body),
        (same_prompt_id, 200, valid_body),
        (late_id, 200, "<html>"),
        (-1, 200, valid_body),
    ]
    assert run_import(*initial_responses) == (
        {("c", 1, ""): 2},
        {(late_id, 2, "unreadable body"): 1},
    )
    assert run_import(*initial_responses, (late_id, 200, valid_body)) == (
        {("c", 2, "unreadable body"): 1},
        {},
    )
    assert run_import(*initial_responses, (late_id, 200, valid_body)) == ({}, {})
    assert table.read().filter("parse_success").count() == 3
    assert collect_row_counts(quarantine.read(), "body", "reason") == Counter(
        [("<html>", "unreadable body"), (valid_body, "unknown request")]
    )
