"""Tests for the hosted-model client, using a fake endpoint, API key and responses."""

import io
import json
from pathlib import Path
from unittest.mock import patch
from urllib.error import HTTPError

import pytest

from termjury import ChatService, Model
from termjury.jobs.review import review_with_hosted_models
from termjury.jobs.upkeep import refresh_stale_sets, retry_failed_evaluations
from termjury.sources import hosted
from termjury.sources.dataset import Dataset
from termjury.sources.scratch import unique_name
from tests.clients import table_reply
from tests.support import collect_row_counts

ENDPOINT = "https://models.invalid/"
API_KEY = "made-up-key"


def make_completion_body(content: str | None) -> bytes:
    return json.dumps({"choices": [{"message": {"content": content}}]}).encode()


def capture_request(**service_kwargs):
    sent_requests = []

    def recording_transport(request, timeout):
        sent_requests.append(request)
        return make_completion_body("hello")

    service = ChatService(
        ENDPOINT,
        transport=recording_transport,
        deployments={"a": "big/one"},
        **service_kwargs,
    )
    assert service.clients([Model("a", 0.3)])["a"]().invoke("prompt") == "hello"
    return sent_requests[0]


def test_request_includes_model_and_temperature():
    request = capture_request(api_key=API_KEY)
    assert request.full_url == "https://models.invalid/chat/completions"
    assert request.unredirected_hdrs == {"Authorization": f"Bearer {API_KEY}"}
    assert json.loads(request.data) == {
        "model": "big/one",
        "temperature": 0.3,
        "messages": [{"role": "user", "content": "prompt"}],
    }


def test_request_uses_deployment_url_when_api_version_is_set(monkeypatch):
    monkeypatch.setenv("MADE_UP_KEY", API_KEY)
    request = capture_request(key_variable="MADE_UP_KEY", api_version="v9")
    assert (
        request.selector
        == "/openai/deployments/big%2Fone/chat/completions?api-version=v9"
    )
    assert request.unredirected_hdrs == {"Api-key": API_KEY}


def test_api_key_is_optional():
    assert capture_request().unredirected_hdrs == {}


def test_http_error_includes_reason_and_redacts_api_key():
    http_error = HTTPError(
        ENDPOINT, 429, "", {}, io.BytesIO(f"slow down, {API_KEY}".encode())
    )
    service = ChatService(ENDPOINT, API_KEY)
    with patch.object(hosted, "urlopen", side_effect=http_error), pytest.raises(
        OSError
    ) as exc_info:
        service.clients([Model("a")])["a"]().invoke("prompt")
    assert "Status 429: slow down" in str(exc_info.value)
    assert API_KEY not in f"{exc_info.value} {service}"


def test_invalid_service_config_raises():
    with pytest.raises(ValueError, match="http"):
        ChatService("file:///etc", API_KEY)
    with pytest.raises(ValueError, match="api_key or key_variable"):
        ChatService(ENDPOINT, API_KEY, "MADE_UP_KEY")
    with pytest.raises(RuntimeError, match="UNSET_MADE_UP_KEY"):
        capture_request(key_variable="UNSET_MADE_UP_KEY")


def test_hosted_review_stores_replies_with_api_key_redacted(spark, awkward_study):
    def echo_transport(request, timeout):
        temperature = json.loads(request.data)["temperature"]
        return make_completion_body(
            table_reply(temperature, request.get_header("Authorization"))
        )

    results_df = review_with_hosted_models(
        spark,
        awkward_study,
        endpoint=ENDPOINT,
        api_key=API_KEY,
        selector="pick -3",
        transport=echo_transport,
    )
    stored_df = spark.read.parquet(str(Path(awkward_study, "review_ledger.parquet")))
    inserted_rows = collect_row_counts(
        results_df.exceptAll(stored_df), "llm_model", "relevance_score", "reasoning"
    )
    assert set(inserted_rows) == {("dune/instruct 2", "0.5", "Bearer [redacted]")}
    assert API_KEY not in str(results_df.collect())


@pytest.mark.parametrize("status", [401, 403])
def test_auth_failure_aborts_run_without_marking_sets_processed(
    spark, awkward_study, status
):
    def auth_error_transport(request, timeout):
        raise HTTPError(
            ENDPOINT, status, "", {}, io.BytesIO(f"who is {API_KEY}?".encode())
        )

    table_name = unique_name("results")
    with pytest.raises(Exception, match=f"AccessDenied: Status {status}") as exc_info:
        review_with_hosted_models(
            spark,
            awkward_study,
            endpoint=ENDPOINT,
            api_key=API_KEY,
            table=table_name,
            transport=auth_error_transport,
        )
    assert API_KEY not in str(exc_info.value)
    assert collect_row_counts(spark.table(table_name)) == collect_row_counts(
        Dataset(spark, awkward_study).ledger
    )


def test_failed_evaluations_are_retried_via_hosted_service(spark, awkward_study):
    def success_transport(request, timeout):
        return make_completion_body(table_reply(5, json.loads(request.data)["model"]))

    results_df = retry_failed_evaluations(
        spark,
        awkward_study,
        endpoint=ENDPOINT,
        deployments={"alder_chat": "big"},
        transport=success_transport,
    )
    model_rows = collect_row_counts(
        results_df.filter("llm_model = 'alder_chat'"), "parse_success", "reasoning"
    )
    assert set(model_rows) == {(True, "same"), (True, "far"), (True, "big")}


def test_refreshing_named_table_requires_explicit_answer_source(spark, awkward_study):
    table_name = unique_name("results")
    with pytest.raises(ValueError, match="answers, clients and endpoint"):
        refresh_stale_sets(spark, awkward_study, table=table_name)
    assert not spark.catalog.tableExists(table_name)
    assert not refresh_stale_sets(
        spark, awkward_study, table=table_name, answers="recorded"
    ).isEmpty()
