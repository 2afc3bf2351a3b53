"""Client for hosted models that expose a chat completions API."""

import json
import os
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field
from functools import partial
from http import HTTPStatus
from urllib.error import HTTPError
from urllib.parse import quote, urlsplit
from urllib.request import Request, urlopen

from termjury.sources.settings import Model

Transport = Callable[[Request, float], bytes]


class AccessDenied(Exception):
    """The service rejected the credentials. Aborts the run, since every other call would fail too."""


def send_over_http(request: Request, timeout: float) -> bytes:
    """Send a request and return the response body. Raise ``HTTPError`` on an error status."""
    with urlopen(request, timeout=timeout) as response:
        return response.read()


@dataclass(frozen=True)
class ChatService:
    """Endpoint and authentication settings for hosted models.

    Prefer ``key_variable``, the name of an environment variable on the executors, to ``api_key``
    so the key is never serialized. Omit both if the service needs no authentication. With an
    ``api_version``, models are addressed as deployments; without one, by name in the request body.
    ``deployments`` maps aliases to the service's model or deployment names.
    """

    endpoint: str
    api_key: str | None = field(default=None, repr=False)
    key_variable: str | None = None
    api_version: str | None = None
    deployments: Mapping[str, str] = field(default_factory=dict)
    timeout_seconds: float = 120.0
    transport: Transport = send_over_http

    def __post_init__(self) -> None:
        if urlsplit(self.endpoint).scheme not in ("http", "https"):
            raise ValueError("The endpoint must be an http or https address")
        if self.api_key and self.key_variable:
            raise ValueError("Give api_key or key_variable, not both")

    def clients(
        self, models: Iterable[Model]
    ) -> dict[str, Callable[[], "HostedClient"]]:
        """Return client factories keyed by model alias, for use with ``LivePanel``."""
        return {model.alias: partial(HostedClient, self, *model) for model in models}


class HostedClient:
    """Sends prompts to one hosted model. The API key is redacted from replies and errors."""

    def __init__(
        self, service: ChatService, alias: str, temperature: float = 0.0
    ) -> None:
        self._service = service
        self._deployment = service.deployments.get(alias, alias)
        self._temperature = temperature
        self._key = (
            service.api_key or os.environ.get(service.key_variable or "", "")
        ).strip()
        if service.key_variable and not self._key:
            raise RuntimeError(f"{service.key_variable} is not set on this executor")

    def invoke(self, prompt: str) -> str:
        """Send a prompt and return the model's reply."""
        try:
            body = self._service.transport(
                self._request(prompt), self._service.timeout_seconds
            )
            reply = json.loads(body)["choices"][0]["message"]["content"]
        except HTTPError as http_error:
            error_body = http_error.read().decode(errors="replace")
            message = self._redact(f"Status {http_error.code}: {error_body}")
            is_auth_error = http_error.code in (
                HTTPStatus.UNAUTHORIZED,
                HTTPStatus.FORBIDDEN,
            )
            raise (AccessDenied if is_auth_error else ConnectionError)(
                message
            ) from None
        except Exception as error:
            raise ConnectionError(
                self._redact(f"{type(error).__name__}: {error}")
            ) from None
        return self._redact(reply or "")

    def _request(self, prompt: str) -> Request:
        base = self._service.endpoint.rstrip("/")
        version = self._service.api_version
        if version:
            route = f"openai/deployments/{quote(self._deployment, safe='')}/chat/completions"
            url = f"{base}/{route}?api-version={quote(version)}"
            auth_header = ("api-key", self._key)
        else:
            url = f"{base}/chat/completions"
            auth_header = ("Authorization", f"Bearer {self._key}")
        body = {
            "model": self._deployment,
            "temperature": self._temperature,
            "messages": [{"role": "user", "content": prompt}],
        }
        request = Request(
            url, json.dumps(body).encode(), {"Content-Type": "application/json"}
        )
        if self._key:
            request.add_unredirected_header(*auth_header)
        return request

    def _redact(self, text: str) -> str:
        return text.replace(self._key, "[redacted]") if self._key else text
