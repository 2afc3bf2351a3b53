"""Model client calls made inside Spark tasks. This is the only per-row Python in a review."""

import re
import time
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from copy import deepcopy
from dataclasses import dataclass
from itertools import repeat
from queue import Empty, SimpleQueue
from typing import Protocol

import pandas as pd

from termjury.functions.replies import (
    INLINE_WHITESPACE,
    COLUMN_MISMATCH,
    LINE_BREAKS,
    MIN_TABLE_LINES,
    MULTIPLE_DATA_ROWS,
    NO_DATA_ROW,
    TOO_FEW_LINES,
    VALID,
    separator_pattern,
    table_pattern,
)
from termjury.sources.hosted import AccessDenied

CALL_RESULT_COLUMNS = ("raw_llm_output", "processing_error", "parse_error")
CALL_RESULT_SCHEMA = (
    "raw_llm_output string, processing_error string, parse_error string, calls array<struct<"
    "attempt: int, started_micros: long, elapsed_ms: int, "
    "raw_llm_output: string, call_error: string, parse_error: string>>"
)

_TABLE_PATTERN = re.compile(table_pattern(INLINE_WHITESPACE, LINE_BREAKS))
_SEPARATOR_PATTERN = re.compile(separator_pattern(INLINE_WHITESPACE))


class ChatClient(Protocol):
    """A client that takes a prompt and returns text or an object with a ``content`` attribute."""

    def invoke(self, prompt: str) -> object: ...


# Maps each model alias to a client or a client factory.
Clients = Mapping[str, ChatClient | Callable[[], ChatClient]]


def reply_status(reply: str) -> str:
    """Return the same status as ``parse_reply``, computed in Python to decide whether to retry."""
    table_match = _TABLE_PATTERN.search(reply)
    lines = table_match[0].strip(INLINE_WHITESPACE).splitlines() if table_match else []
    delimiter_counts = [
        line.strip("|").count("|")
        for index, line in enumerate(lines)
        if index == 0 or not _SEPARATOR_PATTERN.match(line)
    ]
    match delimiter_counts:
        case _ if len(lines) < MIN_TABLE_LINES:
            return TOO_FEW_LINES
        case [_]:
            return NO_DATA_ROW
        case [header_delimiters, row_delimiters]:
            return VALID if header_delimiters == row_delimiters else COLUMN_MISMATCH
        case _:
            return MULTIPLE_DATA_ROWS


@dataclass(frozen=True)
class PromptExecutor:
    """Executes a partition's prompts on a fixed-size thread pool.

    Each thread has its own clients, so they need not be thread-safe. Client creation errors and
    denied access fail the job, because storing them as outcomes would mark their sets as reviewed.
    """

    clients: Clients
    threads: int
    max_attempts: int
    backoff_seconds: float
    keep_calls: bool

    def answer_batches(
        self, batches: Iterator[tuple[pd.Series, pd.Series]]
    ) -> Iterator[pd.DataFrame]:
        """Yield ``CALL_RESULT_SCHEMA`` rows for each batch of aliases and prompts, in order."""
        clients_per_thread = [{} for _ in range(self.threads)]
        with ThreadPoolExecutor(self.threads) as pool:
            for aliases, prompts in batches:
                task_queue = SimpleQueue()
                for task in enumerate(zip(aliases, prompts)):
                    task_queue.put(task)
                results = {}
                for thread_results in pool.map(
                    self._drain, repeat(task_queue), clients_per_thread
                ):
                    results.update(thread_results)
                rows = [results[index] for index in range(len(prompts))]
                yield pd.DataFrame(rows, columns=[*CALL_RESULT_COLUMNS, "calls"])

    def _drain(
        self, task_queue: SimpleQueue, cache: dict[str, ChatClient]
    ) -> dict[int, tuple]:
        results = {}
        with suppress(Empty):
            while True:
                index, (alias, prompt) = task_queue.get_nowait()
                if alias not in self.clients:
                    results[index] = ("", f"no client for {alias}", "", None)
                    continue
                if alias not in cache:
                    cache[alias] = _create_client(self.clients[alias])
                results[index] = self._exchange(cache[alias], prompt)
        return results

    def _exchange(self, client: ChatClient, prompt: str) -> tuple:
        reply = call_error = parse_error = ""
        calls = []
        for attempt in range(1, self.max_attempts + 1):
            call = {"attempt": attempt, **_timed_call(client, prompt)}
            calls.append(call)
            if call["call_error"] is None:
                reply = call["raw_llm_output"]
                if not call["parse_error"]:
                    break
                parse_error = call["parse_error"]
            else:
                call_error = call["call_error"]
                if self.backoff_seconds and attempt < self.max_attempts:
                    time.sleep(self.backoff_seconds * 2 ** (attempt - 1))
        return reply, call_error, parse_error, calls if self.keep_calls else None


def _timed_call(client: ChatClient, prompt: str) -> dict:
    """Make one timed call. The timing includes reading the response, which may load lazily."""
    reply = call_error = parse_error = None
    start_epoch_ns = time.time_ns()
    start_monotonic_ns = time.monotonic_ns()
    try:
        response = client.invoke(prompt)
        reply = _to_arrow_safe_string(getattr(response, "content", response))
    except AccessDenied:
        raise
    except Exception as error:
        call_error = _to_arrow_safe_string(error)
    elapsed_ns = time.monotonic_ns() - start_monotonic_ns
    if reply is not None:
        status = reply_status(reply)
        parse_error = "" if status == VALID else status
    return {
        "started_micros": start_epoch_ns // 1_000,
        "elapsed_ms": elapsed_ns // 1_000_000,
        "raw_llm_output": reply,
        "call_error": call_error,
        "parse_error": parse_error,
    }


def _create_client(
    client_or_factory: ChatClient | Callable[[], ChatClient],
) -> ChatClient:
    is_client = hasattr(client_or_factory, "invoke") and not isinstance(
        client_or_factory, type
    )
    return deepcopy(client_or_factory) if is_client else client_or_factory()


def _to_arrow_safe_string(value: object) -> str:
    """Convert to valid UTF-8 for Arrow, so a reply truncated mid-character cannot fail the job."""
    return "" if value is None else str(value).encode(errors="replace").decode()
