"""Fake model clients for tests. All replies and errors are synthetic."""

import json
import time
from dataclasses import dataclass
from functools import partial
from pathlib import Path

from termjury import LivePanel
from tests.awkward import HEADER, SEPARATOR


def table_reply(score: object = 5, reasoning: str = "same") -> str:
    """Build a well-formed Markdown table reply."""
    return f"{HEADER}\n{SEPARATOR}\n| {score} | {reasoning} | N/A | 0 |"


def always_valid(prompt: str, attempt: int) -> str:
    """Return a valid reply for any prompt and attempt."""
    return table_reply()


class LoggedClient:
    """Fake client that replies with ``script(prompt, attempt)`` and logs each call to a file."""

    def __init__(self, alias, script, path, pause):
        self.alias = alias
        self.script = script
        self.path = path
        self.pause = pause
        self.seen = []

    def invoke(self, prompt: str) -> object:
        start = time.time()
        time.sleep(self.pause)
        call = {
            "model": self.alias,
            "prompt": prompt,
            "start": start,
            "end": time.time(),
        }
        with open(self.path, "a") as log_file:
            log_file.write(json.dumps(call) + "\n")
        self.seen.append(prompt)
        return self.script(prompt, self.seen.count(prompt))


@dataclass(frozen=True)
class CallLog:
    """Builds live panels of fake clients and records the calls made on the executors."""

    path: Path

    def panel(
        self, models=("a",), script=always_valid, pause=0.0, **limits
    ) -> LivePanel:
        clients = {
            name: partial(LoggedClient, name, script, self.path, pause)
            for name in models
        }
        return LivePanel(clients, **limits)

    def take(self) -> list[dict]:
        """Return the logged calls and clear the log."""
        lines = self.path.read_text().splitlines() if self.path.exists() else []
        self.path.write_text("")
        return [json.loads(line) for line in lines]
