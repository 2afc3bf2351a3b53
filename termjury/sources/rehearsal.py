"""Stub clients for a dry run of a live review, without calling a paid model service."""

from collections.abc import Callable, Iterable, Iterator
from functools import partial

from termjury.schemas import MAX_ATTEMPTS, REVIEW_FIELDS

OUTAGE_MESSAGE = "stub unavailable"
PROSE_REPLY = "No table today."

_FAIL, _PROSE, _GRADE = "fail", "prose", "grade"

# Response sequences, chosen by prompt and alias length: five with errors, six immediate successes.
_SCRIPTS = (
    [_FAIL, _GRADE],
    [_PROSE] * (MAX_ATTEMPTS - 1) + [_GRADE],
    [_FAIL] * MAX_ATTEMPTS,
    [_PROSE] * MAX_ATTEMPTS,
    [_PROSE] + [_FAIL] * (MAX_ATTEMPTS - 1),
    *[[_GRADE]] * 6,
)


class StubClient:
    """Deterministically simulates call errors, malformed replies and replies with dummy grades.

    Each client is used by one thread, which processes tasks sequentially. Exhausting a script or
    ``max_attempts`` therefore marks the end of a task, even if the next prompt is identical.
    """

    def __init__(self, alias: str, max_attempts: int = MAX_ATTEMPTS) -> None:
        self._alias = alias
        self._max_attempts = max_attempts
        self._steps: Iterator[str] = iter(())

    def invoke(self, prompt: str) -> str:
        """Return the next scripted reply for this prompt, or raise a simulated error."""
        seed = len(prompt) + len(self._alias)
        step = next(self._steps, None)
        if step is None:
            self._steps = iter(_SCRIPTS[seed % len(_SCRIPTS)][: self._max_attempts])
            step = next(self._steps)
        if step == _FAIL:
            raise ConnectionError(OUTAGE_MESSAGE)
        return PROSE_REPLY if step == _PROSE else _graded_reply(seed)


def stub_client_factories(
    aliases: Iterable[str], max_attempts: int = MAX_ATTEMPTS
) -> dict[str, Callable[[], StubClient]]:
    """Return stub client factories keyed by model alias, for use with ``LivePanel``."""
    return {alias: partial(StubClient, alias, max_attempts) for alias in aliases}


def _graded_reply(seed: int) -> str:
    score = 1 + seed % 5
    cells = [
        str(score),
        "stub",
        "borderline" if score in (2, 3) else "N/A",
        str(seed % 2),
    ]
    rows = [REVIEW_FIELDS, ["---"] * len(cells), cells]
    return "\n".join(f"|{'|'.join(row)}|" for row in rows)
