"""Generate a small study dense in edge cases: nulls, ties, duplicates and unusual text.

All names, replies and error messages are synthetic, and many are deliberately malformed.
Values are drawn from small pools so that otherwise rare combinations occur often.
"""

import json
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StructField, StructType

from termjury import schemas

SET_IDS = [-3, 0, 1, 2, 3, 4, 5, 6, 2**40]
STORED_SET_IDS = [-3, 1, 2, 3, 77]
CONCEPT_IDS = [-1, 0, 1, 2, 3, 4, 5, 6, 7, 2**53 + 1]
MODELS = ["alder_chat", "basalt-full", "cinder-think", "dune/instruct 2", "ALDER_CHAT"]
TYPES = [
    *schemas.MEMBER_TYPES * 3,
    "recommended",
    "recommended",
    "Resolved_Source",
    "",
    None,
]
RUBRICS = {
    1: "Grade.",
    2: "Grade.\n\nBriefly.",
    7: "Grade \N{EN DASH} 100% \\ 'now'.\n",
}
TEXTS = [
    None,
    "",
    " ",
    "Asthma",
    "asthma ",
    'a "b", c\\',
    "pipe|tab\tline\r\nend",
    "caf\N{LATIN SMALL LETTER E WITH ACUTE}",
    "cafe\N{COMBINING ACUTE ACCENT}",
    "\N{FULLWIDTH LATIN CAPITAL LETTER A}",
    "\N{MICROBE}",
    'x concept_name: "y',
]
SCORES = [
    *"1122334455" * 2,
    "04",
    "4.0",
    "+4",
    " 4",
    "\N{FULLWIDTH DIGIT FOUR}",
    "7",
    "",
]

HEADER = "| relevance_score | reasoning | commentary | looked_up_ancestor |"
SEPARATOR = "|---|---|---|---|"
HEADERS = [
    *[HEADER] * 6,
    f"\N{NO-BREAK SPACE} {HEADER}",
    f"{HEADER} ",
    "|reasoning|relevance_score|\x1freasoning\t|x|",
    "| | Relevance_Score | | commentary",
    "|",
]
SEPARATORS = [*[SEPARATOR] * 6, " | - |\t", "|:-:|--:|", "|---|---", "|||", "||", "|"]
ROWS = [
    *["| 5 | same | N/A | 0 |", "|2|far|may help|1|"] * 3,
    "| 3 |\N{EM SPACE}part\N{IDEOGRAPHIC SPACE}| | 1",
    "|| **4** | \N{ZERO WIDTH SPACE}x | y | z ||  ",
    "  | 1 | a \\| b | c | d \\|",
    "| 4 | a \\| b | c | 0 |",
    "|4|close|||",
]
LINE_ENDINGS = [
    *["\n"] * 8,
    "\r\n",
    "\r",
    "\n\r",
    "\f",
    "\x1c",
    "\x85",
    "\N{LINE SEPARATOR}",
]
PROSE = ["", " ", "Sure.", "```", "a | b", "| stray"]


def edge_case_reply(rng: random.Random) -> str | None:
    """Generate a random reply that is valid about half of the time."""
    if rng.random() < 0.08:
        return rng.choice([None, "", "No table."])
    lines = [rng.choice(pool) for pool in (HEADERS, SEPARATORS, ROWS)]
    while rng.random() < 0.4:
        lines.insert(
            rng.choice([0, 2, 9, 9]), rng.choice(PROSE * 3 + SEPARATORS + ROWS[:2])
        )
    if rng.random() < 0.08:
        lines[2] = SEPARATOR
    return "".join(line + rng.choice(LINE_ENDINGS) for line in lines).removesuffix("\n")


def write_edge_case_study(output_dir: Path, seed: int = 1, scale: float = 1.0) -> str:
    """Write the study's tables to ``output_dir``. At scale 0, only the config tables have rows."""
    rng = random.Random(seed)
    choice = rng.choice

    def scaled_range(count: int) -> range:
        return range(int(count * scale))

    concepts = [
        (
            choice([*CONCEPT_IDS, None]),
            choice(TEXTS),
            choice(TEXTS[:4]),
            choice(TEXTS[:2] + TEXTS[-1:]),
            choice(TYPES),
            choice([*SET_IDS, None]),
            choice([None, 0, 3, 2**40]),
        )
        for _ in scaled_range(170)
    ]
    concepts += [
        (*row[:4], choice(TYPES), choice([row[5], *SET_IDS]), 5)
        for row in concepts[::2]
    ]
    conditions = [
        (
            i * 3 - 5,
            choice([*SET_IDS[1:], 99, None]),
            choice(TEXTS),
            choice([None, "", "Asthma\n\ncafe "]),
        )
        for i in scaled_range(24)
    ]
    ledger = [
        _make_ledger_row(rng, choice(concepts), conditions) for _ in scaled_range(700)
    ]
    ledger += ledger[::9]
    links = [
        (choice(CONCEPT_IDS + [50, 51]), choice(CONCEPT_IDS + [50, 51]))
        for _ in scaled_range(12)
    ]
    links += [
        (100 + step, 99 + step if step else 1) for step in scaled_range(19)
    ] + links[:2]
    base_time = datetime(2025, 3, 4, tzinfo=UTC)
    decisions = [
        (
            decision_id,
            choice(SET_IDS),
            choice(CONCEPT_IDS),
            choice([True, False, None]),
            base_time + timedelta(day),
        )
        for decision_id, day in enumerate(
            rng.choices(range(3), k=len(scaled_range(120)))
        )
    ]
    panel = [(alias, f"pick {-i}", i < 3, 0.5) for i, alias in enumerate(MODELS[:4])]

    concepts_schema = StructType(
        [*schemas.CONCEPTS, StructField("record_count", LongType())]
    )
    tables = {
        "concepts": (concepts, concepts_schema),
        "conditions": (conditions, schemas.CONDITIONS),
        "model_panel": (panel, schemas.MODEL_PANEL),
        "rubrics": (list(RUBRICS.items()), schemas.RUBRICS),
        "review_ledger": (ledger, schemas.LEDGER),
        "model_calls": (
            _make_calls(rng, scaled_range(1500), base_time),
            schemas.MODEL_CALLS,
        ),
        "concept_links": (links, schemas.CONCEPT_LINKS),
        "expert_decisions": (decisions, schemas.EXPERT_DECISIONS),
        **_make_batch_tables(random.Random(seed), scaled_range(150)),
    }
    for name, (rows, schema) in tables.items():
        records = [dict(zip(schema.names, row)) for row in rng.sample(rows, len(rows))]
        table = pa.Table.from_pylist(records, to_arrow_schema(schema))
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def _make_ledger_row(
    rng: random.Random, listing: tuple, conditions: list[tuple]
) -> tuple:
    choice = rng.choice
    concept_id, name, synonyms, ancestors, _, set_id, _ = listing
    set_id = set_id if set_id in STORED_SET_IDS else choice(STORED_SET_IDS)
    rubric = RUBRICS[7]
    description = next((row[3] or "" for row in conditions if row[1] == set_id), "")
    if set_id != 1 and rng.random() < 0.2:
        rubric = choice(list(RUBRICS.values()))
        description = choice([description, "Briefly."])
    parts = [
        (name or "") if part is None else part for part in (name, synonyms, ancestors)
    ]
    text = 'concept_name: "{}"; concept_synonym: "{}"; concept_ancestor: "{}"'.format(
        *parts
    )
    score = (
        choice(SCORES)
        if rng.random() < 0.15
        else str(1 + (set_id + (concept_id or 0)) % 5)
    )
    return (
        choice(TEXTS[:4]),
        set_id,
        concept_id,
        choice([name, name, choice(TEXTS)]),
        choice(MODELS),
        score,
        choice(["same", "far"]),
        choice(["", "N/A", "n/a", *TEXTS[5:]]),
        choice(["0", "1", "1", "yes", ""]),
        edge_case_reply(rng),
        (
            f"{rubric}\n\n{description}\n\n{text}"
            if set_id == 1 or rng.random() < 0.97
            else ""
        ),
        choice(["", "timeout"]),
        choice(["", "no_data_row"]),
        rng.random() < 0.75,
    )


def _make_batch_tables(rng: random.Random, request_ids: range) -> dict[str, tuple]:
    choice = rng.choice
    requests = [
        (
            n,
            choice(TEXTS),
            n // 3,
            choice([1, None]),
            choice(TEXTS),
            choice(MODELS[:4]),
            0.5,
            choice(TEXTS[1:]),
        )
        for n in request_ids
    ]
    replies = []
    for request_id in [*request_ids, *(-n - 1 for n in request_ids[:5])]:
        for _ in range(choice([0, 1, 2, 4, 5, 5, 5, 7, 7])):
            content = choice([edge_case_reply(rng)] * 8 + [5, ["x"]])
            completion = {"choices": [{"message": {"content": content}}]}
            valid_json = json.dumps(completion, indent=choice([None, 1]))
            body = choice(
                [valid_json] * 12
                + [
                    None,
                    "",
                    "<html>",
                    valid_json[:-1],
                    valid_json + "x",
                    '{"choices": []}',
                ]
            )
            replies.append(
                (rng.getrandbits(60), request_id, choice([200] * 6 + [429]), body)
            )
    return {
        "batch_requests": (requests, schemas.BATCH_REQUESTS),
        "batch_replies": (replies + replies[::7], schemas.BATCH_REPLIES),
    }


def _make_calls(
    rng: random.Random, call_ids: range, base_time: datetime
) -> list[tuple]:
    choice = rng.choice
    calls = []
    for call_id in call_ids:
        time_step = rng.randrange(-20, 20)
        failed = rng.random() < (0.98 if -3 <= time_step <= 3 else 0.2)
        calls.append(
            (
                call_id,
                choice(SET_IDS),
                choice(CONCEPT_IDS),
                choice(MODELS),
                choice([1, 1, 1, 2, 2, 3, 4, 5, 6, 0]),
                base_time + time_step * timedelta(minutes=5),
                choice(
                    [None, 0, -5, 1, 300_000, 300_001, 2**31 - 1, rng.randrange(10**6)]
                ),
                edge_case_reply(rng),
                (
                    choice(["", f"Status 429: wait {time_step} s", "a1\nb22"])
                    if failed
                    else None
                ),
            )
        )
    return calls + calls[::15]
