"""Schemas and column groups for the library's inputs and outputs."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_LONG = LongType()
_INT = IntegerType()
_DOUBLE = DoubleType()
_TEXT = StringType()
_FLAG = BooleanType()
_TIME = TimestampType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Required columns of a concept table; extra columns are allowed.
CONCEPTS = _build_schema(
    concept_id=_LONG,
    concept_name=_TEXT,
    synonyms=_TEXT,
    ancestors=_TEXT,
    type=_TEXT,
    concept_set_id=_LONG,
)
CONDITIONS = _build_schema(
    ordinal=_LONG, concept_set_id=_LONG, name=_TEXT, clinical_prompt=_TEXT
)
MODEL_PANEL = _build_schema(
    llm_model=_TEXT, selector=_TEXT, in_default=_FLAG, temperature=_DOUBLE
)
RUBRICS = _build_schema(rubric_version=_LONG, system_prompt=_TEXT)
LEDGER = _build_schema(
    condition=_TEXT,
    concept_set_id=_LONG,
    concept_id=_LONG,
    concept_name=_TEXT,
    llm_model=_TEXT,
    relevance_score=_TEXT,
    reasoning=_TEXT,
    commentary=_TEXT,
    looked_up_ancestor=_TEXT,
    raw_llm_output=_TEXT,
    raw_llm_input=_TEXT,
    processing_error=_TEXT,
    parse_error=_TEXT,
    parse_success=_FLAG,
)
MODEL_CALLS = _build_schema(
    call_id=_LONG,
    concept_set_id=_LONG,
    concept_id=_LONG,
    llm_model=_TEXT,
    attempt=_INT,
    started_at=_TIME,
    elapsed_ms=_INT,
    raw_llm_output=_TEXT,
    call_error=_TEXT,
)
CALL_LOG = StructType([*MODEL_CALLS, LEDGER["parse_error"]])
CONCEPT_LINKS = _build_schema(concept_id=_LONG, parent_concept_id=_LONG)
EXPERT_DECISIONS = _build_schema(
    decision_id=_LONG,
    concept_set_id=_LONG,
    concept_id=_LONG,
    included=_FLAG,
    decided_at=_TIME,
)
BATCH_REQUESTS = _build_schema(
    request_id=_LONG,
    condition=_TEXT,
    concept_set_id=_LONG,
    concept_id=_LONG,
    concept_name=_TEXT,
    llm_model=_TEXT,
    temperature=_DOUBLE,
    prompt=_TEXT,
)
BATCH_REPLIES = _build_schema(
    reply_id=_LONG, request_id=_LONG, status_code=_INT, body=_TEXT
)

# Model requests, and their retries under the original request ID.
REQUESTS = _build_schema(
    concept_set_id=_LONG,
    concept_id=_LONG,
    llm_model=_TEXT,
    temperature=_DOUBLE,
    prompt=_TEXT,
)
FOLLOW_UP_REQUESTS = StructType(
    [
        BATCH_REQUESTS["request_id"],
        *REQUESTS,
        *_build_schema(next_attempt=_INT, reason=_TEXT),
    ]
)

# A pair is one concept within one set; a task is a pair evaluated by one model.
PAIR_KEYS = ("concept_set_id", "concept_id")
TASK_KEYS = (*PAIR_KEYS, "llm_model")

# Column headers expected in a model's reply.
REVIEW_FIELDS = ("relevance_score", "reasoning", "commentary", "looked_up_ancestor")

# Result columns of a model request, for both successes and failures.
OUTCOME_COLUMNS = (
    *REVIEW_FIELDS,
    "raw_llm_output",
    "processing_error",
    "parse_error",
    "parse_success",
)

# A ledger row consists of the tag columns followed by the evaluation columns.
TAG_COLUMNS = ("condition", "concept_set_id")
EVALUATION_COLUMNS = tuple(name for name in LEDGER.names if name not in TAG_COLUMNS)

# Listing types: members are already in a set; recommended concepts are candidates for it.
MEMBER_TYPES = ("resolved_standard", "resolved_source")
ALL_TYPES = ("recommended", "resolved_standard", "resolved_source")

# Call errors and malformed replies both count toward this limit.
MAX_ATTEMPTS = 5
