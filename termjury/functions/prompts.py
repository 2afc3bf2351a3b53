"""Build and parse model prompts: a rubric, a condition description, then one concept."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    length,
    lit,
    regexp_extract_all,
    substr,
    transform,
    when,
)

from termjury.functions.common import null_to_empty

# Prompt format. Stored prompts are matched against it, so it must not change.
SECTION_SEPARATOR = "\n\n"
NAME_LABEL = 'concept_name: "'
SYNONYM_LABEL = '"; concept_synonym: "'
ANCESTOR_LABEL = '"; concept_ancestor: "'
CLOSING_QUOTE = '"'


def build_concept_text() -> Column:
    """Build a concept's one-line description; null synonyms or ancestors default to the name."""
    name = null_to_empty("concept_name")
    return concat(
        lit(NAME_LABEL),
        name,
        lit(SYNONYM_LABEL),
        coalesce(col("synonyms").cast("string"), name),
        lit(ANCESTOR_LABEL),
        coalesce(col("ancestors").cast("string"), name),
        lit(CLOSING_QUOTE),
    )


def build_full_prompt(rubric: str) -> Column:
    """Concatenate the rubric, ``clinical_prompt`` and ``text``; empty sections keep separators."""
    return concat(
        lit(rubric + SECTION_SEPARATOR),
        null_to_empty("clinical_prompt"),
        lit(SECTION_SEPARATOR),
        null_to_empty("text"),
    )


def strip_leading_section(prompt: Column, section: Column) -> Column:
    """Remove the leading ``section`` and its separator, or return null if that prefix is absent."""
    prefix = concat(section, lit(SECTION_SEPARATOR))
    return when(prompt.startswith(prefix), substr(prompt, length(prefix) + 1))


def extract_concept_suffixes(prompt: Column) -> Column:
    """Return every suffix of the prompt that could be a concept description.

    There is usually one. Listing them turns an ends-with match into an equi-join, which avoids
    comparing every prompt for a concept with each of its descriptions.
    """
    suffixes = regexp_extract_all(prompt, lit(f"(?s){NAME_LABEL}(?=(.*))"), 1)
    return transform(suffixes, lambda suffix: concat(lit(NAME_LABEL), suffix))
