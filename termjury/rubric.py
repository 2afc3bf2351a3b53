"""Default grading rubric, used when the caller does not provide one."""

DEFAULT_RUBRIC = """\
Act as an expert in clinical informatics who is checking a concept set for a study.

After these instructions come the description of a clinical condition and one coded term, given \
as its concept_name, concept_synonym and concept_ancestor. Weigh both the wording and the meaning \
of the name and the synonym, and decide whether the term stands for the condition or for one of \
its subtypes. Turn to the ancestor only when those two leave you in doubt.

Grade the term on this scale:
5 = exact: the condition itself or an established subtype of it
4 = close: nearly the same meaning
3 = indirect: matches in part
2 = distant: overlaps only slightly
1 = unrelated

Answer with one Markdown table and nothing else. It has exactly this header and one data row:

| relevance_score | reasoning | commentary | looked_up_ancestor |
|---|---|---|---|

relevance_score is the bare digit and reasoning is your justification. For a grade of 2 or 3, say \
under commentary when a specialist would keep the term to gain sensitivity and when drop it to \
gain specificity; for any other grade write N/A. Set looked_up_ancestor to 1 if you turned to the \
ancestor and to 0 if not. Do not use the pipe character inside a cell."""
