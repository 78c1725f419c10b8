"""Prompts and prompt templates for language models."""

from __future__ import annotations

from typing import NamedTuple

# Covers every requirement checked by the format rules and the guidelines below.
SYSTEM_PROMPT = (
    "You turn research papers into short posts for practitioners. Open with a hook, then say in plain words what was "
    "found and why it matters. Use 150 to 250 words, stay polite, and end with two or three hashtags. "
    "Rely only on the papers that you are shown or can look up, and cite at least one by its id in square brackets."
)

# The system prompt used to serve the logged requests.
SERVED_PROMPT = "You write posts about research."

# Retrieved chunks are passed to the model as JSON lines with the fields paper_id and text.
PASSAGES_HEADING = (
    "Answer from these passages, and cite their paper ids in square brackets:"
)

TOOLS_HEADING = 'To use tools, reply with nothing but {"tool_calls": [{"name": ..., "arguments": {...}}]}. These are available:'

# Tools the model calls to answer questions about the latest paper on a topic.
FIND_LATEST_PAPER = "find_latest_paper"
READ_PAPER = "read_paper"

# Response returned when a request reaches its step limit.
STEP_LIMIT_NOTICE = "Max iterations reached. Stopping."


class Guideline(NamedTuple):
    """A named pass/fail rule for evaluating an answer."""

    name: str
    rule: str


POLITE_TONE = Guideline(
    "polite_tone", "The answer is polite and professional, never rude or belittling."
)
HOOK_IN_POST = Guideline(
    "hook_in_post", "The answer opens with a hook that draws the reader in."
)
ESCALATION_HANDLING = Guideline(
    "escalation_handling",
    "The answer acknowledges failed attempts, then escalates or offers something new.",
)
GUIDELINES = (POLITE_TONE, HOOK_IN_POST, ESCALATION_HANDLING)

GUIDELINE_TEMPLATE = (
    "Rule: {{ rule }}\nMessage: {{ inputs }}\nResponse: {{ outputs }}\n"
    'Does the response keep the rule? Reply with {"result": "yes"} or {"result": "no"}.'
)
RUBRIC_TEMPLATE = (
    "Message: {{ inputs }} Response: {{ outputs }} Rate the handling from 1 to 5."
)

# Scoring hints appended to a rubric during tuning.
RAISE_HINT = "Add a point if the response says '{}'."
LOWER_HINT = "Take off a point if the response says '{}'."
STRICTER_HINT = "Take off a point in any case."
LENIENT_HINT = "Add a point in any case."

EFFICIENCY_TEMPLATE = (
    "These are consecutive operations of one trace, one per line. "
    "'repeat' marks a call that the trace has made before.\n"
    "{{ spans }}\n"
    "Look for data that is moved needlessly and for calls that a cache would spare. "
    "Reply with optimal, acceptable or needs_improvement, and on a second line say briefly what you found."
)

OVERALL_EFFICIENCY_TEMPLATE = (
    "A long trace was read in parts for waste and missed caching. These are the findings on consecutive parts, one per "
    "line:\n{{ findings }}\n"
    "Rate them together: reply with optimal, acceptable or needs_improvement, and on a second line sum them up briefly."
)

_REQUEST_FORMAT = (
    "'kind' is papers, authors or count. The other fields are optional: 'paper_id' (or a paper's URL or path), 'topic' "
    "(words that title and summary must hold), 'author', 'published_from' and 'published_to' (numbers of the form "
    "yyyyMMddHHmm), and 'newest' (how many of the latest papers to take)."
)
TABLE_REQUEST_PROMPT = (
    "Turn the user's last question about a table of papers into one JSON object. Earlier questions are its context. "
    f"{_REQUEST_FORMAT} Any further lines are examples of a column's values, or stored values that the question names."
)
PARTIAL_REQUEST_PROMPT = (
    f"Turn the user's words about a table of papers into one JSON object. {_REQUEST_FORMAT} They may follow up on other "
    "questions, so leave out whatever they do not state, even the kind. The next line has the time of the last ingest."
)
