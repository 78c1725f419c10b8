"""Deterministic offline models for testing a job's data flow without an external service.

They use simple heuristics, so their ratings are not a reliable measure of answer quality.
"""

from __future__ import annotations

import json
import re
import zlib
from dataclasses import dataclass, field

from paperloom.models import prompts
from paperloom.models.chat import ChatModel, FunctionModel, Message, RateLimitError
from paperloom.models.question_reader import parse_request_fields

_COURTEOUS_WORDS = {
    "please",
    "thanks",
    "thank",
    "sorry",
    "glad",
    "appreciate",
    "understand",
}
_RUDE_WORDS = {"nonsense", "obviously", "pointless", "whatever", "stupid"}
_ESCALATING_WORDS = {"escalate", "specialist", "alternative", "instead"}
_MAX_KEYWORDS = 12
_LARGE_PAYLOAD = 1000
_RATINGS = ("optimal", "acceptable", "needs_improvement")
_FINDINGS = ("A cache would spare repeated calls.", "Large payloads are passed around.")
_DEFAULT_ROW_LIMIT = 10
_LATEST_N_PATTERN = re.compile(r"(?i)\b(?:last|latest|newest) ([0-9]{1,4})\b")


def _tokenize(text: str) -> list[str]:
    return re.findall(r"[^\W\d_]+", text.lower())


def _extract_response(prompt: str, end_marker: str) -> str:
    return prompt.partition("Response: ")[2].rpartition(end_marker)[0]


def _generate_post(messages: list[Message]) -> str:
    instructions = messages[0]["content"]
    last_message = messages[-1]
    if instructions.startswith(prompts.TABLE_REQUEST_PROMPT):
        return _parse_table_question(messages)
    if instructions.startswith(prompts.PARTIAL_REQUEST_PROMPT):
        return json.dumps(
            parse_request_fields(
                last_message["content"],
                **_parse_json_lines([instructions], "last_run")[0],
            )
        )
    question = next(
        (turn["content"] for turn in messages if turn["role"] == "user"), ""
    )
    sources = [turn["content"] for turn in messages if turn["role"] == "tool"]
    if calls := _plan_tool_calls(
        question, _parse_json_lines([instructions], "name"), sources
    ):
        return json.dumps(
            {
                "tool_calls": [
                    {"name": name, "arguments": args} for name, args in calls.items()
                ]
            }
        )
    if last_message["content"].startswith(prompts.PASSAGES_HEADING):
        sources.append(last_message["content"])
    papers = _parse_json_lines(sources, "paper_id")
    findings = [
        f"[{p['paper_id']}] is about {_extract_keywords(p.get('text', p.get('title', '')))}."
        for p in papers
    ]
    return " ".join(
        [
            f"Curious about {_extract_keywords(question)}?",
            *findings,
            "Thanks for reading. #research #papers",
        ]
    )


def _parse_json_lines(texts: list[str], first_key: str) -> list[dict]:
    return [
        json.loads(line)
        for text in texts
        for line in text.split("\n")
        if line.startswith(f'{{"{first_key}"')
    ]


def _plan_tool_calls(
    question: str, specs: list[dict], results: list[str]
) -> dict[str, dict]:
    """Find and then read the latest paper on a topic if asked; otherwise call each tool whose arguments can be filled."""
    required_params = {spec["name"]: spec["parameters"]["required"] for spec in specs}
    topic_match = re.search(
        r"(?i)\b(?:last|latest|newest) paper (?:on|about) ([^?.]+)", question
    )
    if topic_match and prompts.FIND_LATEST_PAPER in required_params:
        if not results:
            return {prompts.FIND_LATEST_PAPER: {"topic": topic_match[1]}}
        papers = _parse_json_lines(results, "paper_id") if len(results) == 1 else []
        return {prompts.READ_PAPER: {"paper_id": paper["paper_id"]} for paper in papers}
    limit_match = _LATEST_N_PATTERN.search(question)
    known_args = {
        "query": question,
        "question": question,
        "rows": int(limit_match[1]) if limit_match else _DEFAULT_ROW_LIMIT,
    }
    usable_tools = {
        tool: names
        for tool, names in required_params.items()
        if set(names) <= known_args.keys() and not results
    }
    return {
        tool: {name: known_args[name] for name in names}
        for tool, names in usable_tools.items()
    }


def _extract_keywords(text: str) -> str:
    """Return the longest words in the text. They contain no digits, so they cannot be mistaken for a citation."""
    return (
        ", ".join(
            sorted(set(_tokenize(text)), key=lambda word: (-len(word), word))[
                :_MAX_KEYWORDS
            ]
        )
        or "this"
    )


def _judge(messages: list[Message]) -> str:
    prompt = messages[-1]["content"]
    if prompt.startswith(prompts.GUIDELINE_TEMPLATE.partition("{{")[0]):
        return _judge_guideline(prompt)
    if prompt.startswith(prompts.EFFICIENCY_TEMPLATE.partition("{{")[0]):
        return _judge_efficiency(prompt)
    if prompt.startswith(prompts.OVERALL_EFFICIENCY_TEMPLATE.partition("{{")[0]):
        return _format_rating([finding for finding in _FINDINGS if finding in prompt])
    return _judge_rubric(prompt)


def _judge_guideline(prompt: str) -> str:
    rule = prompt.partition("\n")[0]
    response = _extract_response(prompt, "\nDoes the response")
    if "hook" in rule:
        passed = bool(re.search("[?!]", response.partition("\n")[0]))
    elif "escalates" in rule:
        passed = not _ESCALATING_WORDS.isdisjoint(_tokenize(response))
    else:
        passed = _RUDE_WORDS.isdisjoint(_tokenize(response))
    return json.dumps({"result": "yes" if passed else "no"})


def _judge_rubric(prompt: str) -> str:
    words = set(_tokenize(_extract_response(prompt, " Rate the")))
    hints = prompt.rpartition(" Rate the")[2]
    score = (
        3
        + bool(words & _ESCALATING_WORDS)
        + bool(words & _COURTEOUS_WORDS)
        - bool(words & _RUDE_WORDS)
    )
    score += hints.count(prompts.LENIENT_HINT) - hints.count(prompts.STRICTER_HINT)
    for word in words.intersection(_tokenize(hints)):
        score += hints.count(prompts.RAISE_HINT.format(word)) - hints.count(
            prompts.LOWER_HINT.format(word)
        )
    return str(min(max(score, 1), 5))


def _judge_efficiency(prompt: str) -> str:
    spans = [json.loads(line) for line in prompt.split("\n") if line.startswith("{")]
    has_repeated_calls = any(span["repeat"] for span in spans)
    has_large_payload = any(
        len(span.get("inputs", "")) + len(span.get("outputs", "")) > _LARGE_PAYLOAD
        for span in spans
    )
    return _format_rating(
        [
            finding
            for finding, applies in zip(
                _FINDINGS, (has_repeated_calls, has_large_payload)
            )
            if applies
        ]
    )


def _format_rating(findings: list[str]) -> str:
    return f"{_RATINGS[len(findings)]}\n{' '.join(findings)}"


def _parse_table_question(messages: list[Message]) -> str:
    first_turn = messages[1]["content"].lower()
    last_turn = messages[-1]["content"].lower()
    request = {"kind": "papers"}
    if "how many" in last_turn:
        request["kind"] = "count"
    elif re.search(r"\b(who|authors)\b", last_turn):
        request["kind"] = "authors"
    if limit_match := _LATEST_N_PATTERN.search(first_turn):
        request["newest"] = int(limit_match[1])
    if year_match := re.search(r"\bin ((?:19|20)[0-9]{2})\b", first_turn):
        request |= {
            "published_from": int(f"{year_match[1]}01010000"),
            "published_to": int(f"{year_match[1]}12312359"),
        }
    column_values = {
        entry["column_name"]: entry["value"]
        for entry in _parse_json_lines([messages[0]["content"]], "column_name")
    }
    if paper_location := column_values.get("pdf_url") or column_values.get(
        "volume_path"
    ):
        request["paper_id"] = paper_location
    elif topic_match := re.search(
        r"\b(?:about|on|for|covers|treat|overview of|progress in) ([^?.]+)", first_turn
    ):
        request["topic"] = topic_match[1]
    elif "papers" not in first_turn:
        request["topic"] = first_turn
    return json.dumps(request)


WRITER = FunctionModel("offline-writer", _generate_post)
JUDGE = FunctionModel("offline-judge", _judge)


@dataclass
class FlakyModel:
    """Wraps a model to inject the failures of a hosted service, for the same conversations on every run.

    It rate-limits the first call for one in ``refuses`` conversations and returns a malformed reply for one in ``garbles``.
    """

    model: ChatModel
    refuses: int | None = None
    garbles: int | None = None
    _refused: int | None = field(default=None, init=False)

    @property
    def name(self) -> str:
        return f"unreliable-{self.model.name}"

    def __call__(self, messages: list[Message]) -> str:
        request_hash = zlib.crc32(json.dumps(messages).encode())
        if (
            self.refuses
            and request_hash % self.refuses == 0
            and request_hash != self._refused
        ):
            self._refused = request_hash
            raise RateLimitError
        if self.garbles and request_hash % self.garbles == 0:
            return "I would rather not say."
        return self.model(messages)
