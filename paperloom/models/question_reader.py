"""Regex-based parsing of English questions about the paper table, used by the offline writer."""

from __future__ import annotations

import calendar
import re

from paperloom.functions.text import PAPER_ID

_MONTHS = "january february march april may june july august september october november december".split()
_KIND_PATTERNS = {
    "count": r"how many\b",
    "authors": r"who\b",
    "papers": r"(?:show|list|which|what)\b",
}

_PAPER_PATTERN = re.compile(rf"{PAPER_ID}|\b[a-z-]+/[0-9]+v[0-9]+")
_LATEST_N_PATTERN = re.compile(
    r"(?i)(-?[0-9]{1,9}) (?:newest|latest)\b|\b(?:newest|latest) paper\b"
)
_DATE_PATTERN = rf"(?:(?:(?P<day>[0-9]{{1,2}}) )?(?P<month>{'|'.join(_MONTHS)}) )?(?P<year>[12][0-9]{{3}})"
_PERIOD_PATTERN = re.compile(
    rf"(?i)\b(?P<relation>in|before|since|up to) (?:{_DATE_PATTERN}|the last run(?: began)?)\Z"
)
_AUTHOR_PATTERN = re.compile(r"(?s)\bby (.*)")
_TOPIC_PATTERN = re.compile(r"(?s)\b(?:on|about) (.*)")
_QUOTED_PATTERN = re.compile(r'(?s)"(.*)"')
_PLOT_PATTERN = re.compile(r"(?i)(?:draw|plot) an? (\w+)")


def parse_request_fields(question: str, last_run: int | None) -> dict:
    """Extract the request fields stated explicitly in a question. ``last_run`` is a yyyyMMddHHmm integer."""
    text, request = re.sub(r"[.?!]\Z", "", question.strip()), {}
    if quoted_match := _QUOTED_PATTERN.search(text):
        text, request["topic"] = text[: quoted_match.start()], quoted_match[1]
    if kind := next(
        (
            kind
            for kind, prefix in _KIND_PATTERNS.items()
            if re.match(prefix, text, re.IGNORECASE)
        ),
        None,
    ):
        request["kind"] = kind
    elif plot_match := _PLOT_PATTERN.match(text):
        request["kind"] = plot_match[1]
    if paper_match := _PAPER_PATTERN.search(text):
        request["paper_id"] = paper_match[0]
    if latest_match := _LATEST_N_PATTERN.search(text):
        request["newest"] = int(latest_match[1] or 1)
    if period_match := _PERIOD_PATTERN.search(text):
        text, request = text[: period_match.start()].removesuffix(
            " "
        ), request | _bounds(period_match, last_run)
    for field, pattern in (("author", _AUTHOR_PATTERN), ("topic", _TOPIC_PATTERN)):
        if field_match := pattern.search(text):
            text, request[field] = (
                text[: field_match.start()].removesuffix(" "),
                field_match[1],
            )
    return request


def _bounds(period_match: re.Match, last_run: int | None) -> dict:
    start = end = before_start = last_run
    if period_match["year"]:
        year = int(period_match["year"])
        month = (
            period_match["month"] and _MONTHS.index(period_match["month"].lower()) + 1
        )
        day = int(period_match["day"] or 0)
        end_month = month or 12
        start = int(f"{year}{month or 1:02d}{day or 1:02d}0000")
        end = int(
            f"{year}{end_month:02d}{day or calendar.monthrange(year, end_month)[1]:02d}2359"
        )
        before_start = start - 1 if month else int(f"{year - 1}12312359")
    return {
        "in": {"published_from": start, "published_to": end},
        "before": {"published_to": before_start},
        "since": {"published_from": start},
        "up to": {"published_to": end},
    }[period_match["relation"].lower()]
