"""High-confidence and candidate regex patterns for PII, and feature extraction for the candidates.

Every pattern runs in linear time and constant stack space, even on arbitrarily long runs of digits or letters.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from paperloom.functions.arrays import let

HIGH_CONFIDENCE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*HIGH_CONFIDENCE_KINDS, "iban", "national_id")

# Context keywords that indicate each PII kind or a non-PII number, in English, German, French and Spanish.
CUES = {
    "email": (
        "email",
        "e-mail",
        "mail",
        "write to",
        "contact",
        "kontakt",
        "courriel",
        "correo",
    ),
    "ip": ("ip", "ipv6", "host", "client", "address", "adresse", "dirección"),
    "card": (
        "card",
        "visa",
        "mastercard",
        "amex",
        "karte",
        "kreditkarte",
        "carte",
        "tarjeta",
    ),
    "phone": (
        "phone",
        "tel",
        "call",
        "mobile",
        "fax",
        "telefon",
        "handy",
        "tél",
        "téléphone",
        "teléfono",
        "móvil",
    ),
    "iban": ("iban", "account", "konto", "compte", "cuenta"),
    "national_id": ("ssn", "social security", "tax id", "taxpayer"),
}
NON_PII_CUES = (
    *(
        "order",
        "invoice",
        "isbn",
        "version",
        "build",
        "serial",
        "part",
        "ticket",
        "ref",
        "total",
        "doi",
        "patent",
    ),
    *("bestellung", "rechnung", "commande", "facture", "pedido", "factura"),
)
UNITS = ("€", "%", "eur", "usd", "km", "kg", "ms", "bytes")


class PiiPattern(NamedTuple):
    """A regex for one PII kind. It only runs on texts matching the ``clue`` prefilter; matches must pass ``is_valid``."""

    kind: str
    clue: str
    pattern: str
    is_valid: Callable[[Column], Column] = lambda match: F.lit(True)


def extract_digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]+", "")


def luhn_remainder(text: Column) -> Column:
    """Return the Luhn checksum modulo 10, which is 0 if the last digit is a valid check digit."""
    digits = F.reverse(F.regexp_extract_all(text, F.lit("[0-9]"), 0)).cast("array<int>")
    weighted = F.transform(digits, lambda digit, index: digit * (1 + index % 2))
    return F.aggregate(
        weighted,
        F.lit(0),
        lambda acc, value: (acc + value + (value > 9).cast("int")) % 10,
    )


def iban_remainder(text: Column) -> Column:
    """Return the IBAN checksum modulo 97, which is 1 if the third and fourth characters are valid check digits."""
    characters = F.regexp_extract_all(
        F.concat(F.substr(text, F.lit(5)), F.left(text, F.lit(4))), F.lit("[0-9A-Z]"), 0
    )
    values = F.transform(
        characters, lambda character: F.conv(character, 36, 10).cast("int")
    )
    return F.aggregate(
        values,
        F.lit(0),
        lambda acc, value: (acc * F.when(value > 9, 100).otherwise(10) + value) % 97,
    )


def _has_valid_octets(match: Column) -> Column:
    return F.forall(
        F.regexp_extract_all(match, F.lit("[0-9]+"), 0),
        lambda octet: octet.cast("double") <= 255,
    )


def _is_card(match: Column) -> Column:
    return (F.length(extract_digits(match)) <= 19) & (luhn_remainder(match) == 0)


def _is_phone(match: Column) -> Column:
    return F.length(extract_digits(match)).between(9, 15)


_DIGIT = "[0-9]"
_MAILBOX = "[A-Za-z0-9._%+-]"
_LABEL = "[A-Za-z0-9-]++"

HIGH_CONFIDENCE_PATTERNS = (
    # A match can only start at the beginning of a run of mailbox characters or at the end of the previous match.
    PiiPattern(
        "email", "@", rf"(?:\G|(?<!{_MAILBOX})){_MAILBOX}++@{_LABEL}(?:\.{_LABEL})++"
    ),
    PiiPattern(
        "ip", _DIGIT, r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _has_valid_octets
    ),
    PiiPattern("card", _DIGIT, r"[0-9](?:[\x20-]?[0-9]){11,}+", _is_card),
    PiiPattern("phone", _DIGIT, r"\+[0-9][\x20().0-9-]+[0-9]", _is_phone),
)

_ANY_MAILBOX = r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++"
_ANY_LABEL = r"[\p{L}\p{N}-]++"
_SPELT_AT, _SPELT_DOT = (
    rf"(?:\x20?[\[({{]{word}[\])}}]\x20?|\x20{word}\x20)" for word in ("at", "dot")
)

# High-recall patterns: they produce many false positives, and their matches can overlap.
CANDIDATE_PATTERNS = (
    PiiPattern(
        "email", "@", rf"{_ANY_MAILBOX}\x20?@\x20?{_ANY_LABEL}(?:\.{_ANY_LABEL})++"
    ),
    PiiPattern(
        "email",
        r"(?i)[\x20\[({](?:at[\])}]|dot[\x20\])}])",
        rf"(?i){_ANY_MAILBOX}(?:@|{_SPELT_AT}){_ANY_LABEL}(?:(?:\.|{_SPELT_DOT}){_ANY_LABEL})++",
    ),
    PiiPattern("ip", _DIGIT, r"[0-9]{1,3}(?:(?:\.|\[\.\]|\(\.\))[0-9]{1,3}){3}"),
    PiiPattern(
        "ip",
        ":[0-9A-Fa-f]*+:",
        r"(?<![0-9A-Fa-f])[0-9A-Fa-f]{1,4}(?:::?[0-9A-Fa-f]{1,4}){2,7}",
    ),
    PiiPattern(
        "card",
        _DIGIT,
        r"[0-9]{4}(?:(?:[\x20._/-]{0,2}[0-9]{4}){3}|[\x20._-]?[0-9]{6}[\x20._-]?[0-9]{5})",
    ),
    PiiPattern("phone", _DIGIT, r"\(?\+?[0-9](?:[\x20\xa0()./-]{0,2}[0-9]){6,14}"),
    PiiPattern(
        "phone",
        _DIGIT,
        r"(?:\([0-9]{3}\)\x20?|[0-9]{3}[\x20.-])[0-9]{3}[\x20.-][0-9]{4}",
    ),
    PiiPattern(
        "iban", _DIGIT, r"[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[0-9]{1,3})?"
    ),
    PiiPattern("national_id", _DIGIT, r"[0-9]{3}[\x20-]?[0-9]{2}[\x20-]?[0-9]{4}"),
)

# Each pattern yields one feature: its match count in the candidate text or in the context before or after it.
_COUNT_FEATURE_PATTERNS = {
    "text": (
        *(
            "[0-9]",
            r"\p{L}",
            r"[\x20\xa0]",
            r"\.",
            "-",
            ":",
            "::",
            "/",
            "@",
            r"[\[({]",
            r"\A\(?(?:\+|00)",
        ),
        r"\A(?:(?:19|20)[0-9]{2}[./-][01][0-9][./-][0-3][0-9]|[0-3]?[0-9][./-][0-3]?[0-9][./-](?:19|20)[0-9]{2})\b",
        r"(?i)\b(?:com|org|net|edu|gov|info|\p{L}{2})\z",
        r"(?i)\bdot\b",
    ),
    "before": (
        *(
            "[0-9]",
            r"[\p{L}\p{N}]\z",
            r"[0-9][\x20.,:/-]{0,2}\z",
            r"[\p{L}\p{N}][./_=-]\z",
            r"[$€£#]\x20?\z",
        ),
        rf"(?iU)\b(?:{'|'.join(NON_PII_CUES)})\b\P{{N}}{{0,12}}\z",
    ),
    "after": (
        *("[0-9]", r"\A[\p{L}\p{N}]", r"\A\x20[0-9]", r"\A[.,:/-][0-9]"),
        rf"(?i)\A\x20?(?:{'|'.join(UNITS)})(?!\w)",
    ),
}


def extract_features(candidate: Column) -> Column:
    """Return small integer format and context features from a candidate's ``kind``, ``text``, ``before`` and ``after``."""
    kind, text = candidate["kind"], candidate["text"]
    has_cue = F.lit(False)
    for kind_name, cues in CUES.items():
        cue_pattern = rf"(?iU)\b(?:{'|'.join(cues)})\b\P{{N}}*\z"
        has_cue |= (kind == KINDS.index(kind_name)) & candidate["before"].rlike(
            cue_pattern
        )

    def build_feature_vector(group_lengths: Column) -> Column:
        return F.array(
            *[(kind == kind_index).cast("int") for kind_index in range(len(KINDS))],
            F.length(text),
            F.size(group_lengths),
            *[
                F.coalesce(F.try_element_at(group_lengths, F.lit(position)), F.lit(0))
                for position in (1, 2, -1)
            ],
            *[
                F.coalesce(agg_func(group_lengths), F.lit(0))
                for agg_func in (F.array_min, F.array_max)
            ],
            F.instr(F.lit("0123456789"), F.left(extract_digits(text), F.lit(1))),
            ((kind == KINDS.index("card")) & (luhn_remainder(text) == 0)).cast("int"),
            ((kind == KINDS.index("iban")) & (iban_remainder(text) == 1)).cast("int"),
            _has_valid_octets(text).cast("int"),
            has_cue.cast("int"),
            *[
                F.regexp_count(candidate[field], F.lit(pattern))
                for field in _COUNT_FEATURE_PATTERNS
                for pattern in _COUNT_FEATURE_PATTERNS[field]
            ],
        )

    return let(
        F.transform(
            F.regexp_extract_all(text, F.lit("[0-9]+"), 0),
            lambda group: F.length(group),
        ),
        build_feature_vector,
    )
