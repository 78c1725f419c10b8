"""Synthetic PII and hard negatives for training with ``PiiModel.fit`` when no human-labelled data is available."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paperloom.functions.arrays import nested_literal, let
from paperloom.llm.pii_patterns import (
    CUES,
    NON_PII_CUES,
    UNITS,
    iban_remainder,
    luhn_remainder,
)

# Each placeholder in a template is replaced by a character sampled from its alphabet. A trailing "!" marks a card's
# Luhn check digit, and "??" marks the IBAN check digits.
_PLACEHOLDER_ALPHABETS = {
    "#": string.digits,
    "&": "23456789",
    "~": "0123456789abcdef",
    "*": string.ascii_lowercase,
    "^": "ABGNW",
}

# Templates that are PII unless the context indicates otherwise.
_UNAMBIGUOUS_TEMPLATES = {
    "email": (
        *(
            "****.*****@*****.com",
            "***é*.##@*****.fr",
            "*ü***@**ö**.de",
            "**ñ*@****#.*******.org",
            "***** @ ****.net",
        ),
        *(
            "***** [at] ****** [dot] com",
            "****.***(at)*****.de",
            "****## at ***** dot org",
            "***{at}***{dot}**{dot}uk",
        ),
    ),
    "ip": (
        *("1##.&#.#.1##", "&#[.]1##[.]&#[.]#", "1##.1##.&#[.]&#", "21#(.)#(.)1##(.)&#"),
        *(
            "2~~~:~~~:~~~~:~~:~~~~:~~~~:~~~:~~~~",
            "2~~~:~~~::~~~~:~~",
            "fe80::~~~~:~~~~:~~~~:~~~~",
            "2~~~:~~~::#",
        ),
    ),
    "card": (
        *(
            "4### #### #### ###!",
            "5###-####-####-###!",
            "4##############!",
            "37## ###### ####!",
        ),
        *(
            "4###.####.####.###!",
            "5###_####_####_###!",
            "6011  ####  ####  ###!",
            "4###/####/####/###!",
        ),
    ),
    "phone": (
        *(
            "(&##) &##-####",
            "&##-&##-####",
            "&##.&##.####",
            "1-8##-&##-####",
            "+1 (&##) &##-####",
            "+&# &#/#######",
        ),
        *(
            "0&# &#######",
            "0&##/&######",
            "(0&#) #### ####",
            "0& ## ## ## ##",
            "0&.##.##.##.##",
            "00&# &## ### ###",
        ),
        *("0&# #### ####", "0&### ######", "+&# &## ### ###"),
    ),
    "iban": (
        *(
            "DE?? #### #### #### #### ##",
            "DE??##################",
            "GB?? ^^^^ #### #### #### ##",
        ),
        *(
            "FR?? #### #### #### #### #### ###",
            "ES?? #### #### #### #### ####",
            "NL??^^^^##########",
        ),
    ),
    "national_id": ("1##-##-####", "0&#-##-####", "&##-##-####"),
}
# Templates that are PII only when preceded by a cue word.
_AMBIGUOUS_TEMPLATES = {
    "phone": (
        "&#########",
        "0&########",
        "&########",
        "&##-####",
        "&## ### ###",
        "&## ### ####",
    ),
    "national_id": ("#########", "### ## ####"),
}
_DATETIME_TEMPLATES = (
    "20##-0&-1#",
    "20##-1#-2# 1#:0#:3#",
    "1#.0&.19##",
    "0&/1#/20##",
    "0&.0&.20##",
    "1#:2#:4#",
    "19##-20##",
)
_NON_PII_TEMPLATES = (
    *_DATETIME_TEMPLATES,
    *(
        "&.###.###",
        "&#.###.###.###",
        "& ### ###",
        "&#####.##",
        "0.########",
        "&#.######",
        "&###-&###",
    ),
    *(
        "#######",
        "########",
        "###########",
        "1############",
        "################",
        "######################",
    ),
    *(
        "~" * 32,
        "~" * 40,
        "~~~~~~~~-~~~~-4~~~-~~~~-############",
        "^^^^##^#^^^####^^#^^",
        "^^##^^^^########",
    ),
    *(
        "978-#-###-#####-#",
        "10.####/####.#####",
        "2#0&.#####v#",
        "#.#.##.####",
        "#.#.#.#.#.#",
        "&##.&##.9##.&##",
    ),
    *(
        "# ## # ### ## # ## ##",
        "## ## ## ## ## ## ## ## ## ##",
        "19## 19## 20## 20## 20##",
        "&# &# &# &#",
    ),
    *(
        "######### ##### ######## ###",
        "#### ######### ## #######",
        "######## #########",
        "### ###### #### ## #####",
    ),
    *(
        "#### #### #### ####",
        "####-####-####-####",
        "*****@#.#.##",
        "**** @ &.##",
        "***** at *****.com",
        "$&######",
    ),
    *("***** at *** dot *****", "/****/#########/", "**=##########"),
)
_PREFIX_TEMPLATES = (
    "",
    "***** ",
    "*** ******, ",
    "** ****.\n",
    "**** (",
    "| ***** | ",
    "** 20## **** ",
    "***** ** **** ",
)
_CUE_SEPARATORS = (" ", ": ", ". ", " ** ", " ****** ** ", " ** ** ", ":\n")
_SUFFIX_TEMPLATES = (
    "",
    ".",
    " ****",
    ", *** **",
    ". **** ***",
    "\n*****",
    ") **",
    " | **** |",
    " ** &# ****",
)
_CARD_DETAILS = (" 0&/2#", " 1#/3# ###")


def generate_synthetic_examples(
    spark: SparkSession, count: int = 12_000, seed: int = 0
) -> DataFrame:
    """Generate ``count`` rows of ``text`` and ground-truth ``spans``, deterministic per seed. About half have no PII."""
    alphabets = nested_literal(
        {
            placeholder: list(alphabet)
            for placeholder, alphabet in _PLACEHOLDER_ALPHABETS.items()
        },
        "map<string, array<string>>",
    )

    def choose(options: Column, *salt: Column) -> Column:
        return options[
            F.pmod(F.xxhash64("id", F.lit(seed), *salt), F.size(options)).cast("int")
        ]

    def render_template(part: str) -> Column:
        template_chars = F.split(choose(F.col("case")[part], F.lit(part)), "")
        rendered_chars = F.transform(
            template_chars,
            lambda char, index: F.coalesce(
                choose(alphabets[char], F.lit(part), index), char
            ),
        )
        return F.array_join(rendered_chars, "")

    parts_ddl = ", ".join(
        f"{part}: array<string>" for part in ("opening", "cue", "value", "closing")
    )
    scenarios = spark.range(count).withColumn(
        "case",
        choose(
            nested_literal(
                _build_scenarios(), f"array<struct<kind: string, {parts_ddl}>>"
            )
        ),
    )
    segments = scenarios.select(
        "case.kind",
        F.concat(render_template("opening"), render_template("cue")).alias("before"),
        let(render_template("value"), _fill_check_digits).alias("value"),
        render_template("closing").alias("after"),
    )
    span = F.struct(
        "kind",
        F.length("before").alias("start"),
        F.length(F.concat("before", "value")).alias("end"),
    )
    spans = F.filter(F.array(span), lambda span: span["kind"].isNotNull())
    return segments.select(
        F.concat("before", "value", "after").alias("text"), spans.alias("spans")
    )


def _build_scenarios() -> list[dict]:
    """Build the scenarios to sample from, each listing the templates for the four parts of a text."""

    def make_scenario(
        kind: str | None,
        templates: tuple[str, ...],
        cues: tuple[str, ...] = (),
        suffixes=_SUFFIX_TEMPLATES,
    ) -> dict:
        cue_templates = [
            cue + separator for cue in cues for separator in _CUE_SEPARATORS
        ] or [""]
        return {
            "kind": kind,
            "opening": _PREFIX_TEMPLATES,
            "cue": cue_templates,
            "value": templates,
            "closing": suffixes,
        }

    phone_templates = _UNAMBIGUOUS_TEMPLATES["phone"]
    unit_suffixes = tuple(f" {unit} " for unit in UNITS)
    scenarios = [
        make_scenario(kind, templates, cues)
        for kind, templates in _UNAMBIGUOUS_TEMPLATES.items()
        for cues in ((), CUES[kind])
    ]
    scenarios += [
        make_scenario("phone", phone_templates),
        make_scenario("phone", phone_templates),
        make_scenario("card", _UNAMBIGUOUS_TEMPLATES["card"], (), _CARD_DETAILS),
    ]
    for kind, templates in _AMBIGUOUS_TEMPLATES.items():
        scenarios += [
            make_scenario(kind, templates, CUES[kind]),
            make_scenario(None, templates),
            make_scenario(None, templates, (), unit_suffixes),
        ]
        scenarios.append(
            make_scenario(None, templates + _UNAMBIGUOUS_TEMPLATES[kind], NON_PII_CUES)
        )
    scenarios += [
        make_scenario(None, _DATETIME_TEMPLATES, sum(CUES.values(), ())),
        make_scenario(None, _NON_PII_TEMPLATES, NON_PII_CUES),
    ]
    return scenarios + [make_scenario(None, _NON_PII_TEMPLATES)] * 8


def _fill_check_digits(value: Column) -> Column:
    zeroed = F.translate(value, "!?", "00")
    luhn_check_digit = (10 - luhn_remainder(zeroed)) % 10
    iban_check_digits = F.format_string("%02d", 98 - iban_remainder(zeroed))
    return F.replace(
        F.replace(value, F.lit("!"), luhn_check_digit.cast("string")),
        F.lit("??"),
        iban_check_digits,
    )
