"""Generate synthetic training data for the PII detector when no hand-labelled data is available.

Random values in PII formats, along with similar-looking non-PII values, are inserted into ordinary lines
from the corpus. All values are randomly generated rather than taken from real people.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from random import Random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import get, length, split

from tierscope.llm.corpus import bounded_sample, sanitize_text
from tierscope.llm.pii_spans import (
    CUE_WORDS,
    PREFILTER_PATTERN,
    extract_digits,
    iban_remainder,
    passes_luhn,
)
from tierscope.sources.literals import create_local_dataframe

LABELLED_LINES_SCHEMA = (
    "text string, spans array<struct<kind: string, start: bigint, end: bigint>>"
)

# In a template, each of these placeholders expands to one random character, and ~ expands to a random word.
_PLACEHOLDER_ALPHABETS = {
    "#": string.digits,
    "!": "23456789",
    "%": "0123456789abcdef",
    "^": string.ascii_uppercase + string.digits,
    "*": string.ascii_letters + string.digits,
}

_PII_TEMPLATES = {
    "email": (
        *(
            "~@~.com",
            "~.~@~.org",
            "~.##@~#.~.net",
            "~ü~.##@~#.~.com",
            "é~@~.fr",
            "~_~#@~.de",
            "~ @ ~.com",
        ),
        *(
            "~ [at] ~ [dot] com",
            "~(at)~(dot)org",
            "~.~[at]~.net",
            "~ at ~ dot com",
            "~## (at) ~.es",
        ),
    ),
    "ip": (
        "2001:%%%:%%%%:%%%%:%%%%:%%%:%%%%:%%%%",
        "2a0#:%%%%:%%::%%%%",
        "fe80::%%%%:%%%%:%%%%:%%%%",
    ),
    "card": (
        "#" * 16,
        "#" * 16,
        "!### #### #### ####",
        "!###-####-####-####",
        "3### ###### #####",
    ),
    "phone": (
        *(
            "(!##) !##-####",
            "!##-!##-####",
            "!##.!##.####",
            "1-!##-!##-####",
            "+1 (###) !##-####",
            "+!# ### #######",
        ),
        *(
            "0!# #### ####",
            "0!## #######",
            "0!##/######",
            "0! ## ## ## ##",
            "00!# ### ### ###",
            "+!##########",
        ),
    ),
    "ssn": ("###-##-####", "### ## ####"),
    "iban": (
        "DE00" + "#" * 18,
        "DE00 #### #### #### #### ##",
        "ES00" + " ####" * 5,
        "GB00^^^^" + "#" * 14,
    ),
    "secret": ("sk_live_#" + "*" * 23, "ghp_#" + "*" * 35, "AKIA#" + "^" * 15),
}

# These formats are PII only when preceded by a matching cue word.
_AMBIGUOUS_TEMPLATES = {
    "phone": ("!#########", "!##-####", "!## ### ###"),
    "ssn": ("#" * 9,),
    "secret": ("%" * 32, "%" * 40, "%" * 64, "%%%%%%%%-%%%%-4%%%-%%%%-%%%%%%%%%%%%"),
}

_NON_PII_TEMPLATES = (
    *(
        "20##-0!-1#",
        "1#.0!.19##",
        "0!/2#/20##",
        "20##-0!-2# 1#:3#:0#",
        "1#:2#:4#",
        "19##-20##",
        "19## 19## 20## 20##",
    ),
    *(
        "978-#-###-#####-#",
        "978##########",
        "1!########",
        "1!###########",
        "!######",
        "!#######",
        "!#.######",
    ),
    *(
        "$!######.##",
        "€!.###.###",
        "! ### ###",
        "!#.###.###",
        "!.#.####.###",
        "!#.#.#####",
        "#.##############",
    ),
    *(
        "## ## # ### ## #",
        "# # # # # # # #",
        "### #### ## #####",
        "#.## #.## #.## #.##",
        "!####-####",
        "!##-!##",
    ),
    *(
        "~@!x.png",
        "~@~",
        "~@!.#.#",
        "~ at ~.~",
        "~ at !.##",
        "~-~-~-~-20##",
        "~_~_~_~_v#",
        "AB##^^^^^^^^",
    ),
)

# These formats resemble PII but are negative examples when preceded by a non-PII cue word.
_HARD_NEGATIVE_TEMPLATES = (
    "#" * 16,
    "#" * 12,
    "!##-!##-####",
    "###-#######-#######",
    "#### #### #### ####",
    "0!## #######",
)

_MAX_CONTEXT_LINES = 1000
_CONTEXT_LINE_LENGTH_RANGE = (20, 400)

# Each pair holds the separator between a cue word and its value, and the suffix after the value.
_CUE_DELIMITERS = ((" ", ""), (": ", ""), (" no. ", ""), ("=", ""), (' = "', '"'))


def generate_synthetic_examples(
    docs: DataFrame, n_lines: int = 6000, seed: int = 0
) -> DataFrame:
    """Generate ``n_lines`` rows of ``text`` and ``spans``, about half of which contain PII.

    Context words come from a sample of at most 1,000 short lines of ``docs`` that do not match the PII
    prefilter. If there are no such lines, values are generated without surrounding context.
    """
    short_lines = F.filter(
        split(sanitize_text(), "\n"),
        lambda line: length(line).between(*_CONTEXT_LINE_LENGTH_RANGE),
    )
    context_line = get(
        F.filter(short_lines, lambda line: ~line.rlike(PREFILTER_PATTERN)), 0
    )
    sample_df = bounded_sample(
        docs.select("doc_id", context_line), "doc_id", _MAX_CONTEXT_LINES
    )
    context_lines = sorted(line for _, line in sample_df.collect() if line)
    rng = Random(seed)
    return create_local_dataframe(
        docs.sparkSession,
        [_generate_example(rng, context_lines or [""]) for _ in range(n_lines)],
        LABELLED_LINES_SCHEMA,
    )


def _generate_example(
    rng: Random, context_lines: Sequence[str]
) -> tuple[str, list[dict]]:
    """Return a line containing one or two synthetic values, along with its PII spans."""
    words = rng.choice(context_lines).split()
    split_index = rng.randint(0, len(words))
    text = "".join(f"{word} " for word in words[:split_index][-6:])
    spans = []
    for _ in range(rng.choice((1, 1, 1, 2))):
        kind, cue, value = (
            _generate_pii_value(rng)
            if rng.random() < 0.5
            else _generate_non_pii_value(rng)
        )
        separator, suffix = rng.choice(_CUE_DELIMITERS) if cue else ("", "")
        if rng.random() < 0.1:
            cue, value = cue.upper(), value.upper()
        text += cue + separator
        if kind:
            spans.append(
                {"kind": kind, "start": len(text), "end": len(text) + len(value)}
            )
        text += value + suffix + rng.choice((" ", " ", " ", ". ", ", ", "! "))
    return text + " ".join(words[split_index:][:6]), spans


def _generate_pii_value(rng: Random) -> tuple[str, str, str]:
    is_ambiguous = rng.random() < 0.25
    kind, templates = rng.choice(
        list((_AMBIGUOUS_TEMPLATES if is_ambiguous else _PII_TEMPLATES).items())
    )
    value = _fill_template(rng, rng.choice(templates))
    # A mistyped card number still leaks its other digits, so only correct the check digit half of the time.
    if kind == "card" and rng.random() < 0.5:
        value = next(
            value[:-1] + digit
            for digit in string.digits
            if passes_luhn(extract_digits(value[:-1] + digit))
        )
    if kind == "iban":
        value = f"{value[:2]}{98 - iban_remainder(value):02d}{value[4:]}"
    return (
        kind,
        rng.choice(CUE_WORDS[kind]) if is_ambiguous or rng.random() < 0.4 else "",
        value,
    )


def _generate_non_pii_value(rng: Random) -> tuple[None, str, str]:
    ambiguous_templates = [
        template
        for templates in _AMBIGUOUS_TEMPLATES.values()
        for template in templates
    ]
    templates = rng.choices(
        (_NON_PII_TEMPLATES, ambiguous_templates, _HARD_NEGATIVE_TEMPLATES),
        weights=(3, 1, 1),
    )[0]
    cue = (
        rng.choice(CUE_WORDS["harmless"])
        if templates is _HARD_NEGATIVE_TEMPLATES or rng.random() < 0.3
        else ""
    )
    return None, cue, _fill_template(rng, rng.choice(templates))


def _fill_template(rng: Random, template: str) -> str:
    def expand_placeholder(char: str) -> str:
        if char == "~":
            return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 9)))
        return rng.choice(_PLACEHOLDER_ALPHABETS.get(char, char))

    return "".join(map(expand_placeholder, template))
