"""Generate synthetic sentences with labelled PII spans and unlabelled hard negatives.

These examples train the detector when no annotated text is available. No real personal data is
used: names are random syllables, and numbers are random digits in common formats.
"""

from __future__ import annotations

from collections.abc import Iterator
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from loadwright.frames import as_schema
from loadwright.llm.personal_formats import (
    COMMON_TOP_LEVEL_DOMAINS,
    CUES,
    KINDS,
    extract_digits,
    passes_luhn,
)

EXAMPLE_SCHEMA = (
    "text string, spans array<struct<kind: string, start: bigint, end: bigint>>"
)

# Template placeholders: # is a digit, N a digit from 2 to 9, C a card number's leading digit,
# B a byte in decimal, H a hexadecimal digit, W a word and T a top-level domain.
PERSONAL_TEMPLATES = {
    "email": (
        "W@W.T",
        "W.W##@W.T",
        "W@W#.W.T",
        "Wé@W.T",
        "W@WüW.T",
        "W @ W.T",
        "W [at] W.T",
        "W.W(at)W.T",
        "W [at] W [dot] T",
        "W(at)W(dot)T",
        "W at W dot T",
        "W dot W at W dot T",
        "W@W[.]T",
    ),
    "ip": (
        "B.B.B.B",
        "B.B.B.B",
        "B[.]B[.]B[.]B",
        "B.B.B[.]B",
        "2HHH:HHH:HHHH:HHHH:HHHH:HH:HHHH:HHHH",
        "2HHH:HHHH:HHHH:HHHH:HHHH:HHHH:HHHH:HHHH",
        "2HHH:HHH:HHHH::HHHH:HHH:HHHH",
        "2HHH:HHH::H",
        "fe80::HHHH:HHHH",
    ),
    "card": (
        "C###############",
        "C### #### #### ####",
        "C###-####-####-####",
        "C###.####.####.####",
        "3### ###### #####",
        "3##############",
    ),
    "phone": (
        "+1 (###) N##-####",
        "+1-N##-N##-####",
        "+N# ## #### ####",
        "+N# # ## ## ## ##",
        "+N##########",
        "(N##) N##-####",
        "N##-N##-####",
        "N##.N##.####",
        "N## N## ####",
        "1-8##-N##-####",
        "0## #### ####",
        "0### #######",
        "0# ## ## ## ##",
        "00N# ## #######",
    ),
}
# Templates that count as PII only when preceded by a cue word.
AMBIGUOUS_TEMPLATES = {
    "email": ("W at W.T",),
    "card": ("C############",),
    "phone": ("N#########", "N##-####", "N## ### ###"),
}
NEGATIVE_TEMPLATES = (
    "W@#.#.#",
    "W@#x.png",
    "W at W.T",
    "W at www.W.T",
    "W at #.##",
    "W at W.W",
    "#.#.#",
    "#.##.####.###",
    "#.#.#.#.#.###.#",
    "1#:3#:4#",
    "HH:HH:HH:HH:HH:HH",
    "20##-0#-1#",
    "19##-1#-2# 1#",
    "1#.0#.20##",
    "19##-20##",
    "19## 19## 20## 20##",
    "978-#-###-#####-#",
    "978##########",
    "1#########",
    "1############",
    "N######",
    "N#######",
    "N#########",
    "N###########",
    "N############",
    "##############",
    "###############",
    "################",
    "1##################",
    "N##-####",
    "N ### ###",
    "N## ### ###",
    "N#.###.###",
    "N.###############",
    "N#.###### N.######",
    "#####-####",
    "# ## ### # ## #### ## # ### ##",
    "N# N# N# N# N# N# N# N#",
    "# # # # # # # # # #",
    "HHHHa########bHHHH",
)
# Templates that count as non-PII only when preceded by a cue word.
CONTEXTUAL_NEGATIVE_TEMPLATES = (
    "#.#.#.#",
    "#.##.#.##",
    "###-#######-#######",
    "N##-###-####",
)

_SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprstv" for vowel in "aeiou"]
_PLACEHOLDER_CHOICES = {
    "#": "0123456789",
    "N": "23456789",
    "C": "234456",
    "H": "0123456789abcdef",
    "B": [str(byte) for byte in range(256)],
    "T": COMMON_TOP_LEVEL_DOMAINS,
}


def generate_synthetic_examples(
    spark: SparkSession, count: int = 4000, seed: int = 0
) -> DataFrame:
    """Generate ``count`` rows with :data:`EXAMPLE_SCHEMA`, deterministically for a given seed."""
    schema = as_schema(EXAMPLE_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def generate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                _generate_example(Random(f"{seed} {row_id}"))
                for row_id in batch["id"].to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return spark.range(count).mapInArrow(generate_batches, schema)


def _generate_example(rng: Random) -> dict:
    text, spans = _generate_filler(rng, 0), []
    for _ in range(rng.randint(1, 2)):
        kind = rng.choice(KINDS) if rng.random() < 0.5 else "harmless"
        has_cue = rng.random() < 0.5
        if has_cue:
            text += rng.choice(CUES[kind].split()) + rng.choice(
                (" ", ": ", " no. ", " is ")
            )
        value = _generate_value(rng, kind, has_cue)
        if kind != "harmless":
            spans.append(
                {"kind": kind, "start": len(text), "end": len(text) + len(value)}
            )
        text += (
            value
            + rng.choice((" ", " ", ". ", ", ", "\n", "! "))
            + _generate_filler(rng, 1)
        )
    return {"text": text, "spans": spans}


def _generate_value(rng: Random, kind: str, has_cue: bool) -> str:
    if kind == "harmless":
        is_contextual = has_cue and rng.random() < 0.3
        return _fill_template(
            rng,
            rng.choice(
                CONTEXTUAL_NEGATIVE_TEMPLATES if is_contextual else NEGATIVE_TEMPLATES
            ),
        )
    template = rng.choice(
        PERSONAL_TEMPLATES[kind] + AMBIGUOUS_TEMPLATES.get(kind, ()) * has_cue
    )
    # A mistyped card number still leaks most of the real one, but is only identifiable by a cue.
    requires_luhn = kind == "card" and not (has_cue and rng.random() < 0.5)
    value = _fill_template(rng, template)
    while requires_luhn and not passes_luhn(extract_digits(value)):
        value = _fill_template(rng, template)
    return value


def _fill_template(rng: Random, template: str) -> str:
    return "".join(
        (
            _generate_word(rng)
            if char == "W"
            else rng.choice(_PLACEHOLDER_CHOICES.get(char, char))
        )
        for char in template
    )


def _generate_word(rng: Random) -> str:
    return "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))


def _generate_filler(rng: Random, min_words: int) -> str:
    return "".join(f"{_generate_word(rng)} " for _ in range(rng.randint(min_words, 9)))
