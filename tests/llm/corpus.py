"""Small test corpora with synthetic words and languages."""

from __future__ import annotations

import re
import string
from random import Random

DOCS_SCHEMA = "doc_id bigint, text string"
SYLLABLES = {
    "aa": "ka ki ku ta to na ni mo ro shi".split(),
    "bb": "sch ung ber ein öl ach zeit ver".split(),
    "cc": "ля ми ра до со ны ке жу".split(),
}
EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "One two",
    "  Leading and\ttrailing \x0b white\r\nspace \n",
    "ÉCOLE École no-break em\x1cfile\x85next\x00nul",
    "é ́e ΣΑΣ İ 語語 🙂🙂 it's 's",
    "<|endoftext|> inside<|startoftext|>a word",
    "12345 ... ---",
    "same " * 300,
    "w" * 70_000,
)
# Column names that the operators use internally.
CLASHING_NAMES = (
    "row key count score rate copies fingerprint component_id spans guess membership content lot "
    "seed words start shard block payload found language"
).split()

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(rng: Random, n_words: int, language: str = "aa") -> str:
    """Generate ``n_words`` random words in the given language."""
    syllables = SYLLABLES[language]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def reference_tokenize(text: str | None) -> list[str]:
    """Split text on ASCII whitespace, lowercasing ASCII letters only."""
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWER))


def make_edge_case_documents() -> list[tuple[int | None, str | None]]:
    """Build edge cases: unusual or long text, null/negative/large ids, duplicate ids and rows."""
    rng = Random(1)
    duplicate_row = (2**40, generate_text(rng, 30))
    return [
        *enumerate(EDGE_CASE_TEXTS, 1000),
        (-5, generate_text(rng, 30_000)),
        (None, generate_text(rng, 30)),
        (None, None),
        duplicate_row,
        duplicate_row,
        (2**40, generate_text(rng, 30)),
    ]
