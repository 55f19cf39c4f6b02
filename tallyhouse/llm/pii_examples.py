"""Generate a small training set for the PII tagger, for teams without their own annotated data.

Some rows are corpus lines labelled by the regex patterns, which show the model what ordinary text
in the corpus looks like. The rest are the phrase templates below filled with random values, either
standalone or embedded in corpus lines. All names, numbers and keys in those phrases are synthetic.
"""

from __future__ import annotations

import re
from random import Random
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.corpus import bounded_sample, let, text_or_empty
from tallyhouse.llm.pii_patterns import Span, find_pattern_spans

# In a value template, each of these placeholders is replaced by a random character from its alphabet.
_ALPHABETS = {
    "#": digits,
    "^": ascii_uppercase,
    "~": ascii_lowercase,
    "&": digits + "abcdef",
    "`": digits + ascii_uppercase,
    "*": digits + ascii_letters,
}
_VALUE_TEMPLATES = {
    "email": (
        "~~~~.~~~~~~@~~~~~.com",
        "~~~##@~~~~.~~",
        "^~~~~_~~~@~~~~#.example.org",
        "~~~~~@~~~~~~~~~",
    ),
    "ip": (
        "1#.1##.#.1##",
        "##.##.1##.##",
        "2001:db8:&&&&:&&&&:&&&:&&&&:&&:&&&#",
        "fe80:0:0:0:&&&&:&&&&:&&&&:&&&&",
    ),
    "card": (
        "#" * 16,
        "#" * 16,
        "#" * 15,
        "#### #### #### ####",
        "####-####-####-####",
        "3### ###### #####",
    ),
    "phone": (
        "(###) ###-####",
        "###-###-####",
        "###.###.####",
        "+# (###) ###-####",
        "+## ## #### ####",
        "+##########",
    ),
    "secret": (
        "&" * 40,
        "&" * 32,
        "`" * 40,
        "^^^^" + "`" * 15 + "#",
        "~~~_#" + "*" * 35,
        "~~-#" + "*" * 31,
    ),
    "ssn": ("###-##-####",),
    "name": (
        "^~~~ ^~~~~~",
        "^~~~~~ ^~~~",
        "^~~~~ ^~~~~~~~~",
        "^~~ ^~~~~~-^~~~~",
        "^~~~~~~ ^~~~~~~~~~~",
    ),
    "number": (
        "#",
        "##",
        "###",
        "####",
        "#####",
        "#######",
        "#.#",
        "#.##.#",
        "##.##",
        "#,###",
        "####-####",
        "##-##",
    ),
    "date": (
        "20##-0#-1#",
        "1#/0#/19##",
        "1#.0#.20##",
        "1#:##",
        "0#:##:##",
        "# May 20##",
        "20##-0#-2# 1#:##:##",
    ),
    "code": ("&" * 40, "&" * 32, "&&&#&&&", "978-#-##-######-#", "^^-######", "#" * 13),
    "word": (
        "^~~~",
        "^~~~~~~",
        "^~~~~ ^~~~~~",
        "^^^^",
        "~" * 22,
        "~~~~.~~~",
        "~~~~~-~~~~~~",
        "~~~~_~~~~#",
        "^" * 21,
    ),
}
_NON_PII_KINDS = ("number", "date", "code", "word")
# One line of phrases per kind, separated by semicolons.
_PHRASE_TEMPLATES = """
{email}; write to {email}.; <{email}>; {email} {phone}
{ip}; connection from {ip} refused; host: {ip},; {ip} {card}
{card}; {card}; {word} {card}; card {card}, expires {date}; paid with Visa {card}.
{phone}; Call {phone} today; Tel: {phone}, Fax: {phone}; or on {phone}.
{ssn}; SSN: {ssn}.
token = "{secret}"; API_KEY={secret}; password: {secret}; Bearer {secret}; the key is '{secret}'
Mr. {name} said; thanks to Dr {name},; Frau {name} und; Dear {name},; Name: {name}.; Author: {name}
{number}; version {number}.; page {number} of {number}; ${number}; ({number}); {number} {number} {number}
{date}; on {date},; from {date} to {date}.
commit {code}; order {code}; checksum: {code}
{word}; the {word} {word}, Version {number}.; The {word}; a key {word}; "{word}"; dear to us, the name of
a good name. {word}; and signed. {word}
""".strip().replace("\n", "; ").split("; ")

# Simulate the stray punctuation that follows words in scraped text.
_NOISE_SUFFIXES = ("", "", "", "", "", "!", "**", "#", "?")
_MAX_LINE_LENGTH = 200


def generate_training_examples(
    docs: DataFrame, max_documents: int = 1_000, phrases: int = 1_200, seed: int = 0
) -> DataFrame:
    """Return `text` and `spans` for one short line from each of up to `max_documents` documents, plus synthetic phrases."""
    sampling_hash = F.xxhash64(F.lit(seed), text_or_empty())

    def sample_line(lines):
        return F.get(
            lines, F.pmod(F.hash(sampling_hash), F.greatest(F.size(lines), F.lit(1)))
        )

    short_lines = F.filter(
        F.split(text_or_empty(), "\n"),
        lambda line: F.length(line).between(1, _MAX_LINE_LENGTH),
    )
    candidates = docs.select(
        sampling_hash.alias("draw"), let(short_lines, sample_line).alias("line")
    )
    lines = sorted(
        {
            row.line
            for row in bounded_sample(
                candidates, max_documents, F.col("draw")
            ).collect()
            if row.line
        }
    )

    # Skip lines with a digit or "@" outside every pattern span: it may be PII, so the labels are unreliable.
    examples = [
        (line, spans)
        for line in lines
        if _spans_cover_pii_chars(line, spans := find_pattern_spans(line))
    ]
    rng = Random(seed)
    contexts = [line.split(" ") for line, spans in examples if not spans] or [[]]
    examples += [
        _synthesize_example(
            _PHRASE_TEMPLATES[i % len(_PHRASE_TEMPLATES)], rng.choice(contexts), rng
        )
        for i in range(phrases)
    ]
    schema = "text string, spans array<struct<kind: string, start: int, end: int>>"
    return docs.sparkSession.createDataFrame(
        [(text, list(map(tuple, spans))) for text, spans in examples], schema
    )


def _spans_cover_pii_chars(line: str, spans: list[Span]) -> bool:
    return all(
        any(span.start <= match.start() < span.end for span in spans)
        for match in re.finditer("[0-9@]", line)
    )


def _synthesize_example(
    template: str, context_words: list[str], rng: Random
) -> tuple[str, list[Span]]:
    insert_at = rng.randint(0, len(context_words))
    context_size = rng.choice((0, 2, 3, 3))
    text = "".join(
        f"{word} "
        for word in context_words[max(0, insert_at - context_size) : insert_at]
    )
    spans = []
    for literal, kind in re.findall(r"([^{]*)(?:\{(\w+)\})?", template):
        text += literal
        if kind:
            value = "".join(
                rng.choice(_ALPHABETS.get(char, char))
                for char in rng.choice(_VALUE_TEMPLATES[kind])
            )
            if kind not in _NON_PII_KINDS:
                spans.append(Span(kind, len(text), len(text) + len(value)))
            text += value
    return (
        " ".join(
            [
                text + rng.choice(_NOISE_SUFFIXES),
                *context_words[insert_at : insert_at + context_size],
            ]
        ),
        spans,
    )
