"""Synthetic annotated examples for training the PII model when the corpus has no annotations.

Generated entities and hard negatives are inserted between words sampled from the corpus. No value is real.
"""

from __future__ import annotations

import re
import string
from collections.abc import Sequence
from random import Random
from typing import NamedTuple


class Span(NamedTuple):
    """An entity span in code points, from ``start`` (inclusive) to ``end`` (exclusive)."""

    kind: str
    start: int
    end: int


class Example(NamedTuple):
    """A line of text and all its entity spans."""

    line: str
    spans: Sequence[Span]


# Maps each entity kind to (value templates, context prefixes). An empty prefix means that the format alone identifies
# the entity. _fill_template() replaces "#" with a digit and expands the placeholders in braces.
ENTITY_TEMPLATES = {
    "email": (
        (
            "{user}@{host}",
            "{user}@{host}",
            "{user} [at] {word} [dot] {tld}",
            "{user}(at){host}",
            "{user} @ {host}",
        ),
        ("", "", "", "email: ", "write to ", "contact "),
    ),
    "ip": (
        (
            "{byte}.{byte}.{byte}.{byte}",
            "2001:db8:{hex}:{hex}:{hex}:{hex}:{hex}:{hex}",
            "fe80::{hex}:{hex}:{hex}",
        ),
        ("", "", "", "host ", "IP: "),
    ),
    "card": (
        (
            "################",
            "################",
            "#### #### #### ####",
            "####-####-####-####",
            "3### ###### #####",
        ),
        ("", "", "", "card ", "card number: ", "Visa "),
    ),
    "phone": (
        (
            "+1 (###) ###-####",
            "+## ### #######",
            "(###) ###-####",
            "###-###-####",
            "###.###.####",
            "0# ## ## ## ##",
        ),
        ("", "", "", "call ", "phone: ", "Tel. "),
    ),
    "iban": (
        (
            "{country}## #### #### #### #### ##",
            "{country}####################",
            "{country}## #### #### #### ####",
        ),
        ("", "IBAN ", "account: "),
    ),
    "national_id": (("###-##-####",), ("", "SSN ", "social security number: ")),
    "birth_date": (
        ("{date}",),
        (
            "born ",
            "born on ",
            "date of birth: ",
            "DOB ",
            "geboren am ",
            "né le ",
            "nacido el ",
        ),
    ),
    "address": (
        (
            "{number} {Name} {street}",
            "{number} {Name} {Name} {street}",
            "{number} rue {Name}",
            "Calle {Name} {number}",
        ),
        ("", "lives at ", "address: "),
    ),
    "name": (
        ("{Name} {Name}", "{Name} {Name}", "{Name}"),
        (
            "Mr. ",
            "Mrs. ",
            "Ms. ",
            "Dr. ",
            "Prof. ",
            "Dear ",
            "my name is ",
            "Name: ",
            "Herr ",
            "Frau ",
            "Madame ",
        ),
    ),
    "secret": (
        ("{digest}", "{digest}", "{random}", "sk_{random}", "ghp_{random}"),
        (
            'token = "',
            "token: ",
            "api_key=",
            'secret = "',
            "password: ",
            'key: "',
            "Bearer ",
        ),
    ),
}

# Text with digits or capitals that resembles PII but identifies nobody.
HARD_NEGATIVE_TEMPLATES = {
    "counts": (
        "{number}",
        "{number} {number} {number}",
        "#####",
        "########",
        "#,###,###",
        "{number}%",
        "[{number}]",
    ),
    "prices": ("{number}.##", "${number}.##"),
    "times": ("{year}", "{year}-{year}", "##:##", "##:##:##"),
    "dates": (
        "{date}",
        "on {date}",
        "updated: {date}",
        "am {date}",
        "le {date}",
        "el {date}",
    ),
    "versions": (
        "#.#",
        "Version #.#",
        "version #",
        "v#.#.#",
        "#.##.#",
        "CC BY-SA #.#",
        "{large}.{byte}.{large}.#",
    ),
    "identifiers": (
        "ISBN 978-#-###-#####-#",
        "order ######",
        "commit {digest}",
        'sha = "{digest}"',
    ),
    "handles": ("{word}#", "@{word}"),
    "titles": (
        "{Name}",
        "{Name} {Name}",
        "the {Name} {Name}",
        "is {Name} {Name}",
        "{Name} {Name} {Name} {Name}",
    ),
    "numbered titles": (
        "{number} {Name}",
        "{Name} {number}",
        "{number} {Name} {Name}",
        "{Name} {Name}, {Name} #.#",
    ),
    "headings": ("{word}: {Name}", "{Name}: {Name} {Name}", "(c) {year} {Name} {Name}"),
    "sentence starts": (
        "{word}. {Name} {Name}",
        "{Name}. {Name} {Name}",
        "{Name}. {Name}. {Name} {Name} {Name}",
    ),
}

PLACEHOLDER_VALUES = {
    "tld": ("com", "org", "net", "de", "fr", "es", "io"),
    "country": ("DE", "FR", "ES", "GB", "NL", "AT"),
    "street": ("Street", "Avenue", "Road", "Lane", "Drive", "Boulevard"),
    "month": tuple(
        "January February March April May June July August September October November December".split()
    ),
    "year": ("19##", "20##"),
    "date": (
        "{year}-0#-##",
        "##/##/{year}",
        "##.##.{year}",
        "{month} {number}, {year}",
        "{number} {month} {year}",
    ),
    "user": ("{word}", "{word}.{word}", "{word}.##", "{word}##", "{word}_{word}"),
    "host": ("{word}.{tld}", "{word}#.{word}.{tld}"),
}

# Added to the corpus words so that there is something to sample even when the corpus is empty.
FILLER_WORDS = tuple(
    "the of and to in is was for with that it as on be at this from we they have".split()
)


def generate_synthetic_examples(
    words: Sequence[str], n_examples: int, seed: int = 0
) -> list[Example]:
    """Generate lines of ``words`` with one or two entities or hard negatives, some adjacent or before punctuation."""
    rng, words, examples = Random(seed), [*words, *FILLER_WORDS], []
    hard_negatives = [
        template
        for templates in HARD_NEGATIVE_TEMPLATES.values()
        for template in templates
    ]
    for _ in range(n_examples):
        line, spans = "", []
        for _ in range(rng.randint(1, 2)):
            line += "".join(
                f"{word} " for word in rng.choices(words, k=rng.randint(0, 4))
            )
            if rng.random() < 0.45:
                line += _fill_template(rng.choice(hard_negatives), rng)
            else:
                kind = rng.choice(list(ENTITY_TEMPLATES))
                template, prefix = map(rng.choice, ENTITY_TEMPLATES[kind])
                start = len(line + prefix)
                line = line + prefix + _fill_template(template, rng)
                spans.append(Span(kind, start, len(line)))
                line += '"' * prefix.count('"')
            line += (
                rng.choice(
                    ["", "", "", "", ".", ",", rng.choice(string.punctuation) * 2]
                )
                + " "
            )
        examples.append(
            Example(line + " ".join(rng.choices(words, k=rng.randint(0, 4))), spans)
        )
    return examples


def _fill_template(template: str, rng: Random) -> str:
    def random_string(alphabet: str, *lengths: int) -> str:
        return "".join(rng.choices(alphabet, k=rng.choice(lengths)))

    generators = {
        "word": lambda: random_string(string.ascii_lowercase, 3, 5, 8),
        "Name": lambda: random_string(string.ascii_lowercase, 4, 6, 8).title(),
        "number": lambda: str(rng.randint(1, 10 ** rng.randint(1, 3))),
        "byte": lambda: str(rng.randint(0, 255)),
        "large": lambda: str(rng.randint(256, 9999)),
        "hex": lambda: random_string("0123456789abcdef", 2, 4, 4),
        "digest": lambda: random_string("0123456789abcdef", 32, 40, 64),
        "random": lambda: random_string(
            string.ascii_letters + string.digits, 20, 32, 36
        )
        + random_string(string.digits, 1),
    }

    def expand_placeholder(match: re.Match) -> str:
        if not match[1]:
            return random_string(string.digits, 1)
        return (
            _fill_template(rng.choice(PLACEHOLDER_VALUES[match[1]]), rng)
            if match[1] in PLACEHOLDER_VALUES
            else generators[match[1]]()
        )

    return re.sub(r"#|\{(\w+)\}", expand_placeholder, template)
