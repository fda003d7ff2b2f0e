"""A small labelled dataset for bootstrapping the PII tagger. All names, numbers and addresses are synthetic."""

from __future__ import annotations

import random
import string

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from keelstar.llm.pii_patterns import Span

# Template placeholders: # is a digit, ^ a number up to 255, ~ a hex digit, * a word and ! a capitalised word.
_PII_TEMPLATES = {
    "email": [
        "*@*.com",
        "*.*@*.org",
        "*.##@*#.*.com",
        "!_!@*-*.net",
        "*###@*.*.*",
        "* [at] * [dot] com",
        "*(at)*.org",
    ],
    "ip": [
        "^.^.^.^",
        "^.^.^.^",
        "~~~~:~~~:~~~~:~:~~~~:~~~~:~~~:~~~~",
        "2001:db8:~~~~:~~~~:~~~~:~~~~:~~~~:~~~~",
    ],
    "card": [
        "#" * 16,
        "#" * 15,
        "#### #### #### ####",
        "####-####-####-####",
        "####.####.####.####",
    ],
    "phone": [
        "+# (###) ###-####",
        "+## ## #### ####",
        "+##########",
        "(###) ###-####",
        "###-###-####",
        "###.###.####",
    ],
    "ssn": ["###-##-####"],
    "name": ["!", "! !", "! !-!"],
}
_CONTEXT_PREFIXES = {
    "email": ["", "", "email:", "write to", "contact"],
    "ip": ["", "", "ip", "host", "from"],
    "card": ["", "", "card", "card number:"],
    "phone": ["", "", "phone:", "tel.", "call"],
    "ssn": ["", "ssn:", "social security number"],
    "name": ["Mr.", "Mrs.", "Ms.", "Dr.", "Prof.", "Mr", "Mrs", "Dear", "my name is"],
}
# Hard negatives that resemble PII: dates, times, amounts, versions, serial numbers, keys, URLs, headings and symbols.
_NON_PII_TEMPLATES = [
    *[
        "####-##-##",
        "##/##/####",
        "##.##.####",
        "##:##",
        "##:##:##",
        "####-####",
        "(####)",
        "(###)",
        "[##]",
    ],
    *[
        "#",
        "##",
        "###",
        "####",
        "#### ####",
        "## ### ###",
        "#,###.##",
        "$##.##",
        "##%",
        "+#",
        "# + ## = ##",
    ],
    *[
        "version #.#.",
        "#.#.##",
        "v#.##",
        "order ########",
        "###-#-##-######-#",
        "pages ###-###",
        "CC BY-SA #.#.",
    ],
    *[
        "*=~~~~~~~~~~~~~~~~~~",
        '* = "~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~"',
        "AB#CDE#FGH##",
        "https://*.org/*/###",
        "@*",
    ],
    *[
        "! ! !",
        "the ! !",
        "*. ! *",
        "* is !",
        "* at *",
        "* | * | *",
        "*$$$ *%%% *&&&",
        "*.*",
        "*-*",
        "*?? *??",
    ],
    *[
        "! ! ! ! ! !",
        "!. ! ! ! !",
        "!. !. ! *",
        "!. ! *",
        "! Is ! ! !",
        "How To ! ! !",
        "*.* *.* *.*",
        "*.com",
    ],
    *[
        "* *. ! ! * *",
        "*. ! ! *, *",
        "!. ! ! * *",
        "*, ! ! * *",
        "*. ! !-! *",
        "* is ! ! *",
    ],
]
# Words from the templates and context prefixes that do not indicate PII on their own.
_COMMON_WORDS = "at at at dot com to from is my name number call card host write contact the".split()


def generate_synthetic_examples(spark: SparkSession, rows: int = 2000) -> DataFrame:
    """Generate deterministic lines of ``text`` with their ``spans``. Extend the result with your own labelled rows."""
    rng = random.Random(0)
    texts, spans = zip(*(_generate_example(rng) for _ in range(rows)))
    table = pa.table(
        {
            "text": texts,
            "spans": [[span._asdict() for span in line_spans] for line_spans in spans],
        }
    )
    return spark.createDataFrame(table)


def _generate_example(rng: random.Random) -> tuple[str, list[Span]]:
    text, spans = "", []
    for _ in range(rng.randint(1, 3)):
        text += _random_filler(rng)
        if rng.random() < 0.5:
            kind = rng.choice(list(_PII_TEMPLATES))
            text += f"{rng.choice(_CONTEXT_PREFIXES[kind])} ".lstrip()
            value = _fill_template(rng.choice(_PII_TEMPLATES[kind]), rng)
            spans.append(Span(kind, len(text), len(text) + len(value)))
            if kind == "name":
                # A capitalised word directly after a name would look like part of the name.
                value += rng.choice(
                    [",", ".", f" {_random_word(rng)}", f" {_random_word(rng)}"]
                )
        else:
            value = _fill_template(rng.choice(_NON_PII_TEMPLATES), rng)
        text += value + rng.choice([" ", " ", " ", ", ", ". "])
    return text + _random_filler(rng), spans


def _random_filler(rng: random.Random) -> str:
    case_fns = rng.choices(
        [str.lower, str.title, str.upper], [14, 1, 1], k=rng.randint(0, 3)
    )
    if rng.random() < 0.1:
        case_fns = [str.title] * 6
    words = (
        case_fn(rng.choice([_random_word(rng), rng.choice(_COMMON_WORDS)]))
        for case_fn in case_fns
    )
    return "".join(
        word
        + rng.choices([" ", ", ", ". ", f"{_random_punctuation(rng)} "], [12, 1, 1, 2])[
            0
        ]
        for word in words
    )


def _random_punctuation(rng: random.Random) -> str:
    return rng.choice(["", " "]) + rng.choice(string.punctuation) * rng.randint(1, 3)


def _fill_template(template: str, rng: random.Random) -> str:
    generators = {
        "#": lambda: rng.choice(string.digits),
        "^": lambda: str(rng.randrange(rng.choice([10, 256, 256]))),
        "~": lambda: rng.choice("0123456789abcdef"),
        "*": lambda: _random_word(rng),
        "!": lambda: _random_word(rng).title(),
    }
    return "".join(
        generators[char]() if char in generators else char for char in template
    )


def _random_word(rng: random.Random) -> str:
    return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(4, 9)))
