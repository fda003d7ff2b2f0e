"""Find and redact credentials using only built-in Spark functions, without a shuffle.

Regex patterns detect credentials with a known format. Other long tokens are scanned with a sliding window
over their runs of each character class. A token is reported if any window's Shannon entropy reaches that
class's threshold, unless the token matches the allow-list.
"""

from __future__ import annotations

import math
import re
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelstar.llm.spans import let, find_match_spans, redact
from keelstar.llm.tasks import sanitize_text


@dataclass(frozen=True)
class SecretPattern:
    """A regex rule. Matches are leftmost and non-overlapping; ``group`` needs at least ``min_length`` characters."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


@dataclass(frozen=True)
class CharacterClass:
    """An entropy rule that flags ``window`` consecutive ``alphabet`` characters with entropy >= ``min_bits``."""

    name: str
    alphabet: str
    window: int
    min_bits: float


PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    SecretPattern("access", "AKIA[A-Z0-9]{16,}"),
    SecretPattern("hex", "[0-9a-f]{24,}"),
)
# Each threshold is about two standard deviations below the mean entropy of a random window.
CHARACTER_CLASSES = (
    CharacterClass("hex", string.hexdigits, 20, 3.0),
    CharacterClass("base32", string.ascii_uppercase + string.digits, 20, 3.5),
    CharacterClass("base64", string.ascii_letters + string.digits + "+/_-", 24, 4.0),
)
# Common high-entropy false positives: words and identifiers without digits,
# numbers, UUIDs, placeholders, alphabets, integrity hashes, and paths or slugs with several consecutive words.
ALLOW_LIST = (
    "^[^0-9]*+$",
    "^[0-9]*+$",
    "(?i)[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}",
    "(?i)example|sample|dummy|placeholder|changeme",
    "(?i)abcdefgh|0123456789",
    "^sha(1|256|384|512)-",
    "(^|[/_-])[a-z]{3,}+[/_-][a-z]{3,}+([/_-]|$)",
)

# Fixed-point unit for sums of count * log2(count), so rounding errors do not accumulate as the window slides.
_MASS_UNIT = 1e-9


def find_secrets(
    docs: DataFrame,
    text_column: str = "text",
    patterns: Sequence[SecretPattern] = PATTERNS,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Add or replace the ``secrets`` column with the spans (kind, start, end) detected in each full text.

    Offsets are zero-based code point positions with exclusive ends. Spans are sorted by start, then by pattern
    order, with entropy findings last; spans of different kinds may overlap. An entropy finding covers its
    whole token and has the kind ``entropy_<class>``, named after the first class that flags it. The
    allow-list suppresses entropy findings only.

    Null and empty texts have no spans. Rows are scanned independently, so duplicate rows and nulls in other
    columns pass through unchanged.
    """

    def find_spans(text: Column) -> Column:
        findings = [
            *(_find_pattern_spans(text, pattern) for pattern in patterns),
            _find_entropy_spans(text, classes, allow_list),
        ]
        sorted_spans = F.sort_array(
            F.concat(*(_with_rank(spans, rank) for rank, spans in enumerate(findings)))
        )
        return F.transform(sorted_spans, lambda span: _make_span(span.kind, span))

    return docs.withColumn("secrets", let(sanitize_text(text_column), find_spans))


def redact_secrets(
    docs: DataFrame, text_column: str = "text", replacement: str = "[SECRET]"
) -> DataFrame:
    """Redact the spans added by ``find_secrets``. Overlapping spans are merged; null texts stay null."""
    return redact(docs, "secrets", text_column, replacement)


def max_window_entropy(run: Column, char_class: CharacterClass) -> Column:
    """Return a run's maximum window entropy in bits per character, or null if the run is shorter than the window.

    Entropy is ``log2(window) - mass / window``, where ``mass`` is the sum of ``count * log2(count)`` over all
    symbols. Each step changes two counts, so only two terms are updated. The window initially holds only padding.
    """
    window = char_class.window
    masses = [
        round(count * math.log2(max(count, 1)) / _MASS_UNIT)
        for count in range(window + 1)
    ]
    mass_deltas = F.expr(
        f"array({', '.join(f'{after - before}L' for before, after in zip(masses, masses[1:]))})"
    )
    initial_counts = F.concat(
        F.array(F.lit(window)), F.array_repeat(F.lit(0), len(char_class.alphabet))
    )

    def make_state(counts: Column, mass: Column, min_mass: Column) -> Column:
        return F.struct(
            counts.alias("counts"), mass.alias("mass"), min_mass.alias("least")
        )

    def find_min_mass(symbols: Column) -> Column:
        def slide_window(acc: Column, index: Column) -> Column:
            incoming = symbols[index]
            outgoing = F.coalesce(F.get(symbols, index - window), F.lit(0))
            delta = (
                mass_deltas[acc.counts[incoming]]
                - mass_deltas[acc.counts[outgoing] - 1]
            )
            mass = acc.mass + F.when(incoming == outgoing, 0).otherwise(delta)
            counts = F.transform(
                acc.counts,
                lambda count, symbol: count
                + (symbol == incoming).cast("int")
                - (symbol == outgoing).cast("int"),
            )
            return make_state(
                counts, mass, F.when(index >= window - 1, F.least(acc.least, mass))
            )

        initial_state = make_state(
            initial_counts, F.lit(masses[window]).cast("long"), F.lit(None).cast("long")
        )
        return F.aggregate(
            F.sequence(F.lit(0), F.size(symbols) - 1), initial_state, slide_window
        ).least

    symbol_ids = F.transform(
        F.split(run, ""),
        lambda character: F.position(character, F.lit(char_class.alphabet)),
    )
    return F.when(
        F.length(run) >= window,
        math.log2(window) - let(symbol_ids, find_min_mass) * (_MASS_UNIT / window),
    )


def _find_pattern_spans(text: Column, rule: SecretPattern) -> Column:
    def is_long_enough(match: Column) -> Column:
        return (
            F.length(F.regexp_extract(match.value, rule.pattern, rule.group))
            >= rule.min_length
        )

    matches = F.filter(find_match_spans(text, rule.pattern), is_long_enough)
    return F.transform(matches, lambda match: _make_span(F.lit(rule.kind), match))


def _find_entropy_spans(
    text: Column, classes: Sequence[CharacterClass], allow_list: Sequence[str]
) -> Column:
    def detect_kind(token: Column, char_class: CharacterClass) -> Column:
        runs = F.regexp_extract_all(
            token, F.lit(_run_pattern(char_class.alphabet, char_class.window)), 0
        )
        is_high_entropy = F.exists(
            runs, lambda run: max_window_entropy(run, char_class) >= char_class.min_bits
        )
        return F.when(is_high_entropy, f"entropy_{char_class.name}")

    def classify_token(token: Column) -> Column:
        is_allowed = token.value.rlike(
            "|".join(f"(?:{pattern})" for pattern in allow_list) or "(?!)"
        )
        return _make_span(
            F.when(
                ~is_allowed, F.coalesce(*(detect_kind(token.value, c) for c in classes))
            ),
            token,
        )

    alphabet = "".join(char_class.alphabet for char_class in classes)
    candidates = find_match_spans(
        text, _run_pattern(alphabet, min(char_class.window for char_class in classes))
    )
    return F.filter(
        F.transform(candidates, classify_token), lambda span: span.kind.isNotNull()
    )


def _run_pattern(alphabet: str, min_length: int) -> str:
    char_pattern = f"[{re.escape(''.join(sorted(set(alphabet))))}]"
    return f"(?<!{char_pattern}){char_pattern}{{{min_length},}}+"


def _make_span(kind: Column, bounds: Column) -> Column:
    return F.struct(
        kind.alias("kind"), bounds.start.alias("start"), bounds.end.alias("end")
    )


def _with_rank(spans: Column, rank: int) -> Column:
    def to_sort_key(span: Column) -> Column:
        return F.struct(
            span.start.alias("start"),
            F.lit(rank),
            span.end.alias("end"),
            span.kind.alias("kind"),
        )

    return F.transform(spans, to_sort_key)
