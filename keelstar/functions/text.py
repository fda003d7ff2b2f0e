"""String normalisation and SQL quoting."""

from collections.abc import Iterable

_WORD_CHARACTERS = r"\p{L}\p{Nd}"


def quoted(value: str) -> str:
    """Quote a Python string as a SQL literal, escaping ``${name}`` to prevent Spark variable substitution."""
    return (
        "'"
        + value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
        + "'"
    )


def quoted_list(values: Iterable[str]) -> str:
    """Format Python strings as comma-separated SQL literals."""
    return ", ".join(map(quoted, values))


def proper_case(column: str) -> str:
    """Capitalise each alphanumeric token: "o'NEIL-évor" becomes "O'Neil-Évor".

    Spark's ``initcap`` only treats spaces as word boundaries. Most names are a single token and need no splitting.
    """

    def capitalise(word: str) -> str:
        return f"upper(left({word}, 1)) || lower(substr({word}, 2))"

    tokens_expr = f"regexp_extract_all({column}, r'[{_WORD_CHARACTERS}]+|[^{_WORD_CHARACTERS}]+', 0)"
    capitalise_lambda = (
        f"run -> IF(run RLIKE r'^[{_WORD_CHARACTERS}]', {capitalise('run')}, run)"
    )
    multi_token_expr = f"array_join(transform({tokens_expr}, {capitalise_lambda}), '')"
    return f"IF({column} RLIKE r'[^{_WORD_CHARACTERS}]', {multi_token_expr}, {capitalise(column)})"


def full_name(prefix: str, first_name: str, last_name: str) -> str:
    """Concatenate the title, first name and last name with single spaces. A null title is omitted."""
    return f"concat_ws(' ', {prefix}, {first_name}, {last_name})"
