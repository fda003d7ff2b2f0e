"""Allow or block URLs by pattern rules, using only built-in Spark functions.

Each rule is indexed by its literal token that is least frequent among the URLs. An equi-join on token finds
the candidate rules for each URL, and regular expressions are evaluated only for those candidates.
"""

from __future__ import annotations

import string
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keelstar.operators.frames import aggregate
from keelstar.operators.joins import lookup_join

VERDICTS = ("allow", "block")

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_TOKEN = "[A-Za-z0-9]+"
# A rule token is guaranteed to be a whole URL token only if it is not next to a wildcard or the end of the rule.
_LITERAL_TOKEN = "(?<![A-Za-z0-9*])[A-Za-z0-9]++(?=[^*])"
# Catch-all token added to every URL. Rules without a literal token are indexed under it.
_ANY_TOKEN = ""


def build_rule_table(spark: SparkSession, verdicts: Mapping[str, str]) -> DataFrame:
    """Build the rules DataFrame for ``filter_urls`` from a small mapping of rule to verdict."""
    verdict_map = F.create_map(
        *[F.lit(value) for pair in verdicts.items() for value in pair]
    ).cast("map<string, string>")
    return spark.range(1, numPartitions=1).select(
        F.explode(verdict_map).alias("rule", "verdict")
    )


def filter_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    id_column: str = "page_id",
    url_column: str = "url",
) -> DataFrame:
    """Add each page's ``host``, ``path``, best matching ``rule`` and ``verdict``, replacing columns of those names.

    The host follows the first ``://`` and has A-Z lower-cased; the path follows it up to ``?`` or ``#``.
    A rule such as ``example.com/de/`` matches that host and all its subdomains, with a prefix match on the path.
    ``*`` matches any characters within the host or within the path, and a rule that starts with ``/``
    matches every host. The longest rule takes precedence; ties prefer block rules, then lexicographic order.

    A URL that is null or lacks ``://`` has an empty host and path. If no rule matches, ``rule`` is null and
    the verdict is ``default``. Each input row produces one output row, even with a null or duplicate id. Rules
    that are null or empty, or whose verdict is neither allow nor block, are ignored.

    Args:
        rules: DataFrame of any size with ``rule`` and ``verdict``. Broadcast only if its measured size is small.
    """
    if default not in VERDICTS:
        raise ValueError(f"The default verdict must be one of {VERDICTS}.")
    url = F.coalesce(F.col(url_column).cast("string"), F.lit(""))
    host = _lower_ascii(F.regexp_extract(url, _HOST_AND_PATH, 1))
    path = F.regexp_extract(url, _HOST_AND_PATH, 2)
    # Salt the address key with the page hash to avoid skew on very common URLs.
    keys = [
        F.xxhash64(id_column).alias("page_hash"),
        _join_host_path(host, path).alias("address"),
    ]
    url_tokens = pages.select(*keys).withColumn(
        "token", F.explode(_tokens("address", _TOKEN))
    )

    matches = lookup_join(
        url_tokens,
        index_rules(rules, url_tokens),
        ["token"],
        "inner",
        matching="address RLIKE pattern",
    )
    best_rule_expr = "min(struct(-length(rule) AS shortness, verdict = 'allow' AS allows, rule, verdict))"
    best_matches = aggregate(matches, ["page_hash", "address"], best=best_rule_expr)

    keyed_pages = pages.select(
        F.struct("*").alias("page"), host.alias("host"), path.alias("path"), *keys
    )
    added_columns = ["host", "path", "rule", "verdict"]
    return keyed_pages.join(best_matches, ["page_hash", "address"], "left").select(
        *[
            F.col("page")[name].alias(name)
            for name in pages.drop(*added_columns).columns
        ],
        "host",
        "path",
        "best.rule",
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"),
    )


def index_rules(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Return each distinct rule with its regular expression and its literal ``token`` found in the fewest URLs."""
    valid_rules = rules.select("rule", "verdict").where(
        (F.col("rule") != "") & F.col("verdict").isin(*VERDICTS)
    )
    host = _lower_ascii(F.regexp_extract("rule", "^[^/]*", 0))
    address = _join_host_path(
        F.when(host == "", "*").otherwise(host), F.regexp_replace("rule", "^[^/]*", "")
    )
    escaped = F.regexp_replace(address, r"[\p{Punct}&&[^*]]", r"\\$0")
    pattern = F.concat(
        F.lit(r"^(?:[^#]*\.)?"), F.replace(escaped, F.lit("*"), F.lit("[^#]*"))
    )
    rule_tokens = valid_rules.select(
        "*",
        pattern.alias("pattern"),
        F.explode(_tokens(address, _LITERAL_TOKEN)).alias("token"),
    )

    matched_url_tokens = lookup_join(
        url_tokens, rule_tokens.select("token").distinct(), ["token"], "left_semi"
    )
    rule_token_counts = lookup_join(
        rule_tokens,
        aggregate(matched_url_tokens, ["token"], urls="count(*)"),
        ["token"],
    )
    rarest_token_expr = "min(struct(coalesce(urls, 0) AS urls, -length(token) AS shortness, token)).token"
    return aggregate(
        rule_token_counts, ["rule", "verdict", "pattern"], token=rarest_token_expr
    )


def _join_host_path(host: Column, path: Column) -> Column:
    """Concatenate host and path with a delimiter that cannot occur in either."""
    return F.concat(host, F.lit("#"), path)


def _tokens(address: Column | str, pattern: str) -> Column:
    return F.array_union(
        F.regexp_extract_all(address, F.lit(pattern), 0), F.array(F.lit(_ANY_TOKEN))
    )


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
