"""URL filtering with a token index, using native Spark expressions.

Each rule is compiled to a regular expression and indexed by one token that every matching URL must
contain: the one that is rarest among the URLs. An equi-join on a URL's tokens finds its few
candidate rules, and only those are evaluated. Cost scales with the candidates, not the rule count.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapmart.llm.columns import (
    ascii_lower,
    pack_input_row,
    null_to_empty,
    unpack_input_row,
)
from snapmart.operators.joins import lookup
from snapmart.operators.sizing import SizedFrame, materialize
from snapmart.operators.sparse import sparse_lookup

ALLOW, BLOCK = "allow", "block"

_URL_PARTS = r"://([^/?#]*)([^?#]*)([^#]*)"
_TOKEN_PATTERN = "[a-z0-9]+"
# An alphanumeric token that a URL cannot extend: not adjacent to a wildcard or an unanchored end.
_WHOLE_TOKEN_PATTERN = "(?<=[^a-z0-9*])[a-z0-9]+(?=[^a-z0-9*])"
# Every URL has this token, so rules without a whole token are still evaluated.
_CATCH_ALL_TOKEN = ""
_HOST_OR_SUBDOMAIN = r"\A//(?:[^/?]*\.)?"


def compile_site_rules(sites: DataFrame) -> DataFrame:
    """Compile site rules from rows of ``host``, ``path`` and ``verdict``.

    A rule matches its host and all subdomains if the URL's path starts with the rule's path. A null
    or empty path matches every path. Rows without a host or verdict are ignored.
    """
    host = ascii_lower(F.col("host"))
    path = null_to_empty("path")
    regex = F.concat(
        F.lit(_HOST_OR_SUBDOMAIN),
        _escape_regex(host),
        F.lit("(?![^/?])"),
        _escape_regex(path),
    )
    index_text = F.concat(F.lit("."), host, F.lit("/"), path)
    return _compile_rules(sites, F.concat(host, path), regex, index_text, is_site=True)


def compile_pattern_rules(patterns: DataFrame) -> DataFrame:
    """Compile Adblock-style rules from rows of ``pattern`` and ``verdict``.

    Patterns are matched against the host, path and query, ignoring ASCII case. ``*`` matches any
    text, and ``^`` matches the start, the end, or a character other than an ASCII letter or digit.
    A leading ``||`` anchors to the start of the host or one of its labels, and a trailing ``|``
    anchors to the end. Rows without a pattern or verdict are ignored.
    """
    pattern = F.col("pattern")
    body = _escape_regex(F.regexp_replace(pattern, r"\A\|\||\|\z", ""))
    body = F.replace(body, F.lit(r"\*"), F.lit(".*"))
    body = F.replace(body, F.lit(r"\^"), F.lit(r"(?:[^a-z0-9]|\z)"))
    start_anchor = F.when(pattern.startswith("||"), _HOST_OR_SUBDOMAIN).otherwise("")
    end_anchor = F.when(pattern.endswith("|"), r"\z").otherwise("")
    regex = F.concat(F.lit("(?is)"), start_anchor, body, end_anchor)
    return _compile_rules(patterns, pattern, regex, pattern, is_site=False)


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Add the ``host``, ``path``, ``verdict`` and deciding rule for each ``url``.

    ``rules`` is any union of the outputs of ``compile_site_rules`` and ``compile_pattern_rules``.
    The longest matching site rule takes precedence and is reported in ``rule``. Otherwise, the
    longest matching pattern applies and is reported in ``pattern``. If nothing matches, the verdict
    is ``default``. Between rules of equal length, block takes precedence.

    The host runs from the first ``://`` to ``/``, ``?``, ``#`` or the end, with ASCII letters
    lowercased, and the path from there to ``?``, ``#`` or the end. Both are empty if the URL is
    null or has no ``://``. Every input row is returned once, including duplicates, and empty input
    returns no rows. Output columns replace input columns of the same name.
    """
    parts = [
        F.regexp_extract(null_to_empty("url"), _URL_PARTS, group) for group in (1, 2, 3)
    ]
    host = ascii_lower(parts[0])
    path = parts[1]
    query = parts[2]
    address = F.concat(F.lit("//"), host, path, query).alias("address")

    addresses = materialize(pages.select(address).distinct()).frame
    tokens = F.array_distinct(
        F.regexp_extract_all(ascii_lower(F.col("address")), F.lit(_TOKEN_PATTERN), 0)
    )
    tokenized = addresses.withColumn(
        "token", F.explode(F.array_append(tokens, _CATCH_ALL_TOKEN))
    )
    precedence = F.struct("is_site", F.length("name"), "verdict", "name")
    best_matches = (
        lookup(tokenized, index_rules(rules, tokenized), ["token"], "inner")
        .where(F.regexp_like("address", "regex"))
        .groupBy("address")
        .agg(F.max(precedence).alias("winner"))
        .select("address", "winner.is_site", "winner.verdict", "winner.name")
    )

    packed = pack_input_row(pages, address, host.alias("host"), path.alias("path"))
    classified = sparse_lookup(
        packed, materialize(best_matches), ["address"]
    ).withColumns(
        {
            "rule": F.when(F.col("is_site"), F.col("name")),
            "verdict": F.coalesce("verdict", F.lit(default)),
            "pattern": F.when(~F.col("is_site"), F.col("name")),
        }
    )
    return unpack_input_row(classified, "host", "path", "rule", "verdict", "pattern")


def index_rules(rules: DataFrame, url_tokens: DataFrame) -> SizedFrame:
    """Return one row per rule, keyed by its ``token`` that occurs in the fewest URLs."""
    rule_tokens = materialize(
        rules.withColumn("token", F.explode_outer("tokens")).drop("tokens")
    )
    distinct_tokens = rule_tokens.derive(rule_tokens.frame.select("token").distinct())
    token_groups = lookup(
        url_tokens.select("token"), distinct_tokens, ["token"], "left_semi"
    ).groupBy("token")
    sort_key = F.struct(F.coalesce("count", F.lit(0)), -F.length("token"), "token")
    return materialize(
        lookup(rule_tokens.frame, materialize(token_groups.count()), ["token"])
        .groupBy("name", "verdict", "is_site", "regex")
        .agg(
            F.coalesce(F.min(sort_key)["token"], F.lit(_CATCH_ALL_TOKEN)).alias("token")
        )
    )


def _compile_rules(
    df: DataFrame, name: Column, regex: Column, index_text: Column, is_site: bool
) -> DataFrame:
    verdict_error = F.raise_error(
        F.concat(F.lit("A verdict is allow or block, not "), "verdict")
    )
    verdict = F.when(F.col("verdict").isin(ALLOW, BLOCK), F.col("verdict")).otherwise(
        verdict_error
    )
    return df.where((name != "") & F.isnotnull("verdict")).select(
        name.alias("name"),
        verdict.alias("verdict"),
        F.lit(is_site).alias("is_site"),
        regex.alias("regex"),
        F.regexp_extract_all(
            ascii_lower(index_text), F.lit(_WHOLE_TOKEN_PATTERN), 0
        ).alias("tokens"),
    )


def _escape_regex(text: Column) -> Column:
    return F.regexp_replace(text, r"\p{Punct}", r"\\$0")
