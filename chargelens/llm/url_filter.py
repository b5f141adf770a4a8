"""URL allow and block rules, matched through a Bloom filter cascade using only DataFrame functions.

Each URL generates one candidate key per rule that could match it: an action, a host suffix and a path prefix.
The cascade is built over the candidate keys of all URLs, so lookups are exact and pages are evaluated map-side,
with no join or shuffle.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    left,
    length,
    lit,
    parse_json,
    raise_error,
    regexp_extract,
    size,
    split,
    struct,
    to_json,
    transform,
    translate,
    when,
)

from chargelens.distributed.workspace import materialize
from chargelens.llm.bloom_cascade import CascadeTooLargeError, build_cascade
from chargelens.llm.frames import pack_columns, unpack_columns

ACTIONS = ("allow", "block")
# A hostname has at most 127 labels. These two limits bound the number of candidate keys per URL.
MAX_RULE_LABELS = 127
MAX_RULE_PATH = 2048


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``; empty if missing."""
    return _ascii_lower(coalesce(regexp_extract(url, r"://([^/?#]*)", 1), lit("")))


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``; empty if the URL is null or has no ``://``."""
    return coalesce(regexp_extract(url, r"://[^/?#]*([^?#]*)", 1), lit(""))


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    *,
    url: str = "url",
    default: str = "allow",
    max_filter_bytes: int = 8 << 20,
) -> DataFrame:
    """Add the columns ``host``, ``path``, ``rule`` (the best matching rule's host and path) and ``verdict``.

    ``rules`` has columns (action, host, path). A rule matches its host and all subdomains if its path is a prefix
    of the URL's path. The longest match wins; ties go to the longer host, then to ``block``. If nothing matches,
    as for a null URL, the rule is null and the verdict is ``default``. Rules with no host or an unknown action are
    ignored, and a null rule path is treated as empty. The row count is preserved, and existing columns with the
    output names are overwritten.

    ``pages`` is read twice and must return the same URLs both times. If the filters would exceed
    ``max_filter_bytes`` (a few million rules), this falls back to a join on the keys, with the same result.
    """
    rules = rules.select(
        "action", _ascii_lower(col("host")).alias("host"), "path"
    ).fillna("", ["path"])
    rules = rules.filter(col("action").isin(*ACTIONS) & (col("host") != ""))
    rule_keys = rules.select(
        _rule_key(col("action"), col("host"), col("path")).alias("key")
    )
    rows = pack_columns(pages, host=url_host(col(url)), path=url_path(col(url)))
    keys = _candidate_rule_keys(rules)
    try:
        cascade = build_cascade(rule_keys, rows.select(explode(keys)), max_filter_bytes)
        with_best_match = rows.withColumn(
            "best", array_max(F.filter(keys, cascade.contains))
        )
    except CascadeTooLargeError:
        matches = rows.select("host", "path", explode(keys).alias("key")).join(
            rule_keys, "key", "left_semi"
        )
        best_matches = materialize(
            matches.groupBy("host", "path").agg(F.max("key").alias("best"))
        )
        with_best_match = rows.join(best_matches, ["host", "path"], "left")
    output_cols = {
        "rule": concat("best.host", "best.path"),
        "verdict": coalesce("best.action", lit(default)),
    }
    return unpack_columns(
        with_best_match.withColumns(output_cols), "host", "path", *output_cols
    )


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _rule_key(action: Column, host: Column, path: Column) -> Column:
    """Build a struct key for a rule, ordered so that higher-precedence rules compare greater."""
    lengths = [
        (length(host) + length(path)).alias("length"),
        length(host).alias("host_length"),
    ]
    return struct(
        *lengths, action.alias("action"), host.alias("host"), path.alias("path")
    )


def _candidate_rule_keys(rules: DataFrame) -> Column:
    """Build candidate keys from ``host`` and ``path``, one per (action, label count, path length) in ``rules``."""
    n_labels = size(split("host", r"\."))
    path_length = length("path")
    limit_error = raise_error(
        f"A rule may have {MAX_RULE_LABELS} host labels and {MAX_RULE_PATH} path characters."
    )
    validated = when(
        (n_labels > MAX_RULE_LABELS) | (path_length > MAX_RULE_PATH), limit_error
    ).otherwise(n_labels)
    shape = struct("action", validated.alias("labels"), path_length.alias("length"))
    shapes_json = rules.agg(to_json(collect_set(shape))).first()[0]
    shapes = parse_json(lit(shapes_json)).cast(
        "array<struct<action string, labels int, length int>>"
    )

    def build_key(shape: Column) -> Column:
        host_suffix = call_function(
            "substring_index", col("host"), lit("."), -shape["labels"]
        )
        return _rule_key(shape["action"], host_suffix, left("path", shape["length"]))

    return transform(
        F.filter(shapes, lambda shape: shape["length"] <= path_length), build_key
    )
