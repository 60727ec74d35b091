"""Allow or block pages using host and path rules, without joining the pages to the rules.

Every candidate rule that could match a URL is generated from the URL itself. A Bloom filter cascade built over all
candidate keys in the corpus then gives an exact membership test against the rule list.
"""

from __future__ import annotations

import math
import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    explode,
    flatten,
    from_json,
    greatest,
    left,
    lit,
    md5,
    pmod,
    regexp_extract,
    size,
    split,
    struct,
    transform,
    translate,
    unhex,
    when,
    zip_with,
)

from tillhouse.llm.bloom import MAX_CASCADE_KEYS, build_cascade
from tillhouse.llm.staging import settle

ALLOW, BLOCK = "allow", "block"
RULES_SCHEMA = "action string, host string, path string"
_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    rules_per_cascade: int = MAX_CASCADE_KEYS // 2,
) -> DataFrame:
    """Return ``(page_id, host, path, rule, verdict)`` for each ``(page_id, url)`` row.

    A rule ``(action, host, path)`` matches its host and all subdomains when its path is a prefix of the URL's.
    The longest match wins; ties go to a block rule, then to the rule that sorts last. If no rule matches, the
    verdict is ``default``. A null URL, or one without ``://``, has an empty host and path. Duplicate pages and
    pages with a null id are evaluated normally. Rules without a host or a known action are ignored, and a null
    path matches every path.

    Rule lists longer than ``rules_per_cascade`` are applied in hash buckets to bound the data sent to each task.
    """
    valid_rules = rules.filter(
        col("action").isin(ALLOW, BLOCK) & (col("host") != "")
    ).select(
        "action",
        _lowercase_ascii(col("host")).alias("host"),
        coalesce("path", lit("")).alias("path"),
    )
    shape = array(size(split("host", r"\.")), F.length("path"))
    rule_count, rule_shapes = valid_rules.agg(count("*"), collect_set(shape)).first()
    rule_digests = valid_rules.select(
        _hash_rule(col("action"), concat("host", "path")).alias("digest")
    )

    url = coalesce("url", lit(""))
    evaluated = pages.select(
        "page_id",
        _lowercase_ascii(regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)).alias("host"),
        regexp_extract(url, _HOST_AND_PATH_PATTERN, 2).alias("path"),
        lit(None)
        .cast("struct<length: int, action: string, rule: string>")
        .alias("best"),
    ).withColumn("keys", _build_candidate_rules(sorted(rule_shapes)))
    digests = transform("keys", lambda key: _hash_rule(key.action, key.rule))
    all_candidates = evaluated.select(explode(digests).alias("digest"))

    num_buckets = math.ceil(rule_count / rules_per_cascade)
    for bucket in range(num_buckets):
        cascade = build_cascade(
            rule_digests.filter(pmod(F.hash("digest"), lit(num_buckets)) == bucket),
            all_candidates,
        )
        matches = zip_with(
            "keys", cascade.lists(digests), lambda key, is_rule: when(is_rule, key)
        )
        evaluated = (settle(evaluated) if bucket else evaluated).withColumn(
            "best", greatest("best", array_max(matches))
        )
    verdict = coalesce("best.action", lit(default))
    return evaluated.select(
        "page_id", "host", "path", "best.rule", verdict.alias("verdict")
    )


def _build_candidate_rules(rule_shapes: list[list[int]]) -> Column:
    """Build a row's candidate rules for each (host label count, path length) pair in ``rule_shapes``."""
    candidates = transform(
        from_json(lit(str(rule_shapes)), "array<array<int>>"),
        lambda shape: concat(
            call_function("substring_index", col("host"), lit("."), -shape[0]),
            left("path", shape[1]),
        ),
    )

    def expand_actions(rule: Column) -> Column:
        length = F.length(rule).alias("length")
        return array(
            *(
                struct(length, lit(action).alias("action"), rule.alias("rule"))
                for action in (ALLOW, BLOCK)
            )
        )

    return flatten(transform(array_distinct(candidates), expand_actions))


def _hash_rule(action: Column, rule: Column) -> Column:
    return unhex(md5(concat_ws(" ", action, rule)))


def _lowercase_ascii(host: Column) -> Column:
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)
