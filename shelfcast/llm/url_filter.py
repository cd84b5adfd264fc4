"""Allow and block rules for URLs, as a sort-merge range join in plain DataFrame operations.

With its labels reversed, a host is a prefix of all its subdomains, and a prefix is an interval of
the sorted keys. Prefix intervals nest, so a sweep over rules and URLs in key order pushes a rule
at the start of its interval and pops it at the end. One sweep finds the rule hosts that match each
URL, and a second finds the matching rule paths for each of those hosts. Rules are never broadcast or
cross-joined with URLs, so there may be any number of them, even for a single host.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    bit_xor,
    coalesce,
    col,
    concat,
    encode,
    expr,
    getbit,
    inline,
    length,
    lit,
    regexp_extract,
    reverse,
    shiftright,
    split,
    struct,
    substring,
    translate,
    when,
)

from shelfcast.llm.frames import restore_input_rows, salt
from shelfcast.llm.sweep import with_running_aggregates

ALLOW, BLOCK = "allow", "block"

_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_TARGET_KEY = ["host", "path", "salt"]


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    id_col: str = "page_id",
    url_col: str = "url",
) -> DataFrame:
    """Add each URL's ``host`` and ``path``, its best matching ``rule``, and the ``verdict``.

    ``rules`` has columns ``host``, ``path`` and ``verdict``. A rule matches its host and all subdomains if
    its path is a prefix of the URL's. The longest rule takes precedence, then the longer host, then a block.
    If no rule matches, ``rule`` is null and the verdict is ``default``.

    The host follows the first ``://`` and is lowercased (ASCII only); the path ends before ``?`` or
    ``#``. Both are empty for a null URL or one without ``://``. Duplicate rows get the same verdict.
    Rules without a host or a valid verdict are ignored, and a null path matches every path.
    """
    url = coalesce(url_col, lit(""))
    rows = pages.select(
        _ascii_lower(regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)).alias("host"),
        regexp_extract(url, _HOST_AND_PATH_PATTERN, 2).alias("path"),
        salt(id_col).alias("salt"),
        struct("*").alias("row"),
    )
    rules = rules.where((col("host") != "") & col("verdict").isin(ALLOW, BLOCK)).select(
        _reverse_host_key(_ascii_lower(col("host"))).alias("key"),
        coalesce("path", lit("")).alias("path"),
        (col("verdict") == BLOCK).alias("blocks"),
    )
    targets = (
        rows.select(*_TARGET_KEY)
        .distinct()
        .withColumn("key", _reverse_host_key(col("host")))
    )
    host_matches = _join_prefix_rules(
        targets, rules.withColumn("blocks", lit(False))
    ).select(
        *_TARGET_KEY,
        substring("key", 1, col("length")).alias("key"),
        col("length").alias("host_length"),
    )
    path_key = concat("key", encode(concat(lit("#"), "path"), "utf-8"))
    path_matches = _join_prefix_rules(
        host_matches.withColumn("key", path_key), rules.withColumn("key", path_key)
    )

    # Lengths are in bytes of the key, which includes a dot after the host and a "#" separator before the path.
    rule = expr(
        "string(substr(binary(host), 1 - host_length) || substr(binary(path), 1, length - host_length - 1))"
    )
    precedence = struct(length(rule), "host_length", "blocks", rule.alias("rule"))
    best_matches = path_matches.groupBy(*_TARGET_KEY).agg(
        F.max(precedence).alias("winner")
    )
    verdict = (
        when(col("winner.blocks"), BLOCK)
        .when(~col("winner.blocks"), ALLOW)
        .otherwise(default)
    )
    joined = rows.join(best_matches, _TARGET_KEY, "left")
    return restore_input_rows(
        joined,
        host=col("host"),
        path=col("path"),
        rule=col("winner.rule"),
        verdict=verdict,
    )


def _ascii_lower(host: Column) -> Column:
    return translate(host, _UPPER_CASE, _UPPER_CASE.lower())


def _reverse_host_key(host: Column) -> Column:
    """Build a binary key from the reversed host labels: ``www.example.com`` becomes ``com.example.www.``"""
    return encode(
        concat(array_join(reverse(split(host, r"\.")), "."), lit(".")), "utf-8"
    )


def _join_prefix_rules(targets: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each target to every rule whose ``key`` is a prefix of its own, adding the rule's ``length`` and ``blocks``.

    All rules on the stack are prefixes of the current key, so a (length, verdict) slot identifies each.
    The stack is therefore a bitmask with one bit per slot, which a rule toggles at both ends of its interval.
    """
    rules = rules.select(
        "key", struct(length("key").alias("length"), "blocks").alias("slot")
    ).distinct()
    # Safe to collect: there are at most two slots per byte of the longest rule.
    distinct_slots = sorted(
        row.slot for row in rules.select("slot").distinct().collect()
    )
    slots = array(*(struct(*map(lit, slot)) for slot in distinct_slots)).cast(
        "array<struct<length:int,blocks:boolean>>"
    )
    bitmasks = {
        f"stack_{word}": expr(
            f"if(bit DIV 64 = {word}, shiftleft(1L, int(bit % 64)), 0L)"
        )
        for word in range(len(distinct_slots) // 64 + 1)
    }

    # The byte FF never occurs in UTF-8, so appending it gives an upper bound for all keys with the rule's prefix.
    endpoints = rules.withColumn(
        "bit", array_position(slots, col("slot")) - 1
    ).selectExpr(
        "explode(array(key, concat(key, X'FF'))) AS key", "false AS is_target", "bit"
    )
    events = endpoints.unionByName(
        targets.withColumn("is_target", lit(True)), allowMissingColumns=True
    )
    targets_with_masks = with_running_aggregates(
        events, ["key", "is_target", *_TARGET_KEY], bit_xor, bitmasks
    ).where("is_target")
    active_rules = F.filter(
        slots,
        lambda _, bit: getbit(array(*bitmasks)[shiftright(bit, 6)], bit % 64) == 1,
    )
    return targets_with_masks.select(*targets.columns, inline(active_rules))
