"""Detecting licences with ordered signature rules.

Running hundreds of regular expressions on every text would be slow, so a rule runs only on texts that have one of
its keywords. Rules overlap on purpose, from a bare name to a licence's own wording; where their detections
overlap too, the wider or more telling one stands. All of it happens within the row, in built-in functions.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    arrays_overlap,
    coalesce,
    concat,
    flatten,
    from_json,
    get,
    greatest,
    lit,
    regexp_extract,
    size,
    sort_array,
    substring_index,
    transform,
    when,
)

from ordermart.llm.documents import with_struct_fields, text_or_empty
from ordermart.llm.expressions import (
    TERM_PATTERN,
    ascii_lower,
    let,
    matches,
    record,
    prefix_scan,
)
from ordermart.llm.license_rules import RULES, Priority, Rule

_DETECTIONS_SCHEMA = "array<struct<label: string, pattern: string, priority: int, start: int, end: int, suppressed: boolean>>"


def scan_licenses(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Add each whole text's ``n_words``, ``detections``, ``licenses`` and ``score``.

    A detection is a rule's ``label``, ``pattern`` and ``priority`` with the words that it matched, from ``start``
    (counted from 0) up to ``end``. It is ``suppressed`` if it lies within another, or overlaps a neighbour of higher
    priority. Of two on the same words, the higher priority stands, and then the earlier rule. ``licenses`` are the
    sorted labels of those that stand, and ``score`` is the highest priority found, scaled to at most 1.

    A null text counts as empty: it has no words, no detections and a score of 0. Each row is scanned on its own,
    and other columns pass through unless they have one of the new names.
    """
    keywords = lit(
        sorted({keyword for rule in rules for keyword in rule.keywords})
    ).cast("array<string>")

    def scan(words: Column) -> Column:
        def detect(present: Column) -> Column:
            gated = F.filter(
                _rule_table(rules),
                lambda rule: arrays_overlap(rule["keywords"], present),
            )
            found = let(
                _tag_word_positions(words),
                lambda text: flatten(
                    transform(gated, lambda rule: _apply_rule(rule, text))
                ),
            )
            resolved = let(sort_array(found), _flag_suppressed)
            return when(size(present) > 0, resolved).otherwise(
                array().cast(_DETECTIONS_SCHEMA)
            )

        def summarize(detections: Column) -> Column:
            standing = F.filter(detections, lambda detection: ~detection["suppressed"])
            return record(
                n_words=size(words).cast("long"),
                detections=detections,
                licenses=sort_array(array_distinct(standing["label"])),
                score=coalesce(array_max(detections["priority"]), lit(0))
                / int(max(Priority)),
            )

        return let(let(array_intersect(words, keywords), detect), summarize)

    return with_struct_fields(
        docs, let(matches(ascii_lower(text_or_empty()), TERM_PATTERN), scan)
    )


def _tag_word_positions(words: Column) -> Column:
    """The words as `` first:0 second:1 ...``, so that a match spells out where it lies."""
    numbered = transform(
        words, lambda word, at: concat(lit(" "), word, lit(":"), at.cast("string"))
    )
    return array_join(numbered, "")


def _rule_table(rules: Sequence[Rule]) -> Column:
    """The rules as one constant, each with its ``order`` and a ``regex`` for its pattern among numbered words."""
    table = [
        rule._asdict()
        | {
            "order": order,
            "regex": " (?:" + rule.pattern.replace(" ", r"(?::\d+ )") + r"):\d+",
        }
        for order, rule in enumerate(rules)
    ]
    fields = "label: string, pattern: string, priority: int, keywords: array<string>, order: int, regex: string"
    return from_json(lit(json.dumps(table)), f"array<struct<{fields}>>")


def _apply_rule(rule: Column, numbered_text: Column) -> Column:
    """A rule's detections, with fields that sort each before all those that it can suppress by containing them."""

    def locate(match: Column) -> Column:
        start = regexp_extract(match, r":(\d+)", 1).cast("int")
        end = substring_index(match, ":", -1).cast("int") + 1
        found = record(
            label=rule["label"],
            pattern=rule["pattern"],
            priority=rule["priority"],
            start=start,
            end=end,
        )
        return record(
            start=start,
            widest=-end,
            strongest=-rule["priority"],
            order=rule["order"],
            detection=found,
        )

    return transform(matches(numbered_text, rule["regex"]), locate)


def _flag_suppressed(ordered: Column) -> Column:
    """The sorted detections with their ``suppressed`` flags, in one sweep rather than by comparing all pairs."""

    def flag_contained(reach: Column) -> Column:
        def flag(detection: Column, rank: Column) -> Column:
            return detection.withField(
                "suppressed", (rank > 0) & (get(reach, rank - 1) >= detection["end"])
            )

        return transform(ordered["detection"], flag)

    def flag_outranked(outermost: Column) -> Column:
        def flag(own: Column, rank: Column) -> Column:
            def beats(rival: Column) -> Column:
                overlaps = (rival["start"] < own["end"]) & (own["start"] < rival["end"])
                return (
                    rival.isNotNull() & overlaps & (rival["priority"] > own["priority"])
                )

            return own.withField(
                "suppressed",
                beats(get(outermost, rank - 1)) | beats(get(outermost, rank + 1)),
            )

        return transform(outermost, flag)

    def settle_overlaps(flagged: Column) -> Column:
        outermost = F.filter(flagged, lambda detection: ~detection["suppressed"])
        return concat(
            let(outermost, flag_outranked),
            F.filter(flagged, lambda detection: detection["suppressed"]),
        )

    return let(
        let(prefix_scan(ordered["detection"]["end"], greatest), flag_contained),
        settle_overlaps,
    )
