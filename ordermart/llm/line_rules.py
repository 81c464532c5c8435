"""Line-first cleaning: remove the lines that aren't prose, then reject the documents that lost too much.

The line rules follow C4 (Raffel et al., 2020) and RefinedWeb (Penedo et al., 2023). Everything is computed
within the row by built-in functions, so nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    concat_ws,
    exists,
    get,
    isnotnull,
    least,
    length,
    lit,
    lower,
    regexp_count,
    regexp_replace,
    right,
    rtrim,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from ordermart.functions import case_when
from ordermart.llm.documents import with_struct_fields, text_or_empty, with_text
from ordermart.llm.expressions import WORD, let, matches, record, total

SYMBOLS = r"[#*$%&|<>]"
REPEAT_WINDOW = 5

_SENTENCE_END = r"""[.!?:…。！？؟।]["'”’»)\]]*"""
_MENU_SEPARATOR = r"\s[|»›·•>]\s"
_MENU_ENTRY = (
    r"(?i)\A\W*(?:home|menu|search|log ?(?:in|out)|sign (?:in|up|out)|register|next(?: page)?|previous(?: page)?"
    r"|back to top|skip to (?:main )?content|read more|share(?: this)?|contact us|about us|page \d+(?: of \d+)?)\W*\z"
)
_BOILERPLATE = (
    "lorem ipsum",
    "all rights reserved",
    "privacy policy",
    "cookie policy",
    "uses cookies",
    "use cookies",
    "use of cookies",
    "terms of use",
    "terms of service",
    "enable javascript",
    "javascript is disabled",
    "subscribe to our newsletter",
    "follow us on",
    "click here",
    "add to cart",
)
# A longer line that contains such a phrase is prose about it.
_BOILERPLATE_LENGTH = 200
_MIN_PARAGRAPH_SENTENCES = 3


def is_navigation(line: Column) -> Column:
    """A lone menu entry, or short entries between separators."""
    separators = regexp_count(line, lit(_MENU_SEPARATOR))
    return line.rlike(_MENU_ENTRY) | (separators * 40 > length(line))


def is_boilerplate(line: Column) -> Column:
    """A short notice or call to action."""

    def has_phrase(lowered: Column) -> Column:
        return exists(lit(list(_BOILERPLATE)), lambda phrase: lowered.contains(phrase))

    return (length(line) <= _BOILERPLATE_LENGTH) & let(lower(line), has_phrase)


def is_cluttered(line: Column) -> Column:
    """Over a tenth of it is symbols or piled-up exclamation and question marks."""
    clutter = array_join(matches(line, rf"{SYMBOLS}+|[!?]{{2,}}"), "")
    return length(clutter) * 10 > length(line)


def is_unterminated(line: Column) -> Column:
    """It doesn't end like a sentence, and isn't a paragraph of finished sentences that merely trails off."""
    trails_off = ~right(rtrim(line, lit(" \t\r\f\v")), lit(8)).rlike(
        rf"{_SENTENCE_END}\z"
    )
    return trails_off & (
        regexp_count(line, lit(rf"\p{{L}}{_SENTENCE_END}\s")) < _MIN_PARAGRAPH_SENTENCES
    )


LINE_RULES = {
    "navigation": is_navigation,
    "boilerplate": is_boilerplate,
    "clutter": is_cluttered,
    "unterminated": is_unterminated,
}


def clean_lines(
    docs: DataFrame,
    rules: Mapping[str, Callable[[Column], Column]] = LINE_RULES,
    max_lost_percent: int = 30,
    min_words: int = 10,
    max_repeat_percent: int = 20,
) -> DataFrame:
    """Add each document's ``clean_text``, its measures, and whether it is ``kept``.

    ``removed_lines`` lists the lines, from 0, that broke a rule, each with the first ``rule`` that it broke. Blank
    lines break none. ``lost_chars`` of the text's ``word_chars`` went with them. The other measures describe the
    text as it came: ``n_words``, ``n_symbols``, ``n_dup_lines`` (lines equal to an earlier one) and
    ``n_repeat_words`` (words in five-word windows that occur twice). A text that is too short or too repetitive
    has ``base_failed``. It is rejected, like one that lost too much.

    A null text is measured as empty and so rejected; its ``clean_text`` is null. A measure exactly at its limit
    passes. Each row is judged on its own, and other columns pass through unless they have one of the new names.
    """

    def judge(line: Column, number: Column) -> Column:
        rule = when(
            line.rlike(WORD),
            case_when((breaks(line), name) for name, breaks in rules.items()),
        )
        return record(line=number, rule=rule, text=line)

    def decide(measures: Column) -> Column:
        words = measures["n_words"]
        base_failed = (words < min_words) | (
            100 * measures["n_repeat_words"] > max_repeat_percent * words
        )
        lost_too_much = (
            100 * measures["lost_chars"] > max_lost_percent * measures["word_chars"]
        )
        return measures.withField("base_failed", base_failed).withField(
            "kept", ~base_failed & ~lost_too_much
        )

    parts = record(
        words=matches(text_or_empty(), WORD),
        lines=transform(F.split(text_or_empty(), "\n"), judge),
    )
    return with_struct_fields(
        docs,
        let(
            let(
                parts,
                lambda split: _compute_cleaning_metrics(split["words"], split["lines"]),
            ),
            decide,
        ),
    )


def filter_clean_documents(docs: DataFrame, **limits) -> DataFrame:
    """The documents that ``clean_lines`` keeps, in their own columns, without the lines that it removes."""
    judged = clean_lines(
        docs.select("text", struct("*").alias("row")), **limits
    ).filter("kept")
    cleaned = judged.select(
        col("row").withField("text", col("clean_text")).alias("row")
    ).select("row.*")
    return with_text(cleaned, col("text"))


def count_repeated_words(words: Column, window: int = REPEAT_WINDOW) -> Column:
    """How many of the words lie in a window that occurs more than once among them."""
    starts = sequence(lit(1), size(words) - window + 1)
    windows = transform(
        starts,
        lambda start: concat_ws(" ", *(words[start + at - 1] for at in range(window))),
    )

    def count(phrases: Column) -> Column:
        placed = transform(phrases, lambda phrase, at: record(phrase=phrase, at=at))
        covered = let(
            sort_array(let(sort_array(placed), _duplicate_positions)),
            lambda at: _count_covered_positions(at, window),
        )
        return when(size(array_distinct(phrases)) < size(phrases), covered).otherwise(0)

    return when(size(words) > window, let(windows, count)).otherwise(0)


def _compute_cleaning_metrics(words: Column, lines: Column) -> Column:
    removed = F.filter(lines, lambda line: line["rule"].isNotNull())
    passed = F.filter(lines, lambda line: line["rule"].isNull())
    worded = F.filter(lines["text"], lambda line: line.rlike(WORD))
    counts = {
        "n_words": size(words),
        "word_chars": length(array_join(words, "")),
        "n_symbols": regexp_count(text_or_empty(), lit(SYMBOLS)),
        "n_dup_lines": let(
            worded, lambda texts: size(texts) - size(array_distinct(texts))
        ),
        "n_repeat_words": count_repeated_words(words),
        "lost_chars": length(
            regexp_replace(array_join(removed["text"], ""), r"\s+", "")
        ),
    }
    return record(
        clean_text=when(isnotnull("text"), array_join(passed["text"], "\n")),
        removed_lines=transform(removed, lambda line: line.dropFields("text")),
        **{name: count.cast("long") for name, count in counts.items()},
    )


def _duplicate_positions(ordered: Column) -> Column:
    def has_twin(entry: Column, rank: Column) -> Column:
        return entry["phrase"].isin(
            get(ordered, rank - 1)["phrase"], get(ordered, rank + 1)["phrase"]
        )

    return F.filter(ordered, has_twin)["at"]


def _count_covered_positions(starts: Column, window: int) -> Column:
    """The number of places under windows that begin at ascending ``starts``."""
    return total(
        transform(
            starts,
            lambda start, rank: least(get(starts, rank + 1) - start, lit(window)),
        )
    )
