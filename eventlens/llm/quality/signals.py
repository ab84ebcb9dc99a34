"""Counts that describe a text, in built-in functions alone and without a shuffle."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    concat_ws,
    flatten,
    get,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from eventlens.llm.documents import WORD_PATTERN, select_texts
from eventlens.llm.expressions import let

WINDOW_WORDS = 3


def _filter_duplicate_keys(items: Column, key: Callable[[Column], Column]) -> Column:
    """The items that share their key with another. Sorting the items must sort their keys."""

    def paired(ordered: Column) -> Column:
        def has_twin(item: Column, index: Column) -> Column:
            before = get(ordered, index - 1)
            after = get(ordered, index + 1)
            return (key(item) == key(before)) | (key(item) == key(after))

        return F.filter(ordered, has_twin)

    return let(sort_array(items), paired)


def _count_repeated_words(words: Column) -> Column:
    """How many words lie in a window of three that occurs twice or more in the text.

    Sorting numbers made of a window's hash and its start rules out most windows cheaply. The others
    are then compared as texts, so the count is exact.
    """

    def window(start: Column) -> list[Column]:
        return [words[start + step] for step in range(WINDOW_WORDS)]

    def spelled(tagged: Column) -> Column:
        start = tagged.bitwiseAND(2**32 - 1).cast("int")
        return struct(
            concat_ws(" ", *window(start)).alias("text"), start.alias("start")
        )

    starts = sequence(lit(0), size(words) - WINDOW_WORDS)
    hashed = transform(
        starts, lambda start: shiftleft(xxhash64(*window(start)), 32) + start
    )
    suspects = _filter_duplicate_keys(hashed, lambda tagged: shiftright(tagged, 32))
    repeats = _filter_duplicate_keys(
        transform(suspects, spelled), lambda suspect: suspect["text"]
    )
    covered = transform(
        repeats["start"], lambda at: sequence(at, at + (WINDOW_WORDS - 1))
    )
    count = size(array_distinct(flatten(covered)))
    return when(size(words) > WINDOW_WORDS, count).otherwise(0)


def _count_characters(text: Column, character_class: str) -> Column:
    return length(
        array_join(regexp_extract_all(text, lit(f"{character_class}+"), 0), "")
    )


def text_signals(docs: DataFrame) -> DataFrame:
    """`doc_id` and the counts of every row, which are all 0 for a text without words.

    Words are split at ASCII white space. Lines are split at line feeds and count if they hold a
    word; `n_dup_lines` are those equal to an earlier one.
    """
    text = col("text")
    words = col("words")
    lines = col("lines")
    split = select_texts(docs).withColumns(
        {
            "words": regexp_extract_all(text, lit(WORD_PATTERN), 0),
            "lines": F.filter(
                F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
            ),
        }
    )
    counts = {
        "n_words": size(words),
        "word_chars": length(array_join(words, "")),
        "n_symbols": _count_characters(text, r"[#*$%\&|<>]"),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": size(lines),
        "n_distinct_words": size(array_distinct(words)),
        "n_non_letters": _count_characters(text, r"[^\p{L}\p{M}\s]"),
        "n_capitals": _count_characters(text, r"\p{Lu}"),
        "n_letterless_words": regexp_count(text, lit(r"(?<!\S)[^\p{L}\s]++(?!\S)")),
        "n_mark_runs": regexp_count(text, lit(r"(\p{Punct})\1++")),
        "n_sentence_ends": regexp_count(text, lit(r"[.!?。！？](?!\S)")),
        "n_finished_lines": regexp_count(
            text, lit(r"[.!?。！？\"”»][\x20\t\r]*+(?:\n|\z)")
        ),
    }
    return split.select(
        "doc_id", *(count.cast("long").alias(n) for n, count in counts.items())
    )
