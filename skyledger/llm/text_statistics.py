"""Counts of words, symbols and repetition in a text, by built-in functions without a shuffle."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.corpus import WORD_PATTERN, text_or_empty

SYMBOL_PATTERN = r"[#*$%&|<>]"
UPPERCASE_PATTERN = r"\p{Lu}"
NON_LETTER_PATTERN = r"[^\p{L}\p{M}\x20\x09-\x0D]"
REPEAT_WINDOW = 3
POSITION_BITS = 31


def text_statistics(docs: DataFrame, carried: Column) -> DataFrame:
    """Return, beside the column `carried`, these counts of each whole text; a null text has none.

    `n_words`; `word_chars`, the code points in words, of which `n_symbols`, `n_capitals` and
    `n_non_letters`; `n_lines` that hold a word, of which `n_dup_lines` equal an earlier one; and
    `n_repeat_words`, the words inside any three-word window that the text has more than once.
    """
    text = text_or_empty()
    parts = docs.select(
        carried.alias("carried"),
        F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
        F.regexp_count(text, F.lit(SYMBOL_PATTERN)).alias("n_symbols"),
        F.regexp_count(text, F.lit(UPPERCASE_PATTERN)).alias("n_capitals"),
        F.regexp_count(text, F.lit(NON_LETTER_PATTERN)).alias("n_non_letters"),
    )
    sizes = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
    }
    counted = _add_repeat_word_count(parts.withColumns(sizes).drop("lines")).drop(
        "words"
    )
    counts = (F.col(name).cast("long") for name in counted.columns if name != "carried")
    return counted.select("carried", *counts)


def _add_repeat_word_count(rows: DataFrame) -> DataFrame:
    """Add `n_repeat_words`, by sorting each row's windows so that equal ones are neighbours.

    All windows are sorted as numbers, with a hash above the position. Only the few whose hash
    repeats are then sorted by their words, which makes the count exact.
    """

    def window(start: Column) -> list[Column]:
        return [F.get("words", start + step) for step in range(REPEAT_WINDOW)]

    def as_number(start: Column) -> Column:
        return F.shiftleft(F.xxhash64(*window(start)), POSITION_BITS).bitwiseOR(start)

    def as_words(number: Column) -> Column:
        start = number.bitwiseAND(2**POSITION_BITS - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", *window(start)).alias("words"), start.alias("start")
        )

    last = F.size("words") - REPEAT_WINDOW
    starts = F.when(last > 0, F.sequence(F.lit(0), last)).otherwise(F.array())
    suspects = _keep_adjacent_duplicates(
        "numbers", lambda number: F.shiftright(number, POSITION_BITS)
    )
    repeated = _keep_adjacent_duplicates(
        "suspects", lambda suspect: suspect.words
    ).start
    covered = F.flatten(
        F.transform(repeated, lambda at: F.sequence(at, at + REPEAT_WINDOW - 1))
    )
    return (
        rows.withColumn("numbers", F.sort_array(F.transform(starts, as_number)))
        .withColumn("suspects", F.sort_array(F.transform(suspects, as_words)))
        .withColumn("n_repeat_words", F.size(F.array_distinct(covered)))
        .drop("numbers", "suspects")
    )


def _keep_adjacent_duplicates(ordered: str, key: Callable[[Column], Column]) -> Column:
    """Keep the elements of a sorted array that share their key with a neighbour."""
    return F.filter(
        ordered,
        lambda one, at: (key(one) == key(F.get(ordered, at - 1)))
        | (key(one) == key(F.get(ordered, at + 1))),
    )
