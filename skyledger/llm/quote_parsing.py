"""Parting what a message says from what it quotes, by built-in functions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.corpus import text_or_empty

QUOTE_PREFIX_PATTERN = r"^[ \t]*>[> \t]*"
CODE_FENCE_PATTERN = r"^[ \t]*```"
# How mail programs end the line that introduces a quote, in English, German, French and Spanish.
ATTRIBUTION_PATTERN = (
    r"(?i)(\bwrote|\bwrites|\bschrieb\b[^:]{0,200}|a écrit|escribió) ?:\s*$"
)
IGNORED_CHARS_PATTERN = r"[^\p{L}\p{N}.!?\n]+"
SENTENCE_BREAK_PATTERN = r"[.!?]+|\n(?=\n)"


def parse_quotes(messages: DataFrame) -> DataFrame:
    """Replace `text` by the message's own words, and add its `passages`.

    A line's depth is the number of `>` before it, except inside fenced code, and a line such as
    "Ann wrote:" goes with the quote that it introduces. A passage has a `depth`, 0 for own words,
    and the `hash` and `size` of its letters and digits in lower case. Each block of equal depth
    gives itself, its sentences and its lines, so that rewrapped and shortened quotes still match.
    """
    split = messages.withColumn("lines", F.split(text_or_empty(), r"\r\n|[\r\n]"))
    fences = F.filter(
        _array_indices("lines"), lambda at: F.get("lines", at).rlike(CODE_FENCE_PATTERN)
    )
    marks = F.zip_with("lines", _code_block_flags(), _extract_quote_prefix)
    marked = split.withColumn("fences", fences)
    marked = marked.withColumn("lines", F.zip_with("lines", marks, _parse_quoted_line))
    spoken = marked.withColumn(
        "lines", F.filter("lines", lambda line, at: ~_is_attribution_line(line, at))
    )
    opens_block = F.filter(
        _array_indices("lines"),
        lambda at: ~F.get("lines", at).depth.eqNullSafe(F.get("lines", at - 1).depth),
    )
    blocked = spoken.withColumn("firsts", opens_block)
    own = F.array_join(F.filter("lines", lambda line: line.depth == 0).content, "\n")
    tidied = F.btrim(F.regexp_replace(own, r"\n[ \t]*\n\s*\n", "\n\n"), F.lit(" \t\n"))
    quotes = F.exists("lines", lambda line: line.depth > 0)
    parsed = {
        "text": F.when(quotes, tidied).otherwise(text_or_empty()),
        "passages": F.flatten(
            F.transform(F.transform("firsts", _block), _extract_passages)
        ),
    }
    return blocked.withColumns(parsed).drop("lines", "fences", "firsts")


def _array_indices(array: str) -> Column:
    return F.transform(array, lambda _, at: at)


def _code_block_flags() -> Column:
    """Say of each line whether it follows an opening fence that is closed again."""

    def up_to(last: Column, fences_before: Column) -> Column:
        inside = (fences_before % 2 == 1) & (fences_before < F.size("fences"))
        previous = F.coalesce(F.get("fences", fences_before - 1), F.lit(-1))
        return F.array_repeat(inside, last - previous)

    return F.flatten(F.transform(F.array_append("fences", F.size("lines") - 1), up_to))


def _extract_quote_prefix(line: Column, inside_code: Column) -> Column:
    return F.when(inside_code, "").otherwise(
        F.regexp_extract(line, QUOTE_PREFIX_PATTERN, 0)
    )


def _parse_quoted_line(line: Column, marks: Column) -> Column:
    return F.struct(
        (F.length(marks) - F.length(F.replace(marks, F.lit(">")))).alias("depth"),
        F.substr(line, F.length(marks) + 1).alias("content"),
    )


def _is_attribution_line(line: Column, at: Column) -> Column:
    below = F.get("lines", at + 1)
    further = F.get("lines", at + 2)
    after_blank = (F.trim(below.content) == "") & (further.depth > line.depth)
    before_quote = F.coalesce((below.depth > line.depth) | after_blank, F.lit(False))
    return before_quote & line.content.rlike(ATTRIBUTION_PATTERN)


def _block(first: Column, number: Column) -> Column:
    stop = F.coalesce(F.get("firsts", number + 1), F.size("lines"))
    lines = F.transform(
        F.sequence(first, stop - 1), lambda at: F.get("lines", at).content
    )
    return F.struct(F.get("lines", first).depth.alias("depth"), lines.alias("lines"))


def _extract_passages(block: Column) -> Column:
    def cut_three_ways(sentences: Column) -> Column:
        unwrapped = F.transform(
            sentences, lambda sentence: F.replace(sentence, F.lit("\n"))
        )
        lines = F.split(F.array_join(sentences, ""), "\n")
        return F.concat(F.array(F.array_join(unwrapped, "")), unwrapped, lines)

    plain = F.regexp_replace(
        F.lower(F.array_join(block.lines, "\n")), IGNORED_CHARS_PATTERN, ""
    )
    # As the argument of a lambda, the block is normalized only once.
    parts = F.flatten(
        F.transform(F.array(F.split(plain, SENTENCE_BREAK_PATTERN)), cut_three_ways)
    )
    return F.transform(
        F.array_distinct(F.array_remove(parts, "")),
        lambda part: F.struct(
            block.depth.alias("depth"),
            F.xxhash64(part).alias("hash"),
            F.length(part).alias("size"),
        ),
    )
