"""String expressions for IDs, titles and tags."""

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_SEPARATORS = r"[^\p{L}\p{M}\p{Nd}]+"


def is_filled(text: Column) -> Column:
    """Check whether a string is neither null nor empty. The result is never null."""
    return text.isNotNull() & (text != "")


def coalesce_to_empty_array(texts: Column) -> Column:
    """Replace a null string array with an empty array."""
    return F.coalesce(texts, F.array().cast("array<string>"))


def filter_non_empty(texts: Column) -> Column:
    """Remove null and empty strings from an array, preserving order."""
    return F.filter(coalesce_to_empty_array(texts), is_filled)


def joined(texts: Column, separator: str) -> Column:
    """Concatenate the non-null elements of an array; return an empty string if there are none."""
    return F.concat_ws(separator, texts)


def words(*texts: Column) -> Column:
    """Tokenize strings or string arrays into lowercase words, preserving order.

    A word is a sequence of letters, marks and digits. No accent folding or Unicode normalization
    is applied.
    """
    cleaned_text = F.regexp_replace(F.concat_ws(" ", *texts), WORD_SEPARATORS, " ")
    return F.array_remove(F.split(F.lower(cleaned_text), " "), "")


def video_words() -> Column:
    """Return the distinct words in a video's ``title`` and ``tags``."""
    return F.array_distinct(words(F.col("title"), F.col("tags")))


def clean_tags(tags: Column) -> Column:
    """Trim, lowercase and deduplicate tags, dropping null and empty values."""
    return F.array_distinct(
        filter_non_empty(F.transform(tags, lambda tag: F.lower(F.trim(tag))))
    )
