"""Features extracted from titles and genre labels."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F


def release_year(title: Column | str) -> Column:
    """Extract the year from a title's ``(YYYY)`` suffix, ignoring trailing spaces; 0 if there is none."""
    digits = F.regexp_extract(title, r"\(([0-9]{4})\) *\z", 1)
    return F.coalesce(F.nullif(digits, F.lit("")).cast("int"), F.lit(0))


def split_genres(label: Column | str) -> Column:
    """Split a label such as ``Comedy|Drama`` into distinct, trimmed, ASCII-lowercased genres."""
    genres = F.split(F.translate(label, ascii_uppercase, ascii_lowercase), r"\|")
    return F.array_distinct(
        F.array_remove(F.transform(genres, lambda genre: F.trim(genre)), "")
    )
