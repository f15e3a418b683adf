"""Text cleaning expressions (all JVM-side built-ins, safe inside whole-stage codegen)."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def trim_spaces(c: Column | str) -> Column:
    """Strip leading and trailing U+0020 spaces only; tabs and line feeds stay."""
    return F.trim(F.col(c) if isinstance(c, str) else c)


def lower_trimmed(c: Column | str) -> Column:
    """Space-trim, then lower-case (used for e-mail addresses)."""
    return F.lower(trim_spaces(c))


def title_words(c: Column | str) -> Column:
    """Space-trim, then give every space-separated word an upper-case first letter and a
    lower-case rest ('in-STORE' becomes 'In-store')."""
    return F.initcap(trim_spaces(c))


def normalize_status(c: Column | str) -> Column:
    """Order status cleaning: any casing of 'complete' becomes 'Completed', everything else is
    title-cased word by word, so synonyms such as 'Canceled' are kept as sent."""
    trimmed = trim_spaces(c)
    return F.when(F.lower(trimmed) == F.lit("complete"), F.lit("Completed")).otherwise(F.initcap(trimmed))
