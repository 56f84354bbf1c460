"""Normalisation and display formatting for location and department names."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    substr,
    upper,
    when,
    zip_with,
)


def clean_name(name: Column | str, token: str) -> Column:
    """Upper-case a name and remove the site token from it.

    Every occurrence is removed, even inside a word, along with the next character and surrounding
    whitespace. With the token SITE, 'Site-Elm 2' becomes 'ELM 2' and 'Elm Site Bay' becomes
    'ELMBAY'.
    """
    return regexp_replace(upper(name), rf"(?s)\s*{re.escape(token.upper())}.?\s*", "")


def title_case(name: Column | str) -> Column:
    """Capitalise each word: 'ELM 2C X-RAY' becomes 'Elm 2c X-Ray'.

    Letters after a digit or an apostrophe continue a word. ``initcap`` is unsuitable because it
    only treats spaces as word boundaries.
    """
    pattern = lit(r"(\P{L}*)(\p{L}*)")

    def capitalise(prefix: Column, letters: Column) -> Column:
        first = substr(letters, lit(1), lit(1))
        rest = substr(letters, lit(2))
        continues_word = prefix.rlike(r"[\p{Nd}'’]\z")
        first = when(continues_word, lower(first)).otherwise(upper(first))
        return concat(prefix, first, lower(rest))

    prefixes, letter_runs = (
        regexp_extract_all(name, pattern, group) for group in (1, 2)
    )
    return array_join(zip_with(prefixes, letter_runs, capitalise), "")
