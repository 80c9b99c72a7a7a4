"""Column expressions for codes, labels and length limits. "Space" means U+0020; lengths are in code points."""

from __future__ import annotations

import string
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    greatest,
    length,
    lit,
    lpad,
    octet_length,
    regexp_replace,
    rtrim,
    substring,
    translate,
    trim,
    when,
)

from tallyhouse.functions.columns import ColumnOrName, as_column


def empty_as_null(text: ColumnOrName) -> Column:
    text = as_column(text)
    return when(text != "", text)


def zero_pad(text: ColumnOrName, width: int) -> Column:
    """Left-pad with zeros to exactly ``width`` characters; longer strings are truncated on the right."""
    return lpad(text, width, "0")


def recode(
    code: ColumnOrName, labels: Mapping[str, str], default: str | None = None
) -> Column:
    """Map codes to labels by exact match; unmapped values, including null, return ``default``."""
    code = as_column(code)
    return coalesce(
        *[when(code == key, label) for key, label in labels.items()], lit(default)
    )


def cut_padding(text: ColumnOrName, max_length: int) -> Column:
    """Trim trailing spaces beyond ``max_length``, as a VARCHAR column does on insert."""
    text = as_column(text)
    target_length = greatest(lit(max_length), length(rtrim(text)))
    return when(
        octet_length(text) > max_length, substring(text, 1, target_length)
    ).otherwise(text)


def exceeds(text: ColumnOrName, max_length: int) -> Column:
    """Check whether a string is longer than ``max_length``, ignoring trailing spaces; null for null input."""
    return (octet_length(text) > max_length) & (length(rtrim(text)) > max_length)


def standard_spelling(text: ColumnOrName) -> Column:
    """Trim, collapse repeated spaces and uppercase ASCII letters; returns null if the result is empty."""
    collapsed = regexp_replace(trim(text), " {2,}", " ")
    return empty_as_null(
        translate(collapsed, string.ascii_lowercase, string.ascii_uppercase)
    )


def names_where(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the true conditions, in order; an empty string if none is true."""
    return concat_ws(
        ",", *[when(condition, name) for name, condition in conditions.items()]
    )
