"""Small column expressions. All but ``product_key`` stay inside the JVM."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_DAY_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def amount(qty: str | Column = "qty", price: str | Column = "unit_price") -> Column:
    """Order value: quantity times unit price, null when either is null."""
    return col(qty) * col(price)


def blank(c: str | Column) -> Column:
    """True for null or all-whitespace text."""
    return col(c).isNull() | col(c).rlike(r"^\s*$")


def normalized_upper(c: str | Column) -> Column:
    """Text trimmed of outer spaces and upper-cased; null stays null."""
    return F.upper(F.trim(col(c)))


def real_date(c: str | Column) -> Column:
    """The date a ``yyyy-MM-dd`` string names, or null when it is not one.

    Both the shape and the calendar are checked, so ``2024/01/05``,
    ``2024-1-5`` and ``2024-02-30`` are all null.
    """
    text = col(c)
    return F.when(text.rlike(_DAY_SHAPE), F.try_to_date(text, "yyyy-MM-dd"))


def folder_value(c: str | Column) -> Column:
    """Any text as a partition value that tells null, empty and all other texts apart."""
    return F.coalesce(F.concat(F.lit("is "), col(c)), F.lit("null"))


def greatest_row(*cols: str | Column) -> Column:
    """A struct that orders rows by ``cols`` in turn, nulls lowest.

    ``max`` over it picks the row greatest on those columns; Spark compares
    strings by their UTF-8 bytes.
    """
    return F.struct(*[col(c) for c in cols])


def dated_key(prefix: str, day: str | Column, seq: str | Column) -> Column:
    """``<prefix>-<day>-<seq>`` with ``seq`` zero-padded to at least three digits."""
    return F.format_string(f"{prefix}-%s-%03d", col(day), col(seq))


def product_key_function():
    """The product-name normalisation as a plain Python function.

    Built inside a factory so that Spark ships it to Python workers by value:
    workers need nothing but the standard library to run it.
    """

    def product_key_text(value):
        if value is None:
            return None
        return " ".join(unicodedata.normalize("NFC", value).split()).lower()

    return product_key_text


def _product_key_udf():
    text = product_key_function()

    def normalise(values: pd.Series) -> pd.Series:
        return values.map(text, na_action="ignore")

    return F.pandas_udf(normalise, T.StringType())


def product_key(c: str | Column = "product") -> Column:
    """Product name for matching: NFC form, white-space runs collapsed, outer
    space trimmed, lower case. Null stays null.

    Spark has no Unicode normalisation function, so this one step runs as an
    Arrow-batched pandas UDF. Jobs apply it to distinct product names after a
    JVM-side aggregation, not to every row.
    """
    return _product_key_udf()(col(c))
