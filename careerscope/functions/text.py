"""Text cleaning expressions.

Python's ``str.strip`` and ``str.isspace`` treat 29 characters as white space;
Java's plain ``\\s`` matches six and ``F.trim`` removes only spaces.  ``WS`` lists
the Python set explicitly so that the JVM regex engine gives the same answers.
"""

from __future__ import annotations

import html
import re

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The characters Python treats as white space: \t \n \v \f \r, the four
# information separators, space, NEL, NBSP, Ogham space, the en/em spaces
# U+2000..U+200A, line and paragraph separators, narrow NBSP, medium
# mathematical space and the ideographic space.
WS = (
    "[\\x{09}-\\x{0D}\\x{1C}-\\x{20}\\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}"
    "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"
)

# Tokens pandas' CSV reader turns into NULL by default (exact match).
NA_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)

# Values the advert loader treats as missing, in any case and with white space
# around them.  Anchored, so most values fail at their first character.
JOB_PLACEHOLDER = f"(?i)^{WS}*(?:nan|none|null|na|n/a|nan\\.0){WS}*\\z"


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing white space (Python ``str.strip`` semantics)."""
    return F.regexp_replace(c, f"^{WS}+|{WS}+$", "")


def collapse_ws(c: Column) -> Column:
    """Replace each run of white space by one space; single spaces, the most frequent runs, stay as they are."""
    return F.regexp_replace(c, f" {WS}+|(?! ){WS}+", " ")


def normalize_name(c: Column) -> Column:
    """Trim, collapse inner white space and case-fold; empty gives NULL."""
    v = F.lower(collapse_ws(strip_ws(c)))
    return F.when(v != "", v)


def is_na_token(c: Column) -> Column:
    return c.isin(*NA_TOKENS)


def nullify_na_tokens(c: Column) -> Column:
    """NULL for pandas' default NA tokens, the value unchanged otherwise."""
    return F.when(~is_na_token(c), c)


def nullify_job_placeholder(c: Column) -> Column:
    """NULL for '' and for placeholders such as ' N/a ' or 'NAN.0'."""
    return F.when((c != "") & ~c.rlike(JOB_PLACEHOLDER), c)


def nullify_string_columns(df: DataFrame, rule, columns: list[str] | None = None) -> DataFrame:
    """Apply a NULL-ing rule to every string column (or to ``columns``)."""
    targets = set(columns) if columns is not None else {
        f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)
    }
    return df.select([rule(F.col(c)).alias(c) if c in targets else F.col(c) for c in df.columns])


_TAG = re.compile("<[^>]*>")


def _clean(text: str | None) -> str:
    if not isinstance(text, str):
        return ""
    if "&" in text:
        text = html.unescape(text)
    if "<" in text:
        text = _TAG.sub("", text)
    return " ".join(text.split())


@F.pandas_udf(T.StringType())
def _clean_texts(s: pd.Series) -> pd.Series:
    # Only Python ships the full HTML5 entity table.  The text is there anyway, so tags and white space go there too:
    # Java's regex engine takes several times as long over them.
    return s.map(_clean)


def clean_html(c: Column) -> Column:
    """Decode entities once, delete tags, collapse white space, trim; NULL gives ''.

    Decoding comes first, so ``&lt;b&gt;`` is removed as a tag.
    """
    return _clean_texts(c)


def fill_work_experience(c: Column) -> Column:
    """NULL, 'None', 'null', 'NULL' and '' become '0'."""
    return F.when(c.isNull() | c.isin("None", "null", "NULL", ""), F.lit("0")).otherwise(c)
