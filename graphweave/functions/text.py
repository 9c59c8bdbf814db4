"""Text normal forms.

Spark has no Unicode NFKC function, so the normal form of short labels (tag
names) is computed in a vectorised pandas UDF: Arrow ships whole column
batches to Python and back, and the work per value is a few string calls.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def _collapse(value: str | None) -> str | None:
    if value is None:
        return None
    folded = unicodedata.normalize("NFKC", value).lower()
    return " ".join(folded.split())


@F.pandas_udf(StringType())
def _collapse_udf(values: pd.Series) -> pd.Series:
    return values.map(_collapse, na_action="ignore")


def collapse_text_form(col: Column | str) -> Column:
    """NFKC, lower case, outer white space removed, inner runs made one space."""
    return _collapse_udf(F.col(col) if isinstance(col, str) else col)


def _search_form(value: str) -> str | None:
    plain = "".join(c for c in unicodedata.normalize("NFKD", value) if unicodedata.category(c) != "Mn")
    return " ".join(plain.lower().split()) or None


@F.pandas_udf(StringType())
def _search_form_udf(values: pd.Series) -> pd.Series:
    return values.map(_search_form, na_action="ignore")


def search_form(col: Column | str) -> Column:
    """Text as people type it into a search: no accents, case or extra white space; NULL if nothing is left."""
    # Marked so that Spark makes each key once, not again for a filter on it.
    return _search_form_udf.asNondeterministic()(F.col(col) if isinstance(col, str) else col)
