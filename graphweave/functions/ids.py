"""Node identifiers.

A node is identified by its label and its source key, written as one string
``"<Label>:<key>"`` (``"Band:10"``). Artists and releases come from separate
id spaces, so the label is part of the identity: ``Artist:7`` and
``Release:7`` are different nodes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def node_id(label: str, key: Column | str) -> Column:
    """``'<label>:' || key`` for a key column (integers are written in decimal)."""
    key_col = F.col(key) if isinstance(key, str) else key
    return F.concat(F.lit(label + ":"), key_col.cast("string"))
