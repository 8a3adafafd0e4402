"""Deterministic row ids.

Ids are derived from a table name and the row's natural key, so a rerun or a
replay of the same inputs produces the same ids (``uuid()`` would not). The
MD5 digest is laid out as a version-4 UUID with variant digit 8.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def stable_id_sql(table: str, *key_cols: str) -> str:
    """SQL text of the id of ``table`` for the key columns (by name)."""
    parts = [f"'{table}'"] + [f"coalesce(CAST({_q(c)} AS STRING), char(0))" for c in key_cols]
    h = f"md5(concat_ws(char(31), {', '.join(parts)}))"
    return (f"concat_ws('-', substring({h}, 1, 8), substring({h}, 9, 4), concat('4', substring({h}, 14, 3)), "
            f"concat('8', substring({h}, 18, 3)), substring({h}, 21, 12))")


def stable_id(table: str, *key_cols) -> Column:
    """The id column for key columns given by name."""
    names = [c if isinstance(c, str) else None for c in key_cols]
    if None in names:
        raise TypeError("stable_id takes key column names")
    return F.expr(stable_id_sql(table, *names))
