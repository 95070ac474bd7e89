"""Plain SQL statements of what some feed checks return, kept beside their code.

Each ``sql/<query>.sql`` file states a query's result over tables registered
under their own names (``sales_feed``, ``feed_files``); tests run them on
another SQL engine and compare with the Spark result.
"""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(os.path.abspath(__file__)), "sql")


def names() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(SQL_DIR) if f.endswith(".sql"))


def load(name: str) -> str:
    with open(os.path.join(SQL_DIR, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read()
