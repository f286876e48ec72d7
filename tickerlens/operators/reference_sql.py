"""Reference SQL (DuckDB dialect) stating what each query returns, used to check the Spark plans.

Each ``NAME.sql`` file beside the operators computes one query over tables registered as views under
their own names, with the default ``as_of`` 2025-03-03 (week 2025-02-24 to 2025-03-02). A file may
include another as a subquery with ``{{name}}``; ``{{lexicon}}`` expands to the default scorer's
word weights, so the SQL scorer and the Spark scorer share one lexicon.
"""

from __future__ import annotations

import re
from pathlib import Path

from tickerlens.functions.scoring import LEXICON

_HERE = Path(__file__).parent
_INCLUDE = re.compile(r"\{\{(\w+)\}\}")


def _lexicon_map() -> str:
    return "MAP {" + ", ".join(f"'{w}': {v}" for w, v in sorted(LEXICON.items())) + "}"


def reference_sql(name: str) -> str:
    """The SQL of ``name`` with its includes expanded."""
    text = (_HERE / f"{name}.sql").read_text()

    def expand(m: re.Match) -> str:
        inner = m.group(1)
        return _lexicon_map() if inner == "lexicon" else f"({reference_sql(inner)})"

    return _INCLUDE.sub(expand, text).strip().rstrip(";")


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
