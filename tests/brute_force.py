"""A plain-Python load of a feed, batch by batch, written directly from the rules.

Slow and single-machine on purpose: it is the yardstick the Spark jobs are
compared with on small inputs.
"""

import datetime as dt
import math
import re

from starbuild.plans import sales_model as sm

OPEN = dt.date(9999, 12, 31)
CAL = (dt.date(2020, 1, 1), dt.date(2030, 12, 31))
_DATE = re.compile(r"^(\d{1,2})/(\d{1,2})/(\d{4})$")


def trim(v):
    return None if v is None else v.strip(" ")


def eq(a, b):
    return a is not None and b is not None and a == b


def differs(a, b):
    return a is not None and b is not None and a != b


def us_date(v):
    m = _DATE.match(trim(v)) if v is not None else None
    if v is None:
        return None
    if not m:
        raise ValueError(f"bad date {v!r}")
    return dt.date(int(m.group(3)), int(m.group(1)), int(m.group(2)))


def num(v):
    return None if v is None else float(trim(v))


def half_away(x):
    return None if x is None else int(math.copysign(math.floor(abs(x) + 0.5), x))


def sm_fact_columns():
    from starbuild.operators.facts import FACT_COLUMNS

    return FACT_COLUMNS


def wide_rows(dims, lines):
    """Fact rows with the columns of every dimension row that their keys name, directly or through parents."""
    by_key = {d.name: {row[d.key]: row for row in dims[d.name]} for d in sm.DIMENSIONS}
    out = []
    for line in lines:
        row = dict(line)
        for name in ("customer", "product", "city", "ship_mode"):
            while name is not None:
                spec = sm.DIMENSION_BY_NAME[name]
                version = by_key[name][row[spec.key]]
                row.update({c: version[c] for c in spec.value_columns})
                row[f"{name}_current"] = version["is_current"]
                name = spec.parent.dimension if spec.parent else None
        for kind in ("order", "ship"):
            k = row[f"{kind}_date_key"]
            row[f"{kind}_date"] = dt.date(k // 10000, k // 100 % 100, k % 100)
        out.append(row)
    return out
