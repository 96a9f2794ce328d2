"""Packed ``key=value`` records joined by ``|``, as session records are stored in text form.

Reading and writing follow the stored format's rules, which differ from ``str_to_map``:

* fields split at ``|`` and pairs at ``=`` drop trailing empty pieces, so ``a=`` has one part
  and ``a=5=`` has two;
* get returns the value of the first pair with exactly two parts whose name matches, so ``a=``
  and ``a=1=2`` read as null and a later ``a=5`` still matches;
* set replaces the first field whose name (text before the first ``=``) matches and never adds a
  key; the record is re-joined without its trailing empty fields.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

FIELD_SEP = "|"
PAIR_SEP = "="


def _fields(record: Column) -> Column:
    return F.split(F.regexp_replace(record, r"\|+$", ""), r"\|")


def pack(fields: Mapping[str, Column]) -> Column:
    """Join ``name=value`` pairs with ``|``; a null value is written as empty text."""
    pairs = [F.concat(F.lit(name + PAIR_SEP), F.coalesce(col.cast("string"), F.lit(""))) for name, col in fields.items()]
    return F.concat_ws(FIELD_SEP, *pairs)


def get_field(record: Column, name: str) -> Column:
    """Value of field ``name`` by the first-match rule; null when absent or malformed."""
    pairs = F.transform(_fields(record), lambda f: F.split(F.regexp_replace(f, "=+$", ""), PAIR_SEP))
    matches = F.filter(pairs, lambda p: (F.size(p) == 2) & (F.get(p, 0) == F.lit(name)))
    return F.get(F.get(matches, 0), 1)


def set_field(record: Column, name: str, value: Column) -> Column:
    """Replace the first field named ``name`` with ``name=value``; records without it are unchanged."""
    fields = _fields(record)
    names = F.transform(fields, lambda f: F.get(F.split(f, PAIR_SEP), 0))
    idx = F.array_position(names, F.lit(name))
    replaced = F.transform(
        fields,
        lambda f, i: F.when(i + 1 == idx, F.concat(F.lit(name + PAIR_SEP), F.coalesce(value.cast("string"), F.lit("")))).otherwise(f),
    )
    return F.array_join(replaced, FIELD_SEP)


def set_fields(record: Column, values: Mapping[str, Column]) -> Column:
    """``set_field`` for several fields in one pass over the record."""
    fields = _fields(record)
    names = F.transform(fields, lambda f: F.get(F.split(f, PAIR_SEP), 0))

    def replace(f: Column, i: Column) -> Column:
        out = f
        for name, value in values.items():
            first = F.array_position(names, F.lit(name))
            text = F.concat(F.lit(name + PAIR_SEP), F.coalesce(value.cast("string"), F.lit("")))
            out = F.when(i + 1 == first, text).otherwise(out)
        return out

    return F.array_join(F.transform(fields, replace), FIELD_SEP)
