"""Character spans found in texts, written as ``kind:start:end`` lists."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def span_list(spans: Column, kinds: tuple[str, ...]) -> Column:
    """Comma-joined ``kind:start:end`` of an array of structs whose first fields are ``start``, ``rank``, ``end``.

    Spans are ordered by start, then by ``rank``, the place of their kind in
    ``kinds``. Starts and ends count code points; ends are exclusive.
    """
    names = F.array(*map(F.lit, kinds))
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(
        ":", F.get(names, s["rank"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def count_kind(spans: Column, rank: int) -> Column:
    """How many spans are of the kind at ``rank``."""
    return F.size(F.filter(spans, lambda s: s["rank"] == rank)).cast("long")
