"""Manually maintained lookup tables that configure the jobs."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame

from slotcast.sources.scratch import collect_bounded

MAX_ENTRIES = 100_000


class Lookups:
    """Mappings from ``term`` to ``meaning``, grouped by ``kind``.

    These configuration mappings are small enough to inline in expressions, which avoids one join
    per mapping against the large log tables.
    """

    def __init__(self, dictionaries: Mapping[str, Mapping[str, str]]):
        self._dictionaries = dictionaries

    @classmethod
    def from_table(cls, lookups_df: DataFrame) -> Lookups:
        dictionaries = defaultdict(dict)
        for row in collect_bounded(lookups_df, MAX_ENTRIES, "lookup entries"):
            dictionaries[row.kind][row.term] = row.meaning
        return cls(dictionaries)

    def __getitem__(self, kind: str) -> dict[str, str]:
        """Return the mapping for ``kind`` sorted by key, or an empty dict if it has no entries."""
        return dict(sorted(self._dictionaries.get(kind, {}).items()))

    def by_date(self, kind: str) -> dict[date, str]:
        """Return the mapping for ``kind`` with its keys parsed as dates, e.g. for holidays."""
        return {date.fromisoformat(key): value for key, value in self[kind].items()}

    @property
    def carriers(self) -> list[str]:
        """Carrier names, ordered by matching priority."""
        ranks = self["carrier"]
        return sorted(ranks, key=lambda name: float(ranks[name]))
