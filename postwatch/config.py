"""Monitor settings: tracked brand terms, kept languages and blocked terms.

Settings are small by nature (a handful of terms), so they are read once on
the driver and become literals inside column expressions, where Catalyst turns
them into constant sets and a single compiled pattern.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class WatchConfig:
    """What the monitor follows.

    track: brand terms matched as whole terms, ignoring case.
    languages: language tags kept, compared exactly.
    blocked: off-topic terms; a status holding one as a raw token is dropped.
    """

    track: tuple[str, ...]
    languages: tuple[str, ...]
    blocked: tuple[str, ...]
    trigger_interval: str = "5 seconds"
    trend_window: str = "60 seconds"
    trend_slide: str = "5 seconds"
    top_k: int = 10

    @classmethod
    def from_table(cls, terms: DataFrame, **overrides) -> "WatchConfig":
        """Build the settings from a `(term_id, kind, term)` table.

        `kind` is `track`, `language` or `block`; rows are taken in `term_id`
        order so the settings are reproducible.
        """
        rows = (
            terms.select("term_id", "kind", "term")
            .where(F.col("kind").isin("track", "language", "block") & F.col("term").isNotNull())
            .orderBy("term_id")
            .collect()
        )

        def pick(kind: str) -> tuple[str, ...]:
            seen: dict[str, None] = {}
            for r in rows:
                if r["kind"] == kind:
                    seen.setdefault(r["term"], None)
            return tuple(seen)

        return cls(track=pick("track"), languages=pick("language"), blocked=pick("block"), **overrides)
