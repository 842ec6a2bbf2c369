"""The report registry and the job that runs every registered report.

A report is a function ``canonical decks -> DataFrame``. Registering two
reports under one name is an error. Running the reports materializes the input
once, then writes each report as Parquet in a folder named after it,
partitioned by season; a rerun replaces only the season partitions it writes.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from decklens.operators import reports as R
from decklens.sources.sinks import materialize, sink_parquet_partitioned_counted

Report = Callable[[DataFrame], DataFrame]


@dataclass
class ReportRegistry:
    """Named table-to-table reports with their partition columns."""

    reports: dict[str, tuple[Report, list[str]]] = field(default_factory=dict)

    def register(self, name: str, partition_cols: list[str] | None = None) -> Callable[[Report], Report]:
        """Decorator: add ``fn`` under ``name``; a name can be registered once."""

        def add(fn: Report) -> Report:
            if name in self.reports:
                raise ValueError(f"a report named {name!r} is already registered")
            self.reports[name] = (fn, partition_cols or ["seasonId"])
            return fn

        return add

    def names(self) -> list[str]:
        return list(self.reports)

    def run(self, spark: SparkSession, decks: DataFrame, out_dir: str) -> list[tuple[str, int]]:
        """Write every report under ``out_dir/<name>``; returns ``(name, rows written)`` per report.

        Errors propagate: a failing report stops the run.
        """
        return self.write(materialize(spark, decks, "report-input"), out_dir)

    def write(self, source: DataFrame, out_dir: str) -> list[tuple[str, int]]:
        """As :meth:`run`, for decks that are already stored as files; each report reads them."""
        written = []
        for name, (fn, partition_cols) in self.reports.items():
            rows = sink_parquet_partitioned_counted(fn(source), f"{out_dir}/{name}", partition_cols)
            written.append((name, rows))
        return written


def default_registry() -> ReportRegistry:
    """The six standard reports."""
    registry = ReportRegistry()
    registry.register("archetype_win_rate")(R.archetype_win_rate)
    registry.register("archetype_day")(R.archetype_day)
    registry.register("average_archetype_maindeck")(lambda d: R.card_stats(d, "maindeck"))
    registry.register("average_archetype_sideboard")(lambda d: R.card_stats(d, "sideboard"))
    registry.register("average_archetype_deck")(R.average_archetype_deck)
    registry.register("average_net_wins_archetype_deck")(R.average_net_wins_archetype_deck)
    return registry
