"""Checkpointed load that resumes after the last completed table when interrupted."""

from __future__ import annotations

from collections.abc import Callable

from ordermart.schemas import Table
from ordermart.sources import filesystem
from ordermart.sources.database import Database
from ordermart.sources.inputs import Tables, with_missing_feeds
from ordermart.warehouse.audit import validate_constraints
from ordermart.warehouse.star import run_in_waves, save_table

FINISHED = "finished"


class LoadJournal:
    """Tracks a load's completed steps using marker files stored alongside the tables."""

    def __init__(self, warehouse: Database, load_id: str):
        self.spark = warehouse.spark
        self.location = warehouse.path(f"_loads/{load_id}")

    def has(self, step: str) -> bool:
        return filesystem.exists(self.spark, f"{self.location}/{step}")

    def record(self, step: str) -> None:
        filesystem.write_text(self.spark, f"{self.location}/{step}", "")


def load_resumably(
    feeds: Tables,
    warehouse: Database,
    load_id: str,
    on_saved: Callable[[Table], None] | None = None,
) -> Tables:
    """Audit and replace each table individually, skipping those already saved under this ``load_id``.

    To resume, call again with the same feeds and id: completed tables keep their rows and keys, and
    partial writes are replaced. Until the journal records ``FINISHED``, the warehouse may mix old and
    new tables. Missing feeds are treated as empty. ``on_saved`` is called with each saved table.
    """
    spark = warehouse.spark
    journal = LoadJournal(warehouse, load_id)

    def load_table(table: Table, inputs: Tables) -> Tables:
        if not journal.has(table.name):
            with warehouse.drafts() as draft_db:
                draft_tables = save_table(table, inputs, draft_db)
                validate_constraints(spark, inputs | draft_tables, [table])
                warehouse.switch_to(
                    draft_db, [draft_table.name for draft_table in draft_tables]
                )
            journal.record(table.name)
            if on_saved:
                on_saved(table)
        return {table: warehouse.read(table)}

    star = run_in_waves(spark, with_missing_feeds(spark, feeds), load_table)
    journal.record(FINISHED)
    return star
