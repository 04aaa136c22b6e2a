"""Full refresh of a single endpoint from its landed files, for example after a bad file is removed."""

from fundstrata.feed.bronze import load_table
from fundstrata.feed.history import RULE_COUNTS_SCHEMA, update_history
from fundstrata.feed.registry import FeedTable, feed_tables
from fundstrata.feed.stages import StageResult, TableSkipped, run_stage
from fundstrata.sources.files import Folder
from fundstrata.streaming.files import LINEAGE_COLUMNS
from fundstrata.warehouse import Warehouse


def refresh_endpoint(warehouse: Warehouse, target_table: str) -> list[StageResult]:
    """Fully rebuild an active endpoint's bronze table, history and key-rule counts from its landed files.

    Rows and columns from deleted files are dropped; if no files remain, the tables are empty. Later runs load
    only files that the refresh did not process. Other endpoints and the registry are unaffected, and an
    endpoint that was never loaded is skipped. The old history stays readable until the new one replaces it.
    If a refresh is interrupted, rerun it.
    """

    def refresh_table(table: FeedTable) -> None:
        bronze = warehouse.bronze(table.folder)
        history = warehouse.history(table.folder)
        if not bronze.exists():
            raise TableSkipped("it was never loaded")
        # Fail fast if the folder is unreadable, so it is not mistaken for an empty one.
        Folder(warehouse.spark, f"{warehouse.landing}/{table.folder}").is_empty()
        bronze.reset(LINEAGE_COLUMNS)
        try:
            load_table(warehouse, table)
            if not table.keys:
                raise TableSkipped("it keeps no history")
            update_history(warehouse, table)
        except TableSkipped:
            if history.exists():
                history.reset("start_at date, end_at date")
                warehouse.key_rules(table.folder).reset(RULE_COUNTS_SCHEMA)

    tables = [
        table
        for table in feed_tables(warehouse.registry.read(), domains=None)
        if table.name == target_table
    ]
    return run_stage(warehouse.spark, refresh_table, tables)
