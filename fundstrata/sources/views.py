"""SQL view definitions for stored tables.

Spark stores a SQL-defined view as text and resolves it again for every query. These statements look up the table's
latest commit at query time, so the views immediately reflect writes from any session or process.
"""

from collections.abc import Sequence

from fundstrata.functions.names import quote_identifiers, quote_identifier
from fundstrata.sources.files import escape_glob
from fundstrata.sources.tables import BATCH, REMOVED, SLICE, STATE_FILE, Table

_STATE_TYPE = "batch int, settled array<string>, merged array<string>, keys array<string>, by array<string>"


def table_sql(table: Table) -> str:
    """Build a SQL query equivalent to calling :meth:`Table.read` at query time.

    If the table has since been merged on different keys, the query fails instead of returning stale rows.
    """
    state = table.state()
    path = escape_glob(table.path)
    folder = f"format_string('{BATCH}=%09d', {BATCH})" + (
        f" || '/{SLICE}=' || {SLICE}" if state.slice_by else ""
    )
    internal_cols = ", ".join([BATCH, REMOVED, *([SLICE] if state.slice_by else [])])
    same_merge_spec = (
        f"last.keys = {_text_array(state.keys)} AND last.by = {_text_array(state.by)}"
    )
    state_glob = quote_identifier(f"{path}/{BATCH}=*/{STATE_FILE}")
    ctes = f"""
        WITH state AS (
            SELECT if(size(last.merged) = 0 OR {same_merge_spec}, last, raise_error('Keys changed; attach again.')) AS last
            FROM (SELECT max(from_json(value, '{_STATE_TYPE}')) AS last FROM text.{state_glob})
        ),
        written AS (SELECT * FROM parquet.{quote_identifier(path)}),
        settled AS (SELECT * FROM written WHERE array_contains((SELECT last.settled FROM state), {folder}))"""
    if not state.keys:
        return f"{ctes} SELECT * EXCEPT ({internal_cols}) FROM settled"
    join_condition = " AND ".join(
        f"settled.{key} <=> merged.{key}" for key in quote_identifiers(state.keys)
    )
    order_by = ", ".join(
        f"{term} DESC"
        for term in [*quote_identifiers(state.by), BATCH, f"{REMOVED} IS NOT TRUE"]
    )
    return f"""{ctes},
        merged AS (SELECT * FROM written WHERE array_contains((SELECT last.merged FROM state), {folder})),
        ranked AS (
            SELECT *, row_number() OVER (PARTITION BY {", ".join(quote_identifiers(state.keys))} ORDER BY {order_by}) AS __rank
            FROM (SELECT * FROM merged UNION ALL SELECT * FROM settled SEMI JOIN merged ON {join_condition})
        )
        SELECT * EXCEPT ({internal_cols}) FROM settled ANTI JOIN merged ON {join_condition}
        UNION ALL
        SELECT * EXCEPT ({internal_cols}, __rank) FROM ranked WHERE __rank = 1 AND {REMOVED} IS NOT TRUE"""


def history_sql(
    live: str, live_columns: Sequence[str], archive: str, archive_columns: Sequence[str]
) -> str:
    """Build the SQL equivalent of :func:`fundstrata.operators.history.history_union` for two named tables."""

    def build_select_list(table_columns: Sequence[str]) -> str:
        names = dict.fromkeys([*live_columns, *archive_columns])
        return ", ".join(
            (
                quote_identifier(name)
                if name in table_columns
                else f"NULL AS {quote_identifier(name)}"
            )
            for name in names
        )

    return f"""
        SELECT {build_select_list(live_columns)} FROM {quote_identifier(live)}
        UNION
        SELECT {build_select_list(archive_columns)} FROM {quote_identifier(archive)} WHERE end_at IS NOT NULL"""


def _text_array(values: Sequence[str]) -> str:
    """Build a SQL string array literal, hex-encoding the values so that they need no escaping."""
    items = ", ".join(f"X'{value.encode().hex()}'" for value in values)
    return f"cast(array({items}) AS array<string>)"
