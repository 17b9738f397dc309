"""Generate ids and business numbers for new rows, emulating a database sequence."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelwatch.functions.clock import utc_date
from keelwatch.functions.text import format_business_number
from keelwatch.operators.ordering import SortOrder, with_row_numbers
from keelwatch.schemas import (
    APPLICATION_TABLES,
    STATUS_HISTORY,
    WORK_ORDERS,
    WORK_PERMITS,
    Table,
)
from keelwatch.sources.store import Store, Transaction

# Business number format per table: (prefix, minimum number of serial digits).
NUMBER_FORMATS = {WORK_ORDERS: ("OS", 6), WORK_PERMITS: ("PT", 5)}


def number_for(table: Table, serial: Column, issued_at: Column | str) -> Column:
    """The business number of an order or permit, such as OS-2025-000042."""
    prefix, width = NUMBER_FORMATS[table]
    return format_business_number(prefix, F.year(utc_date(issued_at)), serial, width)


def highest_id(store: Store, table: Table) -> int:
    """Return the highest id or serial ever used in the table or referenced by a foreign key to it.

    The store commits high-water marks together with the data, so deleted ids are never reused and a new row
    cannot be linked to orphaned permits or events.
    """
    referencing_tables = (
        other for other in APPLICATION_TABLES if table.name in other.peaks
    )
    return max(
        store.peak(table, "serial"),
        *(store.peak(other, table.name) for other in referencing_tables)
    )


def with_new_ids(
    df: DataFrame,
    store: Store,
    table: Table,
    order_by: SortOrder,
    id_column: str = "id",
) -> DataFrame:
    """Assign consecutive ids above the table's high-water mark, so they can also be used as serial numbers.

    Concurrent jobs allocate the same ids, but the store allows only one of them to commit.
    """
    return with_row_numbers(df, order_by, id_column, start=highest_id(store, table) + 1)


def append_events(
    transaction: Transaction, events: DataFrame, order_by: SortOrder
) -> DataFrame:
    """Assign ids to events in the given sort order, append them to the audit log and return them."""
    events_with_ids = with_new_ids(events, transaction.store, STATUS_HISTORY, order_by)
    transaction.append(STATUS_HISTORY, events_with_ids)
    return events_with_ids
