"""Small hand-made input tables for tests (all values are made up for the tests)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

UPLOADS = ("upload_id bigint, business_id bigint, file_name string, uploaded_at timestamp_ntz, "
           "byte_size bigint, header_line string")
ENTRIES = ("entry_id bigint, upload_id bigint, business_id bigint, line_no int, date_text string, "
           "category_text string, amount_text string, description string, loaded_at timestamp_ntz")
HEADER = "Date,Category,Amount,Description"
LOADED = dt.datetime(2025, 6, 1, 12, 0, 0)


def tables(spark: SparkSession, ledgers: dict[int, list[tuple]], header: str = HEADER,
           loaded_at: dt.datetime = LOADED) -> tuple[DataFrame, DataFrame]:
    """uploads and ledger_entries for {business_id: [(date, category, amount, description), ...]}.

    Each business gets one accepted csv upload whose id is 1000 + business_id.
    """
    uploads, entries = [], []
    eid = 1
    for bid, lines in ledgers.items():
        uid = 1000 + bid
        uploads.append((uid, bid, f"ledger_{bid}.csv", loaded_at, 100, header))
        for n, (d, c, a, desc) in enumerate(lines):
            entries.append((eid, uid, bid, n + 2, d, c, a, desc, loaded_at))
            eid += 1
    return spark.createDataFrame(uploads, UPLOADS), spark.createDataFrame(entries, ENTRIES)


def side_rows(revenue: str, expense: str) -> list[tuple]:
    return [("2025-01-15", "Revenue", revenue, "Sales"), ("2025-01-20", "Expense", expense, "Costs")]


# The sample business: four months, two revenue and four expense lines each.
SAMPLE_ROWS = [
    ("2025-01-02", "Revenue", "100000", "Sales"), ("2025-01-20", "Revenue", "65000", "Services"),
    ("2025-01-05", "Expense", "31000", "Rent"), ("2025-01-25", "Expense", "27000", "Salaries"),
    ("2025-01-10", "Expense", "8000", "Utilities"), ("2025-01-12", "Expense", "2000", "Transport"),
    ("2025-02-02", "Revenue", "100000", "Sales"), ("2025-02-20", "Revenue", "85000", "Services"),
    ("2025-02-05", "Expense", "31000", "Rent"), ("2025-02-25", "Expense", "27000", "Salaries"),
    ("2025-02-10", "Expense", "12000", "Transport"), ("2025-02-12", "Expense", "2000", "Electricity"),
    ("2025-03-02", "Revenue", "120000", "Sales"), ("2025-03-20", "Revenue", "90000", "Services"),
    ("2025-03-05", "Expense", "31000", "Rent"), ("2025-03-25", "Expense", "28000", "Salaries"),
    ("2025-03-10", "Expense", "12000", "Utilities"), ("2025-03-12", "Expense", "7000", "Internet"),
    ("2025-04-02", "Revenue", "130000", "Sales"), ("2025-04-20", "Revenue", "100000", "Services"),
    ("2025-04-05", "Expense", "31000", "Rent"), ("2025-04-25", "Expense", "29000", "Salaries"),
    ("2025-04-10", "Expense", "15000", "Marketing"), ("2025-04-12", "Expense", "6000", "Electricity"),
]

# A dirty ledger: padded header, odd case and spacing, a junk date, a
# thousands separator, a transfer, an empty category and a refund.
DIRTY_HEADER = " Date ,Category, Amount ,Description"
DIRTY_ROWS = [
    ("2025-01-05", " REVENUE ", "1000", "Sales"),
    ("2025-01-09", "expense", "200", "Rent"),
    ("2025-01-10", "Expense", "200", "rent"),
    ("2025-01-11", "Expense", "50", ""),
    ("junk", "Revenue", "500", "Sales"),
    ("2025-02-03", "Expense", "1,200", "Power"),
    ("2025-03-07", "Transfer", "900", "Owner"),
    ("2025-04-01", "", "70", "Unknown"),
    ("2025-05-02", "Revenue", "-100", "Refund"),
]


def rows(df: DataFrame, *cols: str, order: tuple[str, ...] = ()) -> list[tuple]:
    out = df.select(*cols)
    if order:
        out = out.orderBy(*order)
    return [tuple(r) for r in out.collect()]
