"""ledgerlens: ledger health analytics for many businesses at once, on Spark.

Raw ledger lines uploaded by small businesses are cleaned into one typed ledger,
then scored (totals, ratios, risk and credit grades), summarised by month and by
expense head, forecast with per-business linear trends, compared with industry
norms, turned into advice, and written out as text and PDF reports.

Every operator is a lazy DataFrame-to-DataFrame function keyed by
``business_id``; nothing is collected to the driver.  ``ledgerlens.plans``
wires the operators to a folder of Parquet tables.
"""

from ledgerlens.config import Thresholds, DEFAULT_THRESHOLDS

__all__ = ["Thresholds", "DEFAULT_THRESHOLDS"]
