"""Fixed rule parameters of the health check.

The grading, advice and forecast rules compare ratios against fixed cut-offs.
They live in one frozen dataclass so a caller can tighten or loosen a rule
without touching operator code; the defaults are the product's published rules.
"""

from __future__ import annotations

from dataclasses import dataclass

MONEY = "decimal(18,2)"
MONEY_SUM = "decimal(28,2)"
MONEY_TOTAL = "decimal(38,2)"

REVENUE = "revenue"
EXPENSE = "expense"

# Cell values that mean "no value" in an uploaded spreadsheet, compared exactly.
MISSING_TOKENS = ("", "NA", "N/A", "null")

# File types the ledger job reads as spreadsheets, and the one read as a document.
LEDGER_FILE_TYPES = ("csv", "xlsx")
DOCUMENT_FILE_TYPES = ("pdf",)

# Header names a ledger upload must carry (case-sensitive, after trimming).
REQUIRED_COLUMNS = ("Category", "Amount")


@dataclass(frozen=True)
class Thresholds:
    """Cut-offs of the grading and advice rules (first match wins in each)."""

    # risk_level: Low when net > 0 and ratio < low_risk_ratio;
    # Moderate when net > 0 and ratio <= moderate_risk_ratio; else High.
    low_risk_ratio: float = 0.7
    moderate_risk_ratio: float = 0.9
    # credit_level: Good when net > 0 and ratio < good_credit_ratio; Fair when net > 0.
    good_credit_ratio: float = 0.8
    # insight flags on the expense ratio
    high_cost_ratio: float = 0.85
    moderate_cost_ratio: float = 0.70
    # action "improve_margin" below this profit margin
    low_margin: float = 0.10
    # cost band on the expense percentage
    high_cost_pct: float = 85.0
    moderate_cost_pct: float = 70.0
    # industry comparison bands
    ratio_band: float = 1.1
    margin_band: float = 0.9
    # forecast outlook: low margin when avg net < this share of avg revenue
    outlook_low_margin: float = 0.1
    # advice lists keep at most this many actions
    max_actions: int = 5


DEFAULT_THRESHOLDS = Thresholds()

# Report and forecast defaults offered by the product.
DEFAULT_HORIZON = 3
OFFERED_HORIZONS = (3, 4, 6)
DEFAULT_COMPANY_NAME = "My SME"
DEFAULT_INDUSTRY = "Retail"
DEFAULT_LANGUAGE = "English"
LATEST_MONTHS = 6
TOP_HEADS = 8
