"""Document text of uploaded PDF statements.

The text layer of each PDF page arrives as one row of ``pdf_pages``.  A
document's text is its pages' texts in page order with no separator; a page
without text (scanned, or empty) adds nothing.  Pages are gathered per
upload, and a PDF has only a few pages, so the per-upload list is small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.config import MONEY
from ledgerlens.functions.text import UNICODE_WHITE_SPACE, file_type, strip_ws

PREVIEW_CHARS = 3000


def extract_pdf_text(uploads: DataFrame, pages: DataFrame, preview_chars: int = PREVIEW_CHARS) -> DataFrame:
    """upload_id, text, preview, n_pages, n_text_pages for PDF uploads that have pages."""
    pdfs = uploads.filter(file_type(F.col("file_name")) == "pdf").select("upload_id")
    per_doc = (pages.join(pdfs, "upload_id", "left_semi")
               .groupBy("upload_id")
               .agg(F.array_distinct(F.sort_array(F.collect_list(F.struct("page_no", "page_text"))))
                    .alias("_pages")))
    text = F.array_join(F.transform("_pages", lambda p: F.coalesce(p["page_text"], F.lit(""))), "")
    with_text = F.filter("_pages", lambda p: F.coalesce(F.length(p["page_text"]), F.lit(0)) > 0)
    return per_doc.select(
        "upload_id", text.alias("text"),
        F.substring(text, 1, preview_chars).alias("preview"),
        F.size("_pages").cast("int").alias("n_pages"),
        F.size(with_text).cast("int").alias("n_text_pages"))


# What a statement line looks like: day and month, a text, an amount; W is Unicode white space.
W = "".join(f"\\x{{{ord(c):x}}}" for c in UNICODE_WHITE_SPACE)
STATEMENT_LINE = (rf"\A([0-9]{{2}})/([0-9]{{2}})[{W}]+([^{W}](?s:.*)[^{W}]|[^{W}])[{W}]+"
                  r"(-?(?:[0-9]{1,16}|[0-9]{1,3}(?:,[0-9]{3}){1,5})\.[0-9]{2})\z")
WHOLE_DIGITS = 16
# The longest time without a 29 February.
LEAP_GAP = 8


def pdf_statement_lines(uploads: DataFrame, pages: DataFrame) -> DataFrame:
    """Dated money lines in the text of uploaded PDF statements; other lines are skipped.

    Statements leave out the year, so the latest such day up to the upload's counts.
    """
    pdfs = (uploads.filter(file_type(F.col("file_name")) == "pdf").dropDuplicates(["upload_id"])
            .select("upload_id", "business_id", F.to_date("uploaded_at").alias("uploaded")))
    part = lambda n: F.regexp_extract("line", STATEMENT_LINE, n)
    lines = (pages.dropDuplicates(["upload_id", "page_no"])
             .select("upload_id", "page_no", F.posexplode(F.split("page_text", "\r?\n")).alias("at", "line"))
             .withColumn("line", strip_ws(F.col("line"))).filter(F.col("line").rlike(STATEMENT_LINE))
             .select("upload_id", "page_no", (F.col("at") + 1).alias("line_no"), part(1).alias("day"), part(2).alias("month"),
                     part(3).alias("description"), F.replace(part(4), F.lit(",")).alias("amount"))
             .filter(F.length(F.regexp_replace("amount", r"^-|\..*$", "")) <= WHOLE_DIGITS))
    days = F.transform(F.sequence(F.lit(0), F.lit(LEAP_GAP)), lambda ago: F.try_to_date(
        F.concat_ws("-", F.lpad((F.year("uploaded") - ago).cast("string"), 4, "0"), "month", "day"), "yyyy-MM-dd"))
    return lines.join(pdfs, "upload_id").select(
        "upload_id", "page_no", "line_no", "business_id",
        F.array_max(F.filter(days, lambda d: d <= F.col("uploaded"))).alias("txn_date"), "description",
        F.col("amount").cast(MONEY).alias("amount"))
