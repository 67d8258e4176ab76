"""Months that a business sent in more than one file, and what changed from file to file."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerlens.functions import month_start


def resent_months(ledger: DataFrame, uploads: DataFrame) -> DataFrame:
    """kept, added and removed lines of every file against the file before it that covers the same month.

    Lines are compared as a multiset.  Equal lines of a file are counted first, so no file's lines
    are ever gathered.  A file can only keep lines that another file has too, so only those learn
    the order of their files; what was added or removed follows from the sizes of the files.
    """
    file = ["business_id", "month", "upload_id"]
    content = ["business_id", "txn_date", "category", "amount", "description"]
    month = month_start(F.col("txn_date"))
    # Both uses below need these three columns; filtered here, they share one count of the lines.
    counts = (ledger.filter(month.isNotNull() & F.col("business_id").isNotNull() & F.col("upload_id").isNotNull())
              .groupBy("upload_id", *content).agg(F.count(F.lit(1)).alias("n")))
    uploaded = uploads.select("upload_id", "uploaded_at").dropDuplicates(["upload_id"])

    in_month = Window.partitionBy("business_id", "month").orderBy("uploaded_at", "upload_id")
    files = (counts.groupBy("business_id", month.alias("month"), "upload_id").agg(F.sum("n").alias("lines"))
             .join(uploaded, "upload_id")
             .select(*file, "lines", F.lag("upload_id").over(in_month).alias("previous_upload_id"),
                     F.lag("lines").over(in_month).alias("previous_lines"))
             .filter("previous_upload_id is not null"))

    equal = Window.partitionBy(*content)
    in_order = equal.orderBy("uploaded_at", "upload_id")
    kept = (counts.withColumn("files", F.count(F.lit(1)).over(equal)).filter("files > 1")
            .join(uploaded, "upload_id")
            .select("business_id", month.alias("month"), "upload_id", "n", F.lag("n").over(in_order).alias("previous_n"),
                    F.lag("upload_id").over(in_order).alias("previous_upload_id"))
            .groupBy(*file, "previous_upload_id").agg(F.sum(F.least("n", "previous_n")).alias("kept")))

    same = F.coalesce("kept", F.lit(0))
    return (files.join(kept, [*file, "previous_upload_id"], "left")
            .select("upload_id", "month", "business_id", "previous_upload_id", same.alias("kept"),
                    (F.col("lines") - same).alias("added"), (F.col("previous_lines") - same).alias("removed")))
