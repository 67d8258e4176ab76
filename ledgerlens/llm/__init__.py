"""Preparing text corpora for language-model training, as Spark jobs.

Quality voting, near-duplicate joins, secret scans, source mixing, length
buckets, token counting and storage, exact vector search, archive revisits and
URL rules.  Each module holds one operator that takes and returns DataFrames;
``queries`` applies them to whole tables in one folder.

Functions that run inside Python tasks are sent with the job, so executors
need not have this package installed.
"""

from ledgerlens.tasks import ship_with_tasks

ship_with_tasks(__name__)
