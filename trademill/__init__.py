"""trademill: trademark-register crawl data as Spark DataFrame jobs.

Captured registry pages and crawl logs go in; typed ``marks``, ``navigations`` and
``coverages`` tables, register searches and the next work list come out. Every job is a
function from DataFrames to a DataFrame, so batch and Structured Streaming share it.

Sub-packages:

* ``functions`` - column-level cleaning: text, dates, time-sortable ids, domains, timestamps.
* ``operators`` - page extraction, marks, navigations, register searches, work lists, images.
* ``sources`` - table readers and writers, JSON record import and export, artifact blobs.
* ``plans`` - ready-made jobs over a folder of input tables, one per named report or table.
* ``streaming`` - the streaming twins of the mark, request and navigation jobs.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
