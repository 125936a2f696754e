"""atheneum: Spark jobs for a scholar, paper, patent and profile data platform.

Every public function takes and returns Spark DataFrames (or writes them), so
jobs compose with ``DataFrame.transform`` and leave planning to Catalyst.

Layout:

* ``functions``  shared column expressions (trim, split, JSON lists, HTML text)
* ``sources``    table readers, keyed-table storage, JDBC and file ingestion
* ``operators``  relational building blocks (ranking, keyed changes, search,
                 bibliometrics, documents, cleaning, name matching, extraction,
                 model enrichment)
* ``streaming``  change-data-capture and message-queue jobs (batch or stream)
* ``plans``      the named jobs, each a function of (spark, tables_dir)
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
