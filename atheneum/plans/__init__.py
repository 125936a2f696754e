"""Named jobs: each takes (spark, tables_dir) and returns a DataFrame.

* ``bibliometrics``  organisations, companies, journals and years from papers
* ``scholars``       scholar search, rankings, collaborators, trends, dossiers, taxonomy
* ``documents``      search-document builds, resumable loads and keyed changes
* ``cleaning``       rosters, profiles, record validation, crawled pages, names
* ``names``          name variants, author-scholar linkage, name grades
* ``changes``        change-log events, routing, application, queue outcomes
* ``enrichment``     model-backed classification, tagging, translation, page checks

Jobs with a DuckDB statement of their result keep it beside them as
``<JOB>_SQL``; the tests compare both.
"""
