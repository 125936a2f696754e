"""Relational operators over whole tables: ranking, keyed changes, search,
bibliometrics, documents, cleaning, profiles, names, reports, differences,
extraction and model enrichment.  Each takes and returns DataFrames."""
