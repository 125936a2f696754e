"""Change-data-capture and message jobs that run on batch or streaming frames."""
