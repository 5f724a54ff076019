"""Whole jobs: the star ETL in its batch, restartable and incremental forms, reads of the
stored tables, and the entry points that run each job over a folder of tables."""
