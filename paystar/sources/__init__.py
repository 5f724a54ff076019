"""Readers: typed payment records, JSON Lines logs, multi-line JSON log files, JDBC."""
