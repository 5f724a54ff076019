"""paystar: a Spark-native star-schema ETL and analytics library for school payment logs.

Payment records arrive as JSON (a typed table, JSON Lines logs or multi-line JSON array
files). Each record carries an embedded JSON payload of fee, claim and gift lines. The
library binds records to a declared schema, unpacks the payload, builds a star schema
(``payments_fact``, ``user_dim``, ``time_dim``, ``invoice_dim``), checks every built row
against its table's column contract, stores the tables sorted on their keys, and answers
scans, key lookups and analytics over the records, in batch and as streams.

Everything is expressed as DataFrame plans; the caller supplies the SparkSession.
"""

__all__ = ["schemas", "session"]
