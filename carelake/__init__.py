"""carelake: Spark-native analytics for outpatient healthcare operations.

The package turns patient rosters, visit records, lab results, billing lines,
staff masters and landed spreadsheet payloads into population denominators,
chronic-disease and prenatal indicators, worklists and enriched fact tables.

Layout:

- ``functions``: ``Column -> Column`` expressions (dates, ages, text, codes).
- ``operators``: reusable ``DataFrame -> DataFrame`` operators (cleaning,
  joins, aggregation, windows, incremental loading).
- ``sources``: readers and writers (warehouse tables, delimited files,
  workbooks, sheet payloads, archives, JDBC, partitioned sinks, ledger).
- ``plans``: the analytic and replication jobs built from the above.
- ``streaming``: Structured Streaming versions of the polling loads.
"""

__version__ = "0.1.0"
