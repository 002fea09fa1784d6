"""candlekeep: keep large collections of fixed-interval market candle series complete and current.

Everything is a DataFrame-to-DataFrame step run by Spark for all series at once:
raw exchange responses are decoded and validated in column expressions, cursors, gaps
and request windows are derived with joins, windows and aggregates, and stored tables
are merged by natural key so replays are harmless and newer revisions win.

Sub-packages:
    sources    reading stored tables and decoding raw candle and catalogue responses
    functions  column-level helpers (number parsing, epochs, blanks, timeframes)
    operators  table operators (series lookups, gaps, versions, merges, audits, fetches)
    plans      end-to-end jobs over a folder of tables
    sinks      writing tables, quarantines and upsert logs
    streaming  Structured Streaming ingest of landed candle pages
"""

__version__ = "0.1.0"
