"""featherlens: Spark analytics for a multi-user feed reader and the static site built from it.

The library reads the reader's database tables (users, categories, feeds, icons, entries), computes
per-reader summaries, an enriched feed catalog, recent feeds and stars and nested per-reader
profiles, keeps them current from the entry change log with Structured Streaming, and plans and
applies a content-hash sync of the generated site to an object store.
"""

__version__ = "0.1.0"
