"""follownet: social-network crawl analytics as Spark DataFrame jobs.

The library answers, for whole tables of requests at once, what a
single-account crawler answers one request at a time: who an account
follows, who follows it back, the two-hop network around many seed accounts,
their recent posts, keyword harvests over posts, profile lookups and
searches, and cleaned line-oriented exports of all of it.

Layout:

* ``sources``   readers for raw crawl tables and the clean tables built from them
* ``functions`` column expressions: text cleaners, tokenizers, payload formats
* ``operators`` DataFrame -> DataFrame building blocks (filters, joins, ranks)
* ``plans``     end-to-end jobs that read a table folder and return results
* ``sinks``     text and table writers, merge-on-read keyed tables
* ``streaming`` Structured Streaming ingest and harvest jobs
"""

__all__ = ["session"]
