"""reviewlake: a Spark-native ELT for scraped map-place and review payloads.

Raw scraped objects (one JSON or CSV file per fetch) are catalogued, landed and
loaded as one raw row each; the payloads are flattened into staging tables and
deduplicated into a star schema (facilities, reviews, relevance ranks). Around
that the library builds scrape request lists from seed files, ranks facilities
due for a refresh, exports marts as CSV and reconciles them against legacy
extracts. Every step is a DataFrame transformation planned by Catalyst.
"""

__all__ = ["session"]
