"""Starling: commerce analytics on Spark.

Builds and audits star schemas for a marketplace and a retail chain, repairs
dirty till data, extracts a book catalogue from stored web pages, scores
document similarity and grades score tables.  Every operator takes and
returns DataFrames; nothing is collected to the driver.
"""

from starling.session import build_session, shared_path

__all__ = ["build_session", "shared_path"]
