"""shelfwise: a book-catalogue analytics engine built on Spark DataFrames.

The library turns crawled bookstore pages and scraped product records into a
normalised catalogue (categories, books, book-category pairs), loads that
catalogue into a star schema (two dimensions, one fact table) and answers
pricing and inventory questions over it.  Every step is a DataFrame-in,
DataFrame-out function built on Spark's own operators.
"""

__all__ = ["session", "schemas"]
