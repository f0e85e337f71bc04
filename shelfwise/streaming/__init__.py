"""Structured Streaming jobs over the record feed and the crawl."""
