"""Jobs of the catalogue: cleaning, loading, star building, crawling and reports."""
