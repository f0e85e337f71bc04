"""Column expressions used by the jobs: text parsing, HTML scoping and URL building."""
