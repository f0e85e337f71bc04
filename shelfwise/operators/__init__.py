"""Generic DataFrame operators: keys, first-record selection, group extremes, integrity."""
