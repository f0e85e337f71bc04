"""Reading input tables and keeping the catalogue and star tables on storage."""
