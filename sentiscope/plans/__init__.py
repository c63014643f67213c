"""End-to-end jobs over a folder of input tables; ``plans/sql`` holds DuckDB statements of some results."""
