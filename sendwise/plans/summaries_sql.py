"""DuckDB statement of the exact columns of the segment summaries."""

SEGMENT_COUNTS_SQL = """
SELECT x3, is_fast, open_block, count(DISTINCT client_id) AS clients, count(*) AS messages
FROM features_train GROUP BY CUBE (x3, is_fast, open_block)
"""
