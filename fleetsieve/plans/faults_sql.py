"""DuckDB SQL equivalents of the `faults` plans."""

FAULT_LEDGER = """
SELECT producer_id, count(*) FILTER (fault IS DISTINCT FROM 'DUP') AS events_generated,
       count(*) AS total_sent, count(*) FILTER (fault = 'DUP') AS duplicates_injected,
       count(*) FILTER (fault IN ('OOO', 'OOO-FLUSH')) AS out_of_order_injected,
       count(*) FILTER (fault = 'LATE') AS late_injected,
       count(*) FILTER (fault = 'MALFORMED') AS malformed_injected
FROM (SELECT DISTINCT * FROM producer_log) GROUP BY producer_id
"""
