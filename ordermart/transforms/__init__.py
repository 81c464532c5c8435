"""Order-level transformations: typed purchases, totals, installments, allocations and deadlines.

Feed rows with the same key are exact duplicates, so deduplication shuffles only the key and the
columns used downstream rather than the whole row.
"""
