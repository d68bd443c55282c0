"""Skew-resistant query patterns for data where one key holds a large share of the rows.

These helpers are domain-agnostic. The operators use them in place of a plain window, a
`percentile` aggregate or a `LIKE` join wherever a group may be too large for a single task.
"""
