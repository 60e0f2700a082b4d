"""DataFrame transformations that do not modify stored tables.

When rows are joined to an aggregate on a potentially skewed key, the join condition uses
``eqNullSafe``. This gives the join its own shuffles instead of reusing the aggregate's partitioning,
which adaptive query execution (AQE) requires in order to split skewed partitions.
"""
