"""DataFrame operators parameterised by column names and constants.

All are designed for skewed inputs, where a single key accounts for a large share of the rows. Operators
that fit a model or compute table statistics run Spark jobs eagerly; the others only build a lazy plan.
"""
