"""Business reports. Each takes a `Shop` and returns a DataFrame.

Reports aggregate before joining dimension tables, so a hot product or customer key is reduced to
one row and cannot skew the join. Rows with no matching product, category or customer are excluded
from reports that show that dimension. Ties are broken by ascending id.
"""
