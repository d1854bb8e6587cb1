"""facetry: catalogue, order and customer analytics for an online jewellery shop, on Spark DataFrames.

Reads answer a storefront or admin question for every key at once (DataFrame -> DataFrame).
Writes take a snapshot plus a table of changes and return the next snapshot and a table of rejects.
"""

__version__ = "0.1.0"
