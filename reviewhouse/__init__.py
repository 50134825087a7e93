"""reviewhouse: a Spark-native product-review warehouse.

Lands two JSON-lines feeds (product catalogue and reviews), validates and
flattens them, maintains a star schema (a type-2 product dimension, category
and price-band dimensions and a review fact) and reports on it.  Every step is
a DataFrame transformation, so Catalyst plans it and the cluster runs it.
"""

__all__ = ["session"]
