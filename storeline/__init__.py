"""storeline: a retail warehouse load and its sales analyses, on Spark.

Raw customer, product and activity feeds are cleaned, validated and loaded
into seven keyed tables (customers, products, transactions, interactions,
discounts, product_categories, product_variants) plus two sales views, and
a set of analyses runs over them. See README.md.
"""

import sys as _sys


def _ship_functions_by_value() -> None:
    """Send this package's functions to Python workers by value.

    Pandas UDFs and grouped-map functions defined here then run on
    executors that do not have the package installed.
    """
    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(_sys.modules[__name__])


_ship_functions_by_value()
