"""PySpark jobs for perishable goods replenishment analytics.

A *pair* is a store-product combination. Weeks run from Monday to Sunday and are labelled by their Monday.

* ``functions``: column expressions.
* ``operators``: DataFrame transformations.
* ``models``: forecasts, targets and groupings fitted to the data.
* ``sources``: readers and writers.
* ``plans``: end-to-end batch jobs over a directory of input tables.
* ``streaming``: jobs that incrementally update tables as sales and stock counts arrive.
"""
