"""DataFrame-in, DataFrame-out operators.

Operators take canonical inputs: ``lots`` with one row per ``lot_id`` and
``readings`` with one row per ``id`` and NaN already NULL (see
``lotlens.sources.tables``), and ``sensors`` as the sensor dimension.
"""
