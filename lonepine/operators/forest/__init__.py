"""Per-group isolation forests.

``training``, ``scoring`` and ``routes`` control Spark's sampling, shuffles and broadcasts.
``growth`` and ``walk`` are the NumPy kernels that their tasks run on a bounded number of rows.
"""
