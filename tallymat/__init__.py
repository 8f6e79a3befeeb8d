"""tallymat: text statistics and coordinate-matrix products on Spark.

Word counts and sorted histograms, tokens by line byte offset, seeded
matrices, and products of matrices stored as coordinate cells (join, tile
grid, filled, 32-bit), as DataFrame functions.  Jobs over tables live in
:mod:`tallymat.plans` and :mod:`tallymat.streaming`; the command line is
``python -m tallymat``.
"""

__version__ = "0.1.0"
