"""Retail product-portfolio analytics on Spark.

The package turns order lines, order headers, customers, the product master and
the sales territories of a bicycle and gear seller into a star-schema warehouse,
and answers portfolio questions over it: where each category sells, which
subcategories drive trailing-twelve-month margin, which products are under- or
overstocked for their sales volume, and which costly, low-revenue products to
retain, promote, redesign or discontinue.

Layout:

* ``sources``   -- reading the operational tables under declared schemas,
                   ingestion with quarantine, and conforming dirty text.
* ``functions`` -- Column expressions for business rules (margins, growth,
                   labels, rounding); no row ever passes through Python.
* ``operators`` -- reusable DataFrame-to-DataFrame building blocks (pivots,
                   shares, trailing windows, latest-version selection, ...).
* ``plans``     -- the warehouse build, incremental loads, the four portfolio
                   reports and the wider analytics built from the operators.
* ``streaming`` -- Structured Streaming versions of the fact and product loads.
* ``jobs``      -- one function per published query, taking
                   ``(spark, source_dir)`` and returning a DataFrame.
"""

__all__ = ["__version__"]

__version__ = "0.3.0"
