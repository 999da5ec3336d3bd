"""panelkit: Spark jobs for annual country-by-indicator panels and news text.

The library reads raw indicator releases, curates them into a current panel,
extracts and blends series, tiers economies with a reproducible k-means, fits
and scores linear trends in batch and streaming mode, and searches a news
corpus by TF-IDF. Every job is a plain function from Spark DataFrames to a
Spark DataFrame; the heavy lifting stays in Catalyst and Tungsten.
"""

__version__ = "0.1.0"
