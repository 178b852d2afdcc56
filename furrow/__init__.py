"""furrow: layered data preparation, feature encoding and linear modelling on Spark.

The package turns raw tabular observations into bronze, silver and gold
Parquet layers, fits and evaluates regression models, and scores new rows in
batch or as a stream.  Every step is a DataFrame transformation or a Spark ML
stage; only model-sized state (means, category levels, coefficients) reaches
the driver.
"""

__version__ = "0.1.0"
