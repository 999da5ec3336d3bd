"""End-to-end jobs. Each takes ``(spark, data_dir)`` plus keyword parameters,
reads the input tables from ``data_dir``, writes any side outputs under
``out_dir`` (default: a fresh folder in the shared checkpoint directory) and
returns the result as a DataFrame."""
