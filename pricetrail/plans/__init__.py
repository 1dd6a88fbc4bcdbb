"""Jobs: composed models that read the source tables of a data folder and write their results.

Every job takes ``(spark, data_dir)``, where ``data_dir`` holds the source tables as
``<name>.parquet``, and returns a DataFrame of its result.
"""
