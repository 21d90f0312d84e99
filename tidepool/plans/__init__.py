"""Named jobs. Each is a function of ``(spark, data_dir)`` returning a DataFrame.

``data_dir`` is the folder holding the raw tables as ``<name>.parquet``
(``algae_ca``, ``algae_or``, ``algae_wa`` and ``landed_files``).
"""
