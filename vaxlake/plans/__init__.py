"""Jobs over the lake's tables.

Each module has operator functions over DataFrames (for example a silver
DataFrame and filter values) and ``*_job(spark, base_dir)`` functions that
read the tables under ``base_dir`` and run the operator with the default
dashboard window.
"""
