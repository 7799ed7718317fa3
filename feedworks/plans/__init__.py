"""The analytics jobs of each business area, as DataFrame plans.

Each module holds plain transforms (DataFrames in, DataFrame out) and thin
job functions ``(spark, tables_dir) -> DataFrame`` that read the raw feeds
from a folder of Parquet tables and run the transforms.
"""
