"""shoplens: shop-behaviour and device-analytics jobs on Spark DataFrames.

Subpackages:
  functions  Column -> Column expressions (parsing, hashing, IPs, phones, dates, text)
  sources    readers for the raw tables and for text, JSON and vector files
  sinks      writers (delimited text, sparse rows, day partitions)
  operators  reusable DataFrame -> DataFrame operators (latest-per-key, top-k,
             conditional counts, cell tables, set similarity, clustering, series, TF-IDF)
  plans      end-to-end jobs built from the operators, one function per job
  streaming  incremental jobs on Structured Streaming
"""

__version__ = "0.1.0"
