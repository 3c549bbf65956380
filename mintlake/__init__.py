"""Load NFT market and community feeds into Parquet tables with Spark, and report on them."""

__version__ = "0.1.0"
