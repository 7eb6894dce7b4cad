"""paylake: an incremental payments lakehouse on PySpark.

Raw card, account and detail feeds become bronze, silver and gold Parquet
layers and a money-in fact table kept current by watermark-driven upserts.
Every job is a DataFrame plan: Catalyst and adaptive execution choose the
physical strategy, and state lives in files under paths given as arguments.
"""

__all__ = ["session", "schemas"]
