"""Data sources: game exports, the Parquet store and the serving warehouse."""
