"""Readers for broker records, text lines and the registry tables.

Every source has a batch and a streaming form over the same schema.  Broker
records come either from Kafka itself or from a folder of Parquet files with
the Kafka record schema, which is how a raw landing table stores them.
"""
