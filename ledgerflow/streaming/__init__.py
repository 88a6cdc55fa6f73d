"""Structured Streaming versions of the loads and monitors.

Sources are folders (or files) of Parquet that grow as data lands; every job keeps its
progress in a checkpoint folder, so a stopped job resumes where it committed. Stateless
jobs use Spark's file sink, which commits each batch exactly once; merging and
aggregating jobs write each batch into a ``KeyedTable``, where a replayed batch replaces
its own folder.
"""
