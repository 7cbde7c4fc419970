"""Whole jobs. Each job function takes ``(spark, folder)``, where ``folder``
holds the input tables as ``{name}.parquet``, and returns its result as a
DataFrame. Jobs that write outputs put them in a fresh workspace below the
session's shared folder (see :mod:`tessera.session`).
"""
