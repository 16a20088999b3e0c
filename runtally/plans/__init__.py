"""Batch jobs.

A job takes a session and a ``source`` (see :func:`runtally.sources.tables.read_table`) and returns
a DataFrame. Jobs that write tables also take an ``output`` folder. Jobs that can be expressed in
plain SQL have a ``.sql`` file of the same name alongside them, and the tests compare the results.
"""
