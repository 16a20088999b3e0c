"""Structured Streaming versions of the jobs.

Each job streams the files of its source tables and stores its checkpoint and tables in ``output``.
By default it processes all available data and returns its result table; rerunning with the same
``output`` resumes from the checkpoint. See :class:`runtally.streaming.runner.Pace` to run
it continuously.
"""
