"""Period-close jobs. Each takes a session, a source and an output folder, and returns its output read from storage.

Without an output folder, a job is a trial run that starts with no state in a new folder under ``spark.checkpoint.dir``.
"""
