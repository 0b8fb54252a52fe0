"""Structured Streaming jobs over the arriving order feed.

Each job reads the feed folder as a file stream with a declared schema,
keeps its progress and state in a checkpoint under the session's
``spark.checkpoint.dir`` (shared storage on a cluster), writes every
micro-batch idempotently (a batch rewrites only its own output folder), and
runs until the files present are consumed.  A stop and a restart with the
same checkpoint resume where the last committed batch ended.
"""
