"""Preparing text corpora for model training, as Spark jobs.

Each module holds one operator with a general interface (a DataFrame in, a
DataFrame out) and a job ``(spark, data_root) -> DataFrame`` that applies it
to a whole table of a data root: ``documents`` (doc_id, text, source, ...),
``pages`` (page_id, url), ``embeddings`` (vec_id, embedding), ``labels``.
"""
