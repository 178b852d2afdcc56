"""Operators for preparing text corpora: filtering, deduplication, decontamination,
tokenising and scoring of documents, web pages and conversations.

Each module holds one operator as a function from DataFrame to DataFrame.  Spark
partitions, shuffles and joins the rows; numpy and Arrow do the work inside a task.
"""
