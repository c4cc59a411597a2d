"""Preparation of text corpora for language-model training, as Spark jobs.

Every operator takes and returns DataFrames and keeps the caller's other columns.
``queries`` holds one ready-made job per operator over a folder of tables.
"""
