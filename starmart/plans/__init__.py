"""Pipelines that build and maintain the warehouse: source to raw, raw to staging, staging to the star schema.

Functions that take a ``Load`` or a ``Warehouse`` implement the pipeline steps. Those that take ``(spark, source_dir)``
run the steps from an extract folder into a scratch warehouse and return the stored result, as a dry run that leaves
the live warehouse untouched.
"""
