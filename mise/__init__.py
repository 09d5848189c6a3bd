"""mise: action-log analytics on Spark.

An action log records, per video, which action was done on which ingredient
over which interval; a recipe is all rows of one video. The package imports
export files into a typed table and computes recipe, ingredient, search and
delivery measures with Spark DataFrames, in batch (:mod:`mise.plans`) and as
streams (:mod:`mise.streaming`).
"""
