"""DataFrame transformations that can be chained with ``DataFrame.transform``.

An argument named ``graded`` is the output of ``grading.grade_and_mask``: one row per delivered
record, in which every non-null reading is valid.
"""
