"""DataFrame transformations that make up the exposure calculation.

Grouping and join keys include `run_id`, so one run's standards and blanks never affect another run.
"""
