"""DataFrame transformations parameterized by keys, columns and periods.

Any key may be heavily skewed. Operators therefore shuffle a key's rows to a single task only
after pre-aggregating them to a calendar-bounded grain, such as one row per day.
Temporary columns are prefixed with an underscore.
"""
