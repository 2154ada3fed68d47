"""Analysis operators, implemented as DataFrame transformations.

An operator requires only the columns it reads. Output order is not guaranteed unless the operator
numbers its rows. Duplicate input rows are counted, and nulls never satisfy a predicate.
"""
