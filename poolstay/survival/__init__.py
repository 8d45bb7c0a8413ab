"""Survival analysis implemented as distributed aggregations.

The estimators take any DataFrame of right-censored lifetimes: a non-negative ``duration`` column,
and an ``event`` column that is 1 for an observed exit and 0 for a censored subject. Rows with a
null duration are excluded. ``by`` lists the grouping columns; each group is estimated separately.
"""
