"""Churn feature engineering, model training and scoring on account snapshots.

Snapshots with a non-null `churn` label form the training set.
"""
