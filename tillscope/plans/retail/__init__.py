"""Retail invoice lines: activity, RFM segments, cohorts, churn and market baskets."""
