"""Online shop analytics: customer value, profitability, segments, cohorts and spend forecasts."""
