"""DataFrame -> DataFrame operators: cleaning, joins, KPIs, checks, forecasts."""
