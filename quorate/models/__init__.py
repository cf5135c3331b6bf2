"""Statistical models of voting: positions, voting blocs and forecasts."""
